"""Jobs about dates: lead times, upcoming closures, status over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from copperline import model
from copperline.jobs import sql_parts as sp
from copperline.jobs.register import current, enriched
from copperline.operators import enrich as en
from copperline.operators import publications as pub
from copperline.operators import timeline as tl
from copperline.sources.tables import Tables

E = "WITH " + sp.ENRICHED_LINES
SERIES_FIRST = dt.date(2016, 1, 1)
SERIES_LAST = dt.date(2026, 12, 1)


def lead_time_stats(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Days from guarantee end to closure, per community."""
    return tl.lead_time_stats(enriched(spark, tables_dir, as_of))


LEAD_TIME_STATS_SQL = E + """
SELECT community, count(*) AS rows, avg(closure_date - warranty_end) AS avg_days,
       CAST(min(closure_date - warranty_end) AS BIGINT) AS min_days,
       CAST(max(closure_date - warranty_end) AS BIGINT) AS max_days
FROM e WHERE warranty_end IS NOT NULL AND closure_date IS NOT NULL GROUP BY community"""


def approx_lead_time_quantiles(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Estimated median and 90th percentile of lead days per community."""
    return tl.approx_lead_time_quantiles(enriched(spark, tables_dir, as_of))


def upcoming_closures(spark: SparkSession, tables_dir: str, days: int = 90, as_of=None) -> DataFrame:
    """Exchanges closing in the ``days`` after the as-of date."""
    return tl.upcoming_closures(enriched(spark, tables_dir, as_of), as_of, days)


UPCOMING_CLOSURES_SQL = E + f"""
SELECT line_id, miga_code, exchange_name, community, province, closure_date,
       CAST(closure_date - DATE '{sp.AS_OF}' AS BIGINT) AS days_left
FROM e WHERE closure_date > DATE '{sp.AS_OF}' AND closure_date <= DATE '{sp.AS_OF}' + 90"""


def status_by_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status counts of every publication as of its own publication date."""
    t = Tables(spark, tables_dir)
    lines = pub.publication_lines(t.register_lines(), t.register_files())
    return tl.status_by_publication(
        en.enrich_community(lines, t.province_map()), pub.numbered_publications(t.register_files()))


STATUS_BY_PUBLICATION_SQL = "WITH " + sp.CHECKED_LINES + "," + sp.PUBLICATIONS + f""",
pl AS (
  SELECT v.*, p.url, p.published_at FROM valid v JOIN npubs p USING (file_id)
  JOIN province_map pm ON pm.province_code = {sp.duck_floor_div('v.miga_code')}
),
ps AS (
  SELECT *, CASE WHEN closure_date <= CAST(published_at AS DATE) THEN '{model.CLOSED}'
                 WHEN warranty_end <= CAST(published_at AS DATE) THEN '{model.WARRANTY_ENDED}'
                 ELSE '{model.SCHEDULED}' END AS status
  FROM pl
)
SELECT npubs.url, min(npubs.published_at) AS published_at, count(closure_date) AS notified,
       count(CASE WHEN status = '{model.CLOSED}' THEN exchange_name END) AS closed,
       count(CASE WHEN status = '{model.WARRANTY_ENDED}' THEN exchange_name END) AS warranty_ended,
       count(CASE WHEN status = '{model.SCHEDULED}' THEN exchange_name END) AS scheduled
FROM npubs LEFT JOIN ps ON ps.url = npubs.url GROUP BY npubs.url"""


def status_as_of_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status counts per community at every month end, 2016-01 to 2026-12."""
    t = Tables(spark, tables_dir)
    register = en.enrich_community(current(spark, tables_dir), t.province_map())
    return tl.status_as_of_series(register, SERIES_FIRST, SERIES_LAST, "community")


STATUS_AS_OF_SERIES_SQL = E + f""",
d AS (
  SELECT CAST(last_day(CAST(g AS DATE)) AS DATE) AS as_of
  FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(g)
),
x AS (SELECT d.as_of, c.community FROM d CROSS JOIN (SELECT DISTINCT community FROM e) c)
SELECT x.as_of, x.community,
       count(CASE WHEN e.closure_date <= x.as_of THEN e.exchange_name END) AS closed,
       count(CASE WHEN NOT coalesce(e.closure_date <= x.as_of, false) AND e.warranty_end <= x.as_of
                  THEN e.exchange_name END) AS warranty_ended,
       count(CASE WHEN NOT coalesce(e.closure_date <= x.as_of, false)
                   AND NOT coalesce(e.warranty_end <= x.as_of, false) THEN e.exchange_name END) AS scheduled
FROM x LEFT JOIN e ON e.community = x.community
GROUP BY x.as_of, x.community"""


def closures_by_month(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Named closures per community and calendar month of the closure date."""
    return tl.closures_by_month(enriched(spark, tables_dir, as_of), "community")


CLOSURES_BY_MONTH_SQL = E + """
SELECT community, CAST(date_trunc('month', closure_date) AS DATE) AS month, count(exchange_name) AS closures
FROM e WHERE closure_date IS NOT NULL GROUP BY 1, 2"""
