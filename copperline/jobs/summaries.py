"""Indicators, breakdowns and yearly series over the enriched register
(as of 2024-06-30 unless another date is given)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copperline.jobs import sql_parts as sp
from copperline.jobs.register import enriched
from copperline.operators import summaries as su

E = "WITH " + sp.ENRICHED_LINES

# Both levels of area breakdown, one row per enriched row and level.
LEVELS_SQL = """,
la AS (
  SELECT 'community' AS level, community AS area, * FROM e
  UNION ALL
  SELECT 'province' AS level, province AS area, * FROM e
),
lan AS (SELECT * FROM la WHERE area IS NOT NULL)"""

NAMED = "count(exchange_name)"


def _named(status: str) -> str:
    return f"count(CASE WHEN status = '{status}' THEN exchange_name END)"


STATUS_COUNTS = (f"{_named('CERRADA')} AS closed, {_named('FIN GARANTÍA')} AS warranty_ended, "
                 f"{_named('FECHA PROGRAMADA')} AS scheduled")


def count_notified(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows of the enriched register that carry a closure date."""
    return su.count_notified(enriched(spark, tables_dir, as_of))


COUNT_NOTIFIED_SQL = E + "\nSELECT count(closure_date) AS notified FROM e"


def count_by_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Named exchanges per status present."""
    return su.count_by_status(enriched(spark, tables_dir, as_of))


COUNT_BY_STATUS_SQL = E + f"\nSELECT status, {NAMED} AS n FROM e GROUP BY status"


def status_counts_filled(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The three named status counts, 0 for an absent status."""
    return su.status_counts_filled(enriched(spark, tables_dir, as_of))


STATUS_COUNTS_FILLED_SQL = E + f"\nSELECT {STATUS_COUNTS} FROM e"


def status_shares(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The seven headline indicators."""
    return su.status_shares(enriched(spark, tables_dir, as_of))


def _shares_select(keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""
SELECT {k}notified, closed, warranty_ended, scheduled,
       CASE WHEN notified = 0 THEN NULL ELSE closed / notified * 100 END AS closed_pct,
       CASE WHEN notified = 0 THEN NULL ELSE warranty_ended / notified * 100 END AS warranty_ended_pct,
       CASE WHEN notified = 0 THEN NULL ELSE scheduled / notified * 100 END AS scheduled_pct
FROM s"""


STATUS_SHARES_SQL = E + f""",
s AS (SELECT count(closure_date) AS notified, {STATUS_COUNTS} FROM e)""" + _shares_select()


def count_area_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Named exchanges per level, area and status."""
    return su.count_area_status(enriched(spark, tables_dir, as_of))


COUNT_AREA_STATUS_SQL = E + LEVELS_SQL + f"""
SELECT level, area, status, {NAMED} AS n FROM lan GROUP BY level, area, status"""


def pivot_area_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Areas by status with totals, for communities and provinces."""
    return su.pivot_area_status(enriched(spark, tables_dir, as_of))


PIVOT_AREA_STATUS_SQL = E + LEVELS_SQL + f""",
p AS (
  SELECT level, area, {STATUS_COUNTS} FROM lan GROUP BY level, area
),
pt AS (SELECT level, area, closed, scheduled, warranty_ended, closed + scheduled + warranty_ended AS total FROM p)
SELECT * FROM pt
UNION ALL
SELECT level, 'All', CAST(sum(closed) AS BIGINT), CAST(sum(scheduled) AS BIGINT),
       CAST(sum(warranty_ended) AS BIGINT), CAST(sum(total) AS BIGINT)
FROM pt GROUP BY level"""


def count_year_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Named exchanges per closure year and current status."""
    return su.count_year_status(enriched(spark, tables_dir, as_of))


COUNT_YEAR_STATUS_SQL = E + f"""
SELECT CAST(year(closure_date) AS BIGINT) AS closure_year, status, {NAMED} AS n
FROM e WHERE closure_date IS NOT NULL GROUP BY 1, 2"""


def count_year(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Named exchanges per closure year."""
    return su.count_year(enriched(spark, tables_dir, as_of))


COUNT_YEAR_SQL = E + f"""
SELECT CAST(year(closure_date) AS BIGINT) AS closure_year, {NAMED} AS n
FROM e WHERE closure_date IS NOT NULL GROUP BY 1"""


def cumulative_by_year(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Named closures per year and their running total."""
    return su.cumulative_by_year(enriched(spark, tables_dir, as_of))


CUMULATIVE_BY_YEAR_SQL = E + f""",
y AS (SELECT CAST(year(closure_date) AS BIGINT) AS closure_year, {NAMED} AS n
      FROM e WHERE closure_date IS NOT NULL GROUP BY 1)
SELECT closure_year, n, CAST(sum(n) OVER (ORDER BY closure_year) AS BIGINT) AS cumulative FROM y"""


def distinct_areas(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Communities and provinces present, in code point order."""
    return su.distinct_areas(enriched(spark, tables_dir, as_of))


DISTINCT_AREAS_SQL = E + LEVELS_SQL + """
SELECT level, area, row_number() OVER (PARTITION BY level ORDER BY area) AS position
FROM (SELECT DISTINCT level, area FROM lan)"""


def order_areas_by_total(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Areas ranked by named count, largest first."""
    return su.order_areas_by_total(enriched(spark, tables_dir, as_of))


ORDER_AREAS_BY_TOTAL_SQL = E + LEVELS_SQL + f"""
SELECT level, area, n,
       row_number() OVER (PARTITION BY level ORDER BY n DESC, area) AS position
FROM (SELECT level, area, {NAMED} AS n FROM lan GROUP BY level, area)"""


def order_status_lifecycle(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Status counts with their lifecycle position."""
    return su.order_status_lifecycle(enriched(spark, tables_dir, as_of))


ORDER_STATUS_LIFECYCLE_SQL = E + f"""
SELECT status, {NAMED} AS n,
       CAST(CASE status WHEN 'CERRADA' THEN 1 WHEN 'FIN GARANTÍA' THEN 2 ELSE 3 END AS BIGINT) AS position
FROM e GROUP BY status"""


def pivot_all_communities(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every community's province-by-status pivot with its own total row."""
    return su.pivot_provinces_within(enriched(spark, tables_dir, as_of), "community")


PIVOT_ALL_COMMUNITIES_SQL = E + f""",
p AS (
  SELECT community, province, {STATUS_COUNTS} FROM e WHERE province IS NOT NULL GROUP BY community, province
),
pt AS (SELECT community, province, closed, scheduled, warranty_ended, closed + scheduled + warranty_ended AS total FROM p)
SELECT * FROM pt
UNION ALL
SELECT community, 'All', CAST(sum(closed) AS BIGINT), CAST(sum(scheduled) AS BIGINT),
       CAST(sum(warranty_ended) AS BIGINT), CAST(sum(total) AS BIGINT)
FROM pt GROUP BY community"""


def cumulative_by_area(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Yearly named closures and running totals per community and province."""
    return su.cumulative_by_area(enriched(spark, tables_dir, as_of))


CUMULATIVE_BY_AREA_SQL = E + LEVELS_SQL + f""",
y AS (SELECT level, area, CAST(year(closure_date) AS BIGINT) AS closure_year, {NAMED} AS n
      FROM lan WHERE closure_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT level, area, closure_year, n,
       CAST(sum(n) OVER (PARTITION BY level, area ORDER BY closure_year) AS BIGINT) AS cumulative
FROM y"""


def status_shares_by_area(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The headline indicators for every community and province."""
    return su.status_shares_by_area(enriched(spark, tables_dir, as_of))


STATUS_SHARES_BY_AREA_SQL = E + LEVELS_SQL + f""",
s AS (SELECT level, area, count(closure_date) AS notified, {STATUS_COUNTS} FROM lan GROUP BY level, area)""" + \
    _shares_select("level, area")
