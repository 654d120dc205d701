"""Change across publications: diffs, schedule history, current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from copperline import model
from copperline.jobs import sql_parts as sp
from copperline.operators import backlog
from copperline.operators import enrich as en
from copperline.operators import history as hi
from copperline.operators import phases
from copperline.operators import publications as pub
from copperline.operators import spells
from copperline.session import fresh_folder
from copperline.sources.tables import Tables

P = "WITH " + sp.PUBLICATION_LINES


def _listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hi.listings(t.register_lines(), pub.numbered_publications(t.register_files()))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes added, removed and rescheduled at each publication."""
    pubs = pub.numbered_publications(Tables(spark, tables_dir).register_files())
    return hi.snapshot_diff(_listed(spark, tables_dir), pubs)


SNAPSHOT_DIFF_SQL = P + """,
c1 AS (SELECT pub_seq, miga_code, warranty_end AS new_w, closure_date AS new_c FROM firsts),
p1 AS (SELECT pub_seq + 1 AS pub_seq, miga_code, warranty_end AS old_w, closure_date AS old_c FROM firsts),
j AS (
  SELECT coalesce(c1.pub_seq, p1.pub_seq) AS pub_seq, coalesce(c1.miga_code, p1.miga_code) AS miga_code,
         CASE WHEN p1.miga_code IS NULL THEN 'ADDED'
              WHEN c1.miga_code IS NULL THEN 'REMOVED'
              WHEN old_w IS DISTINCT FROM new_w OR old_c IS DISTINCT FROM new_c THEN 'RESCHEDULED' END AS change,
         old_w, new_w, old_c, new_c
  FROM c1 FULL OUTER JOIN p1 ON c1.pub_seq = p1.pub_seq AND c1.miga_code = p1.miga_code
)
SELECT n.url, j.miga_code, j.change, j.old_w AS old_warranty_end, j.new_w AS new_warranty_end,
       j.old_c AS old_closure_date, j.new_c AS new_closure_date
FROM j JOIN npubs n ON n.pub_seq = j.pub_seq
WHERE n.pub_seq > 1 AND j.change IS NOT NULL"""


def exchange_history_scd(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Dated versions of each code's closure schedule, from the history table
    under ``history_root`` (a new one by default) after merging the
    publications it lacks."""
    t = Tables(spark, tables_dir)
    table = hi.HistoryTable(spark, history_root or fresh_folder(spark, "schedule-history"))
    table.merge(t.register_lines(), t.register_files())
    return table.history()


HISTORY = P + """,
s AS (
  SELECT *, lag(pub_seq) OVER w AS prev_seq, lag(warranty_end) OVER w AS pw, lag(closure_date) OVER w AS pc
  FROM firsts WINDOW w AS (PARTITION BY miga_code ORDER BY pub_seq)
),
st AS (
  SELECT * FROM s
  WHERE prev_seq IS NULL OR pw IS DISTINCT FROM warranty_end OR pc IS DISTINCT FROM closure_date
),
h AS (
  SELECT miga_code, published_at AS valid_from,
         lead(published_at) OVER (PARTITION BY miga_code ORDER BY pub_seq) AS valid_to,
         warranty_end, closure_date, pub_seq
  FROM st
)"""

EXCHANGE_HISTORY_SCD_SQL = HISTORY + """
SELECT miga_code, valid_from, valid_to, warranty_end, closure_date FROM h"""


def reschedule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each code's schedule changed, and by how many days."""
    return hi.reschedule_counts(hi.schedule_history(_listed(spark, tables_dir)))


RESCHEDULE_COUNTS_SQL = HISTORY + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY miga_code ORDER BY pub_seq) AS rf,
            row_number() OVER (PARTITION BY miga_code ORDER BY pub_seq DESC) AS rl
  FROM h
),
a AS (
  SELECT miga_code, count(*) AS versions,
         max(CASE WHEN rf = 1 THEN closure_date END) AS first_closure_date,
         max(CASE WHEN rl = 1 THEN closure_date END) AS last_closure_date
  FROM r GROUP BY miga_code
)
SELECT miga_code, versions, versions - 1 AS reschedules, first_closure_date, last_closure_date,
       CAST(last_closure_date - first_closure_date AS BIGINT) AS shift_days
FROM a"""


def current_state_upsert(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """One current row per code, from the current-state table under
    ``state_root`` (a new one by default) after merging the publications it
    lacks."""
    t = Tables(spark, tables_dir)
    table = hi.CurrentStateTable(spark, state_root or fresh_folder(spark, "current-state"))
    table.merge(t.register_lines(), t.register_files())
    return table.state()


CURRENT_STATE_UPSERT_SQL = P + """,
lastrow AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY miga_code ORDER BY pub_seq DESC) AS rl FROM firsts)
  WHERE rl = 1
),
spans AS (
  SELECT miga_code, min(published_at) AS first_published_at, max(published_at) AS last_published_at,
         bool_or(pub_seq = (SELECT max(pub_seq) FROM npubs)) AS listed_now
  FROM firsts GROUP BY miga_code
)
SELECT l.miga_code, l.exchange_name, l.municipality, l.province, l.warranty_end, l.closure_date,
       s.first_published_at, s.last_published_at, s.listed_now
FROM lastrow l JOIN spans s USING (miga_code)"""


LISTED_IN_COMMUNITIES = P + f""",
listed AS (
  SELECT f.*, pm.community FROM firsts f
  JOIN province_map pm ON pm.province_code = {sp.duck_floor_div('f.miga_code')}
)"""


def _listed_in_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.enrich_community(_listed(spark, tables_dir), Tables(spark, tables_dir).province_map())


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchanges whose status changed from one publication to the next."""
    return hi.status_transitions(_listed_in_communities(spark, tables_dir))


STATUS_AT_PUBLICATION = (
    f"CASE WHEN closure_date <= CAST(published_at AS DATE) THEN '{model.CLOSED}' "
    f"WHEN warranty_end <= CAST(published_at AS DATE) THEN '{model.WARRANTY_ENDED}' ELSE '{model.SCHEDULED}' END")

STATUS_TRANSITIONS_SQL = LISTED_IN_COMMUNITIES + f""",
s AS (SELECT *, {STATUS_AT_PUBLICATION} AS status FROM listed)
SELECT b.url, b.published_at, b.miga_code, a.status AS old_status, b.status AS new_status
FROM s a JOIN s b ON a.miga_code = b.miga_code AND b.pub_seq = a.pub_seq + 1
WHERE a.status <> b.status"""


def closure_date_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long announced closure dates stand before they are moved."""
    return hi.closure_date_survival(_listed_in_communities(spark, tables_dir))


CLOSURE_DATE_SURVIVAL_SQL = LISTED_IN_COMMUNITIES + """,
starts AS (
  SELECT miga_code, min(pub_seq) AS seq, arg_min(closure_date, pub_seq) AS date, arg_min(published_at, pub_seq) AS at
  FROM listed WHERE closure_date IS NOT NULL GROUP BY miga_code
),
moves AS (
  SELECT l.miga_code, arg_min(l.published_at, l.pub_seq) AS at FROM listed l JOIN starts s USING (miga_code)
  WHERE l.pub_seq > s.seq AND l.closure_date <> s.date GROUP BY l.miga_code
),
ages AS (
  SELECT l.community, l.miga_code, bool_or(m.at IS NOT NULL) AS moved,
         date_diff('day', CAST(min(s.at) AS DATE), CAST(coalesce(min(m.at), max(l.published_at)) AS DATE)) AS age
  FROM listed l JOIN starts s USING (miga_code) LEFT JOIN moves m USING (miga_code) GROUP BY 1, 2
),
points AS (
  SELECT a.community, a.age, (SELECT count(*) FROM ages b WHERE b.community = a.community AND b.age >= a.age) AS at_risk,
         count(*) AS moved
  FROM ages a WHERE a.moved GROUP BY 1, 2
)
SELECT community, age AS age_days, at_risk, moved,
       product(1 - moved / at_risk) OVER (PARTITION BY community ORDER BY age) AS standing
FROM points"""


def status_spells(spark: SparkSession, tables_dir: str, until: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """The periods during which the dashboard showed each exchange with one
    status, up to ``until``."""
    t = Tables(spark, tables_dir)
    listed = hi.listings(t.register_lines(), spells.days_in_force(t.register_files(), until))
    return spells.status_spells(en.enrich_community(listed, t.province_map()))


# One row for each day and code, of which those with one status in a row are joined.
STATUS_SPELLS_SQL = LISTED_IN_COMMUNITIES + f""",
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(CAST(published_at AS DATE)) FROM npubs), DATE '2026-12-31',
                                     INTERVAL 1 DAY)) AS DATE) AS day
),
shown AS (
  SELECT d.day, max(n.pub_seq) AS pub_seq FROM days d JOIN npubs n ON CAST(n.published_at AS DATE) <= d.day GROUP BY 1
),
s AS (
  SELECT l.miga_code, d.day,
         CASE WHEN l.closure_date <= d.day THEN '{model.CLOSED}'
              WHEN l.warranty_end <= d.day THEN '{model.WARRANTY_ENDED}' ELSE '{model.SCHEDULED}' END AS status
  FROM shown d JOIN listed l USING (pub_seq)
),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY miga_code, status ORDER BY day) AS INTEGER) AS run FROM s
)
SELECT miga_code, min(day) AS first_day, max(day) AS last_day, status, count(*) AS days
FROM runs GROUP BY miga_code, status, run"""


def register_growth_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each province's number of listed exchanges began to grow at another
    pace, or jumped as in a truncated file."""
    t = Tables(spark, tables_dir)
    pubs = pub.numbered_publications(t.register_files())
    return phases.growth_phases(_listed_in_communities(spark, tables_dir), t.province_map(), pubs)


# The growth that the phases cut into runs.
PROVINCE_GROWTH_SQL = LISTED_IN_COMMUNITIES + f""",
sizes AS (
  SELECT pm.province_code, n.pub_seq, n.published_at, count(l.miga_code) AS size
  FROM province_map pm CROSS JOIN npubs n
  LEFT JOIN listed l ON l.pub_seq = n.pub_seq AND {sp.duck_floor_div('l.miga_code')} = pm.province_code
  GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT province_code, published_at, size - lag(size) OVER (PARTITION BY province_code ORDER BY pub_seq) AS growth
  FROM sizes
) WHERE growth IS NOT NULL ORDER BY province_code, published_at"""


def backlog_bridge(spark: SparkSession, tables_dir: str, counts_root: str | None = None) -> DataFrame:
    """Why each community's status counts changed from one publication to the
    next. Also merges new publications into the table of current counts under
    ``counts_root`` (a new one by default)."""
    t = Tables(spark, tables_dir)
    backlog.BacklogTable(spark, counts_root or fresh_folder(spark, "backlog"), t.province_map()).merge(
        t.register_lines(), t.register_files())
    pubs = pub.numbered_publications(t.register_files())
    return backlog.backlog_bridge(_listed_in_communities(spark, tables_dir), t.province_map(), pubs)


def _status_on(dates: str, day: str) -> str:
    return (f"CASE WHEN {dates}.closure_date <= CAST({day}.published_at AS DATE) THEN '{model.CLOSED}' "
            f"WHEN {dates}.warranty_end <= CAST({day}.published_at AS DATE) THEN '{model.WARRANTY_ENDED}' "
            f"ELSE '{model.SCHEDULED}' END")


BACKLOG_BRIDGE_SQL = LISTED_IN_COMMUNITIES + f""",
steps AS (
  SELECT n.pub_seq, n.url, n.published_at, m.published_at AS before FROM npubs n JOIN npubs m ON m.pub_seq = n.pub_seq - 1
),
codes AS (
  SELECT n.pub_seq, coalesce(a.community, b.community) AS community, a.miga_code AS old_code, b.miga_code AS new_code,
         {_status_on('a', 'm')} AS had, {_status_on('a', 'n')} AS aged, {_status_on('b', 'n')} AS has
  FROM (SELECT pub_seq + 1 AS next_seq, * FROM listed) a FULL JOIN listed b
    ON b.pub_seq = a.next_seq AND b.miga_code = a.miga_code
  JOIN npubs n ON n.pub_seq = coalesce(b.pub_seq, a.next_seq) JOIN npubs m ON m.pub_seq = n.pub_seq - 1
),
labels AS (SELECT unnest(['{model.CLOSED}', '{model.WARRANTY_ENDED}', '{model.SCHEDULED}']) AS status),
areas AS (SELECT DISTINCT community FROM province_map)
SELECT s.url, s.published_at, a.community, l.status,
       count(*) FILTER (old_code IS NOT NULL AND had = status) AS opening,
       count(*) FILTER (old_code IS NULL AND new_code IS NOT NULL AND has = status) AS announced,
       count(*) FILTER (old_code IS NOT NULL AND new_code IS NULL AND had = status) AS withdrawn,
       count(*) FILTER (old_code IS NOT NULL AND new_code IS NOT NULL AND aged = status)
         - count(*) FILTER (old_code IS NOT NULL AND new_code IS NOT NULL AND had = status) AS by_time,
       count(*) FILTER (old_code IS NOT NULL AND new_code IS NOT NULL AND has = status)
         - count(*) FILTER (old_code IS NOT NULL AND new_code IS NOT NULL AND aged = status) AS by_new_dates,
       count(*) FILTER (new_code IS NOT NULL AND has = status) AS closing
FROM steps s CROSS JOIN areas a CROSS JOIN labels l
LEFT JOIN codes c ON c.pub_seq = s.pub_seq AND c.community = a.community
GROUP BY ALL"""
