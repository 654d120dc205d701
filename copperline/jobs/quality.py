"""Data-quality jobs over landed files and the register in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copperline import model
from copperline.jobs import sql_parts as sp
from copperline.jobs.register import current, enriched
from copperline.operators import ingest
from copperline.operators import quality as qa
from copperline.sources.tables import Tables

E = "WITH " + sp.ENRICHED_LINES
TRIM = "' ' || chr(9)"


def duplicate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes listed on more than one line of the register in force."""
    return qa.duplicate_codes(current(spark, tables_dir))


DUPLICATE_CODES_SQL = "WITH " + sp.CURRENT_LINES + """,
t AS (
  SELECT miga_code, count(*) AS n FROM cur
  GROUP BY miga_code, exchange_name, municipality, province, warranty_end, closure_date, remarks
),
a AS (SELECT miga_code, sum(n) AS lines, count(*) AS tuples FROM t GROUP BY miga_code),
nm AS (SELECT miga_code, count(DISTINCT exchange_name) AS names FROM cur GROUP BY miga_code)
SELECT a.miga_code, CAST(a.lines AS BIGINT) AS lines, nm.names, CAST(a.lines - a.tuples AS BIGINT) AS exact_repeats
FROM a JOIN nm USING (miga_code) WHERE a.lines >= 2"""


def province_mismatch(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows whose province text disagrees with their code's province."""
    return qa.province_mismatch(enriched(spark, tables_dir, as_of), Tables(spark, tables_dir).province_map())


PROVINCE_MISMATCH_SQL = E + f""",
m AS (
  SELECT e.line_id, e.miga_code, e.province, pm.province AS expected,
         CASE WHEN e.province IS NULL OR trim(e.province, {TRIM}) = '' THEN 'MISSING'
              WHEN lower(trim(e.province, {TRIM})) <> lower(trim(pm.province, {TRIM})) THEN 'DIFFERENT' END AS kind
  FROM e JOIN province_map pm ON pm.province_code = e.province_code
)
SELECT * FROM m WHERE kind IS NOT NULL"""


def date_order_violations(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows whose closure precedes the end of their guarantee."""
    return qa.date_order_violations(enriched(spark, tables_dir, as_of))


DATE_ORDER_VIOLATIONS_SQL = E + """
SELECT line_id, miga_code, warranty_end, closure_date, CAST(warranty_end - closure_date AS BIGINT) AS days_early
FROM e WHERE closure_date < warranty_end"""


def export_encoding_guard(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows whose text ISO-8859-1 cannot hold, so they cannot be exported."""
    return qa.encoding_guard(enriched(spark, tables_dir, as_of))


def _bad(col: str) -> str:
    return f"coalesce(regexp_matches({col}, '[^\\x00-\\xFF]'), false)"


EXPORT_ENCODING_GUARD_SQL = E + f""",
g AS (
  SELECT line_id, miga_code,
         CASE WHEN {_bad('exchange_name')} THEN 'exchange_name'
              WHEN {_bad('municipality')} THEN 'municipality'
              WHEN {_bad('province')} THEN 'province' END AS bad_column
  FROM e
)
SELECT * FROM g WHERE bad_column IS NOT NULL"""


def file_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts, rejections, orphans and repeated codes per landed file."""
    t = Tables(spark, tables_dir)
    return qa.file_quality_summary(t.register_lines(), t.register_files(), t.province_map())


FILE_QUALITY_SUMMARY_SQL = "WITH " + sp.CHECKED_LINES + f""",
r AS (
  SELECT file_id, count(*) AS lines,
         count(*) FILTER (WHERE reason = '{model.BAD_CODE}') AS bad_code,
         count(*) FILTER (WHERE reason = '{model.BAD_WARRANTY_END}') AS bad_warranty_end,
         count(*) FILTER (WHERE reason = '{model.BAD_CLOSURE_DATE}') AS bad_closure_date
  FROM checked GROUP BY file_id
),
o AS (
  SELECT file_id,
         count(*) FILTER (WHERE {sp.duck_floor_div('miga_code')} NOT IN (SELECT province_code FROM province_map)) AS orphans,
         count(*) - count(DISTINCT miga_code) AS repeated_codes
  FROM valid GROUP BY file_id
)
SELECT f.file_id, coalesce(r.lines, 0) AS lines, coalesce(r.bad_code, 0) AS bad_code,
       coalesce(r.bad_warranty_end, 0) AS bad_warranty_end, coalesce(r.bad_closure_date, 0) AS bad_closure_date,
       coalesce(o.orphans, 0) AS orphans, coalesce(o.repeated_codes, 0) AS repeated_codes
FROM register_files f LEFT JOIN r USING (file_id) LEFT JOIN o USING (file_id)"""


def silent_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later copies of a publication whose content changed."""
    t = Tables(spark, tables_dir)
    return qa.silent_updates(t.register_lines(), t.register_files())


CONTENT_SQL = "miga_code, exchange_name, municipality, province, warranty_end, closure_date, remarks"
SILENT_UPDATES_SQL = f"""
WITH fc AS (
  SELECT url, file_id AS first_file_id
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY landed_at, file_id) AS rn FROM register_files)
  WHERE rn = 1
),
later AS (
  SELECT f.url, f.file_id, fc.first_file_id FROM register_files f JOIN fc USING (url)
  WHERE f.file_id <> fc.first_file_id
),
tc AS (SELECT file_id, {CONTENT_SQL}, count(*) AS n FROM register_lines GROUP BY ALL),
j AS (
  SELECT coalesce(a.file_id, b.file_id) AS file_id, coalesce(a.n, 0) AS nc, coalesce(b.n, 0) AS nf
  FROM (SELECT la.file_id, tc.* EXCLUDE (file_id) FROM later la JOIN tc ON tc.file_id = la.file_id) a
  FULL OUTER JOIN (SELECT la.file_id, tc.* EXCLUDE (file_id) FROM later la JOIN tc ON tc.file_id = la.first_file_id) b
  ON a.file_id = b.file_id
     AND a.miga_code IS NOT DISTINCT FROM b.miga_code
     AND a.exchange_name IS NOT DISTINCT FROM b.exchange_name
     AND a.municipality IS NOT DISTINCT FROM b.municipality
     AND a.province IS NOT DISTINCT FROM b.province
     AND a.warranty_end IS NOT DISTINCT FROM b.warranty_end
     AND a.closure_date IS NOT DISTINCT FROM b.closure_date
     AND a.remarks IS NOT DISTINCT FROM b.remarks
),
d AS (
  SELECT file_id, CAST(sum(greatest(nc - nf, 0)) AS BIGINT) AS added,
         CAST(sum(greatest(nf - nc, 0)) AS BIGINT) AS dropped
  FROM j GROUP BY file_id
)
SELECT la.url, la.file_id, la.first_file_id, d.added, d.dropped
FROM later la JOIN d USING (file_id) WHERE d.added > 0 OR d.dropped > 0"""


def approx_distinct_codes_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct codes per province over every landed file."""
    t = Tables(spark, tables_dir)
    return qa.approx_distinct_codes_by_province(ingest.valid_lines(t.register_lines()), t.province_map())


# Exact counts; the job's estimates must lie within 5% of them.
EXACT_DISTINCT_CODES_BY_PROVINCE_SQL = "WITH " + sp.CHECKED_LINES + f"""
SELECT {sp.duck_floor_div('miga_code')} AS province_code, count(DISTINCT miga_code) AS approx_codes
FROM valid WHERE {sp.duck_floor_div('miga_code')} IN (SELECT province_code FROM province_map)
GROUP BY 1"""
