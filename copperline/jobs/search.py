"""Search jobs: code validation, first matches, record cards and bulk
lookup of the typed search requests, with usage statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copperline import model
from copperline.jobs import sql_parts as sp
from copperline.jobs.register import enriched
from copperline.operators import search, spells, suggestions, usage
from copperline.operators.enrich import enrich_community
from copperline.operators.history import listings
from copperline.operators.publications import first_copies, numbered_publications
from copperline.session import fresh_folder
from copperline.sources.tables import Tables

# Distinct non-empty requests with their validity.
VALIDATED = f"""
req AS (
  SELECT DISTINCT request_id, code_text, requested_at FROM code_requests
  WHERE code_text IS NOT NULL AND code_text <> ''
),
vc AS (
  SELECT *, regexp_full_match(code_text, '[ \\t]*[+-]?[0-9]+[ \\t]*') AS wf,
         {sp.duck_code('code_text')} AS miga_code
  FROM req
),
v AS (
  SELECT request_id, requested_at, miga_code,
         CASE WHEN NOT wf THEN '{model.INVALID_FORMAT}'
              WHEN miga_code IS NULL THEN '{model.INVALID_CODE}'
              WHEN {sp.duck_floor_div('miga_code')} BETWEEN 1 AND 53 THEN '{model.VALID}'
              ELSE '{model.INVALID_CODE}' END AS validity
  FROM vc
)"""

FIRST_MATCHES = """,
fm AS (
  SELECT line_id, line_no, miga_code, exchange_name, municipality, province, warranty_end,
         closure_date, community, status
  FROM (SELECT *, row_number() OVER (PARTITION BY miga_code ORDER BY line_no) AS rn FROM e)
  WHERE rn = 1
),
card AS (
  SELECT miga_code, CAST(miga_code AS VARCHAR) AS miga_code_text, status, exchange_name,
         municipality, province,
         strftime(warranty_end, '%d/%m/%Y') AS warranty_end_text,
         strftime(closure_date, '%d/%m/%Y') AS closure_date_text
  FROM fm
)"""

ANSWERS = "WITH " + sp.ENRICHED_LINES + FIRST_MATCHES + "," + VALIDATED + f""",
ans AS (
  SELECT v.request_id, v.requested_at, v.miga_code,
         CASE WHEN v.validity <> '{model.VALID}' THEN v.validity
              WHEN c.miga_code IS NOT NULL THEN '{model.FOUND}' ELSE '{model.NOT_FOUND}' END AS outcome,
         c.miga_code_text, c.status, c.exchange_name, c.municipality, c.province,
         c.warranty_end_text, c.closure_date_text
  FROM v LEFT JOIN card c ON v.validity = '{model.VALID}' AND c.miga_code = v.miga_code
)"""


def _requests_and_cards(spark: SparkSession, tables_dir: str, as_of=None) -> tuple[DataFrame, DataFrame]:
    validated = search.validate_requests(Tables(spark, tables_dir).code_requests(), keep=("requested_at",))
    return validated, search.record_card(search.first_match(enriched(spark, tables_dir, as_of)))


def validate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct typed text classified as valid code, invalid code or
    invalid format."""
    return search.validate_requests(Tables(spark, tables_dir).code_requests())


VALIDATE_CODE_SQL = "WITH " + VALIDATED + "\nSELECT request_id, miga_code, validity FROM v"


def first_match(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One row per code of the enriched register, the first in file order."""
    return search.first_match(enriched(spark, tables_dir, as_of))


FIRST_MATCH_SQL = "WITH " + sp.ENRICHED_LINES + FIRST_MATCHES + "\nSELECT * FROM fm"


def record_card(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The searcher's record card of every first match."""
    return search.record_card(search.first_match(enriched(spark, tables_dir, as_of)))


RECORD_CARD_SQL = "WITH " + sp.ENRICHED_LINES + FIRST_MATCHES + "\nSELECT * FROM card"


def lookup_batch(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every distinct request resolved to an outcome, with the card of found
    codes."""
    return search.lookup(*_requests_and_cards(spark, tables_dir, as_of))


LOOKUP_BATCH_SQL = ANSWERS + """
SELECT request_id, outcome, miga_code_text, status, exchange_name, municipality, province,
       warranty_end_text, closure_date_text
FROM ans"""


def search_suggestions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Listed exchanges one typing slip away from codes that were not found."""
    validated = search.validate_requests(Tables(spark, tables_dir).code_requests())
    return suggestions.search_suggestions(validated, search.first_match(enriched(spark, tables_dir, as_of)))


SEARCH_SUGGESTIONS_SQL = ANSWERS + f""",
pairs AS (
  SELECT a.miga_code AS searched, fm.*, CAST(a.miga_code AS VARCHAR) AS x, CAST(fm.miga_code AS VARCHAR) AS y
  FROM (SELECT DISTINCT miga_code FROM ans WHERE outcome = '{model.NOT_FOUND}') a CROSS JOIN fm
)
SELECT a.request_id, p.searched AS searched_code, p.miga_code,
       CASE WHEN length(x) < length(y) THEN 'MISSING' WHEN length(x) > length(y) THEN 'EXTRA'
            WHEN levenshtein(x, y) = 1 THEN 'CHANGED' ELSE 'SWAPPED' END AS slip,
       p.exchange_name, p.municipality, p.status
FROM ans a JOIN pairs p ON a.outcome = '{model.NOT_FOUND}' AND p.searched = a.miga_code
WHERE damerau_levenshtein(x, y) = 1"""


def lookup_as_asked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search answered from the register in force when it was made."""
    t = Tables(spark, tables_dir)
    validated = search.validate_requests(t.code_requests(), keep=("requested_at",))
    pubs = first_copies(t.register_files())
    listed = enrich_community(listings(t.register_lines(), pubs), t.province_map())
    return search.lookup_as_asked(validated, pubs, listed)


LOOKUP_AS_ASKED_SQL = "WITH " + VALIDATED + "," + sp.PUBLICATION_LINES + f""",
asked AS (
  SELECT v.request_id, any_value(v.requested_at) AS requested_at, any_value(v.validity) AS validity,
         any_value(v.miga_code) AS code, max(n.pub_seq) AS pub_seq
  FROM v LEFT JOIN npubs n ON n.published_at <= v.requested_at AND v.validity = '{model.VALID}'
  GROUP BY v.request_id
),
known AS (
  SELECT f.* FROM firsts f JOIN province_map pm ON pm.province_code = {sp.duck_floor_div('f.miga_code')}
)
SELECT a.request_id, n.url,
       CASE WHEN a.validity <> '{model.VALID}' THEN a.validity
            WHEN k.miga_code IS NULL THEN '{model.NOT_FOUND}' ELSE '{model.FOUND}' END AS outcome,
       CAST(k.miga_code AS VARCHAR) AS miga_code_text,
       CASE WHEN k.miga_code IS NULL THEN NULL
            WHEN k.closure_date <= CAST(a.requested_at AS DATE) THEN '{model.CLOSED}'
            WHEN k.warranty_end <= CAST(a.requested_at AS DATE) THEN '{model.WARRANTY_ENDED}'
            ELSE '{model.SCHEDULED}' END AS status,
       k.exchange_name, k.municipality, k.province,
       strftime(k.warranty_end, '%d/%m/%Y') AS warranty_end_text,
       strftime(k.closure_date, '%d/%m/%Y') AS closure_date_text
FROM asked a LEFT JOIN npubs n ON n.pub_seq = a.pub_seq
LEFT JOIN known k ON k.pub_seq = a.pub_seq AND k.miga_code = a.code"""


def lookup_outcome_daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct requests per day and outcome."""
    return search.outcome_daily(*_requests_and_cards(spark, tables_dir, as_of))


LOOKUP_OUTCOME_DAILY_SQL = ANSWERS + """
SELECT CAST(requested_at AS DATE) AS request_date, outcome, count(*) AS n FROM ans GROUP BY 1, 2"""


def top_requested_codes(spark: SparkSession, tables_dir: str, k: int = 20, as_of=None) -> DataFrame:
    """The ``k`` codes most often found by searchers."""
    return search.top_found_codes(*_requests_and_cards(spark, tables_dir, as_of), k)


TOP_REQUESTED_CODES_SQL = ANSWERS + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n DESC, miga_code) AS position, miga_code, n
  FROM (SELECT miga_code, count(*) AS n FROM ans WHERE outcome = 'FOUND' GROUP BY miga_code)
) WHERE position <= 20"""


def approx_distinct_requested_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different valid codes searched each month."""
    validated = search.validate_requests(Tables(spark, tables_dir).code_requests(), keep=("requested_at",))
    return search.approx_distinct_codes_by_month(validated)


# Exact counts; the job's estimates must lie within 5% of them.
EXACT_DISTINCT_REQUESTED_CODES_SQL = "WITH " + VALIDATED + f"""
SELECT CAST(date_trunc('month', requested_at) AS DATE) AS month, count(DISTINCT miga_code) AS approx_codes
FROM v WHERE validity = '{model.VALID}' GROUP BY 1"""


def searched_codes_by_range(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Estimated number of different valid codes searched in every range of
    months. The months' summaries are written to ``folder`` (a new one by
    default), and the ranges read nothing else."""
    validated = search.validate_requests(Tables(spark, tables_dir).code_requests(), keep=("requested_at",))
    path = f"{folder or fresh_folder(spark, 'searched-codes')}/months"
    usage.month_summaries(validated).write.parquet(path)
    return usage.codes_by_range(spark.read.schema("month date, codes binary").parquet(path))


# Exact counts; the job's estimates must lie close to them.
EXACT_SEARCHED_CODES_BY_RANGE_SQL = "WITH " + VALIDATED + f""",
c AS (
  SELECT DISTINCT CAST(date_trunc('month', requested_at) AS DATE) AS month, miga_code FROM v
  WHERE validity = '{model.VALID}'
),
m AS (
  SELECT CAST(unnest(generate_series((SELECT min(month) FROM c), (SELECT max(month) FROM c), INTERVAL 1 MONTH))
              AS DATE) AS month
)
SELECT a.month AS from_month, b.month AS to_month, count(DISTINCT c.miga_code) AS approx_codes
FROM m a JOIN m b ON a.month <= b.month LEFT JOIN c ON c.month BETWEEN a.month AND b.month GROUP BY 1, 2"""


def listing_alerts(spark: SparkSession, tables_dir: str, alerts_root: str | None = None) -> DataFrame:
    """Searchers to be told that a code they missed is listed now. Adds those
    not told yet to the alert table under ``alerts_root`` (a new one by
    default) and returns the table."""
    t = Tables(spark, tables_dir)
    pubs = numbered_publications(t.register_files())
    listed = enrich_community(listings(t.register_lines(), pubs), t.province_map())
    validated = search.validate_requests(t.code_requests(), keep=("requested_at",))
    table = spells.AlertTable(spark, alerts_root or fresh_folder(spark, "listing-alerts"))
    table.add(spells.listing_alerts(validated, spells.listing_runs(listed, pubs)))
    return table.alerts()


LISTING_ALERTS_SQL = "WITH " + VALIDATED + "," + sp.PUBLICATION_LINES + f""",
known AS (
  SELECT f.* FROM firsts f JOIN province_map pm ON pm.province_code = {sp.duck_floor_div('f.miga_code')}
),
asked AS (
  SELECT v.request_id, v.requested_at, v.miga_code, coalesce(max(n.pub_seq), 0) AS pub_seq
  FROM v LEFT JOIN npubs n ON n.published_at <= v.requested_at
  WHERE v.validity = '{model.VALID}' GROUP BY 1, 2, 3
),
later AS (
  SELECT a.request_id, a.miga_code, a.requested_at, k.url, k.published_at, k.closure_date,
         row_number() OVER (PARTITION BY a.request_id ORDER BY k.published_at, k.url) AS place
  FROM asked a JOIN known k ON k.miga_code = a.miga_code AND k.published_at > a.requested_at
  WHERE NOT EXISTS (SELECT 1 FROM known b WHERE b.miga_code = a.miga_code AND b.pub_seq = a.pub_seq)
)
SELECT request_id, miga_code, requested_at, url, published_at, closure_date,
       date_diff('day', CAST(requested_at AS DATE), CAST(published_at AS DATE)) AS wait_days
FROM later WHERE place = 1"""
