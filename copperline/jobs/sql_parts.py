"""Shared pieces of the DuckDB statements that restate the jobs.

The statements run over views named like the archive tables. They restate
the parsing and enrichment rules independently of the Spark code, so a test
comparing both catches a wrong rule on either side.
"""

from __future__ import annotations

from copperline import model

AS_OF = model.DEFAULT_AS_OF.isoformat()
BLANKS = "' ' || chr(9)"


def duck_blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '[ \\t]*'))"


def duck_code(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[ \\t]*[+-]?[0-9]+[ \\t]*') "
            f"THEN TRY_CAST(trim({col}, {BLANKS}) AS BIGINT) END")


def duck_date(col: str) -> str:
    t = f"trim({col}, {BLANKS})"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"AND CAST(split_part({t}, '/', 3) AS INTEGER) >= 1 "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END")


def duck_floor_div(col: str, divisor: int = model.PROVINCE_DIVISOR) -> str:
    return f"(({col}) // {divisor} - CASE WHEN ({col}) % {divisor} < 0 THEN 1 ELSE 0 END)"


def duck_status(as_of: str = AS_OF) -> str:
    return (f"CASE WHEN closure_date <= DATE '{as_of}' THEN '{model.CLOSED}' "
            f"WHEN warranty_end <= DATE '{as_of}' THEN '{model.WARRANTY_ENDED}' "
            f"ELSE '{model.SCHEDULED}' END")


# Every line parsed, with its first failed rule (null when valid).
CHECKED_LINES = f"""
parsed AS (
  SELECT *,
         {duck_code('miga_code')} AS p_code,
         {duck_date('warranty_end')} AS p_warranty,
         {duck_date('closure_date')} AS p_closure
  FROM register_lines
),
checked AS (
  SELECT *,
         CASE WHEN p_code IS NULL THEN '{model.BAD_CODE}'
              WHEN p_warranty IS NULL AND NOT {duck_blank('warranty_end')} THEN '{model.BAD_WARRANTY_END}'
              WHEN p_closure IS NULL AND NOT {duck_blank('closure_date')} THEN '{model.BAD_CLOSURE_DATE}'
         END AS reason
  FROM parsed
),
valid AS (
  SELECT line_id, file_id, line_no, p_code AS miga_code, exchange_name, municipality, province,
         p_warranty AS warranty_end, p_closure AS closure_date, remarks
  FROM checked WHERE reason IS NULL
)"""

# The copy in force and its valid lines.
CURRENT_LINES = CHECKED_LINES + """,
current_url AS (
  SELECT url FROM register_files ORDER BY published_at DESC, url DESC LIMIT 1
),
current_file AS (
  SELECT file_id FROM register_files WHERE url = (SELECT url FROM current_url)
  ORDER BY landed_at, file_id LIMIT 1
),
cur AS (
  SELECT * FROM valid WHERE file_id = (SELECT file_id FROM current_file)
)"""


def enriched_lines(as_of: str = AS_OF) -> str:
    """``CURRENT_LINES`` plus ``e``, the enriched register as of ``as_of``."""
    return CURRENT_LINES + f""",
e AS (
  SELECT c.*, pm.province_code, pm.community, {duck_status(as_of)} AS status
  FROM cur c JOIN province_map pm ON pm.province_code = {duck_floor_div('c.miga_code')}
)"""


ENRICHED_LINES = enriched_lines()

# First copies of every publication, numbered in publication order.
PUBLICATIONS = """
pubs AS (
  SELECT url, published_at, file_id
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY landed_at, file_id) AS rn FROM register_files)
  WHERE rn = 1
),
npubs AS (
  SELECT *, row_number() OVER (ORDER BY published_at, url) AS pub_seq FROM pubs
)"""

# Valid lines of each publication's first copy.
PUBLICATION_LINES = CHECKED_LINES + "," + PUBLICATIONS + """,
plines AS (
  SELECT v.*, p.url, p.published_at, p.pub_seq FROM valid v JOIN npubs p USING (file_id)
),
firsts AS (
  SELECT pub_seq, url, published_at, miga_code, warranty_end, closure_date,
         exchange_name, municipality, province, line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY pub_seq, miga_code ORDER BY line_no) AS rn FROM plines)
  WHERE rn = 1
)"""
