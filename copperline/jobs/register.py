"""Register ingestion, the copy in force and its enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline import model
from copperline.functions.codes import province_of
from copperline.functions.status import lifecycle_status
from copperline.jobs import sql_parts as sp
from copperline.operators import enrich as en
from copperline.operators import ingest
from copperline.operators import publications as pub
from copperline.session import fresh_folder
from copperline.sources.tables import Tables


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pub.current_register(t.register_lines(), t.register_files())


def enriched(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The enriched register of the copy in force, as of ``as_of``."""
    t = Tables(spark, tables_dir)
    return en.enrich(current(spark, tables_dir), t.province_map(), as_of)


def register_ingest(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Parse every landed line, write valid ones to the typed register table
    (partitioned by file) and invalid ones to quarantine, and return the typed
    register. Files already in the store's ledger are skipped, so a rerun
    adds nothing."""
    store = ingest.RegisterStore(spark, store_root or fresh_folder(spark, "register-store"))
    store.ingest(Tables(spark, tables_dir).register_lines())
    return store.register()


REGISTER_INGEST_SQL = "WITH " + sp.CHECKED_LINES + """
SELECT line_id, file_id, line_no, miga_code, exchange_name, municipality, province,
       warranty_end, closure_date, remarks
FROM valid"""


def register_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that fail parsing, with the first failed rule and raw texts."""
    return ingest.quarantine_lines(Tables(spark, tables_dir).register_lines())


REGISTER_QUARANTINE_SQL = "WITH " + sp.CHECKED_LINES + """
SELECT line_id, file_id, line_no, reason, miga_code AS raw_code,
       warranty_end AS raw_warranty_end, closure_date AS raw_closure_date
FROM checked WHERE reason IS NOT NULL"""


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both day-first dates of every line, with parse flags."""
    return ingest.parsed_dates(Tables(spark, tables_dir).register_lines())


PARSE_DATES_SQL = "WITH " + sp.CHECKED_LINES + f"""
SELECT line_id, p_warranty AS warranty_end, p_closure AS closure_date,
       (p_warranty IS NOT NULL OR {sp.duck_blank('warranty_end')}) AS warranty_ok,
       (p_closure IS NOT NULL OR {sp.duck_blank('closure_date')}) AS closure_ok
FROM parsed"""


def province_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province prefix of every line with a valid code (no dimension check)."""
    lines = Tables(spark, tables_dir).register_lines()
    parsed = ingest.parse_lines(lines).where(F.col("_code").isNotNull())
    return parsed.select("line_id", F.col("_code").alias("miga_code"),
                         province_of("_code").alias("province_code"))


PROVINCE_CODE_SQL = "WITH " + sp.CHECKED_LINES + f"""
SELECT line_id, p_code AS miga_code, {sp.duck_floor_div('p_code')} AS province_code
FROM parsed WHERE p_code IS NOT NULL"""


def classify_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Lifecycle status on ``as_of`` of every valid line of every file."""
    valid = ingest.valid_lines(Tables(spark, tables_dir).register_lines())
    return valid.select("line_id", lifecycle_status(as_of=as_of).alias("status"))


CLASSIFY_STATUS_SQL = "WITH " + sp.CHECKED_LINES + f"""
SELECT line_id, {sp.duck_status()} AS status FROM valid"""


def current_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed lines of the copy in force."""
    return current(spark, tables_dir).select(*model.REGISTER_COLUMNS)


CURRENT_REGISTER_SQL = "WITH " + sp.CURRENT_LINES + """
SELECT line_id, file_id, line_no, miga_code, exchange_name, municipality, province,
       warranty_end, closure_date, remarks
FROM cur"""


def enriched_register(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The current register with province code, community and status."""
    return en.ordered_enriched(enriched(spark, tables_dir, as_of))


ENRICHED_REGISTER_SQL = "WITH " + sp.ENRICHED_LINES + """
SELECT line_id, file_id, line_no, miga_code, exchange_name, municipality, province,
       warranty_end, closure_date, remarks, province_code, community, status
FROM e"""


def enrich_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines with the community of their code's province."""
    t = Tables(spark, tables_dir)
    joined = en.enrich_community(current(spark, tables_dir), t.province_map())
    return joined.select("line_id", "miga_code", "province", "province_code", "community")


ENRICH_COMMUNITY_SQL = "WITH " + sp.ENRICHED_LINES + """
SELECT line_id, miga_code, province, province_code, community FROM e"""


def orphan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines the province join drops."""
    t = Tables(spark, tables_dir)
    return en.orphan_lines(current(spark, tables_dir), t.province_map())


ORPHAN_LINES_SQL = "WITH " + sp.CURRENT_LINES + f"""
SELECT line_id, miga_code, {sp.duck_floor_div('miga_code')} AS prefix
FROM cur
WHERE {sp.duck_floor_div('miga_code')} NOT IN (SELECT province_code FROM province_map)"""
