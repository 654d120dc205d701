"""Filters, listing and per-row derived columns of the enriched register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline import model
from copperline.jobs import sql_parts as sp
from copperline.jobs.register import enriched
from copperline.operators import listing as li
from copperline.sources.tables import Tables

E = "WITH " + sp.ENRICHED_LINES

FILTER_COLUMNS = ("line_id", "line_no", "miga_code", "exchange_name", "municipality", "province",
                  "warranty_end", "closure_date", "province_code", "community", "status")
FILTER_COLUMNS_SQL = ", ".join(FILTER_COLUMNS)


def _dimension_row(spark: SparkSession, tables_dir: str, code: int) -> DataFrame:
    return Tables(spark, tables_dir).province_map().where(F.col("province_code") == F.lit(code))


def filter_code(spark: SparkSession, tables_dir: str, code: int = 2800000, as_of=None) -> DataFrame:
    """Every enriched row with one exchange code."""
    cols = [c for c in FILTER_COLUMNS if c != "province_code"]
    return li.filter_code(enriched(spark, tables_dir, as_of), code).select(*cols)


FILTER_CODE_SQL = E + """
SELECT line_id, line_no, miga_code, exchange_name, municipality, province, warranty_end,
       closure_date, community, status
FROM e WHERE miga_code = 2800000"""


def filter_community(spark: SparkSession, tables_dir: str, province_code: int = 28, as_of=None) -> DataFrame:
    """Rows of the community that province ``province_code`` belongs to."""
    chosen = _dimension_row(spark, tables_dir, province_code).select("community")
    return li.filter_community(enriched(spark, tables_dir, as_of), chosen).select(*FILTER_COLUMNS)


FILTER_COMMUNITY_SQL = E + f"""
SELECT {FILTER_COLUMNS_SQL} FROM e
WHERE community = (SELECT community FROM province_map WHERE province_code = 28)"""


def filter_province(spark: SparkSession, tables_dir: str, province_code: int = 28, as_of=None) -> DataFrame:
    """Rows whose register text spells the dimension name of province
    ``province_code`` exactly."""
    chosen = _dimension_row(spark, tables_dir, province_code).select("province")
    return li.filter_province(enriched(spark, tables_dir, as_of), chosen).select(*FILTER_COLUMNS)


FILTER_PROVINCE_SQL = E + f"""
SELECT {FILTER_COLUMNS_SQL} FROM e
WHERE province = (SELECT province FROM province_map WHERE province_code = 28)"""


def filter_status(spark: SparkSession, tables_dir: str,
                  statuses=(model.CLOSED, model.WARRANTY_ENDED), as_of=None) -> DataFrame:
    """Rows whose status is one of ``statuses``."""
    return li.filter_status(enriched(spark, tables_dir, as_of), statuses).select(*FILTER_COLUMNS)


FILTER_STATUS_SQL = E + f"""
SELECT {FILTER_COLUMNS_SQL} FROM e WHERE status IN ('{model.CLOSED}', '{model.WARRANTY_ENDED}')"""


def listing(spark: SparkSession, tables_dir: str, statuses=model.LIFECYCLE, as_of=None) -> DataFrame:
    """The exchange listing of the chosen statuses, dates as text."""
    return li.listing(enriched(spark, tables_dir, as_of), statuses)


LISTING_SQL = E + """
SELECT exchange_name, municipality, province, miga_code,
       strftime(warranty_end, '%d/%m/%Y') AS warranty_end,
       strftime(closure_date, '%d/%m/%Y') AS closure_date
FROM e"""


def closure_year(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Calendar year of each enriched row's closure date."""
    return li.closure_years(enriched(spark, tables_dir, as_of))


CLOSURE_YEAR_SQL = E + "\nSELECT line_id, CAST(year(closure_date) AS BIGINT) AS closure_year FROM e"


def format_dates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Both dates of each enriched row as zero-padded day-first text."""
    return li.formatted_dates(enriched(spark, tables_dir, as_of))


FORMAT_DATES_SQL = E + """
SELECT line_id, strftime(warranty_end, '%d/%m/%Y') AS warranty_end,
       strftime(closure_date, '%d/%m/%Y') AS closure_date
FROM e"""
