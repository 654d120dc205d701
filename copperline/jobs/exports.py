"""CSV export of report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copperline import model
from copperline.jobs import sql_parts as sp
from copperline.jobs.register import enriched
from copperline.operators import listing as li
from copperline.plans import downloads
from copperline.session import fresh_folder
from copperline.sources import csv_files as cf


def export_listing(spark: SparkSession, listing: DataFrame, folder: str) -> DataFrame:
    """Write a listing as ISO-8859-1 CSV under ``folder/listing``; rows that
    Latin-1 cannot hold are written to ``folder/refused`` (Parquet) instead.
    Returns the export as read back."""
    refused = cf.write_latin1_csv(listing, f"{folder}/listing", model.LISTING_CSV_HEADERS)
    refused.write.parquet(f"{folder}/refused")
    return cf.read_listing_csv(spark, f"{folder}/listing")


def export_csv(spark: SparkSession, tables_dir: str, folder: str | None = None, as_of=None) -> DataFrame:
    """Export the full listing (all statuses) and return it as read back."""
    listing = li.listing(enriched(spark, tables_dir, as_of))
    return export_listing(spark, listing, folder or fresh_folder(spark, "export"))


def _fits(col: str) -> str:
    return f"NOT coalesce(regexp_matches({col}, '[^\\x00-\\xFF]'), false)"


EXPORT_CSV_SQL = "WITH " + sp.ENRICHED_LINES + f"""
SELECT nullif(exchange_name, '') AS exchange_name, nullif(municipality, '') AS municipality,
       nullif(province, '') AS province, miga_code,
       strftime(warranty_end, '%d/%m/%Y') AS warranty_end,
       strftime(closure_date, '%d/%m/%Y') AS closure_date
FROM e
WHERE {_fits('exchange_name')} AND {_fits('municipality')} AND {_fits('province')}"""


def download_files(spark: SparkSession, tables_dir: str, folder: str | None = None, as_of=None) -> DataFrame:
    """Write all files offered for download, for the nation, each community and
    each province, under their own names below ``folder`` (a new one by
    default), and return their records."""
    return downloads.write_downloads(enriched(spark, tables_dir, as_of), folder or fresh_folder(spark, "downloads"))


def _quoted(col: str) -> str:
    return (f"""CASE WHEN regexp_matches({col}, '[;"\\r\\n]') THEN '"' || replace({col}, '"', '""') || '"' """
            f"ELSE coalesce({col}, '') END")


DOWNLOAD_FILES_SQL = "WITH " + sp.ENRICHED_LINES + f""",
a AS (
  SELECT e.*, 'nation' AS level, 'territorio nacional' AS area FROM e
  UNION ALL SELECT e.*, 'community', community FROM e
  UNION ALL SELECT e.*, 'province', province FROM e WHERE province IS NOT NULL
),
p AS (
  SELECT level, area, 'res_CAUTONOMA.csv' AS file_name, community AS part, status, exchange_name FROM a
  WHERE level = 'nation'
  UNION ALL
  SELECT level, area, 'res_PROVINCIA.csv', province, status, exchange_name FROM a
  WHERE level <> 'province' AND province IS NOT NULL
),
counts AS (
  SELECT level, area, file_name, CASE WHEN grouping(part) = 1 THEN '{model.ALL}' ELSE part END AS part,
         count(exchange_name) FILTER (status = '{model.CLOSED}') AS c,
         count(exchange_name) FILTER (status = '{model.SCHEDULED}') AS s,
         count(exchange_name) FILTER (status = '{model.WARRANTY_ENDED}') AS w
  FROM p GROUP BY GROUPING SETS ((level, area, file_name, part), (level, area, file_name))
),
y AS (
  SELECT level, area, year(closure_date) AS y, count(exchange_name) AS n FROM a
  WHERE closure_date IS NOT NULL GROUP BY 1, 2, 3
),
records AS (
  SELECT level, area, file_name, concat_ws(';', {_quoted('part')}, c, s, w, c + s + w) AS line FROM counts
  UNION ALL SELECT level, area, 'res_' || area || '.csv', y || ';' || n FROM y
  UNION ALL SELECT level, area, 'num_' || area || '_acum.csv',
                   y || ';' || CAST(sum(n) OVER (PARTITION BY level, area ORDER BY y) AS BIGINT) FROM y
  UNION ALL SELECT level, area, 'listado_centrales_' || area || '.csv',
                   concat_ws(';', {_quoted('exchange_name')}, {_quoted('municipality')}, {_quoted('province')},
                             miga_code, coalesce(strftime(warranty_end, '%d/%m/%Y'), ''),
                             coalesce(strftime(closure_date, '%d/%m/%Y'), '')) FROM a
)
SELECT * FROM records WHERE {_fits('line')}"""
