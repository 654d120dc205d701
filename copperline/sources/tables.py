"""The archive's tables, read from Parquet.

``Tables(spark, root)`` reads ``<root>/<name>.parquet``. Reads are lazy; Spark
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the archive tables. Passing them skips schema inference, which
# otherwise reads file footers in a job of its own on every read.
SCHEMAS = {
    "register_lines": (
        "line_id bigint, file_id bigint, line_no bigint, miga_code string, exchange_name string, "
        "municipality string, province string, warranty_end string, closure_date string, remarks string"
    ),
    "register_files": (
        "file_id bigint, url string, published_at timestamp_ntz, fetched_at timestamp_ntz, "
        "landed_at timestamp_ntz"
    ),
    "province_map": "province_code bigint, province string, community string",
    "source_pages": (
        "page_id bigint, url string, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
        "http_status int, html string"
    ),
    "load_attempts": "attempt_id bigint, url string, attempted_at timestamp_ntz, http_status int",
    "code_requests": "request_id bigint, requested_at timestamp_ntz, code_text string",
}


class Tables:
    """Access to the archive tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(f"{self.root}/{name}.parquet")

    def register_lines(self) -> DataFrame:
        """One row per data line of a landed register file, all text."""
        return self.read("register_lines")

    def register_files(self) -> DataFrame:
        """One row per landed copy of a published register file."""
        return self.read("register_files")

    def province_map(self) -> DataFrame:
        """The province dimension: code, province, community."""
        return self.read("province_map")

    def source_pages(self) -> DataFrame:
        """One row per fetch of a page that may link to the register."""
        return self.read("source_pages")

    def load_attempts(self) -> DataFrame:
        """One row per attempt to download a register link."""
        return self.read("load_attempts")

    def code_requests(self) -> DataFrame:
        """One row per code typed into the search box."""
        return self.read("code_requests")
