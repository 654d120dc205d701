"""The end-to-end refresh job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copperline.jobs.summaries import PIVOT_AREA_STATUS_SQL
from copperline.plans.refresh import Fetcher, RefreshPipeline
from copperline.session import fresh_folder


def refresh_and_report(spark: SparkSession, tables_dir: str, state_root: str | None = None,
                       fetch: Fetcher | None = None, as_of=None) -> DataFrame:
    """Resolve the current register link, load it if new, ingest new copies,
    rebuild the enriched register, write reports and exports, and return the
    area pivot. Without a fetcher, links needing a load are only recorded."""
    root = state_root or fresh_folder(spark, "refresh")
    return RefreshPipeline(spark, tables_dir, root, fetch).run(as_of)


# With nothing new to load the result is the pivot over the given tables.
REFRESH_AND_REPORT_SQL = PIVOT_AREA_STATUS_SQL
