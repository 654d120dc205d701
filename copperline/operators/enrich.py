"""Enrichment: province code, community and lifecycle status.

The register carries its own province text; the community comes from the
province dimension through the code's prefix. The join is an inner equi-join
against the dimension (52 rows). Spark broadcasts it because its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (a dimension that grew
past it would be shuffle-joined instead), so the register itself is never
shuffled for it. Status is computed, never stored,
against an explicit ``as_of`` date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline import model
from copperline.functions.codes import province_of
from copperline.functions.status import lifecycle_status


def with_province_code(register: DataFrame) -> DataFrame:
    return register.withColumn("province_code", province_of("miga_code"))


def enrich_community(register: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``province_code`` and ``community``; lines whose prefix is not a
    dimension code (0, 53, ...) are dropped. The register's province text is
    kept as is."""
    dim = provinces.select("province_code", "community")
    return with_province_code(register).join(dim, "province_code", "inner")


def enrich(register: DataFrame, provinces: DataFrame, as_of=None) -> DataFrame:
    """The enriched register: typed columns, ``province_code``, ``community``
    and ``status`` as of ``as_of`` (default 2024-06-30)."""
    joined = enrich_community(register, provinces)
    cols = [c for c in register.columns] + ["province_code", "community"]
    return joined.select(
        *cols,
        lifecycle_status(as_of=as_of).alias("status"),
    )


def orphan_lines(register: DataFrame, provinces: DataFrame) -> DataFrame:
    """Register lines whose prefix matches no dimension code: exactly the
    lines :func:`enrich` drops."""
    dim = provinces.select("province_code")
    return (
        with_province_code(register)
        .join(dim, "province_code", "left_anti")
        .select("line_id", "miga_code", F.col("province_code").alias("prefix"))
    )


def ordered_enriched(df: DataFrame) -> DataFrame:
    """Enriched columns in their usual order."""
    return df.select(*model.ENRICHED_COLUMNS)
