"""A lookup join that stays even when a few keys hold most of the rows.

Joins against dimensions of unknown size are left to Spark, which broadcasts
a side only when its measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is frequent if it holds more than this share of all rows. There can be
# fewer than 1 / FREQUENT_SHARE such keys, whatever the size of the table.
FREQUENT_SHARE = 1 / 256


def frequent_keys(facts: DataFrame, key: str, share: float = FREQUENT_SHARE) -> list:
    """The keys that hold more than ``share`` of the rows of ``facts``: fewer
    than ``1 / share`` values. Counts are combined before the shuffle."""
    counts = facts.rollup(key).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("is_total"))
    largest = counts.orderBy(F.desc("n")).limit(int(1 / share) + 2).collect()
    total = max((r["n"] for r in largest if r["is_total"]), default=0)
    return [r[key] for r in largest if not r["is_total"] and r[key] is not None and r["n"] > total * share]


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """``facts`` with the columns of ``lookup``, which has at most one row for
    each ``key``; null where there is none.

    Rows of frequent keys get their few lookup rows by broadcast and are
    spread over all tasks of the join for the other keys, as are rows without
    a key. No task gets more than about ``share`` of the rows by one key."""
    frequent = frequent_keys(facts, key, share)
    others = [c for c in lookup.columns if c != key]
    apart = F.col(key).isin(frequent) if frequent else F.lit(False)
    left = facts.withColumns({
        "_rare": F.when(~apart, F.col(key)),
        "_deal": F.when(apart | F.col(key).isNull(), F.xxhash64(*facts.columns)).otherwise(F.xxhash64(key)),
    })
    rare = lookup.where(~apart).select(
        F.col(key).alias("_rare"), F.xxhash64(key).alias("_deal"), F.struct(*others).alias("_found"))
    joined = left.join(rare, ["_rare", "_deal"], "left")
    if frequent:
        few = lookup.where(apart).select(F.col(key).alias("_often"), F.struct(*others).alias("_known"))
        joined = joined.join(F.broadcast(few), F.col(key) == F.col("_often"), "left")
        joined = joined.withColumn("_found", F.coalesce("_found", "_known"))
    return joined.select(*facts.columns, *[F.col(f"_found.{c}").alias(c) for c in others])
