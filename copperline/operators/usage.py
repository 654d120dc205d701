"""How many different codes are searched, from one small summary a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copperline import model

# 2 ** 14 registers: estimates are about 0.8 % off, one in a thousand over 2.7 %.
SKETCH_BITS = 14


def month_summaries(validated: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``month, codes``: a mergeable sketch of the valid codes searched in each
    month. Its size does not depend on the number of requests."""
    valid = validated.where(F.col("validity") == model.VALID)
    return valid.groupBy(F.trunc("requested_at", "month").alias("month")).agg(
        F.hll_sketch_agg("miga_code", bits).alias("codes"))


def codes_by_range(summaries: DataFrame) -> DataFrame:
    """``from_month, to_month, approx_codes`` for every range of months between
    the first and the last summary. Each range takes the sketch of the range
    that is a month shorter and adds one month's; months without a summary add
    nothing."""
    span = summaries.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    known = months.join(summaries, "month", "left")
    ranges = months.withColumnRenamed("month", "from_month").join(known, F.col("from_month") <= F.col("month"))
    longer = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = ranges.withColumn("_codes", F.hll_union_agg("codes").over(longer))
    return merged.select("from_month", F.col("month").alias("to_month"),
                         F.coalesce(F.hll_sketch_estimate("_codes"), F.lit(0)).cast("bigint").alias("approx_codes"))
