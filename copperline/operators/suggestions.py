"""Listed exchanges whose code is one typing slip away from a searched one.

Two codes one slip apart have a text in common: the codes with the same digit
blanked out, a code with two neighbours swapped, or one with a digit removed.
So an equality join over a few such texts for each code finds all pairs, and no
code is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline import model
from copperline.operators.joins import lookup_join

CHANGED, SWAPPED, MISSING, EXTRA = "CHANGED", "SWAPPED", "MISSING", "EXTRA"

# For a code's text ``c``: what it looks like after a slip at each digit.
BLANKED = "transform(sequence(1, length(c)), i -> overlay(c PLACING '_' FROM i))"
SHORTENED = "transform(sequence(1, length(c)), i -> overlay(c PLACING '' FROM i FOR 1))"
SWAPS = ("transform(filter(sequence(1, length(c)), i -> i < length(c) AND substr(c, i, 1) <> substr(c, i + 1, 1)), "
         "i -> overlay(c PLACING reverse(substr(c, i, 2)) FROM i))")
SEARCHED_TEXTS = {CHANGED: BLANKED, SWAPPED: SWAPS, MISSING: "array(c)", EXTRA: SHORTENED}
LISTED_TEXTS = {CHANGED: BLANKED, SWAPPED: "array(c)", MISSING: SHORTENED, EXTRA: "array(c)"}


def slip_texts(codes: DataFrame, code: str, texts: dict[str, str]) -> DataFrame:
    """Each code with the texts it shares with others, by kind of slip."""
    kinds = ", ".join(f"transform({text}, t -> named_struct('slip', '{slip}', 'text', t))" for slip, text in texts.items())
    spelt = codes.withColumn("c", F.col(code).cast("string"))
    return spelt.select(*codes.columns, F.inline(F.expr(f"array_distinct(concat({kinds}))")))


def search_suggestions(validated: DataFrame, first: DataFrame) -> DataFrame:
    """For each valid request whose code isn't listed in ``first`` (one row
    per code), every listed code one slip away.

    Codes are compared once, however often they were searched. One has at most
    some 150 others a slip away, so these fit in one row of the lookup that
    brings them to the requests."""
    valid = validated.where(F.col("validity") == F.lit(model.VALID)).select(
        "request_id", F.col("miga_code").alias("searched_code"))
    unlisted = valid.select("searched_code").distinct().join(
        first.select(F.col("miga_code").alias("searched_code")), "searched_code", "left_anti")
    listed = first.select("miga_code", "exchange_name", "municipality", "status")
    near = slip_texts(unlisted, "searched_code", SEARCHED_TEXTS).join(
        slip_texts(listed, "miga_code", LISTED_TEXTS), ["slip", "text"])
    near = near.groupBy("searched_code").agg(
        F.collect_set(F.struct("miga_code", "slip", "exchange_name", "municipality", "status")).alias("listed"))
    return lookup_join(valid, near, "searched_code").select("request_id", "searched_code", F.inline("listed"))
