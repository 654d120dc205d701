"""Exchanges that a newer register lists under another code.

Codes that only one of two registers has are matched by what else the lines
say. Names are compared within a town: two names at most a slip apart have a
common form with at most one character left out of each, so an equi-join on
these forms finds all such pairs without comparing every name with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DATES = ("warranty_end", "closure_date")


def _forms(lines: DataFrame, other: DataFrame, side: str) -> DataFrame:
    """Codes that ``other`` lacks, once for each form of their name."""
    plain = lambda column: F.upper(F.trim(F.col(column)))
    name = plain("exchange_name")
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    alone = lines.where(F.length(name) > 0).join(other.select("miga_code"), "miga_code", "left_anti")
    return alone.select(
        plain("municipality").alias("town"), plain("province").alias("area"),
        F.explode(F.array_distinct(F.concat(F.array(name), shorter))).alias("form"),
        F.struct(F.col("miga_code").alias("code"), name.alias("name"), *DATES).alias(side))


def renumbered_exchanges(old: DataFrame, new: DataFrame) -> DataFrame:
    """``old_code, new_code``: codes only in ``old`` and codes only in ``new``
    that stand for one exchange. Both have one row for each ``miga_code``.

    Town and province must agree but for case, names may differ by a slip.
    Pairs are ranked by how many dates agree and how close the names are. A
    pair counts if it is the best of both its codes and no other is as good, so
    no code is in two pairs and exchanges that cannot be told apart are left
    out."""
    pairs = _forms(old, new, "old").join(_forms(new, old, "new"), ["town", "area", "form"]).select(
        "old", "new").distinct()
    agree = sum(F.col(f"old.{d}").eqNullSafe(F.col(f"new.{d}")).cast("int") for d in DATES)
    ranked = pairs.select(
        F.col("old.code").alias("old_code"), F.col("new.code").alias("new_code"),
        F.struct(-agree, F.levenshtein("old.name", "new.name")).alias("distance"))
    for code in ("old_code", "new_code"):
        near = Window.partitionBy(code)
        ranked = ranked.withColumn(f"best_{code}", F.min("distance").over(near))
    best = ranked.where("distance = best_old_code and distance = best_new_code")
    for code in ("old_code", "new_code"):
        best = best.withColumn(f"as_good_{code}", F.count(F.lit(1)).over(Window.partitionBy(code)))
    return best.where("as_good_old_code = 1 and as_good_new_code = 1").select("old_code", "new_code")
