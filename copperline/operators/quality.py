"""Data-quality checks on landed files and on the register in force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline import model
from copperline.functions.codes import province_of
from copperline.functions.text import outside_latin1, strip_blanks
from copperline.operators.ingest import parse_lines

CONTENT = ("miga_code", "exchange_name", "municipality", "province", "warranty_end", "closure_date", "remarks")
DUPLICATE_TUPLE = ("exchange_name", "municipality", "province", "warranty_end", "closure_date", "remarks")


def duplicate_codes(register: DataFrame) -> DataFrame:
    """Codes on two or more lines: line count, distinct non-null names, and
    lines beyond the distinct full tuples (exact repeats, nulls equal).

    Distinct counts are planned as a pre-aggregation on (code, value), so a
    code with many lines is spread by value before its final count."""
    agg = register.groupBy("miga_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("exchange_name").alias("names"),
        F.count_distinct(F.struct(*DUPLICATE_TUPLE)).alias("_tuples"),
    )
    return agg.where(F.col("lines") >= 2).select(
        "miga_code", "lines", "names", (F.col("lines") - F.col("_tuples")).alias("exact_repeats"))


def province_mismatch(enriched: DataFrame, provinces: DataFrame) -> DataFrame:
    """Rows whose province text is missing or differs, ignoring blanks around
    and letter case, from the dimension's name for their code."""
    dim = provinces.select("province_code", F.col("province").alias("expected"))
    joined = enriched.join(dim, "province_code")
    given = F.lower(strip_blanks("province"))
    wanted = F.lower(strip_blanks("expected"))
    missing = F.col("province").isNull() | (strip_blanks("province") == F.lit(""))
    kind = F.when(missing, F.lit("MISSING")).when(given != wanted, F.lit("DIFFERENT"))
    return joined.select("line_id", "miga_code", "province", "expected", kind.alias("kind")) \
        .where(F.col("kind").isNotNull())


def date_order_violations(enriched: DataFrame) -> DataFrame:
    """Rows closing before their guarantee ends, with the gap in days."""
    return enriched.where(F.col("closure_date") < F.col("warranty_end")).select(
        "line_id", "miga_code", "warranty_end", "closure_date",
        F.datediff("warranty_end", "closure_date").cast("bigint").alias("days_early"))


def encoding_guard(enriched: DataFrame, columns=("exchange_name", "municipality", "province")) -> DataFrame:
    """Rows with text that ISO-8859-1 cannot hold, naming the first such
    column."""
    bad = None
    for c in reversed(columns):
        test = F.coalesce(outside_latin1(c), F.lit(False))
        bad = F.when(test, F.lit(c)) if bad is None else F.when(test, F.lit(c)).otherwise(bad)
    return enriched.select("line_id", "miga_code", bad.alias("bad_column")).where(F.col("bad_column").isNotNull())


def file_quality_summary(lines: DataFrame, files: DataFrame, provinces: DataFrame) -> DataFrame:
    """Per landed file: lines, rejections by first failed rule, valid lines
    with no province, and valid lines repeating a code already seen on an
    earlier valid line of the same file. Files without lines get zeros.

    One scan: lines are counted per (file, code) first, so a file with a
    repeated code is combined map-side, then summed per file."""
    parsed = parse_lines(lines).select("file_id", "_reason", F.col("_code").alias("code"))
    per_code = parsed.groupBy("file_id", "code").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(F.col("_reason") == F.lit(model.BAD_CODE), F.lit(1))).alias("_bad_code"),
        F.count(F.when(F.col("_reason") == F.lit(model.BAD_WARRANTY_END), F.lit(1))).alias("_bad_w"),
        F.count(F.when(F.col("_reason") == F.lit(model.BAD_CLOSURE_DATE), F.lit(1))).alias("_bad_c"),
        F.count(F.when(F.col("_reason").isNull(), F.lit(1))).alias("_valid"),
    )
    dim = provinces.select(F.col("province_code").alias("_prefix"), F.lit(True).alias("_known"))
    with_dim = per_code.withColumn("_prefix", province_of("code")).join(dim, "_prefix", "left")
    per_file = with_dim.groupBy("file_id").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_bad_code").alias("bad_code"),
        F.sum("_bad_w").alias("bad_warranty_end"),
        F.sum("_bad_c").alias("bad_closure_date"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_valid")).otherwise(F.lit(0))).alias("orphans"),
        F.sum(F.greatest(F.col("_valid") - 1, F.lit(0))).alias("repeated_codes"),
    )
    out = files.select("file_id").join(per_file, "file_id", "left")
    counts = ("lines", "bad_code", "bad_warranty_end", "bad_closure_date", "orphans", "repeated_codes")
    return out.select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def silent_updates(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Later copies of a URL whose content differs from the URL's first copy.

    Content is the multiset of raw line tuples. A small roles table routes
    each line in one scan: a later copy's lines count +1 for that copy, and
    the first copy's lines count +1 on the first-copy side of every later
    copy of its URL. One aggregation by (copy, tuple) gives both
    multiplicities; ``added`` and ``dropped`` sum their positive differences.
    A SHA-256 digest stands for each tuple, so that long remarks are not
    shuffled; the JSON text behind it leaves out nulls, which keeps them apart
    from empty texts and equal to each other."""
    firsts = files.groupBy("url").agg(
        F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("first_file_id"))
    later = files.join(firsts, "url").where(F.col("file_id") != F.col("first_file_id")) \
        .select("url", "file_id", "first_file_id")
    roles = later.select(F.col("file_id").alias("_source"), F.col("file_id").alias("_copy"),
                         F.lit(1).alias("_c"), F.lit(0).alias("_f")).unionByName(
        later.select(F.col("first_file_id").alias("_source"), F.col("file_id").alias("_copy"),
                     F.lit(0).alias("_c"), F.lit(1).alias("_f")))
    digest = F.sha2(F.to_json(F.struct(*CONTENT)), 256).alias("_content")
    routed = lines.select(F.col("file_id").alias("_source"), digest).join(roles, "_source")
    per_tuple = routed.groupBy("_copy", "_content").agg(F.sum("_c").alias("_nc"), F.sum("_f").alias("_nf"))
    diff = per_tuple.groupBy(F.col("_copy").alias("file_id")).agg(
        F.sum(F.greatest(F.col("_nc") - F.col("_nf"), F.lit(0))).cast("bigint").alias("added"),
        F.sum(F.greatest(F.col("_nf") - F.col("_nc"), F.lit(0))).cast("bigint").alias("dropped"),
    )
    return later.join(diff, "file_id", "left").select(
        "url", "file_id", "first_file_id",
        F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("added"),
        F.coalesce(F.col("dropped"), F.lit(0)).cast("bigint").alias("dropped"),
    ).where((F.col("added") > 0) | (F.col("dropped") > 0))


def approx_distinct_codes_by_province(valid: DataFrame, provinces: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct codes ever listed per province (HyperLogLog++)."""
    dim = provinces.select("province_code")
    return (
        valid.withColumn("province_code", province_of("miga_code"))
        .join(dim, "province_code")
        .groupBy("province_code")
        .agg(F.approx_count_distinct("miga_code", rsd).cast("bigint").alias("approx_codes"))
    )
