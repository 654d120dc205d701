"""Search by exchange code, for a whole table of typed requests at once.

A request is validated (format, 64-bit range, province prefix 1..53), then
looked up among the first rows per code of the enriched register. Requests
are deduplicated by ``request_id`` first (a request delivered twice is one
request). One code may hold a large share of all requests, so answers come from
:func:`copperline.operators.joins.lookup_join`, and statistics count the
requests of each code before they look it up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copperline import model
from copperline.functions.codes import code_validity
from copperline.functions.dates import day_first_text
from copperline.functions.status import lifecycle_status
from copperline.operators.joins import lookup_join

CARD_FIELDS = ("miga_code_text", "status", "exchange_name", "municipality", "province",
               "warranty_end_text", "closure_date_text")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id`` whose text is neither null nor empty.

    Rows sharing a ``request_id`` are copies of one delivery, so ``distinct``
    over the request's columns drops them with a hash aggregate that removes
    copies map-side before the shuffle."""
    typed = requests.where(F.col("code_text").isNotNull() & (F.col("code_text") != F.lit("")))
    return typed.select("request_id", "requested_at", "code_text").distinct()


def validate_requests(requests: DataFrame, keep=()) -> DataFrame:
    """``request_id, miga_code, validity`` (plus ``keep`` columns) for every
    distinct non-empty request."""
    code, validity = code_validity("code_text")
    return distinct_requests(requests).select("request_id", code.alias("miga_code"),
                                              validity.alias("validity"), *keep)


def first_match(enriched: DataFrame) -> DataFrame:
    """One row per code: the row with the smallest ``line_no``, unchanged.

    A ``min`` over a struct led by ``line_no`` picks it with a map-side
    partial aggregate, so a code on many lines never gathers in one task."""
    values = ("line_id", "exchange_name", "municipality", "province", "warranty_end",
              "closure_date", "community", "status")
    picked = enriched.groupBy("miga_code").agg(F.min(F.struct("line_no", *values)).alias("_f"))
    return picked.select(
        F.col("_f.line_id").alias("line_id"), F.col("_f.line_no").alias("line_no"), "miga_code",
        *[F.col(f"_f.{v}").alias(v) for v in values if v != "line_id"],
    )


def record_card(first: DataFrame) -> DataFrame:
    """The seven text fields shown to a searcher; nulls stay null."""
    return first.select(
        "miga_code",
        F.col("miga_code").cast("string").alias("miga_code_text"),
        "status", "exchange_name", "municipality", "province",
        day_first_text("warranty_end").alias("warranty_end_text"),
        day_first_text("closure_date").alias("closure_date_text"),
    )


def outcome_of(validity: Column, found: Column) -> Column:
    """The validity label of an invalid request; else whether its code has a
    card."""
    return (F.when(validity != F.lit(model.VALID), validity)
            .when(found, F.lit(model.FOUND)).otherwise(F.lit(model.NOT_FOUND)))


def lookup(validated: DataFrame, cards: DataFrame) -> DataFrame:
    """Resolve validated requests against record cards.

    Only valid requests carry a join key; the others are dealt evenly over
    the join's tasks and match nothing. Card fields are null unless found."""
    keyed = validated.withColumn(
        "_key", F.when(F.col("validity") == F.lit(model.VALID), F.col("miga_code")))
    card_side = cards.select(F.col("miga_code").alias("_key"), *CARD_FIELDS, F.lit(True).alias("_card"))
    joined = lookup_join(keyed, card_side, "_key")
    return joined.select("request_id", outcome_of(F.col("validity"), F.col("_card")).alias("outcome"), *CARD_FIELDS)


def lookup_as_asked(validated: DataFrame, pubs: DataFrame, listed: DataFrame) -> DataFrame:
    """Answers as the searchers got them: from the register in force at
    ``requested_at`` and with the status on that day. ``pubs`` has one row per
    publication, ``listed`` one per publication (``file_id``) and code."""
    published = pubs.agg(F.collect_list(F.struct("published_at", "url", "file_id"))).scalar()
    in_force = F.array_max(F.filter("_published", lambda p: p["published_at"] <= F.col("requested_at")))
    valid = F.col("validity") == F.lit(model.VALID)
    asked = validated.withColumn("_published", published).withColumn("_register", F.when(valid, in_force)).select(
        "request_id", "requested_at", "validity", F.col("_register.url").alias("url"),
        F.concat_ws(":", "_register.file_id", "miga_code").alias("_text"), F.col("_register.file_id").alias("_file"))
    asked = asked.withColumn("_key", F.when(F.col("_file").isNotNull(), F.col("_text"))).drop("_text", "_file")
    lines = listed.select(F.concat_ws(":", "file_id", "miga_code").alias("_key"), "miga_code", "exchange_name",
                          "municipality", "province", "warranty_end", "closure_date")
    found = lookup_join(asked, lines, "_key")
    known = F.col("miga_code").isNotNull()
    status = F.when(known, lifecycle_status(as_of_expr="CAST(requested_at AS DATE)"))
    return found.select(
        "request_id", "url", outcome_of(F.col("validity"), known).alias("outcome"),
        F.col("miga_code").cast("string").alias("miga_code_text"), status.alias("status"),
        "exchange_name", "municipality", "province",
        day_first_text("warranty_end").alias("warranty_end_text"),
        day_first_text("closure_date").alias("closure_date_text"))


def outcome_daily(validated: DataFrame, cards: DataFrame) -> DataFrame:
    """Requests per calendar day of ``requested_at`` and outcome. Requests are
    counted by day and code first, so the join sees each pair once."""
    code = F.when(F.col("validity") == F.lit(model.VALID), F.col("miga_code"))
    counts = validated.groupBy(
        F.to_date("requested_at").alias("request_date"), "validity", code.alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    known = cards.select(F.col("miga_code").alias("_key"), F.lit(True).alias("_card"))
    return counts.join(known, "_key", "left").groupBy(
        "request_date", outcome_of(F.col("validity"), F.col("_card")).alias("outcome")).agg(F.sum("n").alias("n"))


def top_found_codes(validated: DataFrame, cards: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` codes most often found, ties by smaller code. Each code is
    looked up once, with its count.

    ``orderBy(...).limit(k)`` plans a per-partition top-k merged in one
    final task, so only ``k`` rows per partition move."""
    counts = validated.where(F.col("validity") == F.lit(model.VALID)).groupBy("miga_code").agg(
        F.count(F.lit(1)).alias("n")).join(cards.select("miga_code"), "miga_code")
    top = counts.orderBy(F.desc("n"), F.asc("miga_code")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("miga_code"))
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), "miga_code", "n")


def approx_distinct_codes_by_month(validated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct valid codes searched per month (HyperLogLog++ with
    relative standard deviation ``rsd``; sketches merge map-side)."""
    return (
        validated.where(F.col("validity") == F.lit(model.VALID))
        .groupBy(F.trunc("requested_at", "month").alias("month"))
        .agg(F.approx_count_distinct("miga_code", rsd).cast("bigint").alias("approx_codes"))
    )
