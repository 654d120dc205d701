"""Find benchmark items in documents, even with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed
placeholders. A document has an item if it holds at least ``least`` of the
item's windows of five template words, found by a hash join. What stands at
the placeholders is then checked: in windows that make up that share, each
value of the item must always have been replaced by the same value. Two values
may have been replaced by one, as when new numbers happen to be equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copperline.llm.graph import shared_table

WINDOW_WORDS = 5
LEAST_SHARE = 0.8
NUMBER, NAME, UNIT = "0", "1", "2"
UNITS = (
    "mm|cm|m|km|inch|inches|feet|foot|yards|miles|mg|g|kg|tons|ounces|pounds|ml|l|liters|litres|gallons|"
    "seconds|minutes|hours|days|weeks|months|years|dollars|euros|cents|percent|degrees|kmh|mph|watts|volts"
)
WORD = r"\p{N}+(?:[.,]\p{N}+)*+|\p{L}[\p{L}\p{M}]*+"


def raw_words(text: Column) -> Column:
    """The words and numbers of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def template_words(text: Column) -> Column:
    """The same with placeholders: a capitalised word that follows a small
    letter or a comma is a name, a unit is one that follows a number."""
    text = F.regexp_replace(text, r"\p{N}+(?:[.,]\p{N}+)*+", NUMBER)
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll},;] .)\p{Ll}[\p{L}\p{M}]*+", NAME)
    text = F.regexp_replace(F.lower(text), rf"(?<=0 ?)(?:{UNITS})(?![\p{{L}}\p{{M}}])", f" {UNIT}")
    return raw_words(text)


def window_hashes(words: str) -> Column:
    """The hash of each window of template words; none if there are fewer."""
    parts = ", ".join(f"element_at({words}, i + {n})" for n in range(WINDOW_WORDS))
    return F.expr(f"transform(if(size({words}) < {WINDOW_WORDS}, array(), "
                  f"sequence(1, size({words}) - {WINDOW_WORDS - 1})), i -> xxhash64({parts}))")


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SHARE) -> DataFrame:
    """The items of ``benchmark (item_id, text)`` that ``docs (doc_id, text)``
    hold: ``doc_id, text_hash, item_id, share``, where ``share`` is the part
    of the item's distinct windows that the document has, and ``text_hash``
    (xxhash64 of the text) tells rows with equal or no ``doc_id`` apart.

    Items and documents of fewer than five words or without text are never
    matched. An item without ``item_id`` is left out; a repeated one counts
    with all its texts."""
    items = shared_table(
        benchmark.where("item_id is not null and text is not null")
        .select("item_id", F.xxhash64("text").alias("version"), raw_words(F.col("text")).alias("item_words"),
                template_words(F.col("text")).alias("words")).distinct(), "items")
    windows = items.select("item_id", "version", F.posexplode(window_hashes("words")).alias("item_at", "hash"))
    sizes = windows.groupBy("item_id", "version").agg(F.countDistinct("hash").alias("windows"))

    texts = docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), template_words(F.col("text")).alias("words"))
    placed = texts.select("doc_id", "text_hash", F.explode(F.array_distinct(window_hashes("words"))).alias("hash"))
    keys = windows.select("item_id", "version", "hash").distinct()
    shared = placed.join(keys, "hash").groupBy("doc_id", "text_hash", "item_id", "version").agg(
        F.countDistinct("hash").alias("found"))
    likely = shared_table(
        shared.join(sizes, ["item_id", "version"]).withColumn("share", F.col("found") / F.col("windows"))
        .where(F.col("share") >= least), "likely")
    return consistent(docs, items, likely, least).groupBy("doc_id", "text_hash", "item_id").agg(
        F.max("share").alias("share"))


def consistent(docs: DataFrame, items: DataFrame, likely: DataFrame, least: float) -> DataFrame:
    """The rows of ``likely`` where one value stands for another throughout
    ``least`` of the item's windows.

    Windows of the document and of the item are matched again with their
    places. Matches at one distance are a piece of the item, in which the
    words at the placeholders must agree. Inserted, deleted or moved words
    break a copy into several pieces; those that agree count together."""
    wanted = likely.select(F.col("doc_id").alias("wanted_id"), F.col("text_hash").alias("wanted_hash")).distinct()
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(
        wanted, (F.col("doc_id").eqNullSafe(F.col("wanted_id"))) & (F.col("text_hash") == F.col("wanted_hash")),
        "left_semi")
    texts = texts.distinct().select(
        "doc_id", "text_hash", raw_words(F.col("text")).alias("raw"), template_words(F.col("text")).alias("words"))
    doc_windows = texts.select(
        "doc_id", "text_hash", "raw", F.posexplode(window_hashes("words")).alias("doc_at", "hash"))
    doc_windows = doc_windows.select(
        "doc_id", "text_hash", "hash", "doc_at", F.slice("raw", F.col("doc_at") + 1, WINDOW_WORDS).alias("doc_words"))
    item_windows = items.select(
        "item_id", "version", "item_words", "words",
        F.posexplode(window_hashes("words")).alias("item_at", "hash"))
    part = lambda words: F.slice(words, F.col("item_at") + 1, WINDOW_WORDS)
    item_windows = item_windows.select(
        "item_id", "version", "hash", "item_at", part("item_words").alias("item_words"), part("words").alias("kinds"))
    pairs = likely.select(F.col("doc_id").alias("l_doc"), F.col("text_hash").alias("l_hash"),
                          F.col("item_id").alias("l_item"), F.col("version").alias("l_version"), "share", "windows")
    met = doc_windows.join(item_windows, "hash").join(
        pairs, F.col("doc_id").eqNullSafe(F.col("l_doc")) & (F.col("text_hash") == F.col("l_hash"))
        & (F.col("item_id") == F.col("l_item")) & (F.col("version") == F.col("l_version")))
    slots = F.transform(
        F.filter(F.arrays_zip("kinds", "item_words", "doc_words"), lambda w: w["kinds"].isin(NUMBER, NAME, UNIT)),
        lambda w: F.struct(w["item_words"].alias("item_word"), w["doc_words"].alias("doc_word")))
    group = ("doc_id", "text_hash", "item_id", "version", "share", "windows")
    pieces = met.groupBy(*group, (F.col("doc_at") - F.col("item_at")).alias("distance")).agg(
        F.sort_array(F.collect_set("hash")).alias("found"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(slots)))).alias("slots"))
    pieces = pieces.where(agree(F.col("slots"))).groupBy(*group).agg(F.sort_array(
        F.collect_set(F.struct(F.size("found").alias("n"), "found", "slots")), asc=False).alias("pieces"))
    enough = lambda n: n >= F.col("windows") * least
    return pieces.where(enough(F.col("pieces")[0]["n"]) | F.exists(
        "pieces", lambda first: enough(F.size(F.aggregate("pieces", first, joined)["found"]))))


def agree(slots: Column) -> Column:
    """Whether each value of the item stands for one value of the document."""
    return F.size(F.array_distinct(F.transform(slots, lambda w: w["item_word"]))) == F.size(slots)


def joined(done: Column, piece: Column) -> Column:
    """``done`` with the windows and values of ``piece`` if they agree."""
    found, slots = F.array_union(done["found"], piece["found"]), F.array_union(done["slots"], piece["slots"])
    both = F.struct(F.size(found).alias("n"), found.alias("found"), slots.alias("slots"))
    return F.when(agree(slots), both).otherwise(done)
