"""Near-duplicate documents by SimHash and covering locality-sensitive
hashing.

A document's fingerprint has 64 bits, each set if more than half of its word
shingles' hashes have it set. Two documents are linked if their fingerprints
differ in at most ``max_bits`` bits. To find those pairs without comparing
all documents, every fingerprint is cut down by ``2 ** (max_bits + 1) - 1``
bit masks that leave about half the bits each; the masks are chosen so that
any ``max_bits`` differing bits are all hidden by at least one of them, hence
every pair within the radius meets in some bucket.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copperline.llm.graph import connected_components, local_components, shared_table
from copperline.operators.joins import lookup_join

BITS = 64
HASH_SEED = 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Buckets up to this many fingerprints are compared directly in one task.
BUCKET_ROWS = 2048
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's SimHash as a signed 64-bit integer; 0 without words."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(LOWER))
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
             for i in range(start, min(n, start + SHINGLES_AT_ONCE))), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str | Column, shingle_words: int) -> Column:
    """A column with the fingerprint of ``text``."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of(text)


def covering_masks(max_bits: int) -> list[int]:
    """Masks (signed) such that any ``max_bits`` bits are all zero in one.

    Bit positions get vectors of ``max_bits + 1`` bits. Each non-zero vector
    v gives the mask of the positions whose vector has an odd overlap with v.
    For ``max_bits`` positions the equations "overlap is even" have a
    non-zero solution, and that solution's mask hides them all."""
    size = (1 << (max_bits + 1)) - 1
    masks = []
    for v in range(1, size + 1):
        mask = sum(1 << i for i in range(BITS) if ((i % size + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _bucket_links(max_bits: int):
    """Links that connect what a bucket's pairs connect, one per member."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                x = np.unique(members.values.to_numpy())
                near = np.bitwise_count((x[:, None] ^ x[None, :]).view(np.uint64)) <= max_bits
                root = local_components(*np.nonzero(near), len(x))
                moved = root != np.arange(len(x))
                a.append(x[moved])
                b.append(x[root[moved]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *v])) for v in (a, b)], ["a", "b"])
    return links


def _crowded_links(members: DataFrame, masks: list[int]) -> DataFrame:
    """Links within buckets of any size, in rows proportional to their size.

    A bucket's fingerprints differ in hidden bits only. Two of them are
    within the radius exactly if some value lies within half the radius of
    both, so each member names all such values (about 500) and is linked
    with the smallest member that names the same one."""
    hidden = F.array(*[F.array(*[F.lit(v) for v in (0, *[
        (1 << i) - ((1 << BITS) if i == BITS - 1 else 0) for i in range(BITS) if not mask >> i & 1])])
        for mask in masks])
    flips = members.select("fp", "fp_at", F.element_at(hidden, F.col("fp_at") + 1).alias("bits"))
    flips = flips.select("fp", "fp_at", "bits", F.explode("bits").alias("one"))
    flips = flips.select("fp", "fp_at", "one", F.explode("bits").alias("two"))
    named = flips.where("one = 0 and two = 0 or one < two").select(
        "fp", F.col("fp").bitwiseXOR(F.col("one")).bitwiseXOR(F.col("two")).alias("centre"))
    least = named.groupBy("centre").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return named.join(least, "centre").select(F.col("fp").alias("a"), "b").where("a <> b").distinct()


def fingerprint_links(distinct: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` between fingerprints of ``distinct (fp)``. They
    connect exactly what the pairs within ``max_bits`` connect, without
    listing each pair."""
    masks = covering_masks(max_bits)
    placed = distinct.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])))
    placed = placed.toDF("fp", "fp_at", "fp_key")
    shared = shared_table(
        placed.groupBy("fp_at", "fp_key").agg(
            F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1"),
        "buckets")
    pairs = shared.where("n = 2").select("a", "b").where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    members = placed.join(shared.where("n > 2").select("fp_at", "fp_key", "n"), ["fp_at", "fp_key"])
    small = members.where(F.col("n") <= bucket_rows).groupBy("fp_at", "fp_key").agg(F.collect_list("fp").alias("fps"))
    links = pairs.union(small.select("fps").mapInArrow(_bucket_links(max_bits), "a bigint, b bigint"))
    if not shared.where(F.col("n") > bucket_rows).isEmpty():
        links = links.union(_crowded_links(members.where(F.col("n") > bucket_rows), masks))
    return links.distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, carry_rows: bool = False,
                    bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through
    others.

    Takes ``doc_id, text`` and returns one row per input row: ``doc_id``,
    ``fingerprint`` (signed integer), ``component_id`` (smallest ``doc_id``
    of the group) and ``first`` (true for one row of each group, that with
    the smallest ``doc_id``). ``carry_rows`` adds ``document``, the whole
    input row as a struct, so other columns keep their names.

    Null and empty texts have fingerprint 0 and form a group like any other.
    Rows without ``doc_id`` take part; a group with no ``doc_id`` at all has
    a null ``component_id``. Repeated rows stay separate rows of one group.
    ``max_bits`` must be even."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    carried = [F.struct("*").alias("document")] if carry_rows else []
    marked = shared_table(docs.select(
        "doc_id", fingerprint_column("text", shingle_words).alias("fp"),
        F.monotonically_increasing_id().alias("row_no"), *carried), "fingerprints")
    # The smallest row is that with the smallest doc_id; rows without one come last.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_no")
    groups = marked.groupBy("fp").agg(F.min(order).alias("lead"), F.count(F.lit(1)).alias("copies"))
    groups = shared_table(groups, "groups")
    links = fingerprint_links(groups.select("fp"), max_bits, bucket_rows)
    merged = connected_components(links).withColumnsRenamed({"id": "fp", "component": "root"})
    placed = groups.join(merged, "fp", "left")
    roots = placed.where("root is not null").groupBy("root").agg(F.min("lead").alias("top"))
    leads = placed.where("copies > 1 or root is not null").join(roots, "root", "left").select(
        "fp", F.coalesce("top", "lead").alias("lead"))
    found = lookup_join(marked, leads, "fp")
    return found.select(
        "doc_id", F.col("fp").alias("fingerprint"),
        F.when(F.col("lead").isNull(), F.col("doc_id")).otherwise(F.col("lead.doc_id")).alias("component_id"),
        (F.col("lead").isNull() | (F.col("lead.row_no") == F.col("row_no"))).alias("first"),
        *(["document"] if carry_rows else []))
