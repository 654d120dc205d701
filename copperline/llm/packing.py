"""Documents packed into training sequences of a fixed number of tokens.

Sequences are filled one after the other by minimum bin slack: the longest
piece left opens a sequence, and a subset-sum search over the lengths that are
left, with the reachable sums as the bits of one integer, finds the pieces that
fill it best. Pieces of one length are all alike, so the search needs only the
number of pieces of each length, and a combination is taken as often as its
pieces last. The plan so has a size that the sequence length bounds, however
many documents there are; Spark then deals the pieces out by it.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copperline.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from copperline.llm.graph import shared_table
from copperline.llm.word_ids import runs

PIECES = "doc_id bigint, piece int, start bigint, length bigint, tokens array<int>"
PLACES = ["sequence_id", "offset"]
# Numbers of pieces of one length stay below this; lengths are put above it.
NUMBERS = 1 << 44


@lru_cache(maxsize=2)
def byte_encoder(ranks: str) -> tiktoken.Encoding:
    """The encoder for a file of ranks, kept for a worker's later tasks."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})


def cut_lengths(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For documents of ``sizes`` ids, the document, number and length of each
    piece. All pieces but a document's first have ``most`` ids."""
    pieces = -(-sizes // most)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return doc, piece, np.where(piece == 0, sizes[doc] - (pieces[doc] - 1) * most, most)


def token_pieces(docs: DataFrame, ranks: str, end_id: int, most: int) -> DataFrame:
    """The ids of ``doc_id, text`` in pieces of up to ``most`` ids: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``tokens``. Only documents of more ids are cut, and then only the first
    piece can be shorter. Every document ends with ``end_id``; a null or empty
    text has only that. Repeated rows and rows without ``doc_id`` stay apart.
    No rows give no pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(shared.value).encode_ordinary
        for batch in (b.slice(*run) for b in batches for run in runs(b.column(1))):
            found = [np.array([*encode(text or ""), end_id], np.int32) for text in batch.column(1).to_pylist()]
            doc, piece, length = cut_lengths(np.fromiter(map(len, found), np.int64, len(found)), most)
            ends = np.cumsum(length)
            first = np.flatnonzero(piece == 0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()),
                pa.array(ends - length - (ends - length)[first][doc]), pa.array(length),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(found))),
            ], ["doc_id", "piece", "start", "length", "tokens"])
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32``, the CRC-32 of their ids as little-endian
    unsigned 32-bit integers, in place of the tokens."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, edges = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in itertools.pairwise(edges)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], sums], [*batch.schema.names[:4], "ids_crc32"])
    schema = PIECES.replace("tokens array<int>", "ids_crc32 bigint")
    return pieces.select("doc_id", "piece", "start", "length", "tokens").mapInArrow(add, schema)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths and how many of each fill a sequence best together with one
    piece of the first length. ``counts`` has the pieces left of each length,
    the longest first; of equally full combinations, longer pieces win."""
    first = next(iter(counts))
    sums, steps = 1 << first, []
    within = (1 << capacity + 1) - 1
    for length, left in counts.items():
        left, taken = min(left - (length == first), (capacity - first) // length), 1
        while left > 0 and not sums >> capacity:
            taken = min(taken, left)
            steps.append((length, taken, sums))
            sums |= sums << length * taken & within
            left, taken = left - taken, taken * 2
        if sums >> capacity:
            break
    total, chosen = sums.bit_length() - 1, {first: 1}
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            total -= length * taken
            chosen[length] = chosen.get(length, 0) + taken
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of the length and number of the
    first piece (as one integer), the first sequence, pieces in each sequence
    and the place of the first of them."""
    left = dict(sorted(counts.items(), reverse=True))
    used, rows, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        chosen = fullest(left, capacity)
        times, place = min(left[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length * NUMBERS + used[length], sequence, n, place))
            place += length * n
            used[length] += times * n
            left[length] -= times * n
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add this task's number and each row's number among the task's rows of
    the same length."""
    seen: dict[int, int] = {}
    part = TaskContext.get().partitionId()
    for batch in batches:
        length = pc.fill_null(batch.column("length"), 0).to_numpy()
        order = np.argsort(length, kind="stable")
        kinds, first, n = np.unique(length[order], return_index=True, return_counts=True)
        number = np.empty(len(length), np.int64)
        number[order] = np.arange(len(length)) + np.repeat([seen.get(k, 0) for k in kinds.tolist()] - first, n)
        seen.update((k, seen.get(k, 0) + m) for k, m in zip(kinds.tolist(), n.tolist()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(length), part)), pa.array(number)],
            [*batch.schema.names, "_part", "_number"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``, so
    that the rows of a sequence follow each other without gaps and have
    ``capacity`` together or little less. Columns that had these names are
    replaced, the others stay. Rows whose length is null, below 1 or above
    ``capacity`` fit into no sequence; both are null there. Leave the tokens
    out and join them later: only the other columns are moved."""
    spark = pieces.sparkSession
    rows = pieces.drop(*PLACES).withColumn("length", F.col("length").cast("bigint"))
    kept = rows.columns
    schema = rows.withColumns({"_part": F.lit(0).cast("bigint"), "_number": F.lit(0).cast("bigint")}).schema
    rows = shared_table(rows.mapInArrow(_numbered, schema), "numbered")
    sizes = shared_table(
        rows.where(F.col("length").between(1, capacity)).groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n")),
        "lengths")
    # At most one row for each length up to the capacity.
    plan = plan_sequences(dict(sizes.groupBy("length").agg(F.sum("n")).collect()), capacity)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.join(sizes.select("length", "_part", F.coalesce(before, F.lit(0)).alias("_before")),
                     ["length", "_part"], "left")
    shared = spark.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, sequence, copies, offset = shared.value.T
        for batch in batches:
            length = pc.fill_null(batch.column("length"), 0).to_numpy()
            fits = batch.column("_number").is_valid().to_numpy(zero_copy_only=False)
            key = length * NUMBERS + pc.fill_null(batch.column("_number"), 0).to_numpy()
            at = np.searchsorted(starts, key, "right") - 1
            turn = np.where(fits, key - starts[at], 0) if len(starts) else key
            found = [sequence[at] + turn // copies[at], offset[at] + turn % copies[at] * length] if len(starts) else [
                key, key]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(x, mask=~fits) for x in found)], [*kept, *PLACES])
    rows = rows.select(*kept, (F.col("_number") + F.col("_before")).alias("_number"))
    schema = rows.drop("_number").withColumns({c: F.lit(None).cast("bigint") for c in PLACES}).schema
    return rows.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, tokens`` of packed pieces with their ``tokens``."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    return packed.where("sequence_id is not null").groupBy("sequence_id").agg(
        F.flatten(F.transform(ordered, lambda piece: piece["tokens"])).alias("tokens"))
