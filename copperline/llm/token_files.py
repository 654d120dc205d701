"""Token ids in Parquet files made for selective reads.

Documents are stored in ascending ``doc_id`` order, one row each: the ids as
a list column with a dictionary (ids repeat, and a page needs few bits for
each), the whole-number columns delta-encoded. Small row groups and pages,
with the page indexes that Parquet keeps of them, let a reader fetch one
document's ids or only the lengths without reading the rest.
"""

from __future__ import annotations

import itertools
import json
import os
import unicodedata
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from copperline.llm.graph import shared_table
from copperline.llm.word_ids import WordEncoder, runs

# Pieces of words whose ids a worker remembers; bounds its memory.
PIECES_KEPT = 300_000
# How many the tokenizer library encodes as one text; it slows down with longer ones.
PIECES_AT_ONCE = 200
WORDS_AT_ONCE = 100
# Stands between words. No other character's bytes hold this one.
MARK = "\0"
SCHEMA = "shard int, doc_id bigint, first bigint, n_tokens bigint, tokens array<int>"
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}

@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder for a tokenizer, kept for a worker's later tasks.

    Most of the tokenizer library's time goes into calls, normalising and
    cutting, so it is given many words or pieces as one text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    mark = _ids(tokenizer, MARK)
    pieces_of, encode_pieces = _piece_encoder(definition)
    known: dict[str, bytes] = {}

    def encode_apart(words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Words or pieces without the mark, by the whole tokenizer."""
        for part in itertools.batched(words, WORDS_AT_ONCE):
            ids = _ids(tokenizer, _marked(part))
            yield from zip(part, _parts(ids, np.flatnonzero(ids == mark), marks=1), strict=True)

    def encode(words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The tokenizer lower-cases words and cuts them into pieces. The
        pieces repeat far more often than the words."""
        plain = [w for w in words if MARK not in w and (w.isascii() or keeps_its_letters(w))]
        pieces = pieces_of(_marked(plain).lower())
        if len(known) > PIECES_KEPT:
            known.clear()
        known[MARK] = mark.tobytes()
        new = set(pieces).difference(known)
        for part in itertools.batched(filter(str.isascii, new), PIECES_AT_ONCE):
            known.update(zip(part, encode_pieces(part), strict=True))
        known.update(encode_apart(new.difference(known)))
        ids = np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32)
        others = set(words).difference(plain)
        return itertools.chain(
            zip(plain, _parts(ids, np.flatnonzero(ids == mark), marks=1), strict=True),
            encode_apart(w for w in others if MARK not in w),
            ((w, _ids(tokenizer, w).tobytes()) for w in others if MARK in w))
    return WordEncoder(encode, words_kept=PIECES_KEPT)


def keeps_its_letters(word: str) -> bool:
    """Whether composing and lower-casing a word changes its letters one by
    one, so that its pieces can be told before."""
    return unicodedata.is_normalized("NFC", word) and len(word.lower()) == len(word) and "\u03a3" not in word


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)


def _marked(words: Iterable[str]) -> str:
    """The words as one text, with a mark after each."""
    return f" {MARK} ".join([*words, ""])


def _parts(ids: np.ndarray, ends: np.ndarray, marks: int = 0) -> list[bytes]:
    """The ids up to and with each end as 32-bit integers, but without the
    ``marks`` last of them."""
    stored, edges = ids.tobytes(), (4 * np.append(0, ends + 1)).tolist()
    dropped = 4 * marks
    return [stored[a:b - dropped] for a, b in itertools.pairwise(edges)]


def _piece_encoder(definition: str) -> tuple[Callable[[str], list[str]], Callable[[Iterable[str]], list[bytes]]]:
    """What cuts a lower-case text into pieces, and what encodes ASCII pieces:
    the same tokenizer without the steps that are done by then. A piece's last
    id, and no other, is one that ends words."""
    parts = json.loads(definition)
    cutting, *later = parts["pre_tokenizer"]["pretokenizers"]
    parts["pre_tokenizer"]["pretokenizers"] = [{"type": "WhitespaceSplit"}, *later]
    tokenizer = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "added_tokens": []}))
    suffix, vocabulary = parts["model"]["end_of_word_suffix"], parts["model"]["vocab"]
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(pieces: Iterable[str]) -> list[bytes]:
        ids = _ids(tokenizer, " ".join(pieces))
        return _parts(ids, np.flatnonzero(ends_word[ids]))
    return regex.compile(cutting["pattern"]["Regex"]).findall, encode


def _encoder(definition: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        shard, first = TaskContext.get().partitionId(), 0
        for batch in (b.slice(*run) for b in batches for run in runs(b.column(1))):
            flat, sizes = encoder.encode(pc.fill_null(batch.column(1), ""))
            ends = np.cumsum(sizes)
            flat = np.insert(flat, ends, end_id)
            sizes = sizes + 1
            ends = np.concatenate([[0], np.cumsum(sizes)])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(sizes), shard, np.int32)), batch.column(0), pa.array(first + ends[:-1]),
                pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32())),
            ], ["shard", "doc_id", "first", "n_tokens", "tokens"])
            first += int(ends[-1])
    return encode


def write_tokens(docs: DataFrame, tokenizer_definition: str, end_id: int, path: str) -> None:
    """Write the ids of ``doc_id, text`` to a new folder ``path``.

    Each file holds a range of ``doc_id``; ``shard`` numbers the files in
    that order and ``first`` counts the ids before the document in its file.
    Every document ends with ``end_id``; a null or empty text has only that.
    Rows without ``doc_id`` come first; rows with equal ``doc_id`` are all
    kept, in the order of their texts' hashes. The tokenizer must drop white
    space and never join what a space parts."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
    ordered = ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
    tokens = ordered.mapInArrow(_encoder(tokenizer_definition, end_id), SCHEMA)
    tokens.write.options(**PARQUET_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` from such a folder; ``start``
    counts the ids of all documents before. Only the columns used are read."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    # One row for each file, so one task can add them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(shared_table(starts, "starts"), "shard").select(
        "doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "tokens")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        flat, edges = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
        sums = [zlib.crc32(flat[a:b]) for a, b in itertools.pairwise(edges)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the CRC-32 of each document's
    ids as little-endian unsigned 32-bit integers."""
    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        _checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
