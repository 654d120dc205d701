"""Language-model scores by prediction by partial matching (PPM).

The model predicts each byte from up to ``order`` bytes before it. A byte not
seen after the longest context is looked for after the next shorter one, at
the cost of an escape, and symbols already ruled out by longer contexts are
left out of account there. Its counts form a trie of byte contexts that is
gathered from all training documents.

The trie grows with the corpus, so no task or driver holds it whole. Documents
are dealt into chunks of bounded size. Each chunk lists its distinct strings of
``order + 1`` symbols. These are shuffled by the two symbols before the last,
which brings a context together with all longer ones that end alike; there
their code lengths are worked out and go back to the chunks that asked for
them. The counts of the single word tokens take the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.llm.graph import shared_table
from copperline.llm.word_ids import runs

ORDER = 5
SYMBOL_BITS = 9
END, START = 256, 257  # after the last byte; before the first, never predicted
SYMBOLS = 258
ALPHABET = 257  # what can be predicted: bytes and END
CHUNK_BYTES = 24 << 20
SLICE_BYTES = 2 << 20
GRAM, TOKEN = 0, 1
END_TOKEN = 0  # stands for the end of a document among the hashes of words


def grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's strings of ``order + 1`` symbols as numbers, the last for
    its end; and how many each text has."""
    data = pc.fill_null(texts, "").cast(pa.large_binary())
    sizes = pc.binary_length(data).to_numpy().astype(np.int64)
    flat = np.frombuffer(b"".join(data.to_pylist()), np.uint8)
    width = sizes + order + 1
    begins = np.cumsum(width) - width
    symbols = np.full(int(width.sum()), START, np.int64)
    symbols[np.arange(len(flat)) + np.repeat(begins - (np.cumsum(sizes) - sizes) + order, sizes)] = flat
    symbols[begins + width - 1] = END
    packed = np.zeros(max(0, len(symbols) - order), np.int64)
    for i in range(order + 1):
        packed = (packed << SYMBOL_BITS) | symbols[i:i + len(packed)]
    whole = np.ones(len(packed), bool)  # not across a border between texts
    for i in range(order):
        at = begins[1:] - order + i
        whole[at] = False
    return packed[whole], sizes + 1


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's lower-cased words, then ``END_TOKEN``; and
    how many each text has. Words are told apart by 64 bits."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = pc.dictionary_encode(words.flatten())
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) if w else 0 for w in coded.dictionary.to_pylist()),
                         np.uint64).astype(np.int64)
    flat = hashes[coded.indices.to_numpy()] if len(hashes) else hashes
    real = np.concatenate([[0], np.cumsum(flat != 0)])  # blanks at the ends give empty words
    edges = real[words.offsets.to_numpy() - words.offsets[0].as_py()]
    return np.insert(flat[flat != 0], edges[1:], END_TOKEN), np.diff(edges) + 1


def _counts(order: int):
    """Distinct keys of a chunk, with their number in its training texts."""
    def count(table: pa.Table) -> pa.Table:
        found: dict[int, list] = {GRAM: [], TOKEN: []}
        for batch in table.to_batches():
            for part in (batch.slice(*run) for run in runs(batch.column(3), SLICE_BYTES)):
                trained = part.column(2).to_numpy(zero_copy_only=False)
                for kind, keys, sizes in ((GRAM, *grams(part.column(3), order)), (TOKEN, *tokens(part.column(3)))):
                    codes, distinct = pd.factorize(keys)
                    found[kind].append((distinct, np.bincount(
                        codes, weights=np.repeat(trained, sizes), minlength=len(distinct))))
        kinds, keys, numbers = [], [], []
        for kind, parts in found.items():
            distinct, at = np.unique(np.concatenate([np.empty(0, np.int64), *[p[0] for p in parts]]), return_inverse=True)
            numbers.append(np.bincount(at, weights=np.concatenate([np.empty(0), *[p[1] for p in parts]]),
                                       minlength=len(distinct)).astype(np.int64))
            keys.append(distinct)
            kinds.append(np.full(len(distinct), kind, np.int8))
        keys = np.concatenate(keys)
        chunk = np.full(len(keys), table.column(0)[0].as_py(), np.int64)
        return pa.table({"chunk": chunk, "kind": np.concatenate(kinds), "key": keys, "n": np.concatenate(numbers)})
    return count


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(at, weights=values, minlength=size)


class ShortContexts:
    """Counts after contexts of no and of one symbol: a table of fixed size."""

    def __init__(self, keys: np.ndarray, numbers: np.ndarray):
        self.pairs = np.zeros((SYMBOLS, SYMBOLS))
        np.add.at(self.pairs, (keys >> SYMBOL_BITS, keys & (1 << SYMBOL_BITS) - 1), numbers)
        self.single = self.pairs.sum(0)


def log_probabilities(keys: np.ndarray, numbers: np.ndarray, order: int, short: ShortContexts) -> np.ndarray:
    """The log10 probability of the last symbol of each of the distinct
    ``keys`` after the others. ``numbers`` counts them in the training texts.
    ``keys`` must have all trained keys that end in the same three symbols but
    the last two contexts, which ``short`` knows."""
    result, open_ = np.zeros(len(keys)), np.ones(len(keys), bool)
    above = None  # of the next longer context: whether seen, its symbols and their count here
    level, level_n, at = keys, numbers.astype(float), np.arange(len(keys))
    for k in range(order, -1, -1):
        mask = (1 << SYMBOL_BITS * (k + 1)) - 1
        if k >= 2:
            longer, longer_n = level, level_n
            level, down = np.unique(level & mask, return_inverse=True)
            level_n, at = _sums(down, level_n, len(level)), down[at]
            contexts, of = np.unique(level >> SYMBOL_BITS, return_inverse=True)
            total = _sums(of, level_n, len(contexts))[of]
            kinds = _sums(of, level_n > 0, len(contexts))[of]
            here, shorter_n = (level_n[at], total[at], kinds[at]), level_n[down]
        else:
            if k == 1:
                longer, longer_n = level, level_n
            symbol, before = keys & (1 << SYMBOL_BITS) - 1, keys >> SYMBOL_BITS & (1 << SYMBOL_BITS) - 1
            table = short.pairs if k else short.single[None, :]
            row = before if k else np.zeros(len(keys), np.int64)
            here = table[row, symbol], table.sum(1)[row], (table > 0).sum(1)[row]
            if k == 1:
                shorter_n = table[longer >> SYMBOL_BITS & (1 << SYMBOL_BITS) - 1, longer & (1 << SYMBOL_BITS) - 1]
        n, total, kinds = here
        if above is not None:
            if k == 0:  # what the symbols seen after `before` count on their own
                ruled = ((short.pairs > 0) * short.single).sum(1)[keys >> SYMBOL_BITS & (1 << SYMBOL_BITS) - 1]
            else:
                contexts, of = np.unique(longer >> SYMBOL_BITS, return_inverse=True)
                ruled = _sums(of, np.where(longer_n > 0, shorter_n, 0), len(contexts))[of][above[2]]
            total, kinds_left = total - np.where(above[0], ruled, 0), kinds - np.where(above[0], above[1], 0)
        else:
            kinds_left = kinds
        # Each symbol seen gives half a count to the escape.
        hit = open_ & (n > 0)
        result[hit] += np.log10((n[hit] - 0.5) / total[hit])
        open_ &= ~hit
        escape = open_ & (kinds_left > 0)
        result[escape] += np.log10(0.5 * kinds_left[escape] / total[escape])
        above = here[2] > 0, here[2], at
    result[open_] -= np.log10(np.maximum(ALPHABET - above[1][open_], 1))
    return result


def _code_lengths(order: int, short: ShortContexts):
    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        distinct, at = np.unique(table["key"].to_numpy(), return_inverse=True)
        costs = log_probabilities(distinct, _sums(at, table["n"].to_numpy(), len(distinct)), order, short)
        yield from pa.table({"chunk": table["chunk"], "kind": pa.array(np.full(len(at), GRAM, np.int8)),
                             "key": table["key"], "value": costs[at]}).to_batches(1 << 16)
    return work_out


def _per_text(keys: np.ndarray, sizes: np.ndarray, known: np.ndarray, values: np.ndarray,
              missing: float) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the keys' values for each text, and how many keys are known."""
    codes, distinct = pd.factorize(keys)
    place = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
    found = known[place] == distinct if len(known) else np.zeros(len(distinct), bool)
    value = np.where(found, values[place] if len(known) else 0.0, missing)
    starts = np.cumsum(sizes) - sizes
    return np.add.reduceat(value[codes], starts), np.add.reduceat(found[codes].astype(np.int64), starts)


def _scores(order: int, trained: int, distinct: int):
    def score(docs: pa.Table, model: pa.Table) -> pa.Table:
        kind, key, value = (model[c].to_numpy() for c in ("kind", "key", "value"))
        sides = []
        for k in (GRAM, TOKEN):
            rank = np.argsort(key[kind == k])
            sides.append((key[kind == k][rank], value[kind == k][rank]))
        room = trained + 0.5 * (distinct + 1)
        parts = []
        for batch in docs.to_batches():
            for part in (batch.slice(*run) for run in runs(batch.column(3), SLICE_BYTES)):
                total, _ = _per_text(*grams(part.column(3), order), *sides[GRAM], 0.0)
                keys, sizes = tokens(part.column(3))
                base, known = _per_text(keys, sizes, sides[TOKEN][0], np.log10((sides[TOKEN][1] + 0.5) / room),
                                        math.log10(0.5 / room))
                parts.append(pa.record_batch({
                    "doc_id": part.column(1), "trained": part.column(2), "n_tokens": sizes, "n_known": known,
                    "train_tokens": np.full(len(sizes), trained, np.int64), "base_score": base, "score": total}))
        return pa.Table.from_batches(parts, schema=SCORE_SCHEMA)
    return score


SCORE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("trained", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def score_documents(docs: DataFrame, order: int = ORDER, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score ``doc_id, text, trained``; the model learns from the rows whose
    ``trained`` is true.

    Returns ``doc_id, trained, n_tokens, n_known, train_tokens, base_score,
    score``. ``score`` is the log10 probability of the text's bytes and its
    end. ``base_score`` is that of its lower-cased words and its end if each
    stood alone, with half a count added to every word and to an unknown one;
    ``n_known`` counts those seen in training and ``train_tokens`` all in
    training. A null text counts as empty, a null ``trained`` as false.
    Repeated rows are scored each. Without training texts all bytes are
    equally likely."""
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    chunks = size // chunk_bytes + 1
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"), F.col("doc_id").cast("bigint"),
        F.coalesce("trained", F.lit(False)).alias("trained"), "text")
    found = shared_table(dealt.groupBy("chunk").applyInArrow(
        _counts(order), "chunk bigint, kind tinyint, key bigint, n bigint"), "counts")
    strings, words = found.where(F.col("kind") == GRAM), found.where(F.col("kind") == TOKEN)

    pair = F.col("key").bitwiseAND((1 << 2 * SYMBOL_BITS) - 1)
    few = strings.where("n > 0").groupBy(pair.alias("key")).agg(F.sum("n").alias("n")).toPandas()
    short = ShortContexts(few["key"].to_numpy(np.int64), few["n"].to_numpy(np.int64))
    context = F.shiftright("key", SYMBOL_BITS).bitwiseAND((1 << 2 * SYMBOL_BITS) - 1)
    lengths = strings.repartition(context).select("chunk", "key", "n").mapInArrow(
        _code_lengths(order, short), "chunk bigint, kind tinyint, key bigint, value double")

    totals = shared_table(words.where("n > 0").groupBy("key").agg(F.sum("n").alias("total")), "words")
    trained, distinct = totals.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()
    counts = words.join(totals, "key").select("chunk", "kind", "key", F.col("total").cast("double").alias("value"))
    return dealt.groupBy("chunk").cogroup(lengths.union(counts).groupBy("chunk")).applyInArrow(
        _scores(order, trained, distinct),
        "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double")
