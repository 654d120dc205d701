"""Packing against the tokenizers library and the rules of a packing. All
texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from functools import cache

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from copperline.llm import packing
from copperline.llm.queries import tokenizer_file

ODD = [None, "", " ", "a" * 3000, "<|endoftext|>", "é\x85  x　  y", "it's  12½ \n\n ok\U0001f600\t"]


def texts(rng):
    parts = ["the ", "of", " and\n", "é", "  ", "ing", "7", "?!", "ñ o", "\U0001f600", "'s", "\x1c", "ß"]
    return ODD + ["".join(rng.choices(parts, k=rng.choice((3, 40, 900)))) for _ in range(60)]


@cache
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def ids_of(text):
    return reference().encode(text or "", add_special_tokens=False).ids + [0]


def test_pieces_and_sequences_hold_every_document_once(spark):
    rows = list(enumerate(texts(random.Random(1)))) + [(3, ODD[3]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id bigint, text string, length string")
    most = 64
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), 0, most).cache()
    expected = []
    for i, text in rows:
        ids = ids_of(text)
        first = (len(ids) - 1) % most + 1
        cuts = [0, *range(first, len(ids) + 1, most)]
        expected += [(i, n, a, b - a, ids[a:b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(map(tuple, pieces.collect()), key=repr) == sorted(expected, key=repr)
    sums = packing.with_checksum(pieces).collect()
    assert sorted(((r.doc_id, r.piece, r.ids_crc32) for r in sums), key=repr) == sorted(
        ((i, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for i, n, _, _, ids in expected), key=repr)

    packed = packing.pack(pieces, most).cache()
    assert packed.columns == ["doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset"]
    found = {}
    for row in packed.collect():
        found.setdefault(row.sequence_id, []).append((row.offset, row.tokens))
    assert sorted((t for s in found.values() for _, t in s)) == sorted(e[4] for e in expected)
    for placed in found.values():
        ends = np.cumsum([0, *(len(tokens) for _, tokens in sorted(placed))])
        assert [offset for offset, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= most
    assert len(found) <= sum(e[3] for e in expected) // most + 2
    joined = {r.sequence_id: r.tokens for r in packing.sequences(packed).collect()}
    assert joined == {s: [t for _, tokens in sorted(placed) for t in tokens] for s, placed in found.items()}


def test_lengths_that_fit_nowhere_and_clashing_names(spark):
    rows = spark.createDataFrame([(5, "a"), (None, "b"), (0, "c"), (11, "d"), (5, "e"), (10, "f")],
                                 "length int, offset string").withColumn("_x", F.lit(1))
    found = {(r.length, r._x): r for r in packing.pack(rows, 10).collect() if r.length not in (5, 10)}
    assert all(r.sequence_id is None and r.offset is None for r in found.values()) and len(found) == 3
    good = packing.pack(rows, 10).where("length in (5, 10)").collect()
    assert len({r.sequence_id for r in good}) == 2 and sorted(r.offset for r in good) == [0, 0, 5]
    assert packing.pack(rows.limit(0), 10).collect() == []
    assert packing.pack(rows.where("length is null"), 10).count() == 1


def test_a_plan_does_not_grow_with_the_documents():
    rng = np.random.default_rng(2)
    share = rng.random(2048) / np.arange(1, 2049)
    for documents in (10_000, 10_000_000, 10_000_000_000):
        counts = {i + 1: int(n) for i, n in enumerate(share / share.sum() * documents) if int(n)}
        plan = packing.plan_sequences(counts, 2048)
        assert len(plan) < 12_000
        last = 0
        for length, n in counts.items():
            at = np.searchsorted(plan[:, 0], length * packing.NUMBERS + n - 1, "right") - 1
            start, sequence, copies, _ = plan[at].tolist()
            last = max(last, sequence + (length * packing.NUMBERS + n - 1 - start) // copies)
        assert last + 1 <= 1.001 * sum(length * n for length, n in counts.items()) / 2048 + 1
