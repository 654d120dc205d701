"""Ranked search against a plain loop over all documents. All texts are made
up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from copperline.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, best):
    counted = [(i, collections.Counter(terms_of(text))) for i, text in docs]
    sizes = [c.total() for _, c in counted]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = collections.Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in dict.fromkeys(items):
        scores = []
        for (doc_id, c), size in zip(counted, sizes):
            m = 50 + (50 * size * n // total if total else 0)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (
                10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms_of(text)) if t in c), doc_id))
        rows += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:best], 1) if s < 0]
    return sorted(rows, key=repr)


def cases():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 3))) for _ in range(150)] + ["ÀB", "İ", "a b", "x9"]
    texts = [" ".join(rng.choices(words, k=rng.choice((1, 5, 30, 400)))) for _ in range(300)]
    texts += texts[:60] + [texts[0].upper(), None, "", " .-\x7f", "common " * 5000, "a" * 9000]
    docs = list(enumerate(texts)) + [(4, texts[4])]
    items = [(i, " ".join(rng.choices(words, k=9))) for i in range(25)] + [
        (90, None), (91, ""), (92, "unknown-term"), (93, texts[0]), (93, texts[0]), (None, "common é")]
    return docs, items


@pytest.mark.parametrize("places, block_terms", [(2048, 100_000), (8, 100_000), (64, 200)])
def test_the_best_documents_equal_a_plain_loop(spark, places, block_terms):
    docs, items = cases()
    table = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id bigint, text string, score string")
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    found = ranked_search.search(table, asked, 7, places, block_terms)
    assert sorted(map(tuple, found.collect()), key=repr) == ranked(docs, items, 7)


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []
