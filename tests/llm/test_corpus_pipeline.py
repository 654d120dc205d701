"""The stages of the corpus pipeline one after the other, over a small folder
of tables. All texts and addresses are made up for the test."""

from __future__ import annotations

import random

import tiktoken

import corpus_pipeline
from copperline.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from copperline.llm.queries import tokenizer_file
from copperline.session import fresh_folder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, fp string, found int, document string"


def prose(rng, n):
    return " ".join("".join(rng.choices("ka lo mi ren tas vu shi dor pel an".split(), k=rng.randint(1, 4))) for _ in range(n))


def tables(spark, rows, items):
    folder = fresh_folder(spark, "tables")
    docs = [(i, text, lang, "web", len(text or ""), "own", 1, None) for i, text, lang in rows]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_and_mend_or_drop_others(spark):
    rng = random.Random(1)
    clean = [(i, prose(rng, 80), "aa") for i in range(30)]
    item = prose(rng, 40)
    copy = prose(rng, 300)
    odd = [
        (100, None, "aa"), (101, "", None), (102, "12 % 34", "aa"),           # no letters
        (110, copy, "aa"), (111, copy, "aa"), (112, copy.upper(), None), (110, copy, "aa"),
        (120, f"{prose(rng, 60)} {item} {prose(rng, 60)}", "aa"),             # holds a benchmark item
        (130, f"{prose(rng, 60)} write to someone@mail.example.com today", "aa"),
    ]
    folder = tables(spark, clean + odd, [(1, item), (2, None), (3, "")])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        after.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    kept = {r.doc_id: r for r in docs.collect()}
    assert docs.count() == len(kept) and set(kept) == {i for i, *_ in clean} | {110, 130}
    assert all(kept[i].text == text for i, text, _ in clean) and "someone@" not in kept[130].text
    assert all(r.fp == "own" and r.found == 1 and r.document is None for r in kept.values())
    ranks = parse_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    final = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, folder).collect()}
    assert final == {i: encoding.encode_ordinary(r.text) for i, r in kept.items()}


def test_an_empty_corpus_stays_empty(spark):
    assert corpus_pipeline.run(spark, tables(spark, [], [(1, "a b c")])).collect() == []
