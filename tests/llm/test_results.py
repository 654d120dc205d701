"""Each operator on small tables made here, against a brute-force version, an
exact round trip or held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import base64
import collections
import gzip
import hashlib
import itertools
import math
import os
import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from copperline.llm import (
    byte_bpe, decontamination, embeddings, graph, language, pii, ppm, simhash, token_files, toxicity,
)
from copperline.llm.queries import tokenizer_file
from copperline.session import fresh_folder

DOCS = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ren tas vu shi dor pel an".split()


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def odd_docs(rng):
    """Ordinary texts, copies, near copies, nulls, blanks, long and odd ones."""
    texts = [" ".join(words(rng, rng.randint(1, 60))) for _ in range(40)]
    texts += texts[:5] + [texts[0].upper(), None, "", " \t\n", "éß\U0001f600 İx", "a" * 5000, "7" * 3000]
    base = words(rng, 400)
    for i in range(12):
        changed = list(base)
        changed[i * 30] = "other"
        texts.append(" ".join(changed))
    return list(enumerate(texts)) + [(3, texts[3]), (None, texts[7]), (None, None)]


def test_fingerprint_groups_equal_brute_force(spark):
    rows = odd_docs(random.Random(1))
    for bucket_rows in (2048, 2):  # the second sends nearly all through crowded buckets
        found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS), bucket_rows=bucket_rows).collect()
        prints = [simhash.fingerprint(t, 4) for _, t in rows]
        group = graph.local_components(*np.nonzero([
                [((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for b in prints] for a in prints]), len(rows))
        least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
        expected = collections.Counter((i, p, least[g]) for (i, _), p, g in zip(rows, prints, group))
        assert collections.Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected
        assert sum(r.first for r in found) == len(set(group))


def test_any_four_bits_are_hidden_by_a_mask():
    masks = simhash.covering_masks(4)
    assert len(masks) == 31
    rng = random.Random(2)
    for _ in range(2000):
        bits = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(mask & bits == 0 for mask in masks)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = dict(graph.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    kinds = {"aa": "the of and with er ing".split(), "bb": "der und sch ung ein".split()}
    rows = [(lang, " ".join("".join(rng.choices(parts, k=3)) for _ in range(12)))
            for lang, parts in kinds.items() for _ in range(60)]
    model = language.train(spark.createDataFrame(rows[::2] + [(None, "x"), ("aa", None)], "lang string, text string"))
    assert model.languages == ("aa", "bb")
    assert all(model.predict(text)[0] == lang for lang, text in rows[1::2])
    assert [model.predict(t)[0] for t in (None, "", "12 %", "½")] == ["und"] * 4
    long = rows[0][1] * 5000
    assert model.predict(long)[0] == "aa"
    none = language.train(spark.createDataFrame([], "lang string, text string"))
    assert none.predict("abc") == ("und", 0.0)


def test_passes_grow_slowly_with_the_number_of_vectors():
    x = np.random.default_rng(5).standard_normal((4000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    passes = [embeddings.passes_needed(x, rows, 0.95, 0.999, 256) for rows in (
        10_000, 100_000, 1_000_000, 1_100_000, 10_000_000, 100_000_000, 1_000_000_000)]
    assert passes == sorted(passes)
    assert all(b <= 2.5 * a for a, b in zip(passes, passes[1:])) and passes[-1] <= 250


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((150, 16))
    x = np.concatenate([centres, centres[:60] + 0.08 * rng.standard_normal((60, 16)),
                        centres[0] + 0.05 * rng.standard_normal((90, 16)), centres[:3] * 7])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, []), (904, [None] * 16), (905, [1.0, 2.0]),
           (906, [math.inf] * 16)]
    docs = spark.createDataFrame(rows + odd + [rows[1]], "vec_id bigint, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    group = graph.local_components(*np.nonzero(near), len(x))
    for block_rows in (2048, 16):
        found = {r.vec_id: r for r in embeddings.near_vectors(docs, block_rows=block_rows).collect()}
        assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)
        links = near.sum(1) - 1
        got = np.array([found[i].n_links for i in range(len(x))])
        assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
        assert np.mean([found[i].component_id == group[i] for i in range(len(x))]) >= 0.9


@pytest.mark.parametrize("rows, dense", [(2000, False), (20000, False), (20000, True)])
def test_planted_pairs_of_vectors_are_found_at_any_size_and_density(spark, rows, dense):
    rng = np.random.default_rng(13)
    x = rng.standard_normal((rows, 32))
    if dense:
        x[::3] = 1.2 * x[0] + 0.8 * x[::3]
    x /= np.linalg.norm(x, axis=1)[:, None]
    away = rng.standard_normal((600, 32))
    away -= (away * x[:600]).sum(1)[:, None] * x[:600]
    partners = 0.955 * x[:600] + math.sqrt(1 - 0.955 ** 2) * away / np.linalg.norm(away, axis=1)[:, None]
    vectors = spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, partners]))], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embeddings.near_vectors(vectors, window=4).where(f"vec_id >= {rows}").collect()}
    assert np.mean([n > 0 for n in found.values()]) >= 0.99


ITEM = "When Anna buys 3 red apples and Tom buys 12 green pears for 5 euros, how much does Anna pay for 3 apples?"


def test_benchmark_items_are_found_with_other_values(spark):
    filler = " ".join(words(random.Random(5), 50))
    other = ITEM.replace("Anna", "Lena").replace("3", "8").replace("12", "40").replace("Tom", "Karl")
    texts = {
        1: f"{filler}. {ITEM} {filler}", 2: f"{filler}. {other} {filler}",
        3: f"{filler}. {ITEM.replace('3 apples', '9 apples')}",  # one value became two
        4: filler, 5: "When Anna buys 3 red apples", 6: None, 7: "", 8: ITEM,
        9: re.sub("8|5", "6", other)}  # different numbers became equal
    docs = spark.createDataFrame([*texts.items(), (8, ITEM), (None, ITEM)], DOCS)
    items = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None), (None, ITEM)], "item_id bigint, text string")
    found = decontamination.find_items(docs, items).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 1), (8, 1), (9, 1)]
    assert decontamination.find_items(docs, items.limit(0)).count() == 0


def test_benchmark_items_are_found_with_words_inserted_and_deleted(spark):
    rng = random.Random(12)
    number = iter(range(2, 100))
    item = [w if i % 9 else str(next(number)) for i, w in enumerate(words(rng, 90))]
    changed = [str(int(w) + 50) if w.isdigit() else w for w in item]
    half = lambda one, other: " ".join(one[:45] + ["inserted"] + other[45:])
    repeated = item[:80] + item[:10]
    texts = {
        1: half(item, item), 2: half(changed, changed),
        3: " ".join(changed[:30] + ["one"] + changed[30:60] + ["two", "three"] + changed[60:]),
        4: " ".join(changed[:40] + changed[41:]), 5: " ".join(item[:30] + item[31:60] + item[62:]),
        6: " ".join(changed[45:] + words(rng, 200) + changed[:45]),
        7: half(changed, changed) + " " + " ".join(item[:60]),  # a longer piece with other values
        8: " ".join(repeated[:45] + ["inserted"] + changed[45:80] + changed[:10])}  # values became two
    docs = spark.createDataFrame([*texts.items()], DOCS)
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(repeated))], "item_id bigint, text string")
    found = {(r.item_id, r.doc_id) for r in decontamination.find_items(docs, items).collect()}
    assert {(1, i) for i in range(1, 8)} <= found and (2, 8) not in found


def test_new_words_reach_the_tokenizer_many_at_a_time(monkeypatch):
    definition, calls = tokenizer_file("word_bpe_49k.json"), []

    class Counted:
        def __init__(self, tokenizer):
            vars(self)["tokenizer"] = tokenizer

        def __setattr__(self, name, value):
            setattr(self.tokenizer, name, value)

        def __getattr__(self, name):
            found = getattr(self.tokenizer, name)
            return (lambda texts, **more: calls.extend(texts) or found(texts, **more)) if "batch" in name else found
    monkeypatch.setattr(token_files, "Tokenizer", SimpleNamespace(from_str=lambda d: Counted(Tokenizer.from_str(d))))
    # Made-up words; a few hold the mark, decomposed letters or a sigma.
    odd = ["\0", "a\0b", "\0\0é", "e\u0301t", "ΟΔΟΣ", "İx", "it's", "</w>", "\x1c\x85x", "x\n\ty", "日本。", "<|endoftext|>"]
    rng = random.Random(3)
    texts = [" ".join([*("".join(rng.choices("abcdeé'.,7", k=9)) for _ in range(400)), *odd]) for _ in range(10)]
    ids, sizes = token_files.word_encoder.__wrapped__(definition).encode(pa.array([*texts, "", "  "]))
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    expected = [library.encode(t, add_special_tokens=False).ids for t in [*texts, "", "  "]]
    assert ids.tolist() == [*itertools.chain.from_iterable(expected)] and sizes.tolist() == [*map(len, expected)]
    assert len(calls) < 200


def test_token_files_hold_the_tokenizers_ids(spark):
    definition = tokenizer_file("word_bpe_49k.json")
    rows = odd_docs(random.Random(6)) + [(500, "It's <|endoftext|> ΣΣ é  x")]
    path = fresh_folder(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame(rows, DOCS), definition, 1, path)
    found = token_files.read_tokens(spark, path)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    encode = lambda t: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    kept = sorted(found.collect(), key=lambda r: r.start)
    assert sorted((r.doc_id or -1, r.tokens) for r in kept) == sorted((i or -1, encode(t)) for i, t in rows)
    assert [r.start for r in kept] == [0, *itertools.accumulate(r.n_tokens for r in kept)][:-1]
    ids = [r.doc_id for r in kept if r.doc_id is not None]
    assert ids == sorted(ids)
    sums = {r.start: r.ids_crc32 for r in token_files.token_checksums(found).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in kept}


def ppm_brute_force(trained, text, order):
    """Log10 probability by walking the contexts symbol by symbol."""
    counts = collections.defaultdict(collections.Counter)
    symbols = lambda t: [257] * order + list(t.encode()) + [256]
    for t in trained:
        s = symbols(t)
        for i in range(order, len(s)):
            for k in range(order + 1):
                counts[tuple(s[i - k:i])][s[i]] += 1
    total, s = 0.0, symbols(text)
    for i in range(order, len(s)):
        ruled_out = set()
        for k in range(order, -1, -1):
            seen = {x: n for x, n in counts[tuple(s[i - k:i])].items() if x not in ruled_out}
            if s[i] in seen:
                total += math.log10((seen[s[i]] - 0.5) / sum(seen.values()))
                break
            if seen:
                total += math.log10(0.5 * len(seen) / sum(seen.values()))
                ruled_out |= set(seen)
        else:
            total -= math.log10(257 - len(ruled_out))
    return total


@pytest.mark.parametrize("order", [2, 5])
def test_scores_equal_brute_force(spark, order):
    rows = [(i, t, i is not None and i % 3 > 0) for i, t in odd_docs(random.Random(7)) if len(t or "") < 1000]
    docs = spark.createDataFrame(rows, DOCS + ", trained boolean")
    trained = [t or "" for _, t, use in rows if use]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", t.translate(lower)), None]
    counts = collections.Counter(w for t in trained for w in split(t))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((
        i or -1, len(split(t or "")), sum(counts[w] > 0 for w in split(t or "")),
        round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in split(t or "")), 5),
        round(ppm_brute_force(trained, t or "", order), 5)) for i, t, _ in rows)
    found = ppm.score_documents(docs, order, chunk_bytes=2000).collect()
    got = sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 5), round(r.score, 5)) for r in found)
    assert all(a == pytest.approx(b, abs=2e-5) for a, b in zip(got, expected, strict=True))
    assert {r.train_tokens for r in found} == {n}


def test_byte_tokens_equal_the_tiktoken_library(spark):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks),
                                special_tokens={})
    rng = random.Random(8)
    rows = odd_docs(rng) + [(600 + i, "".join(rng.choices("aeth \n\t'sll0.1é日x", k=80))) for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS).select("doc_id", "text", byte_bpe.encode_column("text", ranks).alias("ids"))
    both = docs.withColumn("both", byte_bpe.round_trip_column("text", ranks))
    for r in both.withColumn("back", byte_bpe.decode_column("ids", ranks)).collect():
        assert r.both.ids == r.ids and r.both.decoded == r.back
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_edits_change_the_encoding_near_them_only():
    encoder = byte_bpe.prefix_encoder(tokenizer_file("byte_bpe_multi_50k.tiktoken"), byte_bpe.SPLIT_PATTERN)
    text = "".join(words(random.Random(9), 600)).encode()
    piece = byte_bpe.EditableEncoding(encoder, text[:1000])
    piece.append(text[1000:])
    assert piece.ids() == byte_bpe.EditableEncoding(encoder, text).ids()
    looked_at = piece.replace(100, 103, b"xyzzy")
    assert piece.ids() == byte_bpe.EditableEncoding(encoder, text[:100] + b"xyzzy" + text[103:]).ids()
    assert looked_at < len(text) / 2


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plainly_valid(kind, match):
    number = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))]
        return 13 <= len(number) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(number) <= 15


def test_personal_data_equals_plain_patterns_and_more_is_learned(spark):
    # Made-up addresses, numbers and secrets.
    rng = random.Random(10)
    signs = ["a.b@c.de", "x@y", "u@v.w.x%q@r.st", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
             "4111111111111112", "+1 (212) 555-0100", "+12", "\U0001f600", "é", "-", "@", "+", ".", "0000.00.1.9"]
    rows = [(i, "".join(rng.choice(signs) + rng.choice(["", " ", "\n"]) for _ in range(12))) for i in range(150)]
    key = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    rows += [(200 + i, f"set token = {key()} now") for i in range(8)] + [(300, f"found {key()} here"), (301, None), (302, "")]
    rows += [(303, "8" * 30000), (304, "ab." * 9000), (None, "a@b.cd")]
    docs = spark.createDataFrame(rows, DOCS)
    learned = pii.learn_patterns(docs)
    assert "hex 32" in learned.shapes
    texts = dict(rows)
    for r in pii.find_spans(docs, learned).collect():
        text = texts[r.doc_id] or ""
        assert [tuple(s) for s in r.base] == [
            (kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if plainly_valid(kind, m[0])]
        if r.doc_id == 300:
            assert [tuple(s) for s in r.learned] == [("identifier", 6, 38)]
    clean = {r.doc_id: r.text for r in docs.select("doc_id", pii.redact(F.col("text"), learned).alias("text")).collect()}
    assert clean[300] == "found [identifier] here" and clean[301] is None and clean[302] == "" and clean[None] == "[email]"
    assert pii.learn_patterns(docs.limit(0)) == pii.LearnedPatterns()


def test_personal_data_in_a_text_with_many_matches(spark):
    # Made-up addresses and secrets.
    parts = [(f"é user{i}@mail.example ", f"token=ab{i:08d}zz ") for i in range(20_000)]
    docs = spark.createDataFrame([(1, "".join(a + b for a, b in parts))], DOCS)
    learned = pii.LearnedPatterns(cues=("token=",), shapes=("mixed 9",))
    found = pii.find_spans(docs, learned).first()
    emails, secrets, at = [], [], 0
    for a, b in parts:
        emails.append(("email", at + 2, at + len(a) - 1))
        secrets.append(("identifier", at + len(a) + 6, at + len(a) + len(b) - 1))
        at += len(a) + len(b)
    assert list(map(tuple, found.base)) == emails and list(map(tuple, found.learned)) == secrets
    clean = docs.select(pii.redact(F.col("text"), learned)).first()[0]
    assert clean == "é [email] token=[identifier] " * len(parts)


def test_patterns_are_learned_however_many_other_values_there_are(spark):
    # Made-up secrets among made-up build numbers.
    rng = random.Random(14)
    value = lambda n: "x1" + "".join(rng.choices("0123456789uvwxyz", k=n))
    rows = [(i, " ".join(f"build {value(12)}" for _ in range(100))) for i in range(60)]
    rows += [(100 + n, f"the token = {value(n)} is set") for n in (7, 9, 15, 18)]
    learned = pii.learn_patterns(spark.createDataFrame(rows, DOCS))
    assert "token = " in learned.cues and "build " not in learned.cues


def test_toxic_texts_are_recognised(spark):
    rng = random.Random(11)
    bad = "wretchling grumblefool nastwit".split()  # made-up insults
    rows = []
    for i in range(400):
        text = words(rng, 80)
        if i % 2:
            for w in bad:
                text.insert(rng.randrange(len(text)), w)
        rows.append((" ".join(text), i % 2))
    docs = spark.createDataFrame([*rows[:300], (None, 1), ("", 0), ("x", None)], "text string, toxic int")
    docs = docs.withColumn("doc_id", F.monotonically_increasing_id())
    model = toxicity.train(docs, docs)
    assert sum((model.score(t) >= 0.5) == label for t, label in rows[300:]) >= 95
    assert 0 <= model.score(None) == model.score("") < 0.5
    assert model.score(rows[0][0] * 300) < 0.5 <= model.score(rows[1][0] * 300)
    assert toxicity.train(docs.limit(0), docs).score("x") == 0.5
