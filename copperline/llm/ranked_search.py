"""Ranked lexical search of a set of queries in all documents.

A document scores for each query term that it holds: the term's weight, which
falls with the number of documents that have it, times its impact, which grows
with its frequency in the document and falls with the document's length. To
spare most exact scores, the impacts of a document are folded into a sketch:
terms are hashed to a fixed number of places, and each place keeps the largest
impact. Looking a query's terms up there gives an upper bound of its score, for
many documents and queries in one matrix product. Documents are then scored
exactly in order of falling bounds, until no bound reaches the lowest score
that is still needed.

All figures are whole numbers but for the logarithm in the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copperline.llm.graph import shared_table
from copperline.llm.word_ids import runs

# Terms are the longest runs of other characters.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IMPACT = 1_000_000_000
FREQUENCY, LENGTH = 1000, 20  # how soon an impact is full, and what length does to it
LENGTH_SHARE = 50  # per cent of a document's length that counts against it
PLACES = 2048
# Distinct terms of the queries that are searched together, about.
BLOCK_TERMS = 100_000
DOCS_AT_ONCE = 2048
# One document in so many is searched first, to learn which scores are needed.
FIRST_LOOK = 32
COUNTED = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
SCORED = "query int, doc_id bigint, score bigint"


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of texts and the number of the text that each stands in."""
    spaced = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_TERMS, " ")
    lists = pc.split_pattern(pc.ascii_trim(spaced, " "), " ")
    terms = lists.flatten()
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    some = pc.not_equal(terms, "")
    return terms.filter(some), text[some.to_numpy(zero_copy_only=False)]


def _counted(vocabulary):
    """Documents with the number of their terms, and those of the vocabulary
    with how often they occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary.value, pa.string())
        for batch in (b.slice(*run) for b in batches for run in runs(b.column(1))):
            terms, text = split_terms(batch.column(1))
            coded = terms.dictionary_encode()
            number = pc.fill_null(pc.index_in(coded.dictionary, known), -1).to_numpy()
            term = number[coded.indices.to_numpy()] if len(number) else np.empty(0, np.int32)
            pairs, times = np.unique(text[term >= 0] * len(known) + term[term >= 0], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * max(1, len(known))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                     for values in (pairs % max(1, len(known)), times)]
            sizes = pa.array(np.bincount(text, minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, *lists], ["doc_id", "n_terms", "terms", "counts"])
    return count


@dataclass(frozen=True)
class Queries:
    """A block of queries: each one's terms, the terms' weights, the corpus's
    size in documents and terms, and the scores needed to be among the best."""

    terms: list[np.ndarray]
    weights: np.ndarray
    docs: int
    size: int
    best: int
    needed: np.ndarray
    places: int

    def impacts(self, n_terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * n_terms * self.docs // self.size
        return IMPACT * counts // (FREQUENCY * counts + LENGTH * length)

    def place(self, terms: np.ndarray) -> np.ndarray:
        """The place of each term in a sketch."""
        return (terms * 0x9E3779B1 >> 7) % self.places

    def lookups(self) -> np.ndarray:
        """For each place and query, the weights of the query's terms there."""
        found = np.zeros((self.places, len(self.terms)))
        for query, terms in enumerate(self.terms):
            np.add.at(found[:, query], self.place(terms), self.weights[terms])
        return found


def _scored(queries):
    """The best documents of this task for each query."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        lookups, weight = asked.lookups(), np.zeros(len(asked.weights), np.int64)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in asked.terms]
        needed = np.maximum(asked.needed, 1)
        for batch in (b.slice(i, DOCS_AT_ONCE) for b in batches for i in range(0, b.num_rows, DOCS_AT_ONCE)):
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            lists = batch.column("terms")
            edges = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
            terms = lists.flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(docs)), np.diff(edges))
            impact = asked.impacts(batch.column("n_terms").to_numpy()[row],
                                   batch.column("counts").flatten().to_numpy().astype(np.int64))
            sketches = np.zeros((len(docs), asked.places))
            rising = np.argsort(impact, kind="stable")  # of several values for one place, the last stays
            sketches[row[rising], asked.place(terms[rising])] = impact[rising]
            bounds = sketches @ lookups
            for query in np.flatnonzero((bounds >= needed).any(0)).tolist():
                falling = np.argsort(-bounds[:, query], kind="stable")
                weight[asked.terms[query]] = asked.weights[asked.terms[query]]
                at, step = 0, asked.best
                while at < len(falling) and bounds[falling[at], query] >= needed[query]:
                    some = falling[at:at + step]
                    some = some[bounds[some, query] >= needed[query]]
                    sizes = edges[some + 1] - edges[some]
                    ends = np.cumsum(sizes)
                    entry = np.arange(ends[-1]) + np.repeat(edges[some] - ends + sizes, sizes)
                    sums = np.append(0, np.cumsum(weight[terms[entry]] * impact[entry]))
                    exact = sums[ends] - sums[ends - sizes]
                    good = exact >= needed[query]
                    ids, scores = (np.append(a, b[good]) for a, b in zip(best[query], (docs[some], exact)))
                    first = np.lexsort((ids, -scores))[:asked.best]
                    best[query] = ids[first], scores[first]
                    if len(first) == asked.best:
                        needed[query] = max(needed[query], scores[first[-1]])
                    at, step = at + step, step * 2
                weight[asked.terms[query]] = 0
        sizes = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), sizes).astype(np.int32)),
            *(pa.array(np.concatenate([np.empty(0, np.int64), *column])) for column in (zip(*best) if best else ((), ())))
        ], ["query", "doc_id", "score"])
    return score


def _first(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search_block(docs: DataFrame, asked: list[tuple], best: int, places: int) -> DataFrame:
    spark = docs.sparkSession
    terms, query = split_terms(pa.array([text for _, text in asked], pa.string()))
    vocabulary = sorted(set(terms.to_pylist()))
    number = {term: i for i, term in enumerate(vocabulary)}
    wanted: list[set[int]] = [set() for _ in asked]
    for term, q in zip(terms.to_pylist(), query.tolist()):
        wanted[q].add(number[term])
    counted = shared_table(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        _counted(spark.sparkContext.broadcast(vocabulary)), COUNTED), "counted-terms")
    size = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    # At most one row for each term of the queries.
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * size[0] + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    queries = Queries([np.array(sorted(w), np.int64) for w in wanted], weights, size[0], max(1, size[1]), best,
                      np.ones(len(asked), np.int64), places)
    search = lambda rows, q: rows.mapInArrow(_scored(spark.sparkContext.broadcast(q)), SCORED)
    # The scores that the best of some documents have are needed among all, too.
    part = search(counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_LOOK)) == 0), queries)
    needed = np.ones(len(asked), np.int64)
    for q, score in _first(part, best).where(F.col("rank") == best).select("query", "score").collect():
        needed[q] = score
    found = _first(search(counted, Queries(**{**vars(queries), "needed": needed})), best)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(asked)], "query int, item_id bigint")
    return found.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, best: int = 50, places: int = PLACES,
           block_terms: int = BLOCK_TERMS) -> DataFrame:
    """For each of ``items (item_id, text)``, the ``best`` documents of
    ``doc_id, text`` with a score above 0: ``item_id, rank, doc_id, score``,
    equal scores in order of ``doc_id``.

    Terms are runs of ASCII letters and digits and all characters beyond ASCII;
    A to Z are lower-cased. Null texts have none. Repeated rows of an item
    count once, an ``item_id`` with several texts is searched for each, and
    repeated documents are all ranked. Documents without ``doc_id`` cannot be
    named and are left out. No documents or items give no rows.

    Items are searched in blocks of about ``block_terms`` terms, whose number
    grows with the items; each block reads all documents. Sketches of more
    ``places`` need more memory and fewer exact scores."""
    spark = docs.sparkSession
    asked = items.select("item_id", "text").distinct()
    size = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // (6 * block_terms)
    found = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            found = found.union(_search_block(docs, sorted(map(tuple, rows), key=repr), best, places))
    return found
