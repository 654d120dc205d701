"""Toxic text by compression distance.

One zstandard dictionary is trained on ordinary and one on toxic text. Short
windows of a text are compressed with the ordinary dictionary alone and with
the toxic one in front of it: both know ordinary language equally well, so only
toxic language gets shorter. How much is saved becomes a probability by a
threshold curve, fitted on labelled documents that no dictionary was made of.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline.llm.graph import shared_table

# Labelled documents of each class that are learned from, and pieces of them
# that the dictionaries are trained on.
SAMPLE_DOCS = 3000
SAMPLE_PIECES = 60_000
PIECE = 200
WINDOW = 100
OVERLAP = 20
# The ordinary dictionary must know what is common in toxic texts, too. The
# toxic one is made of short phrases and has room for what is typical of them.
ORDINARY_BYTES = 256 << 10
TOXIC_BYTES = 4 << 10
LEVEL = 9
CLEAR_SAVING = 3
FIT_STEPS = 400
FEATURES = 5


def windows(text: str | None) -> list[bytes]:
    """Overlapping windows of the lower-cased text, so that a phrase at a
    border is whole in one of them."""
    data = (text or "").lower().encode("utf-8", "replace")
    return [data[i:i + WINDOW] for i in range(0, max(1, len(data) - OVERLAP), WINDOW - OVERLAP)]


@lru_cache(maxsize=4)
def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor that has seen ``content``, kept for later batches."""
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=False, write_content_size=False)


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries and the weights of the threshold curve."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = (0.0,) * FEATURES

    def features(self, text: str | None) -> tuple[float, ...]:
        """Bytes saved by the toxic dictionary: in all, per window and most in
        one window, and the share of windows with a clear saving."""
        plain, toxic = compressor(self.ordinary).compress, compressor(self.toxic + self.ordinary).compress
        saved = [len(plain(w)) - len(toxic(w)) for w in windows(text)]
        clear = sum(s >= CLEAR_SAVING for s in saved) / len(saved)
        return 1.0, math.log1p(max(0, sum(saved))), sum(saved) / len(saved), float(max(saved)), clear

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, self.features(text)), -30, 30))))


def _dictionary(samples: list[bytes], size: int, **options: int) -> bytes:
    """Content of a zstandard dictionary of the samples; if they are too few
    to train one, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples, **options).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, slightly regularised."""
    w = np.zeros(x.shape[1])
    for _ in range(FIT_STEPS):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn from ``doc_id, text`` and ``doc_id, toxic`` (1 or 0; other labels
    and null or empty texts are skipped), using at most ``sample_docs``
    different texts of each class, whole and of any length, chosen by their
    hash. Two thirds of them make the dictionaries, from ``SAMPLE_PIECES``
    pieces of each class; the others make the threshold curve, on executors.
    Without documents of both classes every score is 0.5."""
    usable = docs.where(F.length("text") > 0).select("doc_id", "text", F.xxhash64("text").alias("h"))
    # Hashes settle the sample, so that only its own texts are moved.
    marked = shared_table(usable.select("doc_id", "h").join(
        labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id").groupBy("toxic", "h").agg(
            F.count(F.lit(1)).alias("n")), "labelled-texts")
    sizes = dict(marked.groupBy("toxic").agg(F.sum("n")).collect())
    if len(sizes) < 2:
        return ToxicityModel(b" " * 8, b" " * 8)
    chosen = [[r["h"] for r in marked.where(F.col("toxic") == label).orderBy("h").limit(sample_docs).collect()]
              for label in (0, 1)]
    made, held = [[h for i, h in enumerate(x) if i % 3] or x for x in chosen], [x[::3] for x in chosen]

    def pieces(hashes: list[int]) -> list[bytes]:
        texts = usable.where(F.col("h").isin(hashes)).groupBy("h").agg(F.lower(F.min("text")).alias("text"))
        starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / PIECE).cast("int"))
        cut = texts.select(F.explode(F.transform(starts, lambda i: F.substring("text", i * PIECE + 1, F.lit(PIECE)))).alias("p"))
        return [r["p"].encode("utf-8", "replace") for r in cut.orderBy(F.xxhash64("p"), "p").limit(SAMPLE_PIECES).collect()]

    model = ToxicityModel(_dictionary(pieces(made[0]), ORDINARY_BYTES, k=200, d=8),
                          _dictionary(pieces(made[1]), TOXIC_BYTES, k=12, d=6))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(shared.value.features(text)))
    x, y = [], []
    for label, hashes in enumerate(held):
        texts = usable.where(F.col("h").isin(hashes)).groupBy("h").agg(F.min("text").alias("text"))
        x += sorted(r["f"] for r in texts.select(features("text").alias("f")).collect())
        y += [float(label)] * (len(x) - len(y))
    weights = _fit(np.array(x), np.array(y))
    # Both classes were sampled alike; their real sizes move the curve.
    shift = math.log(sizes[1] / sizes[0]) - math.log(len(held[1]) / len(held[0]))
    return ToxicityModel(model.ordinary, model.toxic, (weights[0] + shift, *weights[1:]))


def toxicity_column(spark: SparkSession, model: ToxicityModel, text: str | Column) -> Column:
    """The probability, from ``text`` alone, that it is toxic. Empty and null
    texts get the score of a text that nothing is saved on."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")
    return score(text)
