"""Language identification by multinomial naive Bayes over hashed character
n-grams.

Training counts n-grams per language over all labelled documents; the counts
are summed by Spark, so only one matrix of ``languages x buckets`` reaches
the driver. It is sent to every executor once, and texts are scored in
batches with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
BUCKET_BITS = 16
LONGEST_GRAM = 3
# Characters scored at once; bounds the memory of a task.
CHARS_AT_ONCE = 1 << 18
# A text's evidence counts as that of so many n-grams at most, since
# overlapping n-grams are not independent.
EVIDENCE_GRAMS = 60
SMOOTHING = 0.5


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the text's character n-grams, lower-cased, for the
    lengths 1 to ``LONGEST_GRAM``; white space and case carry no signal."""
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = text[max(0, start - LONGEST_GRAM + 1):start + CHARS_AT_ONCE].lower()
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        fresh = min(start, LONGEST_GRAM - 1)  # already seen in the part before
        mixed = np.zeros(len(chars), np.uint64)
        for n in range(1, LONGEST_GRAM + 1):
            if len(chars) < n:
                break
            mixed = (mixed[:len(chars) - n + 1] * np.uint64(0x100000001B3)) ^ chars[n - 1:]
            hashed = (mixed + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            yield (hashed[max(0, fresh - n + 1):] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, and the log-probability of each
    n-gram bucket (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_probability: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability. A text
        without letters is ``und`` with score 1."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 1.0 if self.languages else 0.0
        grams, total = 0, np.zeros(len(self.languages))
        for buckets in gram_buckets(text):
            used, times = np.unique(buckets, return_counts=True) if len(buckets) > 4096 else (buckets, None)
            rows = self.log_probability[used]
            total += rows.sum(0) if times is None else times @ rows
            grams += len(buckets)
        total *= min(1.0, EVIDENCE_GRAMS / grams)
        likely = np.exp(total - total.max())
        best = int(likely.argmax())
        return self.languages[best], float(likely[best] / likely.sum())


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total = found.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            for buckets in gram_buckets(text):
                np.add.at(total, buckets, 1)
    for lang, total in found.items():
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
            ["lang", "bucket", "n"])


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``lang, text``; rows with a null in either are skipped.
    Documents of all languages count alike, whatever their number."""
    usable = labelled.select("lang", "text").where("lang is not null and text is not null")
    counts = usable.mapInArrow(_counts, "lang string, bucket bigint, n bigint")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(rows["lang"].unique()))
    table = np.full((1 << BUCKET_BITS, len(languages)), SMOOTHING)
    column = {lang: i for i, lang in enumerate(languages)}
    table[rows["bucket"].to_numpy(np.int64), rows["lang"].map(column).to_numpy(np.int64)] += rows["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(0)))


def language_column(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """A struct ``(lang string, score double)`` predicted from ``text`` alone."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score"]).astype({"lang": "object", "score": "float64"})
    return predict(text)
