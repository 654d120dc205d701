"""How the register changes from one publication to the next.

Input is the output of :func:`listings`: one row per publication and code,
holding the code's first line of that publication, so windows partitioned by
code hold at most one row per publication.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copperline.functions.status import lifecycle_status
from copperline.operators.ingest import valid_lines
from copperline.operators.publications import first_copies, first_line_per_code, lines_of
from copperline.session import read_or_empty

ADDED = "ADDED"
REMOVED = "REMOVED"
RESCHEDULED = "RESCHEDULED"

STATE_VALUES = ("exchange_name", "municipality", "province", "warranty_end", "closure_date")


def listings(lines: DataFrame, pubs: DataFrame) -> DataFrame:
    """Each code's first line in each publication of ``pubs`` (one row per
    publication, with the ``file_id`` of its first copy): the columns of
    ``pubs``, ``miga_code`` and the line's values."""
    firsts = first_line_per_code(valid_lines(lines_of(lines, pubs)), keys=("file_id",), values=STATE_VALUES)
    return firsts.join(pubs, "file_id")


def snapshot_diff(listed: DataFrame, pubs: DataFrame) -> DataFrame:
    """Codes added, removed or rescheduled between each publication and the
    previous one (by ``pub_seq``). A full outer join of each publication's
    codes with the previous publication's codes, keyed by (pub_seq, code)."""
    cur = listed.select("pub_seq", "miga_code",
                        F.col("warranty_end").alias("new_warranty_end"),
                        F.col("closure_date").alias("new_closure_date"),
                        F.lit(True).alias("_now"))
    prev = listed.select((F.col("pub_seq") + 1).alias("pub_seq"), "miga_code",
                         F.col("warranty_end").alias("old_warranty_end"),
                         F.col("closure_date").alias("old_closure_date"),
                         F.lit(True).alias("_before"))
    both = cur.join(prev, ["pub_seq", "miga_code"], "full_outer")
    change = (
        F.when(F.col("_before").isNull(), F.lit(ADDED))
        .when(F.col("_now").isNull(), F.lit(REMOVED))
        .when(~F.col("old_warranty_end").eqNullSafe(F.col("new_warranty_end"))
              | ~F.col("old_closure_date").eqNullSafe(F.col("new_closure_date")), F.lit(RESCHEDULED))
    )
    later = pubs.where(F.col("pub_seq") > 1).select("pub_seq", "url")
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .join(later, "pub_seq")
        .select("url", "miga_code", "change", "old_warranty_end", "new_warranty_end",
                "old_closure_date", "new_closure_date")
    )


def schedule_history(listed: DataFrame) -> DataFrame:
    """Versions of each code's (warranty_end, closure_date) pair: a new
    version starts whenever the pair differs from the previous listing of the
    code (null equal to null); gaps in listing do not end a version.
    ``listed_in`` holds the publications that list the version."""
    w = Window.partitionBy("miga_code").orderBy("published_at", "url")
    pair = F.struct("warranty_end", "closure_date")
    marked = listed.select("miga_code", "published_at", "url", "warranty_end", "closure_date",
                           (~F.lag(pair).over(w).eqNullSafe(pair)).cast("int").alias("_new"))
    versions = marked.withColumn("_version", F.sum("_new").over(w)).groupBy("miga_code", "_version").agg(
        F.min("published_at").alias("valid_from"),
        F.first("warranty_end").alias("warranty_end"), F.first("closure_date").alias("closure_date"),
        F.collect_list(F.struct("published_at", "url")).alias("listed_in"))
    following = F.lead("valid_from").over(Window.partitionBy("miga_code").orderBy("_version"))
    return versions.select("miga_code", "valid_from", following.alias("valid_to"),
                           "warranty_end", "closure_date", "listed_in")


def merge_into_history(history: DataFrame, listed: DataFrame) -> DataFrame:
    """Merge the listings of new publications into a schedule history. They
    may be older than merged ones: a late publication can split a version or
    move its start, which the publications in ``listed_in`` settle."""
    merged = history.select("miga_code", "warranty_end", "closure_date", F.inline("listed_in"))
    return schedule_history(merged.unionByName(listed.select(merged.columns)))


def reschedule_counts(history: DataFrame) -> DataFrame:
    """Per code: number of versions, reschedules (versions - 1), closure date
    of the first and last versions (nulls kept) and the shift in days."""
    agg = history.groupBy("miga_code").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("valid_from", "closure_date")).getField("closure_date").alias("first_closure_date"),
        F.max(F.struct("valid_from", "closure_date")).getField("closure_date").alias("last_closure_date"),
    )
    return agg.select(
        "miga_code", "versions", (F.col("versions") - 1).alias("reschedules"),
        "first_closure_date", "last_closure_date",
        F.datediff("last_closure_date", "first_closure_date").cast("bigint").alias("shift_days"),
    )


def status_transitions(listed: DataFrame) -> DataFrame:
    """Codes whose status differs between a publication and the one just
    before it, each as of its own date. Codes that only one of the two lists
    are left out."""
    w = Window.partitionBy("miga_code").orderBy("pub_seq")
    status = lifecycle_status(as_of_expr="CAST(published_at AS DATE)")
    steps = listed.withColumn("new_status", status).select(
        "url", "published_at", "miga_code", F.lag("new_status").over(w).alias("old_status"), "new_status",
        (F.lag("pub_seq").over(w) == F.col("pub_seq") - 1).alias("_next"))
    return steps.where(F.col("_next") & (F.col("old_status") != F.col("new_status"))).drop("_next")


def closure_date_survival(listed: DataFrame) -> DataFrame:
    """Per community, the share of announced closure dates that still stand
    after so many days (Kaplan-Meier estimate). A code counts from its first
    closure date until another one is published, or until it was last listed."""
    dated = F.when(F.col("closure_date").isNotNull(), F.struct("pub_seq", "published_at", "closure_date"))
    codes = listed.select("community", "miga_code", "published_at", dated.alias("_dated")).withColumn(
        "_start", F.min("_dated").over(Window.partitionBy("miga_code"))).where(F.col("_start").isNotNull())
    another = F.col("_dated.closure_date") != F.col("_start.closure_date")
    ages = codes.groupBy("community", "miga_code").agg(
        F.min("_start.published_at").alias("_from"), F.max("published_at").alias("_last"),
        F.min(F.when(another, F.col("_dated"))).alias("_moved"))
    age = F.datediff(F.coalesce("_moved.published_at", "_last"), "_from").cast("bigint")
    counts = ages.groupBy("community", age.alias("age_days")).agg(
        F.count(F.lit(1)).alias("_codes"), F.count("_moved").alias("moved"))
    by_age = Window.partitionBy("community").orderBy("age_days")
    at_risk = F.sum("_codes").over(by_age.rowsBetween(0, Window.unboundedFollowing))
    standing = F.product(1 - F.col("moved") / F.col("at_risk")).over(
        by_age.rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("at_risk", at_risk).where(F.col("moved") > 0).select(
        "community", "age_days", "at_risk", "moved", standing.alias("standing"))


def merge_into_state(state: DataFrame, listed: DataFrame) -> DataFrame:
    """Upsert the listings of new publications into a table with one row per
    code. The values are those of the last publication that lists the code,
    so publications may come in any order."""
    new = listed.select("miga_code", *STATE_VALUES, F.col("published_at").alias("first_published_at"),
                        F.col("published_at").alias("last_published_at"), F.col("url").alias("last_url"))
    last = ("last_published_at", "last_url", *STATE_VALUES)
    merged = state.unionByName(new).groupBy("miga_code").agg(
        F.min("first_published_at").alias("first_published_at"), F.max(F.struct(*last)).alias("_last"))
    return merged.select("miga_code", "first_published_at", "_last.*")


class MergedTable:
    """A table kept as immutable versions under ``root``: a merge takes all
    publications that are not in it yet, writes a new folder and then
    appends them to a ledger with that folder's path. Readers take the latest
    path, so a merge that stopped before its ledger entry leaves a folder
    nobody reads; nothing is overwritten or deleted. Merging publications
    already in the ledger changes nothing."""

    SCHEMA = ""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _ledger(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/ledger",
                             "url string, published_at timestamp_ntz, seq int, path string")

    def _latest(self):
        return self._ledger().agg(F.max(F.struct("seq", "path")).alias("v")).first().v

    def _rows(self) -> DataFrame:
        latest = self._latest()
        return self.spark.read.parquet(latest.path) if latest else self.spark.createDataFrame([], self.SCHEMA)

    def _merged(self, listed: DataFrame) -> DataFrame:
        raise NotImplementedError

    def merge(self, lines: DataFrame, files: DataFrame) -> bool:
        """Merge the publications of ``files`` that are new; returns whether
        there were any."""
        new = first_copies(files).join(self._ledger().select("url"), "url", "left_anti")
        if new.isEmpty():
            return False
        latest = self._latest()
        path = f"{self.root}/versions/{uuid.uuid4().hex}"
        self._merged(listings(lines, new)).write.parquet(path)
        # One file, so that the entries appear together.
        entries = new.select("url", "published_at", F.lit(latest.seq + 1 if latest else 1).alias("seq"),
                             F.lit(path).alias("path"))
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")
        return True


class HistoryTable(MergedTable):
    """The schedule history of every code; see :func:`merge_into_history`."""

    SCHEMA = ("miga_code bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, warranty_end date, "
              "closure_date date, listed_in array<struct<published_at: timestamp_ntz, url: string>>")

    def _merged(self, listed: DataFrame) -> DataFrame:
        return merge_into_history(self._rows(), listed)

    def history(self) -> DataFrame:
        return self._rows().drop("listed_in")


class CurrentStateTable(MergedTable):
    """One current row per exchange code; see :func:`merge_into_state`."""

    SCHEMA = ("miga_code bigint, exchange_name string, municipality string, province string, "
              "warranty_end date, closure_date date, first_published_at timestamp_ntz, "
              "last_published_at timestamp_ntz, last_url string")

    def _merged(self, listed: DataFrame) -> DataFrame:
        return merge_into_state(self._rows(), listed)

    def state(self) -> DataFrame:
        """All codes; ``listed_now`` tells whether the latest publication
        lists the code."""
        newest = self._ledger().agg(F.max(F.struct("published_at", "url")).alias("v")).first().v
        listed_now = F.coalesce(F.col("last_url") == F.lit(newest.url if newest else None), F.lit(False))
        return self._rows().select("miga_code", *STATE_VALUES, "first_published_at", "last_published_at",
                                   listed_now.alias("listed_now"))
