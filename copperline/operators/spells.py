"""What the dashboard showed over time: for how long each exchange had one
status, and when codes that searchers missed came to be listed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copperline import model
from copperline.operators.joins import lookup_join
from copperline.operators.publications import first_copies
from copperline.session import read_or_empty


def days_in_force(files: DataFrame, until: dt.date) -> DataFrame:
    """``file_id, from_day, to_day``: the days, both included, on which each
    publication was the latest one. Of those published on one day only the
    last counts. One row per publication, so one task can order them."""
    days = first_copies(files).withColumn("from_day", F.to_date("published_at")).where(F.col("from_day") <= F.lit(until))
    last = days.groupBy("from_day").agg(F.max(F.struct("published_at", "url", "file_id")).alias("_last"))
    following = F.lead("from_day").over(Window.orderBy("from_day"))
    return last.select("_last.file_id", "from_day", F.coalesce(F.date_sub(following, 1), F.lit(until)).alias("to_day"))


def status_spells(listed: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a code was shown with one status:
    ``miga_code, first_day, last_day, status, days``.

    ``listed`` has each code's dates in each publication, with the days that
    the publication was in force. These days are cut where the guarantee ends
    and where the exchange closes; pieces that follow each other with the same
    status are then joined. Days never become rows."""
    after = F.date_add("to_day", 1)
    closed = F.greatest("from_day", F.coalesce("closure_date", after))
    over = F.least(closed, F.greatest("from_day", F.coalesce("warranty_end", after)))
    piece = lambda status, first, end: F.struct(
        F.lit(status).alias("status"), first.alias("first_day"), F.least(F.date_sub(end, 1), "to_day").alias("last_day"))
    pieces = F.array(
        piece(model.SCHEDULED, F.col("from_day"), over), piece(model.WARRANTY_ENDED, over, closed),
        piece(model.CLOSED, closed, after))
    cut = listed.select("miga_code", F.inline(pieces)).where("first_day <= last_day")
    # A code has at most three rows for each publication.
    in_time = Window.partitionBy("miga_code").orderBy("first_day")
    goes_on = (F.lag("status").over(in_time) == F.col("status")) & (
        F.date_add(F.lag("last_day").over(in_time), 1) == F.col("first_day"))
    marked = cut.withColumn("_new", F.when(goes_on, 0).otherwise(1))
    return marked.withColumn("_spell", F.sum("_new").over(in_time)).groupBy("miga_code", "_spell").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.first("status").alias("status"),
    ).select("miga_code", "first_day", "last_day", "status",
             (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("days"))


def listing_runs(listed: DataFrame, pubs: DataFrame) -> DataFrame:
    """``miga_code, runs``: the runs of publications (numbered ``pub_seq``) that
    list a code without a gap, in order. Each run has ``published_at``, ``url``
    and ``closure_date`` of its first listing, and ``ended_at``, when the first
    publication without the code appeared. Exchanges rarely leave the register
    and return, so a code has few runs."""
    by_code = Window.partitionBy("miga_code").orderBy("pub_seq")
    starts = listed.withColumn("_new", F.coalesce(
        F.lag("pub_seq").over(by_code) != F.col("pub_seq") - 1, F.lit(True)).cast("int"))
    runs = starts.withColumn("_run", F.sum("_new").over(by_code)).groupBy("miga_code", "_run").agg(
        F.min(F.struct("pub_seq", "published_at", "url", "closure_date")).alias("_first"),
        (F.max("pub_seq") + 1).alias("pub_seq"))
    ends = pubs.select("pub_seq", F.col("published_at").alias("ended_at"))
    return runs.join(ends, "pub_seq", "left").groupBy("miga_code").agg(F.sort_array(F.collect_list(
        F.struct("_first.published_at", "_first.url", "_first.closure_date", "ended_at"))).alias("runs"))


def listing_alerts(validated: DataFrame, runs: DataFrame) -> DataFrame:
    """Searches for codes that were not listed when asked for, with the next
    publication that lists them. One row per such ``request_id``."""
    asked = validated.where(F.col("validity") == model.VALID).select("request_id", "miga_code", "requested_at")
    found = lookup_join(asked, runs, "miga_code").where("runs is not null")
    shown = F.exists("runs", lambda run: (run["published_at"] <= F.col("requested_at")) & F.coalesce(
        run["ended_at"] > F.col("requested_at"), F.lit(True)))
    later = F.filter("runs", lambda run: run["published_at"] > F.col("requested_at"))
    alerts = found.where(~shown).withColumn("_next", F.get(later, F.lit(0))).where("_next is not null")
    return alerts.select(
        "request_id", "miga_code", "requested_at", "_next.url", "_next.published_at", "_next.closure_date",
        F.datediff("_next.published_at", "requested_at").cast("bigint").alias("wait_days"))


class AlertTable:
    """Alerts sent so far, kept under ``root``. A run adds those of requests
    without one. If it stops half-way, the alerts that it has written stay and
    the next run adds the others."""

    SCHEMA = ("request_id bigint, miga_code bigint, requested_at timestamp_ntz, url string, "
              "published_at timestamp_ntz, closure_date date, wait_days bigint")

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/alerts"

    def alerts(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.SCHEMA)

    def add(self, alerts: DataFrame) -> None:
        new = alerts.join(self.alerts().select("request_id"), "request_id", "left_anti")
        new.write.mode("append").parquet(self.path)
