"""Why the numbers of scheduled, guarantee-over and closed exchanges change
from one publication to the next, and a table that keeps them up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline import model
from copperline.functions.status import lifecycle_status
from copperline.operators.enrich import enrich_community
from copperline.operators.history import MergedTable

CHANGES = ("opening", "announced", "withdrawn", "by_time", "by_new_dates", "closing")


def _every_status(pubs: DataFrame, provinces: DataFrame) -> DataFrame:
    """All publications, communities and statuses: a few rows each."""
    statuses = F.explode(F.array(*map(F.lit, model.LIFECYCLE))).alias("status")
    return pubs.join(F.broadcast(provinces.select("community").distinct().select("community", statuses)))


def backlog_bridge(listed: DataFrame, provinces: DataFrame, pubs: DataFrame) -> DataFrame:
    """Per publication after the first, community and status, the codes in it
    before (``opening``) and after (``closing``), and what made the difference.

    Each code adds 1 to the status it comes to have and takes 1 from the one it
    had: first with its old dates as time goes on, then with its new dates.
    ``listed`` has one row per code and publication."""
    days = pubs.select("pub_seq", F.to_date("published_at").alias("day"))
    dates = F.struct("warranty_end", "closure_date")
    now = listed.select("pub_seq", "community", "miga_code", dates.alias("new"))
    before = listed.select((F.col("pub_seq") + 1).alias("pub_seq"), "community", "miga_code", dates.alias("old"))
    both = now.join(before, ["pub_seq", "community", "miga_code"], "full_outer").join(days, "pub_seq").join(
        days.select((F.col("pub_seq") + 1).alias("pub_seq"), F.col("day").alias("day_before")), "pub_seq")
    flat = both.select(
        "pub_seq", "community", "day", "day_before", F.col("old").isNotNull().alias("was"), F.col("new").isNotNull().alias("is"),
        *[F.col(f"{when}.{date}").alias(f"{when}_{date}") for when in ("old", "new") for date in ("closure_date", "warranty_end")])
    status = lambda when, day: lifecycle_status(f"{when}_closure_date", f"{when}_warranty_end", as_of_expr=day)
    had, aged, has = status("old", "day_before"), status("old", "day"), status("new", "day")
    stays = F.col("was") & F.col("is")
    entry = lambda given, label, change, n: F.when(given, F.struct(
        label.alias("status"), F.lit(change).alias("change"), F.lit(n).alias("n")))
    entries = F.array(
        entry(F.col("was"), had, "opening", 1), entry(F.col("is"), has, "closing", 1),
        entry(~F.col("is"), had, "withdrawn", 1), entry(~F.col("was"), has, "announced", 1),
        entry(stays, aged, "by_time", 1), entry(stays, had, "by_time", -1),
        entry(stays, has, "by_new_dates", 1), entry(stays, aged, "by_new_dates", -1))
    sums = flat.select("pub_seq", "community", F.inline(F.array_compact(entries))).groupBy(
        "pub_seq", "community", "status").agg(*[F.sum(F.when(F.col("change") == c, F.col("n"))).alias(c) for c in CHANGES])
    every = _every_status(pubs.where("pub_seq > 1").select("pub_seq", "url", "published_at"), provinces)
    return every.join(sums, ["pub_seq", "community", "status"], "left").select(
        "url", "published_at", "community", "status",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in CHANGES])


class BacklogTable(MergedTable):
    """Counts of listed codes by publication, community and status. Each
    publication is counted once, when it is merged; late ones fall into their
    place and repeated copies change nothing."""

    SCHEMA = "url string, community string, status string, n bigint"

    def __init__(self, spark: SparkSession, root: str, provinces: DataFrame):
        super().__init__(spark, root)
        self.provinces = provinces

    def _merged(self, listed: DataFrame) -> DataFrame:
        status = lifecycle_status(as_of_expr="CAST(published_at AS DATE)").alias("status")
        new = enrich_community(listed, self.provinces).groupBy("url", "community", status).agg(
            F.count(F.lit(1)).alias("n"))
        return self._rows().unionByName(new)

    def current(self) -> DataFrame:
        """``url, community, status, n`` of the latest publication."""
        latest = self._ledger().agg(F.max(F.struct("published_at", "url")).alias("l")).where("l is not null")
        every = _every_status(latest.select("l.url"), self.provinces)
        return every.join(self._rows(), ["url", "community", "status"], "left").select(
            "url", "community", "status", F.coalesce("n", F.lit(0)).alias("n"))
