"""Receipts for downloads: which archived file each successful one became.

Download attempts and archived files arrive as two streams, either first. A
stream-stream join notes every file that fits an attempt in a table of matches,
and the successful attempts go to a table of their own. File sinks commit each
micro-batch exactly once, so a restart neither repeats nor loses a row. An
attempt's receipt names the earliest of its matches; one without a match shows
a download that never reached the archive, or has not yet.

One address may get most of the attempts, so the join's key holds the hour of
the download, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline.sources.tables import SCHEMAS
from copperline.streaming.lookup_stream import STATE_STORE

ANSWERED = 200


def hour(time: Column) -> Column:
    return F.substring(time.cast("string"), 1, 13)


def answered(attempts: DataFrame) -> DataFrame:
    return attempts.where(F.col("http_status") == ANSWERED).select("attempt_id", "url", "attempted_at")


def matches(attempts: DataFrame, files: DataFrame, most_late: str | None = None) -> DataFrame:
    """``attempt_id, file_id, landed_at`` of every file that a successful
    attempt may have become: same address, fetched within the next hour and
    landed within 90 days. Takes batches or streams.

    The streams' state keeps all records, so that they may come in any order.
    With ``most_late`` (such as ``"30 days"``), it forgets what is older than
    the matches still to come, and records that are later than that are lost."""
    tried = answered(attempts).withColumn("_clock", F.col("attempted_at").cast("timestamp"))
    landed = files.select("file_id", F.col("url").alias("_url"), "fetched_at", "landed_at",
                          F.col("landed_at").cast("timestamp").alias("_landed"))
    if most_late:
        tried, landed = tried.withWatermark("_clock", most_late), landed.withWatermark("_landed", most_late)
    tried = tried.withColumn("_hour", F.explode(F.array_distinct(F.array(
        hour(F.col("attempted_at")), hour(F.expr("attempted_at + INTERVAL 1 HOUR"))))))
    fits = F.expr("""url = _url AND fetched_at BETWEEN attempted_at AND attempted_at + INTERVAL 1 HOUR
        AND landed_at BETWEEN attempted_at AND attempted_at + INTERVAL 90 DAYS""")
    # The same span with a day to spare, on the columns that the state is kept by.
    if most_late:
        fits &= F.expr("_landed BETWEEN _clock - INTERVAL 1 DAY AND _clock + INTERVAL 91 DAYS")
    return tried.join(landed, (F.col("_hour") == hour(F.col("fetched_at"))) & fits).select(
        "attempt_id", "file_id", "landed_at")


def receipts(attempts: DataFrame, found: DataFrame) -> DataFrame:
    """One row per successful attempt with the match that landed first, and
    the whole seconds it took; nulls where there is none."""
    first = found.groupBy("attempt_id").agg(F.min(F.struct("landed_at", "file_id")).alias("_first"))
    seconds = F.floor(F.timestamp_diff("MICROSECOND", "attempted_at", "landed_at") / 1_000_000)
    return attempts.join(first, "attempt_id", "left").select(
        "attempt_id", "url", "attempted_at", "_first.file_id", "_first.landed_at").withColumn(
        "wait_seconds", seconds.cast("bigint"))


class ReceiptStream:
    """Receipts under ``out_root`` for the attempts and files that arrive as
    Parquet in two folders."""

    def __init__(self, spark: SparkSession, attempts_dir: str, files_dir: str, out_root: str,
                 most_late: str | None = None, files_per_batch: int = 64):
        self.spark = spark
        self.folders = {"load_attempts": attempts_dir, "register_files": files_dir}
        self.root = out_root.rstrip("/")
        self.most_late = most_late
        self.files_per_batch = files_per_batch

    def _arriving(self, table: str) -> DataFrame:
        return (self.spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", self.files_per_batch)
                .parquet(self.folders[table]))

    def run_available(self) -> None:
        """Take in what has arrived, then stop; the next run goes on from there."""
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        attempts = self._arriving("load_attempts")
        tables = {"answered": answered(attempts),
                  "matches": matches(attempts, self._arriving("register_files"), self.most_late)}
        running = [
            table.writeStream.format("parquet").option("path", f"{self.root}/{name}")
            .option("checkpointLocation", f"{self.root}/_checkpoints/{name}").trigger(availableNow=True).start()
            for name, table in tables.items()]
        for query in running:
            query.awaitTermination()

    def receipts(self) -> DataFrame:
        return receipts(*[self.spark.read.parquet(f"{self.root}/{name}") for name in ("answered", "matches")])
