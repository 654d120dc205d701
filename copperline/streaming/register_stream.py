"""Register lines ingested as a stream of arriving files.

New line files dropped into an input folder are picked up by a file-source
stream. Two streaming queries share the source: one appends valid typed
lines to the register table (partitioned by file), the other appends
rejected lines to the quarantine. Each writes through Spark's file sink,
which commits every micro-batch exactly once against its checkpoint, so a
stopped and restarted run neither repeats nor skips a line, however the
arrivals were cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline import model
from copperline.operators.ingest import parse_lines, typed_columns
from copperline.sources.tables import SCHEMAS


class RegisterStream:
    """Streaming ingest of register line files under ``input_dir`` into
    ``out_root/register`` and ``out_root/quarantine``."""

    def __init__(self, spark: SparkSession, input_dir: str, out_root: str, files_per_batch: int = 64):
        self.spark = spark
        self.input_dir = input_dir
        self.root = out_root.rstrip("/")
        self.files_per_batch = files_per_batch

    def _source(self) -> DataFrame:
        return (self.spark.readStream.schema(SCHEMAS["register_lines"])
                .option("maxFilesPerTrigger", self.files_per_batch)
                .parquet(self.input_dir))

    def run_available(self) -> None:
        """Process every file that has arrived, then stop (a batch-style run
        that resumes from the checkpoints next time)."""
        parsed = parse_lines(self._source())
        valid = typed_columns(parsed.where(F.col("_reason").isNull()))
        rejected = parsed.where(F.col("_reason").isNotNull()).select(
            "line_id", "file_id", "line_no", F.col("_reason").alias("reason"),
            F.col("miga_code").alias("raw_code"), F.col("warranty_end").alias("raw_warranty_end"),
            F.col("closure_date").alias("raw_closure_date"))
        queries = [
            valid.writeStream.format("parquet").partitionBy("file_id")
            .option("path", f"{self.root}/register")
            .option("checkpointLocation", f"{self.root}/_checkpoints/register")
            .trigger(availableNow=True).start(),
            rejected.writeStream.format("parquet")
            .option("path", f"{self.root}/quarantine")
            .option("checkpointLocation", f"{self.root}/_checkpoints/quarantine")
            .trigger(availableNow=True).start(),
        ]
        for q in queries:
            q.awaitTermination()

    def register(self) -> DataFrame:
        """The typed register written so far (read through the sink's log,
        so files of unfinished batches are never seen)."""
        table = self.spark.read.parquet(f"{self.root}/register").select(*model.REGISTER_COLUMNS)
        return table.withColumn("file_id", F.col("file_id").cast("bigint"))  # folder names are read as int

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine")
