"""Search requests answered as they arrive.

Requests stream in from a file-source folder. A request delivered twice is
answered once: ``dropDuplicates("request_id")`` keeps the ids seen so far in
the query's state store (RocksDB, so it may outgrow memory), which lives in
the checkpoint and survives restarts. Each request is validated and joined,
as a stream-static join, to the record cards of the register in force,
written once as a table before the stream starts. Answers go to a Parquet
file sink, which commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline import model
from copperline.functions.codes import code_validity
from copperline.operators.search import CARD_FIELDS
from copperline.sources.tables import SCHEMAS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Tasks that one code's requests are spread over, if the cards are too large to
# broadcast; each card is copied as often.
SPREAD = 16


def answer(requests: DataFrame, cards: DataFrame, spread: int = SPREAD) -> DataFrame:
    """Outcome and card fields of distinct non-empty requests (batch or
    stream). ``cards`` is the static record-card table keyed by code."""
    typed = requests.where(F.col("code_text").isNotNull() & (F.col("code_text") != F.lit("")))
    distinct = typed.dropDuplicates(["request_id"])
    code, validity = code_validity("code_text")
    validated = distinct.select("request_id", "requested_at", code.alias("miga_code"), validity.alias("validity"))
    keyed = validated.withColumn("_key", F.when(F.col("validity") == F.lit(model.VALID), F.col("miga_code"))).withColumn(
        "_part", F.pmod(F.xxhash64("request_id"), F.lit(spread)).cast("int"))
    card_side = cards.select(F.col("miga_code").alias("_key"), *CARD_FIELDS, F.lit(True).alias("_found"),
                             F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_part"))
    joined = keyed.join(card_side, ["_key", "_part"], "left")
    outcome = (F.when(F.col("validity") != F.lit(model.VALID), F.col("validity"))
               .when(F.col("_found"), F.lit(model.FOUND)).otherwise(F.lit(model.NOT_FOUND)))
    return joined.select("request_id", outcome.alias("outcome"), *CARD_FIELDS)


class LookupStream:
    """Answers requests arriving under ``input_dir`` into ``out_root/answers``."""

    def __init__(self, spark: SparkSession, input_dir: str, cards_path: str, out_root: str,
                 files_per_batch: int = 16):
        self.spark = spark
        self.input_dir = input_dir
        self.cards_path = cards_path
        self.root = out_root.rstrip("/")
        self.files_per_batch = files_per_batch

    @staticmethod
    def write_cards(cards: DataFrame, path: str) -> None:
        """Write the record cards the stream joins against."""
        cards.write.parquet(path)

    def run_available(self) -> None:
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        source = (self.spark.readStream.schema(SCHEMAS["code_requests"])
                  .option("maxFilesPerTrigger", self.files_per_batch)
                  .parquet(self.input_dir))
        cards = self.spark.read.parquet(self.cards_path)
        q = (answer(source, cards).writeStream.format("parquet")
             .option("path", f"{self.root}/answers")
             .option("checkpointLocation", f"{self.root}/_checkpoints/answers")
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def answers(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/answers")
