"""Parse landed register lines into typed rows and route invalid ones to
quarantine.

One set of rules serves every job that reads parsed lines:

* ``miga_code``: trimmed optional sign and ASCII digits within signed 64-bit
  range; anything else rejects the line with ``BAD_CODE``.
* ``warranty_end`` / ``closure_date``: null or blank gives null; otherwise a
  real ``d/m/yyyy`` date or the line is rejected (``BAD_WARRANTY_END``,
  ``BAD_CLOSURE_DATE``).
* Text columns are kept exactly as given.

Rejections report the first failed rule in that order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline import model
from copperline.functions.codes import parse_code_sql
from copperline.functions.dates import day_first_date_sql, is_blank_sql
from copperline.session import ensure_dir, read_or_empty

TEXT_COLUMNS = ("exchange_name", "municipality", "province", "remarks")


def parse_lines(raw: DataFrame) -> DataFrame:
    """Add typed values, per-field validity flags and the rejection reason.

    Adds ``_code``, ``_warranty``, ``_closure`` (typed), ``_warranty_ok``,
    ``_closure_ok`` and ``_reason`` (null for a valid line) to the raw columns.
    """
    parsed = raw.selectExpr(
        "*",
        f"{parse_code_sql('miga_code')} AS _code",
        f"{day_first_date_sql('warranty_end')} AS _warranty",
        f"{day_first_date_sql('closure_date')} AS _closure",
    )
    return parsed.selectExpr(
        "*",
        f"_warranty IS NOT NULL OR {is_blank_sql('warranty_end')} AS _warranty_ok",
        f"_closure IS NOT NULL OR {is_blank_sql('closure_date')} AS _closure_ok",
        f"""CASE WHEN _code IS NULL THEN '{model.BAD_CODE}'
                 WHEN NOT (_warranty IS NOT NULL OR {is_blank_sql('warranty_end')}) THEN '{model.BAD_WARRANTY_END}'
                 WHEN NOT (_closure IS NOT NULL OR {is_blank_sql('closure_date')}) THEN '{model.BAD_CLOSURE_DATE}'
            END AS _reason""",
    )


def typed_columns(parsed: DataFrame, keep=()) -> DataFrame:
    """The typed register columns of parsed lines, plus the ``keep`` columns."""
    return parsed.select(
        "line_id", "file_id", "line_no",
        F.col("_code").alias("miga_code"),
        "exchange_name", "municipality", "province",
        F.col("_warranty").alias("warranty_end"),
        F.col("_closure").alias("closure_date"),
        "remarks",
        *keep,
    )


def valid_lines(raw: DataFrame, keep=()) -> DataFrame:
    """Typed rows of every line that passes all checks, plus the ``keep``
    columns of ``raw``."""
    parsed = parse_lines(raw)
    return typed_columns(parsed.where(F.col("_reason").isNull()), keep)


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """One row per rejected line with its first failed rule and raw texts."""
    parsed = parse_lines(raw)
    return parsed.where(F.col("_reason").isNotNull()).select(
        "line_id", "file_id", "line_no",
        F.col("_reason").alias("reason"),
        F.col("miga_code").alias("raw_code"),
        F.col("warranty_end").alias("raw_warranty_end"),
        F.col("closure_date").alias("raw_closure_date"),
    )


def parsed_dates(raw: DataFrame) -> DataFrame:
    """Both dates of every line with a flag saying whether each parsed."""
    parsed = parse_lines(raw)
    return parsed.select(
        "line_id",
        F.col("_warranty").alias("warranty_end"),
        F.col("_closure").alias("closure_date"),
        F.col("_warranty_ok").alias("warranty_ok"),
        F.col("_closure_ok").alias("closure_ok"),
    )


class RegisterStore:
    """The typed register table and its quarantine, written by file.

    Each ingest run writes its files' lines into a new run folder
    (``register/run=<id>/file_id=<file>/``, and likewise for the quarantine),
    then appends ``(file_id, run)`` to a ledger. Readers only see runs the
    ledger lists, so a run that stopped part-way leaves files nobody reads,
    and repeating it writes a new run: no line is added twice or lost, and
    nothing is ever overwritten or deleted. Files already in the ledger are
    skipped.
    """

    TYPED_SCHEMA = ("line_id bigint, file_id bigint, line_no bigint, miga_code bigint, exchange_name string, "
                    "municipality string, province string, warranty_end date, closure_date date, remarks string")
    QUARANTINE_SCHEMA = ("line_id bigint, file_id bigint, line_no bigint, reason string, raw_code string, "
                         "raw_warranty_end string, raw_closure_date string")

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.typed_path = f"{self.root}/register"
        self.quarantine_path = f"{self.root}/quarantine"
        self.ledger_path = f"{self.root}/ingested_files"

    def ledger(self) -> DataFrame:
        """``file_id, run`` of every committed file."""
        return read_or_empty(self.spark, self.ledger_path, "file_id bigint, run string")

    def ingested_files(self) -> DataFrame:
        return self.ledger().select("file_id").distinct()

    def ingest(self, raw: DataFrame) -> int:
        """Ingest every file of ``raw`` not yet in the ledger; returns the
        number of files ingested."""
        ensure_dir(self.root)
        pending = raw.join(self.ingested_files(), "file_id", "left_anti")
        pending_files = pending.select("file_id").distinct().cache()
        n_files = pending_files.count()
        if n_files == 0:
            pending_files.unpersist()
            return 0
        run = "r" + uuid.uuid4().hex[:16]
        parsed = parse_lines(pending)
        # Range partitioning on (file, line) keeps a small file in one task
        # and splits a large one over several, instead of one task per file.
        (typed_columns(parsed.where(F.col("_reason").isNull()))
         .repartitionByRange("file_id", "line_no")
         .write.partitionBy("file_id").parquet(f"{self.typed_path}/run={run}"))
        (parsed.where(F.col("_reason").isNotNull()).select(
            "line_id", "file_id", "line_no",
            F.col("_reason").alias("reason"),
            F.col("miga_code").alias("raw_code"),
            F.col("warranty_end").alias("raw_warranty_end"),
            F.col("closure_date").alias("raw_closure_date"),
        ).repartitionByRange("file_id", "line_no")
         .write.partitionBy("file_id").parquet(f"{self.quarantine_path}/run={run}"))
        pending_files.withColumn("run", F.lit(run)).write.mode("append").parquet(self.ledger_path)
        pending_files.unpersist()
        return n_files

    def _committed(self, path: str, schema: str, columns) -> DataFrame:
        table = read_or_empty(self.spark, path, schema + ", run string")
        return table.join(self.ledger(), ["file_id", "run"], "left_semi").select(*columns)

    def register(self) -> DataFrame:
        """The typed register of committed runs, columns in their usual order."""
        return self._committed(self.typed_path, self.TYPED_SCHEMA, model.REGISTER_COLUMNS)

    def register_file(self, file_id: int) -> DataFrame:
        """The typed lines of one file, read from its own folder only, so no
        other file's folder is listed or opened."""
        runs = [r.run for r in self.ledger().where(F.col("file_id") == F.lit(file_id)).collect()]
        if not runs:
            return self.spark.createDataFrame([], self.TYPED_SCHEMA).select(*model.REGISTER_COLUMNS)
        # The folder is missing if every line of the file was rejected.
        path = f"{self.typed_path}/run={runs[0]}/file_id={file_id}"
        return read_or_empty(self.spark, path, self.TYPED_SCHEMA, self.typed_path).select(*model.REGISTER_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._committed(self.quarantine_path, self.QUARANTINE_SCHEMA,
                               ("line_id", "file_id", "line_no", "reason", "raw_code",
                                "raw_warranty_end", "raw_closure_date"))
