"""Publications and their landed copies.

A publication is one register URL. It is fetched about weekly, so it has
several landed copies; the URL identifies the content, and the copy that
represents it is the first to land (earliest ``landed_at``, then smallest
``file_id``). The publication in force is the one with the latest
``published_at``.

Everything here aggregates ``register_files``, one row per landed copy, so
results are small (one row per publication). Joins of these results to the
large line table are left to Spark's size-based join choice: with AQE the
aggregated side's real size is known before the join runs, so it is
broadcast when small and shuffle-joined otherwise. The copy in force is a
single value, used as a filter on the line scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copperline.operators.ingest import valid_lines


def first_copies(files: DataFrame) -> DataFrame:
    """One row per publication URL: ``url, published_at, file_id`` of its
    first copy."""
    return files.groupBy("url").agg(
        F.min("published_at").alias("published_at"),
        F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("file_id"),
    )


def numbered_publications(files: DataFrame) -> DataFrame:
    """First copies numbered ``pub_seq`` from 1 in ``published_at`` order
    (ties by URL). There is one row per publication, so the ordering window
    runs over a small table."""
    return first_copies(files).withColumn(
        "pub_seq", F.row_number().over(Window.orderBy("published_at", "url")).cast("bigint"))


def current_copy(files: DataFrame) -> DataFrame:
    """A one-row table ``url, published_at, file_id`` naming the copy in
    force: the first copy of the latest publication."""
    latest = files.agg(F.max_by("url", F.struct("published_at", "url")).alias("url"))
    copies = files.join(F.broadcast(latest), "url")
    return copies.agg(
        F.first("url").alias("url"),
        F.min("published_at").alias("published_at"),
        F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("file_id"),
    )


def lines_of(lines: DataFrame, copies: DataFrame) -> DataFrame:
    """Lines of the given copies only. There is one copy per publication, a
    few hundred in ten years, so their ids become a filter on the scan and
    lines of other copies are neither parsed nor shuffled."""
    return lines.where(F.col("file_id").isin([r.file_id for r in copies.select("file_id").collect()]))


def current_file_id(files: DataFrame):
    """The ``file_id`` of the copy in force (None without files): one value
    from a one-row aggregate over the small file table."""
    row = current_copy(files).select("file_id").first()
    return None if row is None else row.file_id


def current_register(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Valid typed lines of the copy in force; repeated lines and codes stay.

    The copy is resolved to its ``file_id`` first, and the line scan is
    filtered by that value: the filter reaches the Parquet reader (row groups
    of other files are skipped, and a table partitioned by file reads one
    partition), and only that file's lines are parsed."""
    file_id = current_file_id(files)
    if file_id is None:
        return valid_lines(lines.where(F.lit(False)))
    return valid_lines(lines.where(F.col("file_id") == F.lit(file_id)))


def publication_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Valid typed lines of every publication's first copy, with ``url``,
    ``published_at`` and ``pub_seq``."""
    pubs = numbered_publications(files).select("file_id", "url", "published_at", "pub_seq")
    raw = lines_of(lines, pubs).join(pubs, "file_id")
    return valid_lines(raw, keep=("url", "published_at", "pub_seq"))


def first_line_per_code(pub_lines: DataFrame, keys=("pub_seq",), values=None) -> DataFrame:
    """A code's line in a publication is its first (smallest ``line_no``).

    Picked with a ``min`` over a struct led by ``line_no``: an aggregate with
    a map-side partial step, so a code repeated on many lines never gathers
    all of its rows in one task."""
    values = list(values or ("exchange_name", "municipality", "province", "warranty_end", "closure_date"))
    picked = pub_lines.groupBy(*keys, "miga_code").agg(
        F.min(F.struct("line_no", *values)).alias("_first"))
    return picked.select(*keys, "miga_code", *[F.col("_first").getField(v).alias(v) for v in values])
