"""The files offered for download, under the names that users know.

Each area has its summaries and its listing as Latin-1 CSV files. All of them
are written in one job: the records of a file come together in one task, which
streams them to a file of exactly that name, in a folder of its area.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copperline import model
from copperline.functions.text import outside_latin1
from copperline.operators import listing as li
from copperline.operators import summaries as su
from copperline.plans.reports import PIVOT_HEADERS, PIVOT_STATUS_HEADERS, YEARLY_HEADERS
from copperline.sources.csv_files import CSV_OPTIONS, LATIN1

# Executors need no installed copy of the package for this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NATION = "nation"
NATION_NAME = "territorio nacional"
FILE = ["level", "area", "file_name"]


def _in_areas(enriched: DataFrame) -> DataFrame:
    """Each row once for the nation, its community and its province, named in
    ``_level`` and ``_area``."""
    area = lambda level, name: F.struct(F.lit(level).alias("_level"), name.alias("_area"))
    areas = F.array(area(NATION, F.lit(NATION_NAME)), *[area(level, F.col(level)) for level in model.LEVELS])
    return enriched.select("*", F.inline(areas)).where("_area is not null")


def _records(rows: DataFrame, name: Column, headers: dict[str, str]) -> DataFrame:
    """The lines of a file for each area, with the file's header."""
    line = F.to_csv(F.struct(*headers), {k: v for k, v in CSV_OPTIONS.items() if k != "header"})
    return rows.select(F.col("_level").alias("level"), F.col("_area").alias("area"), name.alias("file_name"),
                       F.lit(";".join(headers.values())).alias("header"), line.alias("line"))


def download_records(enriched: DataFrame) -> DataFrame:
    """``level, area, file_name, header, line``: every record of every file.

    The nation has cross-tables of its communities and provinces, a community
    has one of its provinces; every area has its closures by year, their
    running total and its listing."""
    scope, area = ("_level", "_area"), F.col("_area")
    rows = _in_areas(enriched)
    files = []
    for level, offered in ((model.COMMUNITY, [NATION]), (model.PROVINCE, [NATION, model.COMMUNITY])):
        pivot = su.pivot_area_status(rows.where(F.col("_level").isin(offered)), (level,), scope)
        headers = {"area": PIVOT_HEADERS[level], **PIVOT_STATUS_HEADERS}
        files.append(_records(pivot, F.lit(f"res_{PIVOT_HEADERS[level]}.csv"), headers))
    yearly = su.cumulative_by_year(rows, scope)
    files.append(_records(yearly, F.concat(F.lit("res_"), area, F.lit(".csv")), YEARLY_HEADERS))
    files.append(_records(yearly.drop("n").withColumnRenamed("cumulative", "n"),
                          F.concat(F.lit("num_"), area, F.lit("_acum.csv")), YEARLY_HEADERS))
    files.append(_records(li.with_text_dates(rows), F.concat(F.lit("listado_centrales_"), area, F.lit(".csv")),
                          model.LISTING_CSV_HEADERS))
    return reduce(DataFrame.union, files)


def file_path(root: str, level: str, area: str, file_name: str) -> str:
    """Where a file lies. Only what a path cannot hold is changed in its name."""
    return f"{root}/{level}/{quote(area, safe=' ')}/{file_name.replace('/', '%2F')}"


def write_files(records: DataFrame, root: str) -> DataFrame:
    """Write each file of ``records`` below ``root``, a folder that all
    executors share, and return ``level, area, file_name, path, records``.

    A file is written under another name and moved when it is whole, so that a
    repeated task replaces it by an equal one."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root) if "://" in root or root.startswith("file:") else (
            fs.LocalFileSystem(), os.path.abspath(root))
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (*file, header), lines in groupby(rows, key=lambda row: row[:4]):
            path = file_path(base, *file)
            part, n = f"{path}.{TaskContext.get().taskAttemptId()}.part", 0
            store.create_dir(os.path.dirname(path))
            with store.open_output_stream(part) as out:
                out.write(f"{header}\n".encode(LATIN1))
                for n, row in enumerate(lines, 1):
                    out.write(f"{row[4]}\n".encode(LATIN1))
            store.move(part, path)
            yield pa.RecordBatch.from_pylist([dict(zip([*FILE, "path", "records"], [*file, path, n]))])
    ordered = records.select(*FILE, "header", "line").repartition(*FILE).sortWithinPartitions(*FILE, "line")
    return ordered.mapInArrow(write, "level string, area string, file_name string, path string, records bigint")


def write_downloads(enriched: DataFrame, root: str) -> DataFrame:
    """Write all files below ``root/files`` and return their records. Records
    that Latin-1 cannot hold are in the table ``root/refused`` instead, and the
    files written are listed in ``root/written``."""
    spark = enriched.sparkSession
    download_records(enriched).withColumn("refused", outside_latin1("line")).write.parquet(f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    records.where("refused").drop("refused").write.parquet(f"{root}/refused")
    good = records.where("not refused").drop("refused")
    write_files(good, f"{root}/files").write.parquet(f"{root}/written")
    return good.select(*FILE, "line")
