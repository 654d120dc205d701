"""End-to-end refresh: find the current register link, load it if new,
ingest new copies, rebuild the enriched register, reports and exports.

State lives under one root folder (in the shared work area):

* ``landed/`` - files loaded by this pipeline (file table and raw lines);
* ``pending_loads/`` - register links that need loading but could not be
  fetched (no fetcher, or the fetch failed);
* ``store/`` - the typed register and quarantine, one folder per ingest run
  partitioned by file, with the ledger of committed files;
* ``runs/<id>/`` - the enriched register, report tables and CSV exports of
  one run.

Reruns are safe: a URL already landed is never loaded again, a file already
in the ledger is never ingested again, and each run writes its own folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline import model
from copperline.operators import enrich as en
from copperline.operators import ingest
from copperline.operators import publications as pub
from copperline.operators import summaries as su
from copperline.plans import reports as rp
from copperline.session import read_or_empty
from copperline.sources import csv_files as cf
from copperline.sources import links as lk
from copperline.sources.tables import SCHEMAS, Tables

# A fetcher downloads a register URL to a CSV file the cluster can read and
# returns its path, or None when the download failed.
Fetcher = Callable[[str], "str | None"]


class RefreshPipeline:
    def __init__(self, spark: SparkSession, tables_dir: str, root: str, fetch: Fetcher | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.root = root.rstrip("/")
        self.fetch = fetch
        self.store = ingest.RegisterStore(spark, f"{self.root}/store")

    def _loads(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/landed/files", SCHEMAS["register_files"] + ", load string")

    def landed_files(self) -> DataFrame:
        return self.tables.register_files().unionByName(self._loads().drop("load"))

    def landed_lines(self) -> DataFrame:
        """The archive's lines and those of loads that the file table lists;
        a load that stopped before its file row is never read."""
        loaded = read_or_empty(self.spark, f"{self.root}/landed/lines", SCHEMAS["register_lines"] + ", load string")
        return self.tables.register_lines().unionByName(
            loaded.join(self._loads().select("load"), "load", "left_semi").drop("load"))

    def load_needed(self) -> int:
        """Land every resolved register URL that no landed copy has yet.
        Returns the number of files landed. A link that can't be fetched is
        noted once in ``pending_loads``."""
        pages = self.tables.source_pages()
        needed = lk.register_refresh(pages, self.landed_files()).where(F.col("needs_load")).select(
            F.col("resolved_url").alias("url")).distinct()
        # One row per watched page at most: a handful of URLs.
        urls = [r.url for r in needed.collect()]
        if not urls:
            return 0
        announced = lk.resolve_pages(pages).where(F.col("resolved_url").isin(urls)).join(
            pages.select("page_id", "fetched_at"), "page_id")
        published = {r.resolved_url: r.first for r in announced.groupBy("resolved_url").agg(
            F.min("fetched_at").alias("first")).collect()}
        pending_path = f"{self.root}/pending_loads"
        known = {r.url for r in read_or_empty(
            self.spark, pending_path, "url string, noted_at timestamp").where(F.col("url").isin(urls)).collect()}
        landed = 0
        for url in urls:
            path = self.fetch(url) if self.fetch else None
            if path is not None:
                self._land(url, path, published[url])
                landed += 1
            elif url not in known:
                self.spark.createDataFrame([(url,)], "url string").withColumn(
                    "noted_at", F.current_timestamp()).write.mode("append").parquet(pending_path)
        return landed

    def _land(self, url: str, csv_path: str, published_at) -> None:
        """Write a fetched file's lines to a folder of their own, then the
        file row that makes them count. Ids are negative, so they never meet
        those that the archive gives out."""
        file_id = (self._loads().agg(F.min("file_id")).first()[0] or 0) - 1
        load = uuid.uuid4().hex
        text = cf.with_file_position(cf.read_csv_text(self.spark, csv_path, cf.LATIN1, multiline=True), "line_no")
        h = model.REGISTER_CSV_HEADERS
        lines = text.select(
            (F.lit(file_id * 2**32) - F.col("line_no")).cast("bigint").alias("line_id"),
            F.lit(file_id).cast("bigint").alias("file_id"),
            F.col("line_no").cast("bigint"),
            *[F.col(f"`{h[c]}`").alias(c) if h[c] in text.columns else F.lit(None).cast("string").alias(c)
              for c in ("miga_code", "exchange_name", "municipality", "province", "warranty_end",
                        "closure_date", "remarks")],
        )
        lines.write.parquet(f"{self.root}/landed/lines/load={load}")
        now = F.current_timestamp().cast("timestamp_ntz")
        self.spark.createDataFrame(
            [(file_id, url, published_at, load)], "file_id bigint, url string, published_at timestamp_ntz, load string",
        ).select("file_id", "url", "published_at", now.alias("fetched_at"), now.alias("landed_at"), "load").write.mode(
            "append").parquet(f"{self.root}/landed/files")

    def current_enriched(self, as_of=None) -> DataFrame:
        """The enriched register from the typed store: the copy in force is
        one ``file_id``, so reading it prunes to one partition."""
        file_id = pub.current_file_id(self.landed_files())
        current = self.store.register_file(file_id) if file_id is not None \
            else self.store.register().where(F.lit(False))
        return en.enrich(current, self.tables.province_map(), as_of)

    def run(self, as_of=None) -> DataFrame:
        """One refresh; returns the area pivot of the resulting register."""
        self.load_needed()
        self.store.ingest(self.landed_lines())
        run_dir = f"{self.root}/runs/{uuid.uuid4().hex[:12]}"
        e = rp.materialize(self.current_enriched(as_of), f"{run_dir}/enriched")
        for name, sections in (("national", rp.report_national(e)),
                               ("community", rp.report_by_community(e)),
                               ("province", rp.report_by_province(e))):
            sections.write.parquet(f"{run_dir}/reports/{name}")
        rp.export_report(e, f"{run_dir}/exports/national", None, model.LEVELS)
        rp.export_report(e, f"{run_dir}/exports/community", "community", (model.PROVINCE,))
        rp.export_report(e, f"{run_dir}/exports/province", "province", ())
        return su.pivot_area_status(e)
