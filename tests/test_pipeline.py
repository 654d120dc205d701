"""Rerunnable jobs: the register store, the refresh pipeline and the
current-state table, on a small copy of the tables holding the last few
publications."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, tables_dir
from copperline.jobs import history as hj
from copperline.jobs import pipeline as pj
from copperline.jobs import register as rj
from copperline.operators import history as hi
from copperline.operators import ingest
from copperline.sources.tables import Tables

PUBLICATIONS = 4


@pytest.fixture(scope="module")
def recent_dir(spark):
    """The tables with only the files of the last few publications."""
    src = Tables(spark, tables_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="recent-")
    files = src.register_files()
    latest = files.select("url", "published_at").distinct() \
        .orderBy(F.desc("published_at")).limit(PUBLICATIONS)
    kept = files.join(latest.select("url"), "url")
    kept.write.parquet(f"{out}/register_files.parquet")
    src.register_lines().join(kept.select("file_id"), "file_id").select(*src.register_lines().columns) \
        .write.parquet(f"{out}/register_lines.parquet")
    for name in ("province_map", "source_pages", "code_requests"):
        src.read(name).write.parquet(f"{out}/{name}.parquet")
    return out


def test_register_store_reingests_nothing_and_resumes(spark, recent_dir):
    root = tempfile.mkdtemp(prefix="store-")
    lines = Tables(spark, recent_dir).register_lines()
    files = sorted(r.file_id for r in lines.select("file_id").distinct().collect())
    store = ingest.RegisterStore(spark, root)
    # A first run that got through part of the files, then a full run.
    assert store.ingest(lines.where(lines.file_id.isin(files[:3]))) == 3
    assert store.ingest(lines) == len(files) - 3
    assert store.ingest(lines) == 0
    assert_same_rows(store.register(), rj.REGISTER_INGEST_SQL, recent_dir)
    assert_same_rows(store.quarantine(), rj.REGISTER_QUARANTINE_SQL, recent_dir)


def test_refresh_twice_gives_the_pivot_and_loads_nothing(spark, recent_dir):
    root = tempfile.mkdtemp(prefix="refresh-")
    first = pj.refresh_and_report(spark, recent_dir, root)
    assert_same_rows(first, pj.REFRESH_AND_REPORT_SQL, recent_dir)
    ledger_before = spark.read.parquet(f"{root}/store/ingested_files").count()
    second = pj.refresh_and_report(spark, recent_dir, root)
    assert_same_rows(second, pj.REFRESH_AND_REPORT_SQL, recent_dir)
    assert spark.read.parquet(f"{root}/store/ingested_files").count() == ledger_before
    runs = os.listdir(f"{root}/runs")
    assert len(runs) == 2
    for run in runs:
        for export in ("national", "community", "province"):
            assert os.path.isdir(f"{root}/runs/{run}/exports/{export}/listado_centrales")


def _merge_one_by_one(table, folder, order):
    """Merge the publications on their own, in the given order of dates."""
    t = Tables(table.spark, folder)
    files = t.register_files()
    urls = [r.url for r in files.groupBy("url").agg(F.min("published_at").alias("at")).orderBy("at").collect()]
    for i in order:
        assert table.merge(t.register_lines(), files.where(F.col("url") == urls[i]))
    # Merging everything again changes nothing.
    assert not table.merge(t.register_lines(), files)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 0, 2, 1)])
def test_publications_merge_in_any_order(spark, recent_dir, order):
    state = hi.CurrentStateTable(spark, tempfile.mkdtemp(prefix="state-"))
    _merge_one_by_one(state, recent_dir, order)
    assert_same_rows(state.state(), hj.CURRENT_STATE_UPSERT_SQL, recent_dir)
    history = hi.HistoryTable(spark, tempfile.mkdtemp(prefix="history-"))
    _merge_one_by_one(history, recent_dir, order)
    assert_same_rows(history.history(), hj.EXCHANGE_HISTORY_SCD_SQL, recent_dir)


def test_late_publication_splits_a_version(spark):
    """Made-up listings of one exchange: A, A, then a late B between them."""
    def listed(*rows):
        return spark.createDataFrame(
            [(1, dt.datetime(2020, m, 1), f"/{m}.csv", None, dt.date(2030, c, 1)) for m, c in rows],
            "miga_code bigint, published_at timestamp_ntz, url string, warranty_end date, closure_date date")
    history = hi.merge_into_history(hi.schedule_history(listed((1, 1), (3, 1))), listed((2, 2)))
    assert sorted((r.valid_from.month, r.valid_to and r.valid_to.month, r.closure_date.month)
                  for r in history.collect()) == [(1, 2, 1), (2, 3, 2), (3, None, 1)]
