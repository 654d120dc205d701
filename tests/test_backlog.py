"""The table of current counts after late and repeated publications."""

from __future__ import annotations

from pyspark.sql import functions as F

from copperline.jobs import history as hj
from copperline.operators.backlog import BacklogTable
from copperline.session import fresh_folder
from copperline.sources.tables import Tables


def test_current_counts_equal_a_full_recount(spark, small_dir):
    t = Tables(spark, small_dir)
    files = t.register_files()
    table = BacklogTable(spark, fresh_folder(spark, "backlog"), t.province_map())
    assert table.current().count() == 0
    late = F.pmod(F.xxhash64("url"), F.lit(3)) == 0
    assert table.merge(t.register_lines(), files.where(~late))
    assert table.merge(t.register_lines(), files)
    assert not table.merge(t.register_lines(), files)
    found = {(r.url, r.community, r.status): r.n for r in table.current().collect()}
    bridge = hj.backlog_bridge(spark, small_dir)
    last = bridge.agg(F.max(F.struct("published_at", "url"))).first()[0].url
    rows = bridge.where(F.col("url") == last).collect()
    assert found == {(r.url, r.community, r.status): r.closing for r in rows} and sum(found.values()) > 0
    assert all(r.closing == r.opening + r.announced - r.withdrawn + r.by_time + r.by_new_dates for r in rows)
