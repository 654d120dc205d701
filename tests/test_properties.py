"""Properties of the parsing rules and of the status classification, and
the shape of the main plans."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import tables_dir
from copperline import model
from copperline.functions.codes import code_validity
from copperline.functions.dates import day_first_date
from copperline.jobs import register as rj
from copperline.jobs import summaries as sj
from copperline.operators import summaries as su

WELL_FORMED = re.compile(r"[ \t]*[+-]?[0-9]+[ \t]*")


def python_code(text):
    """The code rule restated in plain Python."""
    if text is None or not WELL_FORMED.fullmatch(text):
        return None, model.INVALID_FORMAT
    value = int(text.strip(" \t"))
    if not -2**63 <= value < 2**63:
        return None, model.INVALID_CODE
    prefix = value // 100000
    return value, (model.VALID if 1 <= prefix <= 53 else model.INVALID_CODE)


def python_date(text):
    if text is None:
        return None
    t = text.strip(" \t")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if not m:
        return None
    try:
        d = dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None
    return d


code_texts = st.one_of(
    st.text(alphabet=" \t+-0123456789.eO１２", max_size=22),
    st.integers(min_value=-2**64, max_value=2**64).map(str),
    st.builds(lambda pad, n: pad + str(n) + pad, st.sampled_from(["", " ", "\t", "0"]),
              st.integers(min_value=0, max_value=9999999)),
)
date_texts = st.one_of(
    st.builds(lambda d, m, y, pad: f"{pad}{d}/{m}/{y}{pad}",
              st.integers(0, 33), st.integers(0, 13), st.integers(0, 3000).map(lambda y: f"{y:04d}"),
              st.sampled_from(["", " ", "\t"])),
    st.text(alphabet="0123456789/- ", max_size=12),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(code_texts, min_size=1, max_size=40))
def test_code_rule_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    code, validity = code_validity("t")
    got = [(r.c, r.v) for r in df.select(code.alias("c"), validity.alias("v")).collect()]
    assert got == [python_code(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_date_rule_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(day_first_date("t").alias("d")).collect()]
    assert got == [python_date(t) if python_date(t) is None or python_date(t).year >= 1 else None
                   for t in texts]


def test_status_never_moves_backwards(spark):
    folder = tables_dir("sf0.001")
    rank = {model.SCHEDULED: 0, model.WARRANTY_ENDED: 1, model.CLOSED: 2}
    dates = [dt.date(2015, 1, 1), dt.date(2019, 6, 30), dt.date(2024, 6, 30), dt.date(2030, 1, 1)]
    by_date = [{r.line_id: rank[r.status] for r in rj.classify_status(spark, folder, d).collect()}
               for d in dates]
    for earlier, later in zip(by_date, by_date[1:]):
        assert all(later[k] >= v for k, v in earlier.items())


def test_totals_are_consistent(spark):
    folder = tables_dir("sf0.01")
    e = rj.enriched(spark, folder).cache()
    pivot = su.pivot_area_status(e).collect()
    for level in model.LEVELS:
        rows = [r for r in pivot if r.level == level and r.area != model.ALL]
        total = [r for r in pivot if r.level == level and r.area == model.ALL][0]
        for col in ("closed", "scheduled", "warranty_ended", "total"):
            assert sum(getattr(r, col) for r in rows) == getattr(total, col)
    years = su.cumulative_by_year(e).orderBy("closure_year").collect()
    assert years[-1].cumulative == sum(r.n for r in years)
    by_community = su.status_counts_filled(e, ("community",)).collect()
    national = su.status_counts_filled(e).first()
    assert sum(r.closed for r in by_community) == national.closed
    assert sum(r.scheduled for r in by_community) == national.scheduled
    e.unpersist()


def test_results_do_not_depend_on_partitioning(spark):
    folder = tables_dir("sf0.01")
    before = sorted(map(tuple, sj.pivot_area_status(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, sj.pivot_area_status(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_filters_the_line_scan_and_broadcasts_the_dimension(spark):
    plan = _plan(rj.enriched(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(file_id), EqualTo(file_id," in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_no_python_outside_link_extraction(spark):
    folder = tables_dir("sf0.01")
    for df in (sj.pivot_area_status(spark, folder), rj.register_quarantine(spark, folder),
               su.cumulative_by_area(rj.enriched(spark, folder))):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
