"""Estimates against exact answers computed by DuckDB on the same tables."""

from __future__ import annotations

from conftest import duck_rows, tables_dir
from copperline.jobs import quality as kj
from copperline.jobs import search as qj
from copperline.jobs import sql_parts as sp
from copperline.jobs import timeline as tj


def _within(estimates: dict, exact: dict, tolerance: float):
    assert set(estimates) == set(exact)
    for key, value in exact.items():
        assert abs(estimates[key] - value) <= tolerance * value, (key, estimates[key], value)


def test_distinct_requested_codes_per_month(spark):
    folder = tables_dir("sf0.01")
    _, exact = duck_rows(qj.EXACT_DISTINCT_REQUESTED_CODES_SQL, folder)
    got = {r.month: r.approx_codes for r in qj.approx_distinct_requested_codes(spark, folder).collect()}
    _within(got, dict(exact), 0.05)


def test_searched_codes_of_every_range_of_months(spark):
    folder = tables_dir("sf0.01")
    _, exact = duck_rows(qj.EXACT_SEARCHED_CODES_BY_RANGE_SQL, folder)
    got = {(r.from_month, r.to_month): r.approx_codes for r in qj.searched_codes_by_range(spark, folder).collect()}
    _within(got, {(a, b): n for a, b, n in exact}, 0.05)


def test_distinct_codes_per_province(spark):
    folder = tables_dir("sf0.01")
    _, exact = duck_rows(kj.EXACT_DISTINCT_CODES_BY_PROVINCE_SQL, folder)
    got = {r.province_code: r.approx_codes for r in kj.approx_distinct_codes_by_province(spark, folder).collect()}
    _within(got, dict(exact), 0.05)


def test_lead_time_quantiles_are_leads_of_the_right_rank(spark):
    folder = tables_dir("sf0.01")
    _, rows = duck_rows("WITH " + sp.ENRICHED_LINES + """
        SELECT community, CAST(closure_date - warranty_end AS BIGINT) AS lead FROM e
        WHERE warranty_end IS NOT NULL AND closure_date IS NOT NULL""", folder)
    leads = {}
    for community, lead in rows:
        leads.setdefault(community, []).append(lead)
    got = {r.community: (r.p50_days, r.p90_days) for r in tj.approx_lead_time_quantiles(spark, folder).collect()}
    assert set(got) == set(leads)
    for community, values in leads.items():
        values.sort()
        n = len(values)
        for q, estimate in zip((0.5, 0.9), got[community]):
            assert estimate in values
            below = sum(1 for v in values if v < estimate)
            upto = sum(1 for v in values if v <= estimate)
            # The estimate's ranks span [below, upto]; the wanted rank is q * n.
            assert max(below - q * n, q * n - upto, 0) <= 0.01 * n + 1
