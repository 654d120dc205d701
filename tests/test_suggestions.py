"""Suggestions for mistyped exchange codes, against a comparison of all pairs."""

from __future__ import annotations

import random

from copperline.operators.suggestions import search_suggestions


def slip(searched: str, listed: str) -> str | None:
    """The slip that turns ``listed`` into ``searched``, by trying each one."""
    cut = lambda code: {code[:i] + code[i + 1:] for i in range(len(code))}
    if len(searched) == len(listed):
        differ = [i for i in range(len(listed)) if searched[i] != listed[i]]
        if len(differ) == 1:
            return "CHANGED"
        if len(differ) == 2 and differ[1] == differ[0] + 1 and sorted(searched) == sorted(listed):
            return "SWAPPED"
    return "MISSING" if searched in cut(listed) else "EXTRA" if listed in cut(searched) else None


def test_all_listed_codes_one_slip_away_are_suggested(spark):
    """Made-up codes of few different digits, so that many lie close together,
    with one code in a third of the requests."""
    rng = random.Random(3)
    code = lambda: int("".join(rng.choices("1022", k=rng.choice((6, 7)))).replace("0", "1", 1))
    listed = {code(): (f"x{n}", None, "CERRADA") for n in range(150)}
    hot = next(c for c in (code() for _ in range(10_000)) if c not in listed)
    asked = [(n, hot if n % 3 == 0 else code(), "VALID") for n in range(900)] + [(901, None, "INVALID_FORMAT")]
    validated = spark.createDataFrame(asked, "request_id bigint, miga_code bigint, validity string")
    first = spark.createDataFrame([(c, *v) for c, v in listed.items()],
                                  "miga_code bigint, exchange_name string, municipality string, status string")
    expected = {(n, c, near, kind, *listed[near]) for n, c, _ in asked if c and c not in listed
                for near in listed if (kind := slip(str(c), str(near)))}
    rows = [tuple(r) for r in search_suggestions(validated, first).collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    assert {r[3] for r in rows} == {"CHANGED", "SWAPPED", "MISSING", "EXTRA"}
    assert search_suggestions(validated.limit(0), first).count() == 0
