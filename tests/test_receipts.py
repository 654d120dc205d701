"""Download receipts from records that arrive in any order."""

from __future__ import annotations

import datetime as dt

import pytest

from copperline.session import fresh_folder
from copperline.sources.tables import SCHEMAS
from copperline.streaming.receipts import ReceiptStream

NOON = dt.datetime(2024, 3, 1, 12)


def at(**after):
    return NOON + dt.timedelta(**after)


# Made up for the test. Each attempt with the file of its receipt.
ATTEMPTS = {(1, "/a", NOON, 200): 11, (2, "/a", at(minutes=50), 200): 13, (3, "/a", at(hours=5), 200): None,
            (4, "/b", NOON, 200): 15, (5, "/c", NOON, 200): None}
OTHERS = [(6, "/a", NOON, 404), (7, "/a", NOON, None)]
FILES = [(11, "/a", NOON, at(minutes=30), at(days=2)), (12, "/a", NOON, at(minutes=20), at(days=2)),
         (13, "/a", NOON, at(minutes=110), at(hours=3)), (14, "/a", NOON, at(minutes=-1), at(hours=1)),
         (15, "/b", NOON, at(hours=1), at(days=90)), (16, "/c", NOON, at(hours=1), at(days=90, seconds=1)),
         (17, "/c", NOON, at(minutes=61), at(days=1))]


@pytest.mark.parametrize("most_late", [None, "400 days"])
def test_receipts_do_not_depend_on_the_order_of_arrival(spark, most_late):
    root = fresh_folder(spark, "receipts")
    attempts = [*ATTEMPTS, *OTHERS]
    for step, (some, files) in enumerate([(attempts[:2], FILES[3:]), (attempts[2:], []), ([], FILES[:3])]):
        for name, table, rows in (("attempts", "load_attempts", some), ("files", "register_files", files)):
            spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        # A new object for each run, as after a restart; the last one has nothing to add.
        for _ in range(2 if step == 2 else 1):
            stream = ReceiptStream(spark, f"{root}/attempts", f"{root}/files", f"{root}/out", most_late)
            stream.run_available()
    landed = {f[0]: f[4] for f in FILES}
    expected = {(n, url, tried, file, landed.get(file), file and int((landed[file] - tried).total_seconds()))
                for (n, url, tried, _), file in ATTEMPTS.items()}
    rows = [tuple(r) for r in stream.receipts().collect()]
    assert set(rows) == expected and len(rows) == len(expected)
