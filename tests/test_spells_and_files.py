"""Alerts over several runs, downloads on disk, and renumbered exchanges. The
register lines and searches are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from conftest import tables_dir
from copperline.jobs.exports import download_files
from copperline.operators import renumbering, spells
from copperline.plans import downloads
from copperline.session import fresh_folder, local_path

DAY = dt.datetime(2024, 1, 1)


def days(n):
    return DAY + dt.timedelta(days=n)


def test_alerts_are_sent_once(spark):
    pubs = spark.createDataFrame([(i, f"/{i}", days(10 * i)) for i in range(1, 6)],
                                 "pub_seq bigint, url string, published_at timestamp_ntz")
    closing = dt.date(2025, 1, 1)
    listed = spark.createDataFrame([(7, i, closing) for i in (2, 3, 5)] + [(8, 1, None)],
                                   "miga_code bigint, pub_seq bigint, closure_date date").join(pubs, "pub_seq")
    runs = spells.listing_runs(listed, pubs)
    asked = [(1, 7, 5), (2, 7, 20), (3, 7, 39), (4, 7, 40), (5, 7, 60), (6, 8, 3), (7, 8, 30), (8, 9, 1)]
    requests = spark.createDataFrame([(r, c, "VALID", days(d)) for r, c, d in asked] + [(9, None, "INVALID_CODE", DAY)],
                                     "request_id bigint, miga_code bigint, validity string, requested_at timestamp_ntz")
    table = spells.AlertTable(spark, fresh_folder(spark, "alerts"))
    assert table.alerts().count() == 0
    table.add(spells.listing_alerts(requests.where("request_id < 4"), runs))
    for _ in range(2):
        table.add(spells.listing_alerts(requests, runs))
    assert sorted(map(tuple, table.alerts().collect())) == [
        (1, 7, days(5), "/2", days(20), closing, 15), (4, 7, days(40), "/5", days(50), closing, 10),
        (6, 8, days(3), "/1", days(10), None, 7)]


def test_files_have_their_names_and_bytes(spark):
    rows = [("CENTRAL Ñ", "A; B", "Ávila/1", 1), ('Say "x"', None, "Ávila/1", 2), ("Outside €", "C", "Ávila/1", 3)]
    records = spark.createDataFrame(
        [("province", area, f"lista_{area}.csv", "A;B", f"{name};{n}") for name, _, area, n in rows[:2]]
        + [("nation", "all", "lista.csv", "A;B", "1;2")] * 2,
        "level string, area string, file_name string, header string, line string")
    root = fresh_folder(spark, "files")
    for _ in range(2):  # writing again replaces the files by equal ones
        found = {r.file_name: r for r in downloads.write_files(records, root).collect()}
    assert {name: r.records for name, r in found.items()} == {"lista_Ávila/1.csv": 2, "lista.csv": 2}
    path = downloads.file_path(local_path(root), "province", "Ávila/1", "lista_Ávila/1.csv")
    assert path.endswith("/lista_Ávila%2F1.csv")
    with open(path, "rb") as file:
        assert file.read() == 'A;B\nCENTRAL Ñ;1\nSay "x";2\n'.encode("latin-1")
    assert os.listdir(f"{local_path(root)}/nation/all") == ["lista.csv"]


def test_downloads_on_disk_hold_the_records_returned(spark):
    root = fresh_folder(spark, "downloads")
    expected = {}
    for r in download_files(spark, tables_dir("sf0.001"), root).collect():
        expected.setdefault((r.level, r.area, r.file_name), []).append(r.line)
    written = spark.read.parquet(f"{root}/written").collect()
    assert {(r.level, r.area, r.file_name) for r in written} == set(expected)
    for r in written:
        with open(local_path(r.path), encoding="latin-1", newline="") as file:
            _, *lines = file.read().removesuffix("\n").split("\n")
        assert lines == sorted(expected[r.level, r.area, r.file_name], key=str.encode)


def test_renumbered_exchanges_are_matched_one_to_one(spark):
    schema = ("miga_code bigint, exchange_name string, municipality string, province string, "
              "warranty_end date, closure_date date")
    a, b = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
    old = [(1, "NORTE", "León", "León", a, b), (2, "SUR", "León", "León", a, None), (3, "ESTE", "León", "León", a, b),
           (4, "PLAZA 1", "Jaca", "Huesca", a, b), (5, "PLAZA 2", "Jaca", "Huesca", b, b), (6, None, "Jaca", "Huesca", a, b),
           (7, "TWIN", "Jaca", "Huesca", a, b), (8, "TWIN", "Jaca", "Huesca", a, b), (9, "KEPT", "Jaca", "Huesca", a, b)]
    new = [(11, " NRTE ", "LEÓN", "LEÓN", a, b), (12, "SUR", "Burgos", "León", a, None), (13, "ESTES", "León", "León", a, a),
           (14, "PLAZA 1", "Jaca", "HUESCA", a, b), (15, "PLAZA 2", "Jaca", "HUESCA", b, b), (16, None, "Jaca", "Huesca", a, b),
           (17, "TWIN", "Jaca", "Huesca", a, b), (9, "KEPT", "Jaca", "Huesca", a, b)]
    found = renumbering.renumbered_exchanges(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert sorted(map(tuple, found.collect())) == [(1, 11), (3, 13), (4, 14), (5, 15)]
