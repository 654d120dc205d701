"""A ten-row register with results worked out by hand, as of 2021-10-01.

The rows are made up for the test. They cover: a closure on the as-of date,
a guarantee ending on it, a repeated code, a leading zero with quoting and
unpadded dates, no closure date, no name, no dates at all, no province, and
a code whose province prefix (53) has no province.
"""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from copperline.operators import search

AS_OF = dt.date(2021, 10, 1)

REGISTER = '''Código MIGA;CENTRAL;MUNICIPIO;PROVINCIA;Fin garantía;Cierre definitivo
2810001;NORTE;Madrid;Madrid;01/01/2020;01/07/2020
2810002;SUR;Móstoles;Madrid;01/04/2021;01/10/2021
2810003;ESTE;Alcalá;Madrid;01/10/2021;01/04/2022
2810003;ESTE BIS;Alcalá;Madrid;02/10/2021;02/04/2022
0810001;"PORT; ""A""";Barcelona;Barcelona;1/2/2024;1/8/2024
510001;PEÑA;Ávila;Ávila;01/06/2021;
510002;;Arévalo;Ávila;01/01/2019;01/07/2019
4910001;DUERO;Zamora;Zamora;;
4910002;TORO;Toro;;01/01/2020;01/07/2020
5310001;HUÉRFANA;Ninguno;Ninguna;01/01/2020;01/07/2020
'''

PROVINCES = [
    (5, "Ávila", "Castilla y León"),
    (8, "Barcelona", "Cataluña"),
    (28, "Madrid", "Comunidad de Madrid"),
    (49, "Zamora", "Castilla y León"),
]


def test_no_task_of_a_lookup_join_gets_most_rows(spark):
    from copperline.operators.joins import frequent_keys, lookup_join
    # Made-up keys: half of the rows share one, a quarter have none.
    facts = spark.range(8000).selectExpr("id", "case when id % 4 < 2 then -1 when id % 4 = 2 then id end as k")
    lookup = spark.range(-1, 4000).selectExpr("id as k", "id * 2 as v")
    assert frequent_keys(facts, "k") == [-1]
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = lookup_join(facts, lookup, "k").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.id, r.v) for r in joined) == [
        (i, -2 if i % 4 < 2 else i * 2 if i % 4 == 2 and i < 4000 else None) for i in range(8000)]
    assert max(collections.Counter(r.task for r in joined).values()) < 2000
