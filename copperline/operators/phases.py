"""Phases of growth: when a province's part of the register began to grow
faster or slower, or jumped.

A province has one figure for each publication, so its series is short however
large the register is. Spark counts and puts the series together; only the
search for the best cuts of one series runs in Python.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Executors need no installed copy of the package for this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Costs closer than this part of each other are equal.
SAME_COST = 1e-10


def phase_lengths(growth: np.ndarray) -> list[int]:
    """Lengths of the phases that cut a series at the least cost: the squared
    distances from each phase's mean, and a price for each phase that grows
    with the ordinary jitter between neighbours. Of equal cuts, those with the
    fewest phases and then the longest first ones win."""
    n = len(growth)
    jitter = max(1.0, float(np.mean(np.diff(growth) ** 2)) / 2) if n > 1 else 1.0
    price = 3 * jitter * np.log(n)
    total, squares = np.cumsum([0, *growth]), np.cumsum([0, *growth ** 2])
    cost, phases, length = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):  # the best cuts of what follows are known
        sizes = np.arange(1, n - start + 1)
        ends = start + sizes
        spread = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / sizes
        costs = spread + price + cost[ends]
        least = np.flatnonzero(costs <= costs.min() + SAME_COST * max(1.0, squares[-1]))
        best = min(least, key=lambda i: (phases[ends[i]], -sizes[i]))
        cost[start], phases[start], length[start] = costs[best], phases[ends[best]] + 1, sizes[best]
    found, start = [], 0
    while start < n:
        found.append(int(length[start]))
        start += found[-1]
    return found


def growth_phases(listed: DataFrame, provinces: DataFrame, pubs: DataFrame) -> DataFrame:
    """``province_code, phase, first_published_at, last_published_at,
    publications, mean_growth``: the phases of each province's growth from one
    publication to the next. ``listed`` has one row per code and publication;
    a province without codes has size 0."""
    sizes = listed.groupBy("province_code", "pub_seq").agg(F.count(F.lit(1)).alias("size"))
    # Provinces and publications are few, whatever the size of the register.
    every = provinces.select("province_code").join(F.broadcast(pubs.select("pub_seq", "published_at")))
    filled = every.join(sizes, ["province_code", "pub_seq"], "left").withColumn("size", F.coalesce("size", F.lit(0)))
    in_time = Window.partitionBy("province_code").orderBy("pub_seq")
    steps = filled.withColumn("growth", F.col("size") - F.lag("size").over(in_time)).where("growth is not null")

    @F.pandas_udf("array<int>")
    def phases_of(growth: pd.Series) -> pd.Series:
        return growth.map(lambda values: phase_lengths(np.asarray(values, np.int64)))
    series = steps.groupBy("province_code").agg(
        F.sort_array(F.collect_list(F.struct("pub_seq", "published_at", "growth"))).alias("s"))
    cut = series.select("province_code", "s", phases_of("s.growth").alias("lengths")).select(
        "province_code", "s", "lengths", F.posexplode("lengths").alias("at", "length"))
    start = F.aggregate(F.slice("lengths", F.lit(1), F.col("at")), F.lit(0), lambda a, b: a + b)
    part = cut.select("province_code", "at", "length", F.slice("s", start + 1, F.col("length")).alias("p"))
    grown = F.aggregate("p.growth", F.lit(0).cast("bigint"), lambda a, b: a + b)
    return part.select(
        "province_code", (F.col("at") + 1).cast("bigint").alias("phase"),
        F.get("p.published_at", F.lit(0)).alias("first_published_at"),
        F.element_at("p.published_at", -1).alias("last_published_at"),
        F.col("length").cast("bigint").alias("publications"), (grown / F.col("length")).alias("mean_growth"))
