"""Counts, cross-tables, shares and yearly series over the enriched register.

Counting rules:

* status counts count *named* rows (``exchange_name`` not null), so a group
  whose rows all lack a name still appears, with 0;
* the notified total counts rows with a closure date, whatever their name,
  so shares need not sum to 100;
* rows with a null area or a null closure year are left out of breakdowns
  by that key.

Every function takes optional ``scope`` columns: with none it answers for the
whole register; with ``("community",)`` it answers for every community at
once in one job, instead of one filtered job per area. Breakdowns by both
levels explode each row into one row per level before a single aggregation,
so the register is scanned once. Windows (running totals, positions) run
after aggregation, over years or areas, never over register rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copperline import model
from copperline.functions.status import status_position


def _named_count(status: str | None = None) -> Column:
    if status is None:
        return F.count("exchange_name")
    return F.expr(f"count(CASE WHEN status = '{status}' THEN exchange_name END)")


def status_count_columns() -> list[Column]:
    """``closed``, ``warranty_ended``, ``scheduled``: named counts per status,
    0 when a status is absent."""
    return [_named_count(s).alias(model.STATUS_COLUMNS[s]) for s in model.LIFECYCLE]


def count_notified(enriched: DataFrame, scope=()) -> DataFrame:
    """``notified``: rows with a closure date (per scope)."""
    if not scope:
        return enriched.agg(F.count("closure_date").alias("notified"))
    return enriched.groupBy(*scope).agg(F.count("closure_date").alias("notified"))


def count_by_status(enriched: DataFrame, scope=()) -> DataFrame:
    """``status, n``: named rows per status present."""
    return enriched.groupBy(*scope, "status").agg(_named_count().alias("n"))


def status_counts_filled(enriched: DataFrame, scope=()) -> DataFrame:
    """One row (per scope) with the three named status counts."""
    if not scope:
        return enriched.agg(*status_count_columns())
    return enriched.groupBy(*scope).agg(*status_count_columns())


def share(n: Column, notified: Column) -> Column:
    """``n / notified * 100`` in that order, unrounded; null when notified is 0."""
    return F.try_divide(n.cast("double"), notified.cast("double")) * F.lit(100.0)


def status_shares(enriched: DataFrame, scope=()) -> DataFrame:
    """The seven headline indicators (per scope)."""
    aggs = [F.count("closure_date").alias("notified"), *status_count_columns()]
    base = enriched.agg(*aggs) if not scope else enriched.groupBy(*scope).agg(*aggs)
    notified = F.col("notified")
    return base.select(
        *scope, "notified", "closed", "warranty_ended", "scheduled",
        *[share(F.col(c), notified).alias(f"{c}_pct") for c in ("closed", "warranty_ended", "scheduled")],
    )


def by_level(enriched: DataFrame, levels=model.LEVELS) -> DataFrame:
    """One row per register row and level, with ``level`` and ``area``
    (community, or the register's own province text); null areas removed."""
    pairs = F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).alias("area")) for lv in levels])
    exploded = enriched.select("*", F.explode(pairs).alias("_la"))
    return (
        exploded.select("*", F.col("_la.level").alias("level"), F.col("_la.area").alias("area"))
        .drop("_la")
        .where(F.col("area").isNotNull())
    )


def count_area_status(enriched: DataFrame, levels=model.LEVELS, scope=()) -> DataFrame:
    """``level, area, status, n`` for areas with rows (null areas left out)."""
    return by_level(enriched, levels).groupBy(*scope, "level", "area", "status").agg(_named_count().alias("n"))


def _pivot_with_totals(rows: DataFrame, group_keys, area_col: str) -> DataFrame:
    """Zero-filled status counts per ``group_keys + area`` plus one ``All``
    row per group, from two grouping sets of one aggregation (one scan, one
    shuffle, map-side partial counts)."""
    keys = [*group_keys, area_col]
    agg = rows.groupingSets([keys, list(group_keys)], *keys).agg(
        *status_count_columns(), F.grouping(area_col).alias("_total"))
    area = F.when(F.col("_total") == 1, F.lit(model.ALL)).otherwise(F.col(area_col))
    return agg.select(
        *group_keys, area.alias(area_col),
        "closed", "scheduled", "warranty_ended",
        (F.col("closed") + F.col("scheduled") + F.col("warranty_ended")).alias("total"),
    )


def pivot_area_status(enriched: DataFrame, levels=model.LEVELS, scope=()) -> DataFrame:
    """Areas by status, zero-filled, with ``total`` and an ``All`` row per
    level: ``level, area, closed, scheduled, warranty_ended, total``."""
    return _pivot_with_totals(by_level(enriched, levels), [*scope, "level"], "area")


def pivot_provinces_within(enriched: DataFrame, group: str = "community") -> DataFrame:
    """For every value of ``group`` at once, its province-by-status pivot
    with an ``All`` row: ``<group>, province, closed, ...``."""
    return _pivot_with_totals(enriched.where(F.col("province").isNotNull()), [group], "province")


def count_year_status(enriched: DataFrame, scope=()) -> DataFrame:
    """``closure_year, status, n`` over rows with a closure date."""
    return (
        enriched.where(F.col("closure_date").isNotNull())
        .groupBy(*scope, F.year("closure_date").cast("bigint").alias("closure_year"), "status")
        .agg(_named_count().alias("n"))
    )


def count_year(enriched: DataFrame, scope=()) -> DataFrame:
    """``closure_year, n``: named rows per closure year; years whose rows all
    lack a name stay with 0, years without rows are absent."""
    return (
        enriched.where(F.col("closure_date").isNotNull())
        .groupBy(*scope, F.year("closure_date").cast("bigint").alias("closure_year"))
        .agg(_named_count().alias("n"))
    )


def with_running_total(yearly: DataFrame, scope=()) -> DataFrame:
    """Add ``cumulative``, the sum of ``n`` over years up to this one. The
    window runs over aggregated years, partitioned by scope."""
    w = Window.partitionBy(*scope).orderBy("closure_year").rowsBetween(Window.unboundedPreceding, 0)
    return yearly.withColumn("cumulative", F.sum("n").over(w).cast("bigint"))


def cumulative_by_year(enriched: DataFrame, scope=()) -> DataFrame:
    return with_running_total(count_year(enriched, scope), scope)


def cumulative_by_area(enriched: DataFrame, levels=model.LEVELS) -> DataFrame:
    """Yearly named closures and running totals for every area of every
    level: ``level, area, closure_year, n, cumulative``."""
    yearly = count_year(by_level(enriched, levels), ("level", "area"))
    return with_running_total(yearly, ("level", "area")).select(
        "level", "area", "closure_year", "n", "cumulative")


def status_shares_by_area(enriched: DataFrame, levels=model.LEVELS) -> DataFrame:
    return status_shares(by_level(enriched, levels), ("level", "area"))


def distinct_areas(enriched: DataFrame, levels=model.LEVELS) -> DataFrame:
    """Distinct non-null areas per level with ``position`` from 1 in code
    point order (Spark compares strings by their UTF-8 bytes, which orders
    them by code point, so ``Á`` sorts after ``Z``)."""
    areas = by_level(enriched.select(*levels), levels).select("level", "area").distinct()
    w = Window.partitionBy("level").orderBy("area")
    return areas.withColumn("position", F.row_number().over(w).cast("bigint"))


def order_areas_by_total(enriched: DataFrame, levels=model.LEVELS) -> DataFrame:
    """Areas ranked by named count, largest first, ties by area."""
    totals = by_level(enriched, levels).groupBy("level", "area").agg(_named_count().alias("n"))
    w = Window.partitionBy("level").orderBy(F.desc("n"), F.asc("area"))
    return totals.withColumn("position", F.row_number().over(w).cast("bigint"))


def order_status_lifecycle(enriched: DataFrame, scope=()) -> DataFrame:
    """Status counts with their lifecycle position (1 closed, 2 guarantee
    over, 3 scheduled)."""
    return count_by_status(enriched, scope).withColumn("position", status_position("status"))
