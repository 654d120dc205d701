"""Dates: lead times, upcoming closures and status over time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copperline.functions.status import as_of_column, lifecycle_status
from copperline.operators.summaries import status_count_columns


def lead_days(enriched: DataFrame) -> DataFrame:
    """Rows with both dates and ``lead``: closure minus guarantee end, days."""
    return enriched.where(F.col("warranty_end").isNotNull() & F.col("closure_date").isNotNull()) \
        .withColumn("lead", F.datediff("closure_date", "warranty_end").cast("bigint"))


def lead_time_stats(enriched: DataFrame) -> DataFrame:
    return lead_days(enriched).groupBy("community").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("lead").alias("avg_days"),
        F.min("lead").alias("min_days"),
        F.max("lead").alias("max_days"),
    )


def approx_lead_time_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of lead days per community, from a
    mergeable quantile sketch; each value is a lead that occurs, with rank
    error at most ``1 / accuracy`` of the row count."""
    q = F.percentile_approx("lead", [0.5, 0.9], accuracy)
    return lead_days(enriched).groupBy("community").agg(q.alias("_q")).select(
        "community", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


def upcoming_closures(enriched: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Rows closing within ``days`` after ``as_of`` (exclusive of as_of)."""
    d = as_of_column(as_of)
    window = (F.col("closure_date") > d) & (F.col("closure_date") <= F.date_add(d, days))
    return enriched.where(window).select(
        "line_id", "miga_code", "exchange_name", "community", "province", "closure_date",
        F.datediff("closure_date", d).cast("bigint").alias("days_left"))


def status_by_publication(pub_enriched: DataFrame, pubs: DataFrame) -> DataFrame:
    """Per publication of ``pubs``, status counts as of its own publication
    date; zeros if it has no usable lines.

    ``pub_enriched`` is publication lines joined to the dimension, with
    ``url`` and ``published_at``; status is computed against each row's own
    publication date."""
    with_status = pub_enriched.withColumn(
        "status", lifecycle_status(as_of_expr="to_date(published_at)"))
    counts = with_status.groupBy("url").agg(F.count("closure_date").alias("notified"), *status_count_columns())
    return pubs.select("url", "published_at").join(counts, "url", "left").select("url", "published_at", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("notified", "closed", "warranty_ended", "scheduled")])


def month_ends(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """Last day of every month from ``first``'s month to ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - _dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def status_as_of_series(enriched: DataFrame, first_month: _dt.date, last_month: _dt.date,
                        group: str = "community") -> DataFrame:
    """Status counts of named rows as of the last day of every month from
    ``first_month`` to ``last_month``, per group.

    Instead of classifying every row once per date, each row emits at most
    three transition events: it becomes closed on its closure date, enters
    "guarantee over" on its guarantee end and leaves it when it closes. An
    event counts from the first month end on or after it, which is the end of
    its own month (events before the first month count from the start). The
    events are summed per group and month, and a running sum over each
    group's months gives the counts. Work grows with rows plus groups x
    months, not rows x months.
    """
    dates = month_ends(first_month, last_month)
    base = first_month.year * 12 + first_month.month
    named = enriched.where(F.col("exchange_name").isNotNull())
    w_end = F.col("warranty_end")
    c_end = F.col("closure_date")
    events = F.array(
        F.struct(c_end.alias("at"), F.lit(1).alias("closed"), F.lit(0).alias("warranty")),
        F.struct(w_end.alias("at"), F.lit(0).alias("closed"), F.lit(1).alias("warranty")),
        F.struct(F.when(w_end.isNotNull() & c_end.isNotNull(), F.greatest(w_end, c_end)).alias("at"),
                 F.lit(0).alias("closed"), F.lit(-1).alias("warranty")),
    )
    exploded = named.select(group, F.explode(events).alias("_e")).where(F.col("_e.at").isNotNull())
    month_index = F.year("_e.at") * 12 + F.month("_e.at") - F.lit(base) + 1
    bucketed = exploded.select(group, F.greatest(month_index, F.lit(1)).alias("_i"),
                               F.col("_e.closed").alias("_closed"), F.col("_e.warranty").alias("_warranty")) \
        .where(F.col("_i") <= F.lit(len(dates)))
    deltas = bucketed.groupBy(group, "_i").agg(F.sum("_closed").alias("_dc"), F.sum("_warranty").alias("_dw"))
    # Every group present, with its named-row count, in one aggregation.
    groups = enriched.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count("exchange_name").alias("_named"))
    grid = F.array(*[F.struct(F.lit(i + 1).alias("_i"), F.lit(d).alias("as_of")) for i, d in enumerate(dates)])
    series = groups.select(group, F.coalesce("_named", F.lit(0)).alias("_named"), F.explode(grid).alias("_g")) \
        .select(group, "_named", "_g._i", "_g.as_of")
    joined = series.join(deltas, [group, "_i"], "left")
    w = Window.partitionBy(group).orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    closed = F.sum(F.coalesce("_dc", F.lit(0))).over(w)
    warranty = F.sum(F.coalesce("_dw", F.lit(0))).over(w)
    out = joined.select("as_of", group, closed.cast("bigint").alias("closed"),
                        warranty.cast("bigint").alias("warranty_ended"), "_named")
    return out.select("as_of", group, "closed", "warranty_ended",
                      (F.col("_named") - F.col("closed") - F.col("warranty_ended")).cast("bigint").alias("scheduled"))


def closures_by_month(enriched: DataFrame, group: str = "community") -> DataFrame:
    """Named exchanges whose final closure falls in each calendar month, per
    group: the closure calendar, past and planned. Months without closures
    are absent."""
    return (
        enriched.where(F.col("closure_date").isNotNull())
        .groupBy(group, F.trunc("closure_date", "month").alias("month"))
        .agg(F.count("exchange_name").alias("closures"))
        .select(group, "month", "closures")
    )
