"""Segments as they stood in the past: migration since a cutoff and month-end snapshots.

Month-end snapshots are not 24 separate reruns over the lines. Lines are
reduced once to (customer, month) totals; running sums over each customer's
few month rows give the state at every later month end, and a single
stacked ranking, grouped by snapshot month, scores all snapshots at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import elapsed_days, month_start, segment_label
from shoplens.operators.customers import customer_features
from shoplens.operators.rfm import score_customers
from shoplens.session import materialize

DEFAULT_CUTOFF = dt.datetime(2025, 7, 1)


def _segments(features: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    scores = score_customers(features, group_cols)
    return scores.withColumn("rfm_segment", segment_label())


def segment_migration(clean: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Customers per (segment before the cutoff, segment now); null when new since."""
    cutoff_col = F.to_timestamp_ntz(F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")))
    before = _segments(customer_features(clean.where(F.col("invoice_date") < cutoff_col))).select(
        "customer_id", F.col("rfm_segment").alias("from_segment")
    )
    now = _segments(customer_features(clean)).select("customer_id", F.col("rfm_segment").alias("to_segment"))
    return now.join(before, "customer_id", "left").groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )


def month_end_segments(clean: DataFrame) -> DataFrame:
    """(customer_id, snapshot_month, rfm_segment, monetary) as of the end of every calendar month from the first to the last."""
    dated = clean.where(F.col("invoice_date").isNotNull()).withColumn("month", month_start("invoice_date"))
    first_seen = dated.where(F.col("invoice_no").isNotNull()).groupBy("customer_id", "invoice_no").agg(
        F.min("month").alias("month")
    )
    new_orders = first_seen.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("new_orders"))
    per_month = dated.groupBy("customer_id", "month").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"), F.max("invoice_date").alias("last_ts")
    )
    history = materialize(
        per_month.join(new_orders, ["customer_id", "month"], "left").fillna(0, ["new_orders"])
    )
    # Snapshot months and their anchors: one row per calendar month, also of those without lines.
    with_lines = history.groupBy("month").agg(F.max("last_ts").alias("month_last"))
    every = with_lines.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    every = every.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    anchors = every.join(with_lines, "month", "left").select(
        F.col("month").alias("snapshot_month"),
        F.max("month_last").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)).alias("anchor"),
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    last_snapshot = history.agg(F.max("month")).first()[0]
    states = history.select(
        "customer_id",
        "month",
        F.sum("revenue").over(running).cast("decimal(38,2)").alias("monetary"),
        F.sum("new_orders").over(running).cast("long").alias("frequency"),
        F.max("last_ts").over(running).alias("last_purchase"),
        F.lead("month").over(w).alias("next_month"),
    )
    until = F.coalesce(F.add_months("next_month", -1), F.lit(last_snapshot).cast("date"))
    exploded = states.withColumn(
        "snapshot_month", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH")))
    )
    snap = exploded.join(F.broadcast(anchors), "snapshot_month").select(
        "customer_id",
        "snapshot_month",
        "monetary",
        "frequency",
        elapsed_days("last_purchase", F.col("anchor") + F.expr("INTERVAL 1 DAY")).alias("recency"),
    )
    snap = materialize(snap)
    segments = _segments(snap, ["snapshot_month"]).select("customer_id", "snapshot_month", "rfm_segment")
    return segments.join(snap.select("customer_id", "snapshot_month", "monetary"), ["customer_id", "snapshot_month"])


def monthly_segment_snapshots(clean: DataFrame) -> DataFrame:
    """Customers and revenue per segment as recomputed at the end of every month that has lines."""
    with_lines = clean.where("invoice_date is not null").select(month_start("invoice_date").alias("snapshot_month")).distinct()
    return (
        month_end_segments(clean)
        .join(F.broadcast(with_lines), "snapshot_month")  # one row per month
        .groupBy("snapshot_month", "rfm_segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast("decimal(38,2)").alias("revenue"))
    )


def segment_history(clean: DataFrame) -> DataFrame:
    """(customer_id, rfm_segment, valid_from, valid_to): one row per customer and unbroken stretch of months in a segment.

    A month's segment is the one its first day found, from earlier lines alone.
    ``valid_to`` is excluded, and null for the stretch that goes on.
    """
    months = month_end_segments(clean).select("customer_id", "rfm_segment", F.add_months("snapshot_month", 1).alias("valid_from"))
    # A customer has a row per month at most.
    by_month = Window.partitionBy("customer_id").orderBy("valid_from")
    starts = months.withColumn("before", F.lag("rfm_segment").over(by_month)).where(~F.col("before").eqNullSafe(F.col("rfm_segment")))
    return starts.select("customer_id", "rfm_segment", "valid_from", F.lead("valid_from").over(by_month).alias("valid_to"))


def check_stretches(history: DataFrame) -> None:
    """Fail unless each customer's stretches follow each other without overlap or gap, and only the last is open."""
    by_start = Window.partitionBy("customer_id").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    broken = history.withColumn("next_from", F.lead("valid_from").over(by_start)).where(
        ~F.col("valid_to").eqNullSafe(F.col("next_from")) | (F.col("valid_to") <= F.col("valid_from"))
    )
    if row := broken.first():
        raise ValueError(f"the segment history of customer {row['customer_id']} has an overlap or gap at {row['valid_to']}")


def segments_at_sale(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Each clean line with the segment that its customer was in when the month began; null where there was none."""
    last = clean.agg(F.max(month_start("invoice_date"))).first()[0]
    until = F.coalesce(F.add_months("valid_to", -1), F.greatest("valid_from", F.lit(last).cast("date")))
    # One row per month instead of a range to search, which also spreads a customer with very many lines.
    months = history.select(
        F.col("customer_id").alias("of"), F.explode(F.sequence("valid_from", until, F.expr("INTERVAL 1 MONTH"))).alias("month"), F.col("rfm_segment").alias("segment_at_sale")
    )
    sales = clean.select("invoice_no", "stock_code", "customer_id", "invoice_date", "revenue")
    found = sales.join(months, (F.col("customer_id") == F.col("of")) & (month_start("invoice_date") == F.col("month")), "left")
    return found.select(*sales.columns, "segment_at_sale")
