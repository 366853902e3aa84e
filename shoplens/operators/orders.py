"""Orders: totals per customer and invoice, sequences, gaps and their spread.

Order numbers and value ranks use ``ranking`` rather than windows keyed by
customer or over the whole table, so neither the wholesale account's many
orders nor the global value ranking lands in a single task. The previous
order is found by an equi-join on (customer, order number - 1), which
spreads every customer's orders over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import elapsed_days, month_start
from shoplens.operators.ranking import global_dense_rank, global_row_number


def order_totals(valid: DataFrame) -> DataFrame:
    """One row per (customer, invoice): earliest dated line and total value."""
    return valid.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("order_date"),
        F.sum("revenue").cast("decimal(38,2)").alias("order_value"),
    )


def order_gaps(orders: DataFrame) -> DataFrame:
    """Orders in sequence per customer, value rank over all orders, days since the previous order."""
    numbered = global_row_number(
        orders,
        [F.col("order_date").asc_nulls_first(), F.col("invoice_no").asc_nulls_first()],
        partition_by=["customer_id"],
        name="order_number",
    )
    ranked = global_dense_rank(numbered, "order_value", descending=True, name="order_value_rank")
    previous = ranked.select(
        "customer_id",
        (F.col("order_number") + 1).alias("order_number"),
        F.col("order_date").alias("previous_order_date"),
    )
    joined = ranked.join(previous, ["customer_id", "order_number"], "left")
    return joined.select(
        "customer_id",
        "invoice_no",
        "order_date",
        F.col("order_number").cast("int").alias("order_number"),
        F.col("order_value_rank").cast("long").alias("order_value_rank"),
        "previous_order_date",
        elapsed_days("previous_order_date", "order_date").alias("days_since_previous_order"),
    )


def order_gap_distribution(gaps: DataFrame) -> DataFrame:
    """Orders and customers per number of days since the previous order."""
    return gaps.where(F.col("days_since_previous_order").isNotNull()).groupBy("days_since_previous_order").agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customers")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact order counts and approximate median, p90 and p99 of order value per month."""
    dated = orders.where(F.col("order_date").isNotNull())
    per = dated.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per.select(
        "month",
        "orders",
        *[F.col("_q")[i].cast("decimal(38,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


ORDER_TOTALS_BODY = """
orders AS (
  SELECT customer_id, invoice_no, min(invoice_date) AS order_date,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS order_value
  FROM valid GROUP BY customer_id, invoice_no
)"""

ORDER_GAPS_BODY = """
seq AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, invoice_no NULLS FIRST)::INT AS order_number,
         dense_rank() OVER (ORDER BY order_value DESC)::BIGINT AS order_value_rank
  FROM orders
), gaps AS (
  SELECT customer_id, invoice_no, order_date, order_number, order_value_rank,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_number) AS previous_order_date
  FROM seq
), gap_days AS (
  SELECT *, date_sub('day', previous_order_date, order_date)::INT AS days_since_previous_order FROM gaps
)"""


def _valid_cte() -> str:
    from shoplens.operators.customers import VALID_CTE

    return VALID_CTE


ORDER_TOTALS_SQL = "WITH " + _valid_cte() + ", " + ORDER_TOTALS_BODY + " SELECT * FROM orders"

ORDER_GAPS_SQL = (
    "WITH " + _valid_cte() + ", " + ORDER_TOTALS_BODY + ", " + ORDER_GAPS_BODY
    + " SELECT customer_id, invoice_no, order_date, order_number, order_value_rank, previous_order_date,"
    " days_since_previous_order FROM gap_days"
)

ORDER_GAP_DISTRIBUTION_SQL = (
    "WITH " + _valid_cte() + ", " + ORDER_TOTALS_BODY + ", " + ORDER_GAPS_BODY
    + " SELECT days_since_previous_order, count(*)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers"
    " FROM gap_days WHERE days_since_previous_order IS NOT NULL GROUP BY 1"
)
