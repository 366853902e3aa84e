"""How long customers take to order again, counting those who have not yet.

Leaving out customers who are still silent would make the wait look shorter than
it is. So each order counts as waiting until the next one, or until the end of the
data, and the share still waiting after a number of days is the product of the
daily shares that did not order (Kaplan and Meier's estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import elapsed_days
from shoplens.operators.orders import ORDER_TOTALS_SQL
from shoplens.operators.ranking import global_row_number


def order_waits(orders: DataFrame) -> DataFrame:
    """(first_order, days, reordered) for each dated order: its wait, and whether another order ended it."""
    dated = orders.where("order_date is not null").select("customer_id", "invoice_no", "order_date")
    numbered = global_row_number(dated, ["order_date", "invoice_no"], partition_by=["customer_id"], name="number")
    following = numbered.select("customer_id", (F.col("number") - 1).alias("number"), F.col("order_date").alias("next_date"))
    last = dated.agg(F.max("order_date").alias("last_date"))
    waits = numbered.join(following, ["customer_id", "number"], "left").crossJoin(F.broadcast(last))  # one row
    days = elapsed_days("order_date", F.coalesce("next_date", "last_date"))
    return waits.select((F.col("number") == 1).alias("first_order"), days.alias("days"), F.col("next_date").isNotNull().alias("reordered"))


def time_to_next_order(orders: DataFrame) -> DataFrame:
    """Per first or later order and number of days: orders at risk, reordered and still open, and the share still waiting."""
    # One row per day of the history, so the windows are small.
    per_day = order_waits(orders).groupBy("first_order", "days").agg(
        F.count_if("reordered").alias("reordered"), F.count_if(~F.col("reordered")).alias("still_open")
    )
    by_days = Window.partitionBy("first_order").orderBy("days")
    at_risk = F.sum(F.col("reordered") + F.col("still_open")).over(by_days.rowsBetween(0, Window.unboundedFollowing))
    table = per_day.withColumn("at_risk", at_risk)
    stays = 1 - F.col("reordered") / F.col("at_risk")
    share = F.product(stays).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return table.select("first_order", "days", "at_risk", "reordered", "still_open", share.alias("share_waiting"))


TIME_TO_NEXT_ORDER_SQL = f"""
WITH waits AS (
  SELECT row_number() OVER w = 1 AS first_order, lead(order_date) OVER w AS next_date,
         date_sub('day', order_date, coalesce(lead(order_date) OVER w, max(order_date) OVER ()))::INT AS days
  FROM ({ORDER_TOTALS_SQL}) WHERE order_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, invoice_no)
), per_day AS (
  SELECT first_order, days, count(next_date) AS reordered, count(*) - count(next_date) AS still_open FROM waits GROUP BY 1, 2
), risk AS (
  SELECT *, sum(reordered + still_open) OVER (PARTITION BY first_order ORDER BY days DESC)::BIGINT AS at_risk FROM per_day
)
SELECT first_order, days, at_risk, reordered, still_open,
       product(1 - reordered / at_risk) OVER (PARTITION BY first_order ORDER BY days) AS share_waiting
FROM risk"""
