"""Products that customers buy in the same order more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize

ORDER_KEY = ["customer_id", "invoice_no"]


def products_bought_together(clean: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of stock codes found together in at least ``min_orders`` orders, with confidence and lift.

    An order is a customer's invoice; a code counts once in it. Codes in fewer
    than ``min_orders`` orders cannot be part of such a pair, so they leave
    before pairs are built. Pairs are counted within each task before they are
    shuffled, so what is sent is bounded by the catalogue, not by the orders.
    """
    items = materialize(clean.where("invoice_no IS NOT NULL AND stock_code IS NOT NULL").select(*ORDER_KEY, "stock_code").distinct())
    n_orders = items.select(*ORDER_KEY).distinct().count()
    codes = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)

    baskets = (
        items.join(codes, "stock_code", "left_semi")
        .groupBy(*ORDER_KEY)
        .agg(F.sort_array(F.collect_list("stock_code")).alias("codes"))
        .where(F.size("codes") > 1)
    )
    pairs = (
        baskets.select("codes", F.posexplode("codes").alias("place", "product_a"))
        .select("product_a", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return (
        pairs.join(codes.select(F.col("stock_code").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(codes.select(F.col("stock_code").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (together / a).alias("confidence_ab"),
            (together / b).alias("confidence_ba"),
            (together * F.lit(float(n_orders)) / (a * b)).alias("lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT customer_id, invoice_no, stock_code FROM invoice_lines
  WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL AND stock_code IS NOT NULL
    AND NOT starts_with(invoice_no, 'C') AND coalesce(quantity > 0, true) AND unit_price > 0
), codes AS (SELECT stock_code, count(*) AS orders FROM items GROUP BY 1
), pairs AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS orders_together
  FROM items a JOIN items b USING (customer_id, invoice_no) WHERE a.stock_code < b.stock_code
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together / a.orders AS confidence_ab, orders_together / b.orders AS confidence_ba,
       orders_together * (SELECT count(*) FROM (SELECT DISTINCT customer_id, invoice_no FROM items))
         / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN codes a ON a.stock_code = product_a JOIN codes b ON b.stock_code = product_b
"""
