"""Per-customer tables: features, usual country, SQL metrics, lifetime value.

A customer table is one aggregate over the lines: a shuffle keyed by
customer after map-side partial aggregation, so even the wholesale account
holding a tenth of all lines arrives as one small partial row per task.
The result is written to the checkpoint folder because ranks, segments and
clustering all read it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import calendar_days, elapsed_days, money_ratio_half_up
from shoplens.session import materialize

FEATURE_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "total_quantity",
    "first_purchase",
    "last_purchase",
    "country",
    "average_order_value",
    "lifetime_days",
]


def _ntz_literal(value: dt.datetime | None):
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def customer_country(clean: DataFrame) -> DataFrame:
    """The non-null country on most of a customer's lines; ties to the smallest text."""
    return clean.groupBy("customer_id").agg(F.mode("country", True).alias("country"))


def _purchases_by_customer(clean: DataFrame) -> DataFrame:
    """Orders, value, quantity, purchase span and usual country per customer.

    Lines are added up by order and country first, then by customer and country.
    These sums have a fixed size, unlike lists of countries per customer, so a
    task needs little memory for many customers.
    """
    orders = clean.groupBy("customer_id", "invoice_no", "invoice_date", "country").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")
    )
    # An order can have lines of several times or countries, but counts once.
    place = F.row_number().over(Window.partitionBy("customer_id", "invoice_no").orderBy("country"))
    counted = orders.withColumn("new_order", (F.col("invoice_no").isNotNull() & (place == 1)).cast("long"))
    by_country = counted.groupBy("customer_id", "country").agg(
        *[F.sum(c).alias(c) for c in ("new_order", "lines", "revenue", "quantity")],
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )
    most_lines = F.when(F.col("country").isNotNull(), F.struct((-F.col("lines")).alias("fewest"), "country"))
    return by_country.groupBy("customer_id").agg(
        F.sum("new_order").alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.min(most_lines)["country"].alias("country"),
    )


def customer_features(clean: DataFrame, anchor: dt.datetime | None = None) -> DataFrame:
    """Recency, frequency, monetary value and purchase span per customer.

    ``anchor`` defaults to the latest invoice time of the lines; recency is
    the number of complete days from the last purchase to one day after it.
    """
    base = materialize(_purchases_by_customer(clean))
    if anchor is None:
        # One scalar from the small customer table, not a pass over the lines.
        anchor = base.agg(F.max("last_purchase")).first()[0]
    reference = _ntz_literal(anchor) + F.expr("INTERVAL 1 DAY")
    return base.select(
        "customer_id",
        elapsed_days("last_purchase", reference).alias("recency"),
        "frequency",
        "monetary",
        "total_quantity",
        "first_purchase",
        "last_purchase",
        "country",
        F.when(F.col("frequency") > 0, F.col("monetary").cast("double") / F.col("frequency")).alias(
            "average_order_value"
        ),
        elapsed_days("first_purchase", "last_purchase").alias("lifetime_days"),
    )


def customer_metrics_sql(valid: DataFrame) -> DataFrame:
    """Calendar-day recency and lifetime, purchase dates, money rounded to cents."""
    base = materialize(
        valid.groupBy("customer_id").agg(
            F.to_date(F.max("invoice_date")).alias("last_purchase"),
            F.to_date(F.min("invoice_date")).alias("first_purchase"),
            F.countDistinct("invoice_no").alias("frequency"),
            F.sum("revenue").cast("decimal(38,2)").alias("monetary"),
            F.sum("quantity").cast("long").alias("total_quantity"),
        )
    )
    latest = base.agg(F.max("last_purchase")).first()[0]
    latest_col = F.lit(latest).cast("date")
    return base.select(
        "customer_id",
        (calendar_days("last_purchase", latest_col) + 1).alias("recency"),
        "frequency",
        "monetary",
        "total_quantity",
        "first_purchase",
        "last_purchase",
        calendar_days("first_purchase", "last_purchase").alias("lifetime_days"),
        money_ratio_half_up("monetary", "frequency").alias("average_order_value"),
    )


def customer_lifetime_value(features: DataFrame) -> DataFrame:
    """Historical value and its yearly rate over at least a year; no forecast."""
    return features.select(
        "customer_id",
        F.col("monetary").alias("lifetime_value"),
        "lifetime_days",
        (F.col("monetary").cast("double") * 365 / F.greatest(F.col("lifetime_days"), F.lit(365))).alias(
            "annual_value"
        ),
    )


# DuckDB statements of the same tables. CLEAN_LINES_VIEW_SQL defines the view
# "clean" they start from.
CLEAN_CTE = """
clean AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
         CAST(quantity * unit_price AS DECIMAL(23,2)) AS revenue
  FROM (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
               customer_id, country, revenue FROM invoice_lines) d
  WHERE customer_id IS NOT NULL
    AND NOT (coalesce(starts_with(invoice_no, 'C'), false) OR coalesce(quantity <= 0, false))
    AND unit_price > 0
)"""

VALID_CTE = """
valid AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
         CAST(quantity * unit_price AS DECIMAL(23,2)) AS revenue
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
    AND invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C')
)"""

POSITIVE_CTE = """
positive AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
         CAST(quantity * unit_price AS DECIMAL(23,2)) AS revenue
  FROM invoice_lines WHERE quantity > 0
)"""

COUNTRY_CTE = """
country_counts AS (
  SELECT customer_id, country, count(*) AS n FROM clean WHERE country IS NOT NULL GROUP BY ALL
), usual_country AS (
  SELECT c.customer_id, b.country
  FROM (SELECT DISTINCT customer_id FROM clean) c
  LEFT JOIN (SELECT customer_id, country FROM (
      SELECT customer_id, country,
             row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
      FROM country_counts) WHERE rn = 1) b USING (customer_id)
)"""

FEATURES_CTE = (
    COUNTRY_CTE
    + """, base AS (
  SELECT customer_id, count(DISTINCT invoice_no)::BIGINT AS frequency,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS monetary,
         coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
         min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
  FROM clean GROUP BY customer_id
), features AS (
  SELECT b.customer_id,
         date_sub('day', b.last_purchase, (SELECT max(last_purchase) FROM base) + INTERVAL 1 DAY)::INT AS recency,
         b.frequency, b.monetary, b.total_quantity, b.first_purchase, b.last_purchase, u.country,
         CASE WHEN b.frequency > 0 THEN CAST(b.monetary AS DOUBLE) / b.frequency END AS average_order_value,
         date_sub('day', b.first_purchase, b.last_purchase)::INT AS lifetime_days
  FROM base b JOIN usual_country u USING (customer_id)
)"""
)

CUSTOMER_FEATURES_SQL = "WITH " + CLEAN_CTE + ", " + FEATURES_CTE + " SELECT * FROM features"

CUSTOMER_COUNTRY_SQL = "WITH " + CLEAN_CTE + ", " + COUNTRY_CTE + " SELECT customer_id, country FROM usual_country"

METRICS_CTE = """
metrics_base AS (
  SELECT customer_id, max(invoice_date)::DATE AS last_purchase, min(invoice_date)::DATE AS first_purchase,
         count(DISTINCT invoice_no)::BIGINT AS frequency, CAST(sum(revenue) AS DECIMAL(38,2)) AS monetary,
         sum(quantity)::BIGINT AS total_quantity
  FROM valid GROUP BY customer_id
), metrics AS (
  SELECT customer_id,
         (date_diff('day', last_purchase, (SELECT max(last_purchase) FROM metrics_base)) + 1)::INT AS recency,
         frequency, monetary, total_quantity, first_purchase, last_purchase,
         date_diff('day', first_purchase, last_purchase)::INT AS lifetime_days,
         CAST(((CAST(monetary * 100 AS BIGINT) * 2 + frequency) // (2 * frequency)) / 100 AS DECIMAL(38,2))
           AS average_order_value
  FROM metrics_base
)"""

CUSTOMER_METRICS_SQL_SQL = "WITH " + VALID_CTE + ", " + METRICS_CTE + " SELECT * FROM metrics"

CUSTOMER_LIFETIME_VALUE_SQL = (
    "WITH "
    + CLEAN_CTE
    + ", "
    + FEATURES_CTE
    + """ SELECT customer_id, monetary AS lifetime_value, lifetime_days,
       CAST(monetary AS DOUBLE) * 365 / greatest(lifetime_days, 365) AS annual_value FROM features"""
)
