"""Revenue and exact customer counts for every combination of country, month and segment.

Distinct counts do not add up: a customer who buys in two months is one customer
of the year. So each cell keeps its customers as bitmaps, which merge exactly. The
cells can be stored, new months added, and any grouping of them counted later
without going back to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import month_start
from shoplens.operators.customers import CLEAN_CTE, FEATURES_CTE
from shoplens.operators.ranking import global_row_number
from shoplens.operators.rfm import scores_sql

DIMENSIONS = ["country", "month", "rfm_segment"]


def number_customers(segmented: DataFrame) -> DataFrame:
    """customer_id, segment and ``number``, from 1 without gaps.

    Customers of one segment and country get numbers side by side, so a cell's
    customers fill few bitmaps.
    """
    return global_row_number(
        segmented.select("customer_id", "rfm_segment", "country"), ["rfm_segment", "country", "customer_id"], name="number"
    ).select("customer_id", "rfm_segment", "number")


def revenue_cells(clean: DataFrame, numbered: DataFrame) -> DataFrame:
    """Revenue and customers per country of the line, month and segment, in parts of 32,768 customer numbers.

    ``customers`` is the bitmap of part ``part``. Lines without a country or date are
    in cells of their own, with null there. Every customer of ``clean`` must be in ``numbered``.
    """
    # Lines shrink to one row per customer, country and month before they meet the segments.
    bought = clean.groupBy("customer_id", "country", month_start("invoice_date").alias("month")).agg(F.sum("revenue").alias("revenue"))
    return (
        bought.join(numbered, "customer_id")
        .groupBy(*DIMENSIONS, F.bitmap_bucket_number("number").alias("part"))
        .agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("customers"),
        )
    )


def revenue_cube(cells: DataFrame) -> DataFrame:
    """Revenue and distinct customers of each cell, of all subtotals and of the whole.

    ``by_country``, ``by_month`` and ``by_segment`` say which columns a row is
    split by; the others are null there. A null in a column that a row is split by
    stands for lines without that value. Without any line there is no row.
    """
    split = [(F.grouping(c) == 0).alias(f"by_{c.removeprefix('rfm_')}") for c in DIMENSIONS]
    # The part stays a key of every grouping; bitmaps of one part are merged, then counted and added up.
    sets = [[c for i, c in enumerate(DIMENSIONS) if keep >> i & 1] + ["part"] for keep in range(1 << len(DIMENSIONS))]
    merged = cells.groupingSets(sets, *DIMENSIONS, "part").agg(
        *split, F.sum("revenue").alias("revenue"), F.bitmap_count(F.bitmap_or_agg("customers")).alias("customers")
    )
    flags = ["by_country", "by_month", "by_segment"]
    return merged.groupBy(*flags, *DIMENSIONS).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("customers").alias("customers")
    )


REVENUE_CUBE_SQL = f"""
WITH {CLEAN_CTE}, {FEATURES_CTE}, {scores_sql("features")}
SELECT grouping(c.country) = 0 AS by_country, grouping(c.month) = 0 AS by_month, grouping(s.rfm_segment) = 0 AS by_segment,
  c.country, c.month, s.rfm_segment, CAST(sum(c.revenue) AS DECIMAL(38,2)) AS revenue,
  count(DISTINCT c.customer_id)::BIGINT AS customers
FROM (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM clean) c
JOIN segmented s USING (customer_id)
GROUP BY CUBE (c.country, c.month, s.rfm_segment)
"""
