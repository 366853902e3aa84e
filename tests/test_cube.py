"""Bitmaps of customers: cells of separate months merge into exact counts, over several bitmap parts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators import cube

LINES = "customer_id bigint, country string, invoice_date timestamp_ntz, revenue decimal(18,2)"


def test_cells_of_two_months_merge_exactly(spark):
    people = spark.range(1, 70_001).select(
        F.col("id").alias("customer_id"), F.lit("A").alias("country"), F.when(F.col("id") % 2 == 0, "even").otherwise("odd").alias("rfm_segment")
    )
    numbered = cube.number_customers(people)
    assert numbered.agg(F.min("number"), F.max("number"), F.count_distinct("number")).first() == (1, 70_000, 70_000)

    def month(m: int, first: int, last: int, country: str):
        day = F.lit(dt.datetime(2025, m, 3)).cast("timestamp_ntz")
        ids = spark.range(first, last).withColumnRenamed("id", "customer_id")
        return ids.select("customer_id", F.lit(country).alias("country"), day.alias("invoice_date"), F.lit(Decimal("1.50")).alias("revenue"))

    january = cube.revenue_cells(month(1, 1, 50_001, "A"), numbered)
    february = cube.revenue_cells(month(2, 30_001, 70_001, "B"), numbered)
    found = {tuple(r)[:6]: (r.revenue, r.customers) for r in cube.revenue_cube(january.union(february)).collect()}
    assert found[False, False, False, None, None, None] == (Decimal("135000.00"), 70_000)
    assert found[False, False, True, None, None, "even"] == (Decimal("67500.00"), 35_000)
    assert found[True, False, False, "B", None, None] == (Decimal("60000.00"), 40_000)
    assert found[True, True, True, "A", dt.date(2025, 1, 1), "odd"] == (Decimal("37500.00"), 25_000)


def test_no_lines_give_no_cells(spark):
    people = spark.createDataFrame([(1, "A", "x")], "customer_id bigint, country string, rfm_segment string")
    cells = cube.revenue_cells(spark.createDataFrame([], LINES), cube.number_customers(people))
    assert cube.revenue_cube(cells).count() == 0
