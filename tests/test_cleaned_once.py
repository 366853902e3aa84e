"""Repeats are removed in tasks of bounded size, and jobs that need clean lines several times clean them once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleaning, customers, propensity
from shoplens.plans import reporting, segment_sales
from shoplens.sources.tables import INVOICE_LINES_SCHEMA, STOCK_CATALOG_SCHEMA


@pytest.fixture()
def lines(spark):
    """600 made-up lines of 200 orders, each delivered twice."""
    rows = [
        (str(i // 3), f"P{i % 7}", None, 1, dt.datetime(2024, 1 + i // 3 % 12, 5), Decimal(2), i // 3 % 20, "France", Decimal(2))
        for i in range(600)
    ]
    return spark.createDataFrame(rows * 2, INVOICE_LINES_SCHEMA)


def test_more_lines_are_searched_for_repeats_in_more_tasks(lines, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 60, raising=False)
    found = cleaning.drop_duplicate_lines(lines).cache()
    assert found.count() == found.distinct().count() == 600
    assert found.select(F.spark_partition_id()).distinct().count() > 15


def test_sales_by_segment_read_the_cleaned_copy(spark, lines, scratch):
    lines.write.parquet(f"{scratch}/invoice_lines.parquet")
    found = segment_sales.segment_at_sale_job(spark, scratch, f"{scratch}/history")
    assert found.count() == 600
    assert not [f for f in found.inputFiles() if "invoice_lines.parquet" in f]


def test_reporting_tables_come_from_one_cleaned_copy(spark, lines, scratch):
    clean = cleaning.clean_lines(lines)
    assert reporting.write_reporting_model(clean, spark.createDataFrame([], STOCK_CATALOG_SCHEMA), scratch).count() == 600
    kept = spark.read.parquet(f"{scratch}/clean_lines")
    assert kept.exceptAll(clean).isEmpty() and kept.count() == 600


def test_behaviour_counts_orders_without_copying_lines(spark, capsys):
    day = dt.datetime(2025, 1, 1)
    # Order A has lines on both sides of the earlier cutoff; days count from the later one. Made up for the test.
    rows = [(1, "A", -100, 5), (1, "A", -80, 7), (1, "B", -20, 1), (1, None, -10, 2), (1, "C", 3, 9), (2, "D", 1, 4), (3, "E", -95, 6)]
    sales = spark.createDataFrame(
        [(c, o, day + dt.timedelta(days=d), Decimal(r)) for c, o, d, r in rows],
        "customer_id bigint, invoice_no string, invoice_date timestamp_ntz, revenue decimal(23,2)",
    )
    cutoffs = [day, day - dt.timedelta(days=90)]
    found = propensity.behaviour(sales, cutoffs)
    got = {(r["cutoff"], r["customer_id"]): tuple(r)[2:] for r in found.collect()}
    assert got == {
        (cutoffs[0], 1): (10, 100, 2, Decimal(15), 1, 2, 2, 2, True),
        (cutoffs[0], 3): (95, 95, 1, Decimal(6), 0, 0, 1, 1, False),
        (cutoffs[1], 1): (10, 10, 1, Decimal(5), 1, 1, 1, 1, True),
        (cutoffs[1], 3): (5, 5, 1, Decimal(6), 1, 1, 1, 1, False),
    }
    found.explain()
    assert "Expand" not in capsys.readouterr().out


def test_customers_are_added_up_in_sums_of_fixed_size(spark, monkeypatch, capsys):
    """Large tables don't fill a task with a list of countries for each of its customers."""
    found = []
    monkeypatch.setattr(customers, "materialize", lambda df: found.append(df) or df)
    # Order A has lines of two times and two countries. Made up for the test.
    rows = [("A", 1, "Spain"), ("A", 1, "France"), ("A", 2, "France"), ("B", 3, "Spain"), (None, 4, None), (None, 5, None), (None, 5, None)]
    sales = spark.createDataFrame(
        [(7, o, 2, dt.datetime(2024, 1, d), c, Decimal(d)) for o, d, c in rows] + [(8, None, None, None, None, None)],
        "customer_id bigint, invoice_no string, quantity int, invoice_date timestamp_ntz, country string, revenue decimal(23,2)",
    )
    got = {r["customer_id"]: r for r in customers.customer_features(sales).collect()}
    one, other = got[7], got[8]
    assert (one["frequency"], one["monetary"], one["total_quantity"], one["country"], one["lifetime_days"]) == (2, 21, 14, "France", 4)
    assert (other["frequency"], other["monetary"], other["total_quantity"], other["country"], other["recency"]) == (0, 0, 0, None, None)
    found[0].explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out
