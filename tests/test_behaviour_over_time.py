"""Waits between orders, segments at the time of each sale, and lasting shifts in revenue shares."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import compare, data_dir, duckdb_frame
from shoplens.operators import breaks, cleaning, rfm, snapshots, waiting
from shoplens.plans import jobs
from shoplens.plans.segment_sales import segment_at_sale_job
from shoplens.sources.tables import read_invoice_lines


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_time_to_next_order_matches_sql(spark, tables):
    assert not compare(jobs.time_to_next_order(spark, data_dir(tables)), waiting.TIME_TO_NEXT_ORDER_SQL, data_dir(tables))


def test_waits_by_hand(spark):
    """Two customers reorder after 2 days, one of them again at once; a third is silent for 5 days."""
    day = dt.datetime(2025, 1, 1)
    rows = [(1, "a", day), (1, "b", day + dt.timedelta(2)), (1, "c", day + dt.timedelta(2)), (2, "d", day + dt.timedelta(3)), (2, "e", day + dt.timedelta(5)), (3, "f", day), (4, "g", None)]
    found = waiting.time_to_next_order(spark.createDataFrame(rows, "customer_id bigint, invoice_no string, order_date timestamp_ntz"))
    assert {tuple(r)[:5] + (round(r.share_waiting, 9),) for r in found.collect()} == {
        (True, 2, 3, 2, 0, round(1 / 3, 9)), (True, 5, 1, 0, 1, round(1 / 3, 9)),
        (False, 0, 3, 1, 1, round(2 / 3, 9)), (False, 3, 1, 0, 1, round(2 / 3, 9)),
    }


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_segments_at_sale_equal_recomputing(spark, tables, scratch):
    tables_dir = data_dir(tables)
    found = segment_at_sale_job(spark, tables_dir, f"{scratch}/history").toPandas()
    clean = cleaning.clean_lines(read_invoice_lines(spark, tables_dir))
    assert len(found) == clean.count() and found["revenue"].sum() == clean.agg(F.sum("revenue")).first()[0]
    assert found[found["invoice_date"].isna()]["segment_at_sale"].isna().all()
    for month in (dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2025, 6, 1), dt.date(2025, 12, 1)):
        sql = rfm.RFM_SEGMENTS_SQL.replace("FROM invoice_lines", f"FROM (SELECT * FROM invoice_lines WHERE invoice_date < DATE '{month}')")
        then = duckdb_frame(sql, tables_dir).set_index("customer_id")["rfm_segment"].to_dict()
        sales = found[(found["invoice_date"].dt.year == month.year) & (found["invoice_date"].dt.month == month.month)]
        assert len(sales) > 5
        assert [x if isinstance(x, str) else None for x in sales["segment_at_sale"]] == [then.get(c) for c in sales["customer_id"]]


def test_stretches_with_gaps_or_overlaps_fail(spark):
    first, second, third = (dt.date(2025, m, 1) for m in (1, 3, 5))
    schema = "customer_id bigint, rfm_segment string, valid_from date, valid_to date"
    snapshots.check_stretches(spark.createDataFrame([(1, "a", first, second), (1, "b", second, None)], schema))
    for rows in ([(1, "a", first, second), (1, "b", third, None)], [(1, "a", first, third), (1, "b", second, None)],
                 [(1, "a", first, None), (1, "b", second, None)], [(1, "a", first, second)]):
        with pytest.raises(ValueError, match="customer 1"):
            snapshots.check_stretches(spark.createDataFrame(rows, schema))


def _cheapest(values):
    """Every division into stretches of 3 or more, by cost, number of breaks and their places."""
    n = len(values)
    price = 3 * np.log(n) * (np.diff(values) ** 2).mean() / 2
    found = []
    for count in range(n // 3):
        for places in combinations(range(3, n - 2), count):
            edges = [0, *places, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                found.append((round(cost + count * price, 12), count, places))
    return list(min(found)[2])


def test_breaks_equal_trying_all_divisions():
    draw = np.random.default_rng(8)
    for n in (6, 7, 12, 14):
        for _ in range(15):
            values = draw.normal(size=n) * 0.1 + np.repeat(draw.integers(0, 3, n), 4)[:n]
            assert breaks.find_breaks(values) == _cheapest(values)
    assert breaks.find_breaks(np.ones(24)) == [] and breaks.find_breaks(np.arange(5.0)) == []


def test_planted_break_is_found(spark):
    rows = []
    for i in range(24):
        month = dt.date(2024 + i // 12, i % 12 + 1, 3)
        rows += [(month, "A", "X", 10.0 if i < 9 else 30.0), (month, "B", "X", 50.0 + i % 2), (month, None, "Y", 5.0), (None, "A", "X", 9e9), (month, "B", "Y", None)]
    sales = spark.createDataFrame(rows, "order_date date, product string, country string, revenue double")
    found = {(r.kind, r.name): r for r in breaks.revenue_breaks(sales).collect()}
    assert found["product", "A"].month == dt.date(2024, 10, 1)
    assert found["product", "A"].share_before < 0.17 < 0.33 < found["product", "A"].share_after
    assert breaks.revenue_breaks(sales.limit(0)).count() == 0


def test_shares_without_lasting_shifts_have_no_breaks(spark):
    rows = [(dt.date(2024 + i // 12, i % 12 + 1, 1), p, "X", 10.0 + (i + k) % 2) for i in range(24) for k, p in enumerate("AB")]
    sales = spark.createDataFrame(rows, "order_date date, product string, country string, revenue double")
    assert breaks.revenue_breaks(sales).count() == 0
