"""Segments as of a past date equal segments of the lines up to it; estimates stay within their stated error."""

from __future__ import annotations

import datetime as dt
from math import ceil

import pytest

from compare import compare, data_dir, duckdb_frame
from shoplens.operators import orders, rfm, summaries
from shoplens.plans import jobs


def _segments_before(moment: str) -> str:
    """SQL of the customer segments as they stood before a moment."""
    return rfm.RFM_SEGMENTS_SQL.replace("FROM invoice_lines", f"FROM (SELECT * FROM invoice_lines WHERE invoice_date < TIMESTAMP '{moment}')")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_segment_migration(spark, tables):
    sql = f"""SELECT b.rfm_segment AS from_segment, n.rfm_segment AS to_segment, count(*) AS customers
              FROM ({rfm.RFM_SEGMENTS_SQL}) n LEFT JOIN ({_segments_before('2025-03-01')}) b USING (customer_id) GROUP BY 1, 2"""
    found = jobs.segment_migration(spark, data_dir(tables), dt.datetime(2025, 3, 1))
    assert not compare(found, sql, data_dir(tables))


def test_every_month_end_snapshot(spark):
    months = [(y, m) for y in (2024, 2025) for m in range(1, 13)]
    parts = [
        f"""SELECT DATE '{y}-{m:02}-01' AS snapshot_month, rfm_segment, count(*) AS customers, sum(monetary)::DECIMAL(38,2) AS revenue
            FROM ({_segments_before(str(dt.date(y + m // 12, m % 12 + 1, 1)))}) GROUP BY 2"""
        for y, m in months
    ]
    tables = data_dir("sf0.001")
    assert not compare(jobs.monthly_segment_snapshots(spark, tables), " UNION ALL ".join(parts), tables)


def test_approximate_scores_differ_only_next_to_a_boundary(spark):
    tables = data_dir("odd")
    exact = duckdb_frame(rfm.RFM_SCORES_SQL, tables)
    found = jobs.approx_rfm_scores(spark, tables).toPandas().merge(exact, on="customer_id", suffixes=("", "_exact"))
    assert len(found) == len(exact)
    n = len(exact)
    for score, value, steps in (("r_score", "recency", range(4, 0, -1)), ("f_score", "frequency", range(2, 6)), ("m_score", "monetary", range(2, 6))):
        ordered = found.sort_values([value, "customer_id"], na_position="last").reset_index(drop=True)
        assert ordered[score].is_monotonic_decreasing if score == "r_score" else ordered[score].is_monotonic_increasing
        starts = [ordered.index[ordered[f"{score}_exact"] == s][0] for s in steps]
        for place in ordered.index[ordered[score] != ordered[f"{score}_exact"]]:
            assert min(abs(place - s) for s in starts) <= 0.001 * n + 1


def test_estimated_monthly_customers(spark):
    tables = data_dir("sf0.01")
    exact = duckdb_frame(summaries.MONTHLY_SUMMARY_SQL, tables).set_index("month")["customers"]
    found = {r["month"]: r["customers_estimate"] for r in jobs.approx_monthly_customers(spark, tables).collect()}
    assert len(found) == len(exact)
    for month, estimate in found.items():
        assert abs(estimate / exact[str(month)] - 1) <= 0.04


def test_approximate_order_values(spark):
    tables = data_dir("sf0.01")
    exact = duckdb_frame(f"SELECT date_trunc('month', order_date)::DATE AS month, order_value FROM ({orders.ORDER_TOTALS_SQL}) WHERE order_date IS NOT NULL", tables)
    values = {month.date(): sorted(v.dropna()) for month, v in exact.groupby("month")["order_value"]}
    found = jobs.approx_order_value_quantiles(spark, tables).collect()
    assert len(found) == len(values)
    for row in found:
        known = [round(float(v), 2) for v in values[row["month"]]]
        assert row["orders"] == len(known)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i for i, v in enumerate(known, 1) if v == float(row[name])]
            assert min(abs(r - ceil(q * len(known))) for r in ranks) <= 0.01 * len(known)
