"""The nightly refresh, the reporting model and the repurchase model, each against a plainer reading."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import compare, data_dir
from shoplens.operators import cleaning, propensity, rfm
from shoplens.operators.customers import customer_features
from shoplens.plans import history, nightly, reporting
from shoplens.sources.tables import read_invoice_lines, read_line_feed, read_stock_catalog


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_merge_stopped_while_replacing_is_finished(spark, scratch):
    lines, deliveries = read_invoice_lines(spark, data_dir("odd")), read_line_feed(spark, data_dir("odd"))
    history.merge_feed_into_lines(lines, deliveries, f"{scratch}/whole")
    whole = history.read_stored_lines(spark, f"{scratch}/whole")
    # As if the stop came after the old partitions had gone and before the new ones were there.
    history.build_line_history(lines, f"{scratch}/stopped")
    whole.where("source_file IS NOT NULL").write.parquet(f"{scratch}/stopped/merging")
    history.merge_feed_into_lines(lines, deliveries.where("landed_at > '2026-03-01'"), f"{scratch}/stopped")
    assert _same(history.read_stored_lines(spark, f"{scratch}/stopped"), whole)


def test_requested_month_without_lines_is_emptied(spark, scratch):
    clean = cleaning.clean_lines(read_invoice_lines(spark, data_dir("odd")))
    history.write_clean_lines_by_month(clean, f"{scratch}/months")
    march = F.trunc(F.to_date("invoice_date"), "month") == F.lit("2024-03-01").cast("date")
    left = clean.where(~F.coalesce(march, F.lit(False)))
    written = history.write_clean_lines_by_month(left, f"{scratch}/months", months=[dt.date(2024, 3, 1)])
    assert _same(written.drop("order_month"), left)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reporting_model(spark, scratch, tables):
    clean = cleaning.clean_lines(read_invoice_lines(spark, data_dir(tables)))
    found = reporting.write_reporting_model(clean, read_stock_catalog(spark, data_dir(tables)), scratch)
    sql = f"""
      WITH clean AS ({cleaning.CLEAN_LINES_SQL}), listed AS (
        SELECT upper(trim(stock_code)) AS product, min_by(category, stock_code) AS category FROM stock_catalog GROUP BY 1
      ), first_month AS (SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_month FROM clean GROUP BY 1)
      SELECT invoice_no, customer_id, invoice_date::DATE AS order_date, nullif(upper(trim(stock_code)), '') AS product, category,
             nullif(upper(trim(c.country)), '') AS country, rfm_segment, cohort_month, quantity, revenue
      FROM clean c LEFT JOIN listed ON listed.product = nullif(upper(trim(stock_code)), '')
      LEFT JOIN ({rfm.RFM_SEGMENTS_SQL}) s USING (customer_id) LEFT JOIN first_month USING (customer_id)"""
    assert not compare(found, sql, data_dir(tables))


def test_relationship_check_finds_repeated_and_missing_keys(spark):
    sales = spark.createDataFrame([("A",), ("B",)], "country_key string")
    for keys in ("A", "B", "B"), ("A",):
        with pytest.raises(ValueError, match="country_key"):
            reporting.check_relationships(sales, {"countries": spark.createDataFrame([(k,) for k in keys], "country_key string")})


def test_propensity_ranks_buyers_first_and_ignores_the_future(spark):
    clean = cleaning.clean_lines(read_invoice_lines(spark, data_dir("sf0.01"))).cache()
    found = propensity.repurchase_propensity(clean).toPandas()
    assert found["score"].between(0, 1).all()
    cutoff = F.lit("2025-10-01").cast("timestamp_ntz")
    assert len(found) == clean.where(F.col("invoice_date") < cutoff).select("customer_id").distinct().count()

    def concordance(score):
        rank, bought = score.rank(), found["bought_again"]
        yes, no = bought.sum(), (~bought).sum()
        return (rank[bought].sum() - yes * (yes + 1) / 2) / (yes * no)

    assert concordance(found["score"]) > max(0.65, concordance(-found["recency"]))
    blind = propensity.repurchase_propensity(clean.where(F.col("invoice_date") < cutoff)).toPandas()
    assert not blind["bought_again"].any()
    assert blind.set_index("customer_id")["score"].to_dict() == found.set_index("customer_id")["score"].to_dict()


def test_propensity_without_anything_to_learn_from(spark):
    line = (1, "100000001", dt.datetime(2025, 9, 30), 1)
    lines = spark.createDataFrame([line], "customer_id bigint, invoice_no string, invoice_date timestamp_ntz, revenue int")
    assert [r["score"] for r in propensity.repurchase_propensity(lines).collect()] == [0.5]
