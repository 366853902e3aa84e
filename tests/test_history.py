"""Merged line history, upserted customer totals and the month-split clean table.

Each job is checked against its full recomputation on the odd tables, then
run again, or fed the same deliveries again, to show reruns change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import data_dir
from shoplens.functions.columns import month_start
from shoplens.operators import cleaning
from shoplens.plans import history
from shoplens.sources.tables import read_invoice_lines, read_line_feed


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_month_table_rerun_replaces_months(spark, scratch):
    clean = cleaning.clean_lines(read_invoice_lines(spark, data_dir("odd")))
    path = os.path.join(scratch, "by_month")
    history.write_clean_lines_by_month(clean, path)
    first_month = clean.select(F.min(month_start("invoice_date"))).first()[0]
    written = history.write_clean_lines_by_month(clean, path, months=[first_month])
    expected = clean.withColumn("order_month", month_start("invoice_date"))
    assert _same(written, expected)


def test_full_rerun_drops_months_without_lines(spark, scratch):
    clean = cleaning.clean_lines(read_invoice_lines(spark, data_dir("odd")))
    path = os.path.join(scratch, "by_month")
    history.write_clean_lines_by_month(clean, path)
    first_month = clean.select(F.min(month_start("invoice_date"))).first()[0]
    later = clean.where(month_start("invoice_date") > F.lit(first_month))
    written = history.write_clean_lines_by_month(later, path)
    assert _same(written, later.withColumn("order_month", month_start("invoice_date")))


def test_stopped_first_history_write_is_redone(spark, scratch):
    lines = read_invoice_lines(spark, data_dir("odd"))
    state = os.path.join(scratch, "stopped")
    os.makedirs(os.path.join(state, "lines", "_temporary"))  # what a stopped write leaves behind
    history.build_line_history(lines, state)
    assert history.read_merged_lines(spark, state).count() == lines.count()


def test_daily_batches_and_one_pass_give_the_same_totals(spark, scratch):
    tables = data_dir("odd")
    lines = read_invoice_lines(spark, tables)
    deliveries = read_line_feed(spark, tables).where("landed_at < '2026-01-06'")
    daily, once = os.path.join(scratch, "daily"), os.path.join(scratch, "once")
    history.upsert_customer_totals(lines, deliveries, daily, per="day")
    history.upsert_customer_totals(lines, deliveries, once)
    assert _same(history.read_customer_totals(spark, daily), history.read_customer_totals(spark, once))
