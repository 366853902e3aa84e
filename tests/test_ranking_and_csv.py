"""Ranks within groups whose key is null, and strict reading of CSV exports. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoplens.operators.ranking import global_row_number
from shoplens.sources.tables import read_transactions_csv

HEADER = "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country,revenue\n"


def _csv(folder: str, name: str, line: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write(HEADER + line + "\n")
    return path


def test_null_group_is_ranked_like_any_other(spark):
    rows = [(None if i % 2 else "A", i) for i in range(14)]
    ranked = global_row_number(spark.createDataFrame(rows, "country string, value int"), ["value"], ["country"], "place")
    found = {r.value: r.place for r in ranked.collect()}
    assert found == {i: i // 2 + 1 for i in range(14)}


def test_csv_times_do_not_pass_through_the_session_zone(spark, scratch):
    path = _csv(scratch, "zone.csv", "100000001,P00001,cup,2.0,2024-03-10 02:30:00,1.50,7.0,France,3.00")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = read_transactions_csv(spark, path).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.invoice_date, row.quantity, row.customer_id) == (dt.datetime(2024, 3, 10, 2, 30), 2, 7)


@pytest.mark.parametrize(
    "quantity, price, time",
    [("2.7", "1.50", "02:30"), ("2", "1.005", "02:30"), ("2", "1.0000000000001", "02:30"), ("2", "1e-30", "02:30"),
     ("2", "1.50", "10:00:00+05:00"), ("2", "1.50", "10:00:00Z"), ("2", "1.50", "10:00:00.123456789")],
)
def test_csv_values_that_would_be_rounded_fail(spark, scratch, quantity, price, time):
    path = _csv(scratch, "lossy.csv", f"100000001,P00001,cup,{quantity},2024-03-11 {time},{price},7,France,3.00")
    with pytest.raises(Exception, match="unparsable"):
        read_transactions_csv(spark, path).collect()


def test_csv_numbers_without_loss_are_read(spark, scratch):
    path = _csv(scratch, "exact.csv", "100000001,P00001,cup,2e1,2024-03-11T10:00:00.1234560,1.5000,7.0,France,1.25E2")
    row = read_transactions_csv(spark, path).first()
    assert (row.quantity, float(row.unit_price), float(row.revenue)) == (20, 1.5, 125)
    assert row.invoice_date == dt.datetime(2024, 3, 11, 10, 0, 0, 123456)
