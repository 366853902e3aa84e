"""Linking returned lines to the sales they most likely reverse.

Returns and sales of a customer's product meet in one shuffle and are read
in time order. Walking through them, a task only remembers the sales that a
later return could still match: a sale is forgotten as soon as a later one has
at least its quantity. So memory per task does not grow with a customer's
history, and no pair of a return and a sale is built besides the match.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import elapsed_days
from shoplens.operators.cleaning import clean_lines, drop_duplicate_lines

RETURN_COLUMNS = ["invoice_no", "stock_code", "customer_id", "invoice_date", "quantity"]
_MATCHED = "invoice_no string, stock_code string, customer_id bigint, invoice_date timestamp_ntz, quantity int, " \
           "sale_invoice_no string, sale_date timestamp_ntz"


def _latest_large_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each return among time-ordered lines with the latest earlier sale of enough units."""
    key = None
    # Sales that can still be matched, oldest first; quantities fall, so the negated ones rise.
    sizes: list[int] = []
    sales: list[tuple] = []
    for batch in batches:
        matched = []
        columns = [batch.column(c).to_pylist() for c in RETURN_COLUMNS]
        for invoice_no, code, customer, date, quantity in zip(*columns):
            if (customer, code) != key:
                key, sizes, sales = (customer, code), [], []
            if quantity > 0:
                while sizes and -sizes[-1] <= quantity:
                    sizes.pop()
                    sales.pop()
                sizes.append(-quantity)
                sales.append((invoice_no, date))
            else:
                # Sales up to this place have at least the returned units; the last of them is the latest.
                fits = bisect_right(sizes, quantity)
                sale = sales[fits - 1] if fits else (None, None)
                matched.append((invoice_no, code, customer, date, quantity, *sale))
        types = [batch.schema.field(c).type for c in RETURN_COLUMNS]
        types += [types[0], types[3]]
        names = [*RETURN_COLUMNS, "sale_invoice_no", "sale_date"]
        values = zip(*matched) if matched else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in zip(values, types)], names=names)


def match_returns_to_sales(raw: DataFrame) -> DataFrame:
    """Each distinct returned line with the latest earlier sale of at least as many units.

    A sale is a clean line of the same customer and stock code. Among sales at
    the same time the largest invoice number wins. Returns without a customer,
    code or date, and those without such a sale, keep null sale columns.
    """
    returned = drop_duplicate_lines(raw.where("quantity < 0")).select(*RETURN_COLUMNS)
    complete = "customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL"
    sold = clean_lines(raw).where(complete).where("quantity > 0").select(*RETURN_COLUMNS)
    # Most sales are of a product that the customer never returned.
    sold = sold.join(returned.where(complete).select("customer_id", "stock_code").distinct(), ["customer_id", "stock_code"], "left_semi")
    matched = (
        returned.where(complete)
        .unionByName(sold)
        .repartition("customer_id", "stock_code")
        # At one moment sales come before returns, and the largest invoice number last of them.
        .sortWithinPartitions("customer_id", "stock_code", "invoice_date", F.col("quantity") < 0, "invoice_no")
        .mapInArrow(_latest_large_enough, _MATCHED)
    )
    # These would all share a few null keys, so they stay out of the shuffle.
    unmatched = returned.where(f"NOT ({complete})").select(
        "*",
        F.lit(None).cast("string").alias("sale_invoice_no"),
        F.lit(None).cast("timestamp_ntz").alias("sale_date"),
    )
    return matched.unionByName(unmatched).withColumn("days_to_return", elapsed_days("sale_date", "invoice_date"))


MATCH_RETURNS_TO_SALES_SQL = """
WITH returned AS (
  SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM invoice_lines WHERE quantity < 0)
), sold AS (
  SELECT DISTINCT * FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT coalesce(starts_with(invoice_no, 'C'), false)
), best AS (
  SELECT r.id, s.invoice_no AS sale_invoice_no, s.invoice_date AS sale_date
  FROM returned r JOIN sold s ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code
   AND s.invoice_date <= r.invoice_date AND s.quantity >= -r.quantity::BIGINT
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY s.invoice_date DESC, s.invoice_no DESC NULLS LAST) = 1
)
SELECT invoice_no, stock_code, customer_id, invoice_date, quantity, sale_invoice_no, sale_date,
       date_sub('day', sale_date, invoice_date)::INT AS days_to_return
FROM returned LEFT JOIN best USING (id)
"""
