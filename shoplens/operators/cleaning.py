"""Line populations: exact-repeat removal, cleaning and the sales filters.

Five populations feed the analyses:

* raw lines, as exported;
* ``positive_lines``: positive quantity, optionally a known customer;
* ``valid_lines``: known customer, positive quantity and price, not a
  'C' invoice, repeats kept (the reading of the SQL reports);
* ``clean_lines``: exact repeats removed, then anonymous lines,
  cancellations/returns and non-positive prices dropped (the reading of the
  customer analyses).

Filters are plain predicates, so Catalyst pushes them into the Parquet scan;
the repeat removal is a hash shuffle by order, which spreads even
a customer holding a third of the lines evenly over tasks. The number of these
tasks grows with the lines, so that the memory of each stays the same.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import LINE_COLUMNS, is_cancellation, line_revenue

#: Lines in which one task looks for repeats.
LINES_PER_TASK = 500_000


def with_revenue(lines: DataFrame) -> DataFrame:
    """Replace the stored revenue by the exact quantity x unit price."""
    return lines.withColumn("revenue", line_revenue())


def drop_duplicate_lines(lines: DataFrame, together: Sequence[str] = ("customer_id", "invoice_no", "invoice_date")) -> DataFrame:
    """Keep one row of each set of rows equal in all nine columns (nulls equal).

    Lines are counted first, which Parquet files answer from their footers. Lines
    equal in the columns ``together`` are looked through in the same task.
    """
    lines = lines.select(*LINE_COLUMNS)
    tasks = math.ceil(lines.count() / LINES_PER_TASK)
    if tasks > 1:
        # Few lines repeat, so they are dealt out before repeats are looked for, not after each task has held all it read.
        # Repeats share their order, and orders that stay together make later totals by order and customer cheap.
        usual = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        lines = lines.repartition(max(tasks, usual), *together)
    return lines.dropDuplicates()


def drop_missing_customers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull())


def drop_cancellations(lines: DataFrame) -> DataFrame:
    """Drop 'C' invoices and lines with quantity at most 0; nulls alone never drop."""
    return lines.where(~is_cancellation())


def drop_invalid_prices(lines: DataFrame) -> DataFrame:
    """Keep strictly positive prices; a null price is dropped too."""
    return lines.where(F.col("unit_price") > 0)


def clean_lines(raw: DataFrame) -> DataFrame:
    """The cleaned sales lines every customer analysis starts from."""
    # Only lines with a customer are left, so those without an order number don't all meet in one task.
    return (
        raw.transform(drop_duplicate_lines, ("customer_id", "invoice_no"))
        .transform(drop_missing_customers)
        .transform(drop_cancellations)
        .transform(drop_invalid_prices)
        .transform(with_revenue)
    )


def valid_lines(raw: DataFrame) -> DataFrame:
    """Known customer, positive quantity and price, not a 'C' invoice; repeats kept."""
    return raw.select(*LINE_COLUMNS).where(
        F.col("customer_id").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & F.col("invoice_no").isNotNull()
        & ~F.col("invoice_no").startswith("C")
    ).transform(with_revenue)


def positive_lines(raw: DataFrame, known_customer: bool = False) -> DataFrame:
    """Lines with a positive quantity; with ``known_customer`` also a customer id."""
    cond = F.col("quantity") > 0
    if known_customer:
        cond = cond & F.col("customer_id").isNotNull()
    return raw.select(*LINE_COLUMNS).where(cond).transform(with_revenue)


# DuckDB statements of the same populations, over a view named invoice_lines.
CLEAN_LINES_SQL = """
WITH d AS (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date,
                  unit_price, customer_id, country, revenue FROM invoice_lines)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(quantity * unit_price AS DECIMAL(23,2)) AS revenue
FROM d
WHERE customer_id IS NOT NULL
  AND NOT (coalesce(starts_with(invoice_no, 'C'), false) OR coalesce(quantity <= 0, false))
  AND unit_price > 0
"""

VALID_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(quantity * unit_price AS DECIMAL(23,2)) AS revenue
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
  AND invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C')
"""

POSITIVE_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(quantity * unit_price AS DECIMAL(23,2)) AS revenue
FROM invoice_lines
WHERE quantity > 0
"""

DROP_DUPLICATE_LINES_SQL = """
SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country, revenue
FROM invoice_lines
"""
