"""Lasting shifts in the share that a product or country has in the revenue.

Each monthly series of shares is divided into stretches with a mean of their own.
The best division is found exactly, by dynamic programming over the months; a break
has to save more than its penalty, which grows with the usual change between months.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import month_start

MIN_MONTHS = 3
#: Price of a break in units of ln(months) times the variance of the monthly noise.
PENALTY = 3.0


def find_breaks(values: np.ndarray, least: int = MIN_MONTHS, penalty: float = PENALTY) -> list[int]:
    """First positions of all stretches but the first, in the division with the lowest cost.

    On equal cost the fewest breaks win, then the earliest.
    """
    n = len(values)
    steps = np.diff(values)
    noise = float((steps**2).mean()) / 2 if n > 1 else 0.0
    if n < 2 * least or not noise:
        return []
    price = penalty * math.log(n) * noise
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    # Costs that differ by rounding alone are equal.
    tiny = 1e-10 * max(float(squares[-1]), price)

    def spread(start: int, end: int) -> float:
        return squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)

    best: dict[int, tuple[float, list[int]]] = {}
    for start in range(n - least, -1, -1):
        if 0 < start < least:
            continue
        cost, breaks = spread(start, n), []
        for end in range(start + least, n - least + 1):
            more = spread(start, end) + price + best[end][0]
            found = [end, *best[end][1]]
            if more < cost - tiny or (more <= cost + tiny and (len(found), found) < (len(breaks), breaks)):
                cost, breaks = more, found
        best[start] = cost, breaks
    return best[0][1]


def revenue_breaks(sales: DataFrame) -> DataFrame:
    """One row per lasting shift in the revenue share of a product or country.

    ``sales`` has order_date, product, country and revenue; rows without a date or
    revenue are left out, and so are missing products and countries.
    """
    cells = (
        sales.where("order_date is not null and revenue is not null")
        .groupBy(month_start("order_date").alias("month"), "product", "country")
        .agg(F.sum("revenue").alias("revenue"))
    )
    names = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name")) for kind in ("product", "country")]
    named = cells.select("month", "revenue", F.explode(F.array(*names)).alias("series")).where("series.name is not null")
    # One row per month: the months of the whole table and their revenue.
    totals = {r["month"]: float(r["revenue"]) for r in cells.groupBy("month").agg(F.sum("revenue").alias("revenue")).collect()}
    months = [min(totals)] if totals else []
    while months and months[-1] < max(totals):
        months.append((months[-1] + dt.timedelta(days=31)).replace(day=1))
    series = named.groupBy("series", "month").agg(F.sum("revenue").cast("double").alias("revenue"))
    series = series.groupBy("series").agg(F.collect_list(F.struct("month", "revenue")).alias("months"))
    schema = pa.schema([("kind", pa.string()), ("name", pa.string()), ("month", pa.date32()), ("share_before", pa.float64()), ("share_after", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {month: i for i, month in enumerate(months)}
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                shares = np.zeros(len(months))
                for cell in row["months"]:
                    if totals[cell["month"]]:
                        shares[place[cell["month"]]] = cell["revenue"] / totals[cell["month"]]
                edges = [0, *find_breaks(shares), len(months)]
                means = [float(shares[a:b].mean()) for a, b in zip(edges, edges[1:])]
                rows += [(row["kind"], row["name"], months[at], *means[i : i + 2]) for i, at in enumerate(edges[1:-1])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return series.select("series.kind", "series.name", "months").mapInArrow(search, "kind string, name string, month date, share_before double, share_after double")
