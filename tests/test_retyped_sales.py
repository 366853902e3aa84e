"""Retyped lines are found among made-up orders, and separate lines of one order are left alone."""

from __future__ import annotations

import datetime as dt
import random

from shoplens.operators import linkage

SCHEMA = "file_name string, line_no int, invoice_no string, stock_code string, description string, quantity int, " \
         "invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string, revenue double"


def _orders():
    draw = random.Random(5)
    rows = []
    for order in range(400):
        time = dt.datetime(2026, 1, 1, 9) + dt.timedelta(minutes=draw.randrange(100_000) // 1440 * 1440 + draw.randrange(600))
        for _ in range(6):
            code = draw.randrange(40)
            rows.append(("a", len(rows), str(100_000_000 + order * 7), f"P{code:05}a", f"cup {code}", draw.randint(1, 30), time,
                         draw.choice([1.5, 2.5, 9.0]), order % 90 or None, "France", None))
    return rows


def test_retyped_lines_are_found(spark):
    rows = _orders()
    slips = [
        {"stock_code": str.lower, "description": lambda _: None},
        {"invoice_no": lambda v: v[:-2] + v[-1] + v[-2], "invoice_date": lambda v: v + dt.timedelta(minutes=7)},
        {"quantity": lambda v: v + 1},
        {"customer_id": lambda _: None, "country": str.upper},
    ]
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    copies = []
    for i, row in enumerate(rows[::20]):
        changed = {n: slips[i % 4][n](v) if n in slips[i % 4] else v for n, v in zip(names, row)}
        copies.append((*(changed | {"line_no": row[1] + 10_000}).values(),))
    repeats = [("b", r[1], *r[2:]) for r in rows[:50]]  # whole lines again: no slips
    found = linkage.retyped_sales(spark.createDataFrame(rows + copies + repeats, SCHEMA)).collect()
    pairs = {(r.line_no_a, r.line_no_b) for r in found}
    want = {(c[1] - 10_000, c[1]) for c in copies}
    assert len(pairs & want) >= 0.9 * len(want) and len(pairs & want) >= 0.8 * len(pairs)
    assert all(0.5 <= r.probability <= 1 for r in found) and len(found) == len(pairs)


def test_no_lines_and_lines_without_an_order(spark):
    rows = [("a", i, None, "P1", None, 1, None, 1.0, None, None, None) for i in range(3)]
    for lines in ([], rows):
        assert linkage.retyped_sales(spark.createDataFrame(lines, SCHEMA)).count() == 0
