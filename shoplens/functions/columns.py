"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine fields of an invoice line, in export order.
LINE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "revenue",
]

# RFM segment labels, tried top to bottom; the first rule that holds wins.
SEGMENT_LABELS = [
    "Champions",
    "Loyal Customers",
    "New / Promising",
    "Cannot Lose Them",
    "At Risk",
    "Need Attention",
    "Hibernating",
]

# Segments a win-back campaign targets.
REENGAGEMENT_SEGMENTS = ["Cannot Lose Them", "At Risk", "Need Attention"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cancellation(invoice_no: str | Column = "invoice_no", quantity: str | Column = "quantity") -> Column:
    """True for a 'C' invoice (upper case only) or a quantity at most 0.

    A null invoice or quantity does not by itself make the line a
    cancellation, so the result is never null.
    """
    prefixed = F.coalesce(col(invoice_no).startswith("C"), F.lit(False))
    non_positive = F.coalesce(col(quantity) <= 0, F.lit(False))
    return prefixed | non_positive


def line_revenue(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Exact quantity times price: INT x DECIMAL(12,2) gives DECIMAL(23,2)."""
    return col(quantity) * col(unit_price)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a DATE."""
    return F.trunc(F.to_date(col(ts)), "month")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Complete 24-hour periods from ``start`` to ``end``.

    Works on the interval between two zone-less timestamps, so the session
    time zone and daylight-saving gaps play no part.
    """
    return F.extract(F.lit("DAY"), col(end) - col(start)).cast("int")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def month_offset(from_month: str | Column, to_month: str | Column) -> Column:
    """12 x year difference + month difference, so 2023-12 -> 2024-01 is 1."""
    return (F.year(col(to_month)) - F.year(col(from_month))) * 12 + (F.month(col(to_month)) - F.month(col(from_month)))


def quantile_bucket(rank: str | Column, n: str | Column, bins: int = 5) -> Column:
    """Equal-count quantile bin (1..bins) of a unique rank 1..n.

    Cutting ranks at their quantiles gives max(1, (bins*(r-1) + n-2) div (n-1)),
    and 1 for a single row. Long arithmetic keeps the cut exact at any size.
    """
    r, cnt = col(rank).cast("long"), col(n).cast("long")
    bucket = F.greatest(F.lit(1).cast("long"), int_div(F.lit(bins) * (r - 1) + cnt - 2, F.greatest(cnt - 1, F.lit(1).cast("long"))))
    return F.when(cnt <= 1, F.lit(1)).otherwise(bucket.cast("int"))


def ntile_bucket(rank: str | Column, n: str | Column, tiles: int = 5) -> Column:
    """SQL NTILE(tiles) of a unique rank 1..n: the first n mod tiles tiles hold one row more."""
    r, cnt = col(rank).cast("long"), col(n).cast("long")
    q = int_div(cnt, F.lit(tiles).cast("long"))
    e = cnt - q * tiles
    big = int_div(r - 1, q + 1) + 1
    small = int_div(r - 1 - e, F.greatest(q, F.lit(1).cast("long"))) + 1
    return F.when(r <= e * (q + 1), big).otherwise(small).cast("int")


def int_div(a: Column, b: Column) -> Column:
    """Integer division of two non-negative long columns (SQL ``div``).

    ``a - pmod(a, b)`` is a multiple of ``b``, so the division is exact.
    """
    return ((a - F.pmod(a, b)) / b).cast("long")


def rfm_code(r: str | Column = "r_score", f: str | Column = "f_score", m: str | Column = "m_score") -> Column:
    """The three scores as text, such as '535'."""
    return F.concat_ws("", col(r).cast("string"), col(f).cast("string"), col(m).cast("string"))


def segment_label(r: str | Column = "r_score", f: str | Column = "f_score", m: str | Column = "m_score") -> Column:
    """Named RFM segment; the rules are tried in the order of ``SEGMENT_LABELS``."""
    R, Fs, M = col(r), col(f), col(m)
    return (
        F.when((R >= 4) & (Fs >= 4) & (M >= 4), F.lit(SEGMENT_LABELS[0]))
        .when((R >= 3) & (Fs >= 3), F.lit(SEGMENT_LABELS[1]))
        .when((R >= 4) & (Fs <= 2), F.lit(SEGMENT_LABELS[2]))
        .when((R <= 2) & (Fs >= 4), F.lit(SEGMENT_LABELS[3]))
        .when((R <= 2) & (Fs >= 3), F.lit(SEGMENT_LABELS[4]))
        .when(R == 3, F.lit(SEGMENT_LABELS[5]))
        .otherwise(F.lit(SEGMENT_LABELS[6]))
    )


def round_half_up_units(num: str | Column, den: str | Column) -> Column:
    """num / den rounded half up to a whole number, for non-negative longs.

    ``(2*num + den) div (2*den)`` keeps the rounding exact, where rounding a
    double could tip a half either way. Null when ``den`` is 0.
    """
    n, d = col(num).cast("long"), col(den).cast("long")
    safe = F.greatest(d, F.lit(1).cast("long"))
    return F.when(d == 0, F.lit(None).cast("long")).otherwise(int_div(n * 2 + safe, safe * 2))


def hundredths_to_decimal(units: str | Column, precision: int = 38) -> Column:
    """A whole number of hundredths as DECIMAL(precision, 2)."""
    return (col(units).cast("decimal(36,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def percent_half_up(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole with two decimals, rounded half up, as DECIMAL(5,2)."""
    return hundredths_to_decimal(round_half_up_units(col(part).cast("long") * 10000, whole), 5)


def money_ratio_half_up(amount: str | Column, count: str | Column) -> Column:
    """A money amount (2 decimals) divided by a count, rounded half up to cents."""
    cents = (col(amount) * 100).cast("long")
    return hundredths_to_decimal(round_half_up_units(cents, count))
