"""Sales that were probably typed in twice with small differences.

Lines are compared within a day, order and product. Letter case and swapped characters
don't separate them, as both are common typing slips. Each pair is described by how its
fields agree. How much each kind of agreement says is learned from the pairs
themselves: expectation maximisation splits them into repeated sales, separate lines of
one order, and lines of different orders.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import LINE_COLUMNS
from shoplens.session import materialize

#: How a field of two lines agrees.
UNKNOWN, EQUAL, CLOSE, OTHER = range(4)

#: Highest share of repeated sales in which a field is more than a slip away.
CONTRADICTS = 0.01
#: Fields that lines of one order need not share.
ITEM_FIELDS = ["stock_code", "description", "quantity", "unit_price"]


def _folded(text: Column) -> Column:
    return F.upper(F.trim(text))


def _agreement(field: str, close: Column | None = None) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    level = F.when(a.isNull() & b.isNull(), EQUAL).when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, EQUAL)
    return (level if close is None else level.when(close, CLOSE)).otherwise(OTHER).alias(field)


def compared_lines(lines: DataFrame) -> DataFrame:
    """Pairs of different lines of one day, order and product, with the agreement of each field.

    Lines equal in all fields count once, by the first of them. What is left in an
    order and product is a handful of lines, so comparing all of those is cheap.
    """
    where = F.struct("file_name", "line_no").alias("line")
    order = F.array_join(F.array_sort(F.split("invoice_no", "")), "")
    distinct = lines.select(*LINE_COLUMNS, where).groupBy(*LINE_COLUMNS).agg(F.min("line").alias("line"))
    keyed = distinct.where("invoice_no is not null and stock_code is not null")
    # Days change at four in the morning, when hardly anyone orders.
    day = F.coalesce(F.to_date(F.col("invoice_date") - F.expr("interval 4 hours")).cast("string"), F.lit(""))
    keyed = materialize(keyed.withColumn("block", F.struct(order, day, _folded(F.col("stock_code")))))
    a, b = keyed.alias("a"), keyed.alias("b")
    same = (F.col("a.block") == F.col("b.block")) & (F.col("a.line") < F.col("b.line"))
    apart = F.expr("abs(cast(cast(a.invoice_date - b.invoice_date as interval second) as decimal(18, 6)))")
    close = {
        "invoice_no": F.lit(True),  # the same characters in another order
        "stock_code": F.lit(True),
        "invoice_date": apart <= 3600,
        "quantity": F.abs(F.col("a.quantity").cast("long") - F.col("b.quantity")) <= 1,
        **{c: _folded(F.col(f"a.{c}")) == _folded(F.col(f"b.{c}")) for c in ("description", "country")},
    }
    fields = [c for c in LINE_COLUMNS if c != "revenue"]
    return a.join(b, same).select(F.col("a.line").alias("line_a"), F.col("b.line").alias("line_b"), *(_agreement(c, close.get(c)) for c in fields))


def learn_probabilities(patterns: np.ndarray, counts: np.ndarray, of_item: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that pairs with each pattern of agreements are one sale.

    ``patterns`` has a row of levels for each kind of pair, ``counts`` says how many
    pairs are of that kind, and ``of_item`` which fields belong to a single line and not
    to its order. Pairs are one sale, two lines of one order, or of different orders, and
    start as what their contradictions suggest. As people rarely make several slips
    in one line, one sale is a class for each field that may have slipped.
    """
    fields = len(of_item)
    one_hot = np.eye(OTHER + 1)[patterns]
    differs = patterns == OTHER
    slipped = (patterns != EQUAL).argmax(axis=1)
    start = np.where((differs & ~of_item).any(axis=1), fields + 1, np.where(differs.any(axis=1), fields, slipped))
    shares = np.full((len(patterns), fields + 2), 0.1 / (fields + 1))
    shares[np.arange(len(patterns)), start] = 0.9
    for _ in range(rounds):
        # A small count for each level keeps what never occurred possible.
        weight = shares * counts[:, None]
        levels = np.einsum("pk,pfl->kfl", weight, one_hot) + 0.5
        levels /= levels.sum(axis=2, keepdims=True)
        levels[:fields, :, OTHER] = np.minimum(levels[:fields, :, OTHER], CONTRADICTS)
        evidence = np.log(weight.sum(axis=0) + 0.5) + np.einsum("pfl,kfl->pk", one_hot, np.log(levels))
        before, shares = shares, np.exp(evidence - evidence.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        if np.abs(shares - before).max(initial=0) < 1e-9:
            break
    return shares[:, :fields].sum(axis=1)


def retyped_sales(lines: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of lines that are one sale with a probability of at least ``least``, the smaller (file_name, line_no) first.

    ``lines`` has file_name, line_no and the fields of an invoice line. Lines that are
    equal in all fields are repeats, not retyped, and are not listed with each other.
    """
    pairs = materialize(compared_lines(lines))
    fields = [c for c in pairs.columns if c not in ("line_a", "line_b")]
    # At most one row for each combination of agreements, whatever the number of lines.
    kinds = pairs.groupBy(*fields).agg(F.count(F.lit(1)).alias("pairs")).orderBy(*fields).collect()
    patterns = np.array([row[:-1] for row in kinds], int).reshape(-1, len(fields))
    found = learn_probabilities(patterns, np.array([row["pairs"] for row in kinds], float), np.isin(fields, ITEM_FIELDS))
    schema = ", ".join(f"{c} int" for c in fields) + ", probability double"
    known = pairs.sparkSession.createDataFrame([(*map(int, p), round(float(x), 6)) for p, x in zip(patterns, found)], schema)
    listed = pairs.join(F.broadcast(known.where(F.col("probability") >= least)), fields)
    ends = [F.col(f"line_{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ("file_name", "line_no")]
    return listed.select(*ends, "probability")
