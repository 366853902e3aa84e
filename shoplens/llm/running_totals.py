"""Running totals over groups that may be larger than a task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places in a block, the most rows of a group that are worked through in one go.
BLOCK_PLACES = 100_000


class Total(NamedTuple):
    """An aggregate of ``value``; ``join`` puts the one of earlier blocks and the one within a block together."""

    value: Column
    aggregate: Callable[[Column], Column] = F.sum
    join: Callable[[Column, Column], Column] = lambda before, inside: F.coalesce(before, F.lit(0)) + inside


def running_totals(df: DataFrame, place: str, totals: dict[str, Total], by: Sequence[str] = ()) -> DataFrame:
    """Add each total over the rows of a group up to and including the own one.

    ``place`` numbers the rows of a group. The groups are summed up in blocks of
    places first, so a window never holds more than one block, or one row per block.
    """
    blocked = df.withColumn("_block", F.expr(f"{place} div {BLOCK_PLACES}"))
    key = [*by, "_block"]
    inside = Window.partitionBy(*key).orderBy(place)
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy(*key).agg(*(t.aggregate(t.value).alias(f"_{n}") for n, t in totals.items()))
    blocks = blocks.select(*key, *(t.aggregate(F.col(f"_{n}")).over(before).alias(f"_{n}") for n, t in totals.items()))
    joined = blocked.withColumns({n: t.aggregate(t.value).over(inside) for n, t in totals.items()}).join(blocks, key)
    return joined.select(*df.columns, *(t.join(F.col(f"_{n}"), F.col(n)).alias(n) for n, t in totals.items()))
