"""Exact global ranks without funnelling a table through one partition.

``row_number().over(Window.orderBy(...))`` without a partition moves every
row into a single task. Here the rows are instead range-partitioned and
sorted by Spark's ``orderBy`` (sampled boundaries, spread over all tasks),
the sorted copy is written to the checkpoint folder so its partitions are
fixed, each row takes its position inside its partition, and a table of
per-partition counts (one row per partition, a proven bound) supplies the
offsets. A group key goes first in the sort, so ranks within groups come out
of the same pass even when one group holds a third of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialize

_LOCAL_BITS = (1 << 33) - 1


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order.

    With ``partition_by`` the numbering restarts in every group, as
    ``row_number().over(Window.partitionBy(...).orderBy(...))`` would,
    without gathering a group into one task. ``order_by`` must make the
    order total (end it with a unique key) for the result to be
    deterministic.
    """
    group_cols = list(partition_by)
    keys = _as_cols(group_cols) + _as_cols(order_by)
    ordered = materialize(df.orderBy(*keys))
    located = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS))
    )
    counts = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny and safe to broadcast.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    ranked = located.join(F.broadcast(offsets), "_pid").withColumn(
        "_global", F.col("_offset") + F.col("_local") + 1
    )
    if not group_cols:
        return ranked.withColumn(name, F.col("_global")).drop("_pid", "_local", "_offset", "_global")
    # Start of each group: the smallest global position of its rows. The group
    # table is small when groups are few, and Spark broadcasts it by measured size.
    # Rows with a null key form a group too, so the join compares nulls as equal.
    starts = ranked.groupBy(*[F.col(c).alias(f"_of_{c}") for c in group_cols]).agg(F.min("_global").alias("_start"))
    same_group = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group_cols])
    return (
        ranked.join(starts, same_group, "left")
        .withColumn(name, F.col("_global") - F.col("_start") + 1)
        .drop("_pid", "_local", "_offset", "_global", "_start", *[f"_of_{c}" for c in group_cols])
    )


def global_dense_rank(df: DataFrame, value: str, descending: bool = True, name: str = "dense_rank") -> DataFrame:
    """Add ``name``: the dense rank of ``value`` over the whole table.

    Distinct values are numbered with :func:`global_row_number` and joined
    back on the value; a hot value is handled by the skew-join split of
    adaptive execution.
    """
    values = df.select(value).where(F.col(value).isNotNull()).distinct()
    order = F.col(value).desc() if descending else F.col(value).asc()
    numbered = global_row_number(values, [order], name=name)
    return df.join(numbered, value, "left")
