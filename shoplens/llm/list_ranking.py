"""Ranking a linked list that is spread over the cluster.

A list can't be walked from one end when it has billions of items. Instead, about
a quarter of the items leave it in each round: those that draw heads while the item
after them draws tails, so no two neighbours leave together. The item before takes
over the link and its length. A list short enough for one task is ranked by
doubling, and then the items come back in reverse order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize

#: Items that one task ranks, at about 50 bytes each.
TASK_ITEMS = 1_000_000


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if not held:
        return
    rows = pa.Table.from_batches(held).sort_by("item")
    item, length = rows["item"].to_numpy(), rows["length"].to_numpy().copy()
    # The last item follows itself, at no distance.
    follows = np.searchsorted(item, rows["next"].fill_null(0).to_numpy())
    follows = np.where(rows["next"].is_valid().to_numpy(), follows, np.arange(len(item)))
    while (length[follows] > 0).any():
        length, follows = length + length[follows], follows[follows]
    yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(length)], ["item", "to_end"])


def rank_list(links: DataFrame) -> DataFrame:
    """From (item, next), integers with a null after the last item, to (item, to_end): steps to the end."""
    links = links.select("item", "next", F.col("next").isNotNull().cast("bigint").alias("length"))
    links = materialize(links)
    removed = []
    while links.count() > TASK_ITEMS:
        number = len(removed)

        def heads(item: str) -> Column:
            return F.xxhash64(F.lit(number), item) % 2 == 0

        leaves = F.col("next").isNotNull() & heads("item") & ~heads("next")
        gone = links.where(leaves)
        over = gone.select(F.col("item").alias("next"), F.col("next").alias("after"), F.col("length").alias("more"))
        left = links.where(~leaves).join(over, "next", "left")
        links = materialize(left.select("item", F.coalesce("after", "next").alias("next"), (F.col("length") + F.coalesce("more", F.lit(0))).alias("length")))
        removed.append(gone)
    ranks = links.repartition(1).mapInArrow(_rank, "item bigint, to_end bigint")
    for gone in reversed(removed):
        back = gone.join(ranks.withColumnsRenamed({"item": "next"}), "next").select("item", (F.col("to_end") + F.col("length")).alias("to_end"))
        ranks = materialize(ranks.union(back))
    return ranks
