"""The tree of shared beginnings of conversations, and what each part of it saves.

Conversations that begin with the same turns share a path from the root. Training
on such a path once instead of once per conversation saves its tokens, and the
totals over subtrees show where that pays.

Subtree totals come from an Euler tour: every node is entered once and left once.
The arcs form a linked list, which is ranked across the cluster. With running sums
in that order, a node's subtree is the difference between leaving and entering it,
however deep or wide the tree is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.list_ranking import rank_list
from shoplens.llm.running_totals import Total, running_totals
from shoplens.operators.ranking import global_row_number
from shoplens.session import materialize

#: A prefix is known by its depth and 128 bits of hashes of its turns.
PREFIX = ["depth", "h0", "h1"]
#: Ids of conversations are written out in ranges of 2 to this power.
RANGE_BITS = 16

_XOR = {"aggregate": F.bit_xor, "join": lambda before, inside: F.coalesce(before, F.lit(0)).bitwiseXOR(inside)}


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, h0, h1, p0, p1, n_bytes) for each turn: its prefix, the one before and the bytes of its text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)
    halves = [F.conv(F.substring("content", start, 15), 16, 10).cast("bigint") for start in (1, 16)]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", content.alias("content"), F.octet_length(text).cast("bigint").alias("n_bytes")
    )
    placed = global_row_number(
        rows.select("conv_id", "turn", "n_bytes", *(h.alias(f"c{i}") for i, h in enumerate(halves))),
        [F.col("turn").asc_nulls_first(), "c0", "c1"],
        partition_by=["conv_id"],
        name="depth",
    )
    # Hashes cover the depth, so turns in another order give another prefix.
    own = placed.select("conv_id", "depth", "n_bytes", *(F.xxhash64(F.lit(i), "depth", "c0", "c1").alias(f"o{i}") for i in (0, 1)))
    found = running_totals(own, "depth", {f"h{i}": Total(F.col(f"o{i}"), **_XOR) for i in (0, 1)}, by=["conv_id"])
    before = [F.col(f"h{i}").bitwiseXOR(F.col(f"o{i}")).alias(f"p{i}") for i in (0, 1)]
    return found.select("conv_id", *PREFIX, *before, "n_bytes")


def _listed(ends: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): digest of the ids of the conversations that end there, in order, comma-joined.

    Ranges of ids are sorted and written out first; one task then only hashes the texts of a node one by one.
    """
    span = F.shiftright("conv_id", RANGE_BITS).alias("span")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    spans = ends.groupBy(*PREFIX, span).agg(ids.alias("ids"))
    schema = pa.schema([("depth", pa.int64()), ("h0", pa.int64()), ("h1", pa.int64()), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, sha256()
        for batch in batches:
            found = []
            for *prefix, ids in zip(*(batch.column(c).to_pylist() for c in (*PREFIX, "ids"))):
                if prefix == last:
                    state.update(b",")
                else:
                    if last:
                        found.append((*last, state.hexdigest()))
                    last, state = prefix, sha256()
                state.update(ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*last, state.hexdigest()), schema)], schema=schema)

    ordered = spans.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "span").select(*PREFIX, "ids")
    return ordered.mapInArrow(digest, "depth bigint, h0 bigint, h1 bigint, ends_sha256 string")


def _families(nodes: DataFrame) -> DataFrame:
    """Number the nodes so that siblings follow each other, and add children and parent.

    Adds ``n_children``, ``first`` (its first child), and of the parent ``up``,
    ``parent_conv_id`` and ``until`` (its last child).
    """
    numbered = global_row_number(nodes, ["depth", "p0", "p1", "conv_id"], name="node")
    children = numbered.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p0").alias("h0"), F.col("p1").alias("h1"))
    children = children.agg(F.min("node").alias("first"), F.max("node").alias("last"))
    known = materialize(numbered.join(children, PREFIX, "left"))
    # What a parent tells its first child reaches the siblings as the latest word so far, without a join on the parent.
    parent = F.struct("first", F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"), F.col("last").alias("until"))
    told = known.where("first is not null").select(F.col("first").alias("node"), parent.alias("told"))
    latest = Total(F.col("told"), F.max, lambda before, inside: F.coalesce(inside, before))
    found = running_totals(known.join(told, "node", "left"), "node", {"parent": latest})
    n_children = F.coalesce(F.col("last") - F.col("first") + 1, F.lit(0)).alias("n_children")
    return found.select("node", *PREFIX, "conv_id", "n_convs", "n_bytes", "first", n_children, "parent.up", "parent.parent_conv_id", "parent.until")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """(node, n_leaves, saved_tokens) over each node's subtree. Node n is entered by arc 2n and left by arc 2n + 1."""
    enter, leave = (F.col("node") * 2).alias("item"), (F.col("node") * 2 + 1).alias("item")
    inward = nodes.select(enter, F.coalesce(F.col("first") * 2, F.col("node") * 2 + 1).alias("next"))
    onward = F.when(F.col("node") == F.col("until"), F.col("up") * 2 + 1).when(F.col("up").isNotNull(), F.col("node") * 2 + 2)
    tour = rank_list(inward.union(nodes.select(leave, onward.alias("next"))))
    leaf, saved = (F.col("n_children") == 0).cast("bigint"), (F.col("n_convs") - 1) * F.col("n_bytes")
    arcs = tour.select(F.expr("item div 2").alias("node"), (F.col("item") % 2 == 0).alias("enters"), (-F.col("to_end")).alias("place"))
    arcs = arcs.join(nodes.select("node", leaf.alias("leaf"), saved.alias("saved")), "node")
    sums = running_totals(arcs, "place", {n: Total(F.when(F.col("enters"), F.col(c)).otherwise(0)) for n, c in (("leaves", "leaf"), ("tokens", "saved"))})

    def inside(total: str, own: str) -> Column:
        return F.sum(F.when(F.col("enters"), F.col(own) - F.col(total)).otherwise(F.col(total)))

    return sums.groupBy("node").agg(inside("leaves", "leaf").alias("n_leaves"), inside("tokens", "saved").alias("saved_tokens"))


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists each conv_id
    once, those without turns too. Turns are ordered by number, a null first; equal
    numbers go by a hash of their content. Null roles and texts are empty. Rows without a conv_id
    are ignored, and without any conversation there is no node.

    A node is named by its smallest member ``conv_id`` and its ``depth``, the root
    having depth 0 and no text. Returned with it: ``parent_conv_id``; ``n_convs``, the
    conversations that begin so; ``n_children``; ``n_leaves`` and ``saved_tokens`` of its
    subtree, itself included: nodes without children, and the bytes of all turns that
    need not be repeated; ``ends_sha256``, the digest of the comma-joined ids of the
    conversations that end there.
    """
    prefixes = materialize(_prefixes(turns))
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"))
    inner = prefixes.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("n_bytes").alias("n_bytes"), F.min("p0").alias("p0"), F.min("p1").alias("p1")
    )
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(zero.alias("depth"), zero.alias("h0"), zero.alias("h1"), "conv_id", "n_convs", zero.alias("n_bytes"), none.alias("p0"), none.alias("p1"))
    nodes = materialize(_families(inner.unionByName(root)))
    lasts = prefixes.groupBy("conv_id").agg(F.max(F.struct(*PREFIX)).alias("last"))
    ends = ids.join(lasts, "conv_id", "left").select("conv_id", *(F.coalesce(f"last.{c}", zero).alias(c) for c in PREFIX))
    found = nodes.join(_subtrees(nodes), "node").join(_listed(ends), PREFIX, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
