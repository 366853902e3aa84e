"""A Merkle manifest of a dataset: one root digest, and for each record a witness that proves it belongs.

Records of a group are leaves in order. Every 16 consecutive nodes become one,
the last run with fewer, until one is left; the groups' roots are joined the same
way. All digests are SHA-256 as hex text, of their inputs written one after the other.

Leaves are appended one at a time to a tree that is still open. A finished run gives
each of its subtrees the digests of the others, which extends the partial witnesses of
all leaves below. Large groups are cut into aligned blocks, and the roots of the blocks
are appended to the tree above them in the same way. So no task sees more than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.operators.ranking import global_row_number
from shoplens.session import materialize

RUN = 16
#: Levels of the tree within a block, and so its number of leaves.
BLOCK_LEVELS = 3

#: Digests before and after a node in its run, for each level from the leaf up.
Witness = list[tuple[str, str]]


def record_digest(*columns: str | Column) -> Column:
    """Digest of a record: each value as its number of UTF-8 bytes, a colon and its text, or ``-`` when null."""

    def written(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def folded(leaf: str | Column, witness: str | Column) -> Column:
    """The root that a leaf leads to with its witness."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: str | Column) -> Column:
    """Digest of all digests in a witness, level by level from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


class OpenTree:
    """A tree of a fixed number of levels that grows by appending leaves."""

    def __init__(self, levels: int):
        #: For each level, the finished subtrees of the run that is still open: digest and witnesses below.
        self.runs: list[list[tuple[str, list[Witness]]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str, witnesses: list[Witness], level: int = 0) -> None:
        self.runs[level].append((digest, witnesses))
        if len(self.runs[level]) == RUN and level < len(self.runs) - 1:
            self._finish_run(level)

    def _finish_run(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for i, (_, witnesses) in enumerate(run):
            step = ("".join(digests[:i]), "".join(digests[i + 1 :]))
            for witness in witnesses:
                witness.append(step)
        below = [witness for _, witnesses in run for witness in witnesses]
        self.append(sha256("".join(digests).encode()).hexdigest(), below, level + 1)

    def close(self) -> str:
        """Finish all open runs and return the root."""
        for level in range(len(self.runs) - 1):
            if self.runs[level]:
                self._finish_run(level)
        return self.runs[-1][0][0]


def _levels(nodes: int) -> int:
    """Levels that a block rises in a tree of so many nodes."""
    levels = 0
    while levels < BLOCK_LEVELS and RUN**levels < nodes:
        levels += 1
    return levels


def _grow(block: pa.Table) -> tuple[str, pa.Table, list[Witness]]:
    """Root of a block, its nodes in order and their witnesses within it."""
    block = block.sort_by("place")
    tree = OpenTree(_levels(block["nodes"][0].as_py()))
    witnesses: list[Witness] = [[] for _ in range(block.num_rows)]
    for digest, witness in zip(block["digest"].to_pylist(), witnesses):
        tree.append(digest, [witness])
    return tree.close(), block, witnesses


_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_WITNESS = "witness array<struct<before:string,after:string>>"
_NODE = "tree bigint, place bigint, nodes bigint, digest string"


def _attach(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add subroot, root and witness to nodes (tree, place, nodes, digest, rest).

    ``nodes`` is the size of the tree. Once each tree has a single node, ``above``
    adds the three columns to those.
    """
    if (nodes.agg(F.max("nodes")).first()[0] or 0) <= 1:
        return above(nodes)
    size = RUN**BLOCK_LEVELS
    block = F.expr(f"place div {size}").alias("block")
    blocked = nodes.select("*", block)

    def root(rows: pa.Table) -> pa.Table:
        digest, rows, _ = _grow(rows)
        first = rows.slice(0, 1)
        total = -(-first["nodes"][0].as_py() // size)
        return pa.table([first["tree"], first["block"], [total], [digest]], ["tree", "place", "nodes", "digest"])

    def extend(rows: pa.Table, parents: pa.Table) -> pa.Table:
        _, rows, witnesses = _grow(rows)
        parent = parents.to_pylist()[0]
        shared = [(step["before"], step["after"]) for step in parent["witness"]]
        steps = [step for witness in witnesses for step in (*witness, *shared)]
        ends = [0]
        for witness in witnesses:
            ends.append(ends[-1] + len(witness) + len(shared))
        before, after = ([step[i] for step in steps] for i in (0, 1))
        values = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(_STEP))
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        same = [pa.array([parent[c]] * rows.num_rows, pa.string()) for c in ("subroot", "root")]
        columns = [*(rows[c] for c in ("tree", "place", "nodes", "digest", "rest")), *same, found]
        return pa.table(columns, ["tree", "place", "nodes", "digest", "rest", "subroot", "root", "witness"])

    roots = materialize(blocked.select("tree", "place", "nodes", "digest", "block").groupBy("tree", "block").applyInArrow(root, _NODE))
    parents = _attach(roots.withColumn("rest", F.lit(None).cast("int")), above)
    parents = parents.select("tree", F.col("place").alias("block"), "subroot", "root", "witness")
    schema = StructType([*nodes.schema.fields, *StructType.fromDDL(f"subroot string, root string, {_WITNESS}")])
    return blocked.groupBy("tree", "block").cogroup(parents.groupBy("tree", "block")).applyInArrow(extend, schema)


def _crown(nodes: DataFrame) -> DataFrame:
    """The root itself."""
    none = F.array().cast("array<struct<before:string,after:string>>")
    return nodes.select("*", F.col("digest").alias("subroot"), F.col("digest").alias("root"), none.alias("witness"))


def _join_trees(nodes: DataFrame) -> DataFrame:
    """Make the roots of all trees, in order of their numbers, the leaves of one tree."""
    placed = materialize(global_row_number(nodes, ["tree"], name="number"))
    rest = F.struct("tree", "place", "nodes", "rest").alias("rest")
    top = placed.select(
        F.lit(0).cast("bigint").alias("tree"), (F.col("number") - 1).alias("place"), F.lit(placed.count()).cast("bigint").alias("nodes"), "digest", rest
    )
    return _attach(top, _crown).select("rest.*", "digest", F.col("digest").alias("subroot"), "root", "witness")


def add_witnesses(df: DataFrame, leaf: str = "leaf", order: str = "doc_id", group: str = "source", carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``df``: order, leaf, subroot, root, witness and the columns in ``carry``.

    ``leaf`` holds digests (see ``record_digest``), ``subroot`` is the root of the
    row's group and ``root`` that of the dataset. ``witness`` lists, per level, the
    digests before and after the node in its run. Groups are ordered by their UTF-8
    bytes, a null group first; in a group a null ``order`` comes first and equal ones
    go by leaf. A null leaf counts as an empty digest. Repeated rows are leaves of
    their own. Other columns are ignored.
    """
    own = F.struct(F.col(order).alias("order"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(carry))).alias("rest")
    rows = df.select(F.col(group).alias("group"), F.coalesce(leaf, F.lit("")).alias("digest"), own)
    placed = global_row_number(rows, [F.col("group").asc_nulls_first(), F.col("rest.order").asc_nulls_first(), "digest"], name="number")
    trees = placed.groupBy(F.col("group").alias("of")).agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("nodes"))
    leaves = placed.join(trees, F.col("group").eqNullSafe(F.col("of")))
    leaves = leaves.select("tree", (F.col("number") - F.col("tree")).alias("place"), "nodes", "digest", "rest")
    found = _attach(leaves, _join_trees)
    others = [F.col(f"rest.c{i}").alias(c) for i, c in enumerate(carry)]
    return found.select(F.col("rest.order").alias(order), F.col("digest").alias(leaf), "subroot", "root", "witness", *others)
