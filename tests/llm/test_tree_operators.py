"""Prefix trees, manifests and the prefix forest against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import list_ranking, merkle_manifest, prefix_forest, running_totals
from shoplens.llm.prefix_tree import prefix_tree


def _hash(text):
    return sha256(text.encode()).hexdigest()


# Prefix tree

TURNS = "conv_id bigint, turn bigint, role string, text string, h0 int, node string"


def _plain_tree(turns):
    """From {conv_id: [(role, text)]} to the rows of the prefix tree."""
    members = defaultdict(list)
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    totals = {}
    for prefix in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[prefix]]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        totals[prefix] = (sum(n for n, _ in below) or 1, own + sum(n for _, n in below))
    rows = []
    for prefix, convs in members.items():
        parent = min(members[prefix[:-1]]) if prefix else None
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(prefix))
        rows.append((min(convs), len(prefix), parent, len(convs), len(children[prefix]), *totals[prefix], _hash(ends)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("small_tasks", [False, True])
def test_prefix_tree_equals_plain_version(spark, monkeypatch, small_tasks):
    if small_tasks:
        monkeypatch.setattr(list_ranking, "TASK_ITEMS", 20)
        monkeypatch.setattr(running_totals, "BLOCK_PLACES", 5)
    draw = random.Random(4)
    turns = {i: [(draw.choice("ua"), draw.choice(["yes", "né", ""])) for _ in range(draw.choice([0, 1, 3, 4, 12]))] for i in range(-3, 60)}
    turns |= {i: [("u", "same"), ("a", "same")] for i in range(70_000, 70_040)}
    rows = [(c, n or None, r or None, t or None, 1, "x") for c, said in turns.items() for n, (r, t) in enumerate(said)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in turns] + [(None,)], "conv_id bigint")
    found = prefix_tree(spark.createDataFrame([*rows, (None, 1, "u", "lost", 1, "x")], TURNS), ids)
    assert sorted(map(tuple, found.collect()), key=str) == _plain_tree(turns)


def test_prefix_tree_without_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id bigint")).count() == 0


def test_list_is_ranked_in_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "TASK_ITEMS", 30)
    order = random.Random(1).sample(range(-1000, 1000), 300)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "item bigint, next bigint")
    assert dict(map(tuple, list_ranking.rank_list(links).collect())) == {item: 299 - i for i, item in enumerate(order)}


# Manifest


def _plain_witnesses(leaves):
    """Root and witnesses of a whole tree at once."""
    witnesses, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for i, (_, below) in enumerate(run):
                step = tuple("".join(d for d, _ in part) for part in (run[:i], run[i + 1 :]))
                for leaf in below:
                    witnesses[leaf].append(step)
        nodes = [(_hash("".join(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], witnesses


@pytest.mark.parametrize("block_levels", [1, 3])
def test_witnesses_equal_plain_version(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", block_levels)
    sizes = {None: 3, "": 1, "a": 600, "b": 16, "B": 17, "é": 256, **{f"s{i:02}": 2 for i in range(20)}}
    rows = [(i if i else None, source, _hash(f"{source}{i}"), i, "x") for source, size in sizes.items() for i in range(size)]
    rows[5:5] = [rows[5]]  # a repeated row
    df = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), "doc_id bigint, source string, leaf string, tree int, witness string")
    found = merkle_manifest.add_witnesses(df, carry=["tree", "source"])
    root_again = merkle_manifest.folded("leaf", "witness").alias("folded")
    found = [r.asDict(recursive=True) for r in found.select("*", root_again).collect()]
    groups = defaultdict(list)
    for doc, source, leaf, *_ in rows:
        groups[source].append((doc is not None, doc or 0, leaf))
    ordered = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_plain_witnesses([leaf for *_, leaf in sorted(groups[s])]) for s in ordered]
    root, above = _plain_witnesses([subroot for subroot, _ in trees])
    want = []
    for source, (subroot, witnesses), more in zip(ordered, trees, above):
        want += [(str(source), leaf, subroot, root, own + more) for (*_, leaf), own in zip(sorted(groups[source]), witnesses)]
    got = [(str(r["source"]), r["leaf"], r["subroot"], r["root"], [(s["before"], s["after"]) for s in r["witness"]]) for r in found]
    assert sorted(got) == sorted(want)
    assert all(r["folded"] == root for r in found)


def test_manifest_of_no_and_of_one_record(spark):
    schema = "doc_id bigint, source string, leaf string"
    assert merkle_manifest.add_witnesses(spark.createDataFrame([], schema)).count() == 0
    [row] = merkle_manifest.add_witnesses(spark.createDataFrame([(1, "a", "leaf")], schema)).collect()
    assert (row.subroot, row.root, row.witness) == ("leaf", "leaf", [])


def test_record_digest_tells_nulls_from_texts(spark):
    df = spark.createDataFrame([(12, None, "é"), (12, "-", "é")], "a bigint, b string, c string")
    found = [r[0] for r in df.select(merkle_manifest.record_digest("a", "b", "c")).collect()]
    assert found == [_hash("2:12-2:é"), _hash("2:121:-2:é")]


# Prefix forest


def test_forest_finds_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "SHARD_ROWS", 500)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1200, 24)) * draw.uniform(0.5, 2, size=(1200, 1))
    vectors[300:700] = vectors[300] + draw.normal(size=(400, 24)) * 0.01  # many near copies
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows += [(2000 + 20 * i, v, 1) for i, v in enumerate(odd)] + [(40, [9.0] * 24, 1), (None, [1.0] * 24, 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, size int")
    found = defaultdict(list)
    for r in prefix_forest.nearest_found(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    hits = 0
    vectors[40] = min(vectors[40].tolist(), [9.0] * 24)
    for q in range(0, 1200, 20):
        scores = vectors @ vectors[q]
        assert [rank for rank, *_ in found[q]] == list(range(1, 11))
        assert all(abs(score - scores[i]) < 1e-9 for _, i, score in found[q])
        assert found[q] == sorted(found[q], key=lambda r: (-r[2], r[1]))
        scores[q] = -np.inf
        hits += len({i for _, i, _ in found[q]} & set(np.argsort(-scores)[:10]))
    assert hits >= 0.95 * 600
    assert found.keys() == {*range(0, 1200, 20), 2100, 2120}
    assert found[2100] == [(1, 2120, 10.0)] and found[2120] == [(1, 2100, 10.0)]


def test_forest_of_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert prefix_forest.nearest_found(df, F.col("vec_id") >= 0).count() == 0
