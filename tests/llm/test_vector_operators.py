"""Vector operators and components against brute force, on made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import embedding_dedup, suffix_array, topk_search
from shoplens.llm.components import connected_components

SCHEMA = "vec_id bigint, embedding array<float>, label int, node int"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 20))
    vectors = [(centres[i % 12] + draw.normal(size=20) * 0.25 * (i % 3)).astype(np.float32).tolist() for i in range(240)]
    found = [(i, v, i % 2 if i % 9 else None, 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 20, [float("nan")] + [1.0] * 19, [None] + [1.0] * 19, [1.0, 2.0], [2.0, 4.0]]
    return found + [(300 + i, v, 1, 1) for i, v in enumerate(odd)]


def test_links_and_groups_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    good = {i: (np.array(v, float), label) for i, v, label, _ in rows if v and None not in v and np.isfinite(v).all() and any(v) and label is not None}
    links = {i: [j for j, (w, m) in good.items() if i != j and m == l and len(v) == len(w)
                 and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93] for i, (v, l) in good.items()}
    least = {i: i for i, *_ in rows}
    for _ in rows:
        for i, near in links.items():
            least[i] = min([least[i], *(least[j] for j in near)])
    assert found == {i: (len(links.get(i, [])), least[i], least[i] == i) for i, *_ in rows}
    assert sum(map(len, links.values())) > 100


def test_search_equals_scoring_everything(spark, rows, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 50)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", 5)
    found = topk_search.top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=4).collect()
    good = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in (i for i in good if i % 10 == 0):
        best = sorted((-int(v @ good[q]), i) for i, v in good.items() if i != q and len(v) == len(good[q]))[:4]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 220)] + [(5, 5), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()))
    assert found == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(200, 220)}}


def test_suffix_array_equals_sorting():
    draw = np.random.default_rng(0)
    for symbols in (1, 2, 4, 200):
        for size in (0, 1, 2, 9, 120):
            text = np.append(draw.integers(1, symbols + 1, size), 0).astype(np.uint16)
            assert suffix_array.suffix_array(text).tolist() == sorted(range(size + 1), key=lambda i: text[i:].tolist())
