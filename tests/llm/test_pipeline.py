"""The stages of the corpus pipeline on invented documents, with credentials made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

#: Extra columns named like those that the operators make.
SCHEMA = "doc_id bigint, text string, lang string, kept string, spans int, row string, ids string, id int, start string"
EXTRA = ("k", 1, "r", "i", 7, "s")


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(8)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(400)] for lang, letters in (("xx", "aeioklmn"), ("yy", "uywrtgbz"))}
    rows = [(i, " ".join(draw.choices(words[lang], k=80)), lang) for i in range(0, 120, 2) for lang in [("xx", "yy")[i % 4 // 2]]]
    passage = " ".join(draw.choices(words["xx"], k=30))
    rows += [
        (200, rows[0][1], "xx"),  # a copy
        (201, rows[3][1] + " end", None),  # a near copy without a label
        (202, " ".join(draw.choices(words["xx"], k=60)) + " " + passage, "xx"),
        (203, passage + " " + " ".join(draw.choices(words["xx"], k=60)), "xx"),
        (204, rows[4][1][::-1] + " password = hunter22secret ", "xx"),
        (205, None, "xx"),
        (206, "", None),
        (207, "12 34", "yy"),
        (None, " ".join(draw.choices(words["yy"], k=50)), "yy"),
    ]
    return [(*r, *EXTRA) for r in rows], passage


def test_each_stage_does_its_part(spark, scratch, documents):
    rows, passage = documents
    docs = spark.createDataFrame(rows, SCHEMA)
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        after[name] = docs.collect()
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
            assert all(tuple(r)[3:] == EXTRA for r in after[name])
    ids = {name: {r["doc_id"] for r in found} for name, found in after.items()}
    assert ids["language"] == {r[0] for r in rows} - {205, 206, 207}
    assert ids["near_duplicates"] == ids["language"] - {200, 201}
    assert ids["repeated_strings"] == ids["near_duplicates"]
    cut = {r["doc_id"]: r["text"] for r in after["repeated_strings"]}
    assert passage in cut[202] and passage[:60] not in cut[203] and cut[0] == rows[0][1]
    assert "hunter22secret" in cut[204]
    assert not any("hunter22secret" in r["text"] for r in after["secrets"])
    assert ids["packing"] == ids["secrets"]


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, "one text", "a"), (1, "one text", "b"), (1, "another text", "a"), (None, "no id", "a"), (None, "no id", "a"), (None, "else", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, "else"), (0, "no id"), (1, "another text"), (1, "one text")]


def test_documents_without_any_label_are_kept(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "é", None), (3, "12 !", None), (4, None, None)], "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_stages_take_tables_without_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
