"""Turn a folder of raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, tables_dir) that works on all that the
one before it kept. Its result is written as Parquet before the next stage
reads it, so a lost executor costs a stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import language_id, minhash_dedup, packing, secret_scan, suffix_dedup
from shoplens.llm.id_filter import split_by_ids
from shoplens.session import materialize, output_dir

#: Below this probability no known language fits a text.
MIN_LANGUAGE_SCORE = 0.35
SECRET_MARK = "[secret]"
#: Near copies share at least this percentage of their shingles of five words.
SHARED_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, or in none of the languages that the table has labels for.

    Without any label no language is known, and every document with a letter is kept.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict_language(docs.select(F.struct("*").alias("row"), "text"), model, key="row")
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    A row delivered again with the same id and text is kept once, and so is each text among rows without an id.
    """
    marks = minhash_dedup.near_duplicates(docs, percent=SHARED_PERCENT, band_rows=5)
    settled = marks.where("doc_id is not null").groupBy(F.col("doc_id").alias("of")).agg(F.count(F.lit(1)).alias("rows"), F.bool_and("kept").alias("stays"))
    # Most documents are the only one with their id and stay, so their texts need not move.
    settled = materialize(settled.where("rows > 1 or not stays"))
    doubtful, clear = split_by_ids(docs.where("doc_id is not null"), "doc_id", settled)
    found = doubtful.select(F.struct("*").alias("row"), "doc_id").join(settled, F.col("doc_id") == F.col("of"), "left")
    alone = found.where("of is null").select("row.*")
    repeated = found.where("stays").select("row.*").union(docs.where("doc_id is null"))
    return clear.union(alone).union(repeated.dropDuplicates(["doc_id", "text"]))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut what earlier documents already say out of the texts, and drop documents with nothing else in them.

    Characters that a cut divides go with it.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    # One column holds all others, so their names cannot clash with those of the result.
    carried = {"without_text": F.col("text").isNull()} | ({"others": F.struct(*others)} if others else {})
    cut = suffix_dedup.remove_repeats(docs.select("doc_id", "text", *(c.alias(n) for n, c in carried.items())), carry=list(carried))
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.size("spans") > 0, whole).when(~F.col("without_text"), F.col("kept").cast("string"))
    left = cut.where((F.col("n_bytes") == 0) | (F.octet_length("kept") > 0))
    own = {"doc_id": F.col("doc_id"), "text": text}
    return left.select(*(own.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    found = secret_scan.scan_secrets(docs.select(F.struct("*").alias("row"), "text"), key="row", mark=SECRET_MARK)
    return found.select(*(F.col("redacted" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the texts and say which piece of which document goes where in which sequence."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.cut_documents(docs, ranks)
    return packing.pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    folder = output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
