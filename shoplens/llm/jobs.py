"""The corpus operators applied to the tables of a folder: one function per job, ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    bpe,
    embedding_dedup,
    language_id,
    minhash_dedup,
    packing,
    passage_dedup,
    prefix_forest,
    secret_scan,
    suffix_dedup,
    topk_search,
    url_filter,
)

#: Site sections that are wanted or not, whatever the words in an address.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _ranks(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's address is allowed: page_id, host, path, rule, verdict, terms, weight."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per document: counts of the known forms, a digest of their spans, and all spans as text."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document by a model that never saw a fifth of them.

    A document is held out when the CRC-32 of its id, as text, divides by 5.
    """
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = language_id.fit_language_model(documents.where(~held_out))
    return language_id.predict_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    pieces = packing.cut_documents(_table(spark, tables_dir, "documents"), _ranks("byte_bpe_50k.tiktoken"))
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(pieces)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies and whether it is the one to keep."""
    return minhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats strings of smaller documents, and a digest of what is left."""
    cut = suffix_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of what they decode to."""
    ranks = _ranks("byte_bpe_multi_50k.tiktoken")
    found = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    return found.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages that each document repeats from earlier ones, and its text without them."""
    found = passage_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.size("removed").cast("long").alias("n_removed"), "removed", "kept")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links, its group and whether it is the one to keep."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return topk_search.top_matches(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def nearest_found_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors that a forest of hash prefixes finds for every twentieth embedding."""
    return prefix_forest.nearest_found(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
