"""Identify the language of texts with a linear model on character n-grams.

Character pairs and triples are hashed into a fixed number of buckets and
weighted by TF-IDF. A multinomial logistic regression is trained on them by
follow-the-regularised-leader with an elastic-net penalty, which sets most
weights to zero, and a temperature fitted on documents left out of the training
turns its scores into honest probabilities.

The document frequencies come from every labelled text. Only the regression is
fitted on a bounded sample (:data:`SAMPLE_DOCS` texts, spread evenly over the
languages), whose sparse vectors are the only thing the driver gathers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow_groups import small_batches

BUCKETS = 1 << 16
#: Texts that the regression learns from, over all languages together.
SAMPLE_DOCS = 4000
#: Languages learned at most, the most frequent ones.
MAX_LANGUAGES = 500
UNKNOWN = "und"

_PAIR, _TRIPLE, _SPREAD = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character pairs and triples of the whole text, and how often each occurs."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").copy()
    chars[(chars < 97) | ((chars > 122) & (chars < 128))] = 32
    pairs = chars[:-1] * _PAIR + chars[1:]
    triples = pairs[:-1] * _TRIPLE + chars[2:]
    hashed = np.concatenate([pairs, triples]) * _SPREAD >> np.uint32(16)
    counts = np.bincount(hashed, minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def tf_idf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Values of unit length."""
    values = np.log1p(counts) * idf[buckets]
    return values / np.sqrt(values @ values)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray  # per bucket
    weights: np.ndarray  # bucket x language, mostly zeros
    temperature: float = 1.0

    def probabilities(self, text: str) -> np.ndarray:
        buckets, counts = ngram_counts(text)
        return softmax(tf_idf(buckets, counts, self.idf) @ self.weights[buckets] / self.temperature)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    passes: int = 3,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.001,
) -> np.ndarray:
    """Weights of a multinomial logistic regression; rows are (buckets, values, class)."""
    z = np.zeros((BUCKETS, classes))
    squares = np.zeros((BUCKETS, classes))

    def weights(z_, squares_):
        shrunk = np.sign(z_) * np.maximum(np.abs(z_) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares_)) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            buckets, values, label = rows[i]
            z_, squares_ = z[buckets], squares[buckets]
            w = weights(z_, squares_)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = squares_ + gradient**2
            z[buckets] = z_ + gradient - (np.sqrt(grown) - np.sqrt(squares_)) / alpha * w
            squares[buckets] = grown
    return weights(z, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on texts not trained on."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Texts with letters, and in how many each bucket occurs; summed per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                if has_letter(text := value.as_py()):
                    seen[ngram_counts(text)[0]] += 1
                    seen[BUCKETS] += 1
        buckets = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(seen[buckets])], ["bucket", "texts"])

    rows = texts.mapInArrow(count, "bucket bigint, texts bigint").groupBy("bucket").agg(F.sum("texts")).collect()
    seen = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in rows:
        seen[bucket] = n
    return int(seen[BUCKETS]), seen[:BUCKETS]


def _sample(labelled: DataFrame, languages: list[str], sizes: dict[str, int], size: int) -> list[tuple]:
    """Sparse vectors of about ``size`` different texts, as many from each language, chosen by a hash of the text.

    ``sizes`` counts the different texts of each language.
    """
    each = max(1, size // max(1, len(languages)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, each / sizes[lang]))])
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    # Copies are drawn together, so one of each is taken after the draw.
    chosen = labelled.where(draw < share[F.col("lang")]).select("text", "lang").dropDuplicates(["text", "lang"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(t, lang) for t, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if has_letter(t)]
            grams = [ngram_counts(t) for t, _ in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang for _, lang in rows], pa.string()),
                    pa.array([b.astype("<u2").tobytes() for b, _ in grams], pa.binary()),
                    pa.array([c.astype("<u4").tobytes() for _, c in grams], pa.binary()),
                ],
                ["lang", "buckets", "counts"],
            )

    found = chosen.mapInArrow(vectors, "lang string, buckets binary, counts binary").collect()
    return sorted(
        ((bytes(b), bytes(c), languages.index(lang)) for lang, b, c in found), key=lambda r: (r[2], r[0], r[1])
    )


def fit_language_model(df: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from every row whose ``text`` and ``lang`` are not null.

    Without any such row the model knows no language and every prediction is
    ``und``. A single language is predicted for every text with a letter.
    """
    labelled = df.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.xxhash64("text")).alias("texts"))
    sizes = {row["lang"]: row["texts"] for row in counts.orderBy(F.desc("rows"), "lang").limit(MAX_LANGUAGES).collect()}
    languages = sorted(sizes)
    texts, seen = _document_frequencies(labelled.select("text")) if languages else (0, np.zeros(BUCKETS, np.int64))
    idf = (np.log((1 + texts) / (1 + seen)) + 1).astype(np.float32)
    rows = _sample(labelled, languages, sizes, sample_docs) if languages else []
    vectors = []
    for buckets, counts, label in rows:
        b = np.frombuffer(buckets, "<u2").astype(np.int64)
        vectors.append((b, tf_idf(b, np.frombuffer(counts, "<u4"), idf), label))
    held = vectors[::5] if len(vectors) >= 50 else []
    train = [v for i, v in enumerate(vectors) if i % 5] if held else vectors
    weights = train_ftrl(train, len(languages)) if languages else np.zeros((BUCKETS, 0))
    scores = np.array([v @ weights[b] for b, v, _ in held])
    temperature = fit_temperature(scores, np.array([label for *_, label in held], np.int64))
    return LanguageModel(languages, idf, weights.astype(np.float32), temperature)


def predict_language(df: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: key, ``lang_pred`` and ``score``, its probability.

    A text that is null or has no letter is ``und`` with score 0. Only the text
    is looked at; repeated keys give repeated rows.
    """
    # Buckets x languages, whatever the size of df.
    shared = df.sparkSession.sparkContext.broadcast((model.languages, model.idf, model.weights, model.temperature))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for batch in small_batches(batches):
            names, scores = [], []
            for value in batch.column(1):
                body = value.as_py()
                if not model.languages or not has_letter(body):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                p = model.probabilities(body)
                best = int(p.argmax())
                names.append(model.languages[best])
                scores.append(float(p[best]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["key", "lang_pred", "score"]
            )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
