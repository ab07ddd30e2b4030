"""A quality classifier: logistic regression on hashed word n-grams.

Words and runs of punctuation, and pairs of neighbours, are hashed to a fixed
number of features; all pairs of a word with itself are one feature.  A text's features are the square roots of their shares,
so its length doesn't matter, and its score is a sparse dot product.  Weights
are learned by follow-the-regularised-leader updates, in several shards at
once whose weights are averaged.

Defined results for unusual rows: null and empty texts get the score of the
bias alone; a label without ``quality`` or document is not used, and the mean
of several labels of a document is rounded; without labels every score is 0.5;
an empty table gives an empty result.  Other columns are passed through.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.session import stored

#: Hashed features; the bias has one more.
FEATURES = 1 << 18
#: Labelled documents that the classifier is learned from, about.
TRAINING_DOCS = 24_000
#: Examples that a shard has at least, if there are as many.
SHARD_DOCS = 4_000
_WORDS = re.compile(r"\w+|[^\w\s]+")
_KEPT_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > _KEPT_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word.encode())
        return value


_hashes = _WordHashes()


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The feature numbers of the whole text, the bias last, and their values."""
    words = _WORDS.findall(text or "")
    single = np.fromiter(map(_hashes.__getitem__, words), np.int64, len(words))
    pairs = np.where(single[:-1] == single[1:], 1, single[:-1] * 1_000_003 + single[1:])
    found = np.concatenate((single, pairs ^ pairs >> 21)) & FEATURES - 1
    found.sort()
    first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else np.zeros(0, np.int64)
    share = np.diff(np.r_[first, len(found)]) / max(1, len(found))
    return np.r_[found[first], FEATURES], np.r_[np.sqrt(share), 1.0]


def probability(weights: np.ndarray, found: np.ndarray, values: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(weights[found] @ values, -35, 35))))


def follow_leader(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], passes: int = 10, rate: float = 2.0, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights after ``passes`` over the examples, each updating only the features it has."""
    lead, squares, weights = (np.zeros(FEATURES + 1) for _ in range(3))
    for _ in range(passes):
        for (found, values), label in zip(examples, labels, strict=True):
            slope = (probability(weights, found, values) - label) * values
            before = squares[found]
            squares[found] = after = before + slope**2
            lead[found] = z = lead[found] + slope - (np.sqrt(after) - np.sqrt(before)) / rate * weights[found]
            weights[found] = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(after)) / rate + l2))
    return weights


def learn_quality(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS, shard_docs: int = SHARD_DOCS) -> np.ndarray:
    """Weights learned from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Of more than ``training_docs`` labels about that many are used, picked by a
    hash of the ``doc_id``; so the sample and what the driver gets are bounded.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.round(F.avg("quality")).cast("int").alias("quality"))
    known = labels.count()
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * known < training_docs * 1_000_000
    shards = max(1, min(known, training_docs) // shard_docs)
    sample = stored(labels.where(picked), "training-labels")  # small enough to go to every task
    examples = docs.select("doc_id", "text").join(sample, "doc_id").withColumn("shard", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(shards)))

    def learn(examples: pd.DataFrame) -> pd.DataFrame:
        examples = examples.assign(order=[zlib.crc32(f"{d}".encode()) for d in examples["doc_id"]]).sort_values(["order", "text"])
        weights = follow_leader([features(t) for t in examples["text"]], examples["quality"].tolist())
        used = np.flatnonzero(weights)
        return pd.DataFrame({"rows": [len(examples)], "found": [used.tolist()], "weights": [weights[used].tolist()]})

    learned = examples.groupBy("shard").applyInPandas(learn, "rows long, found array<int>, weights array<double>").collect()
    weights = np.zeros(FEATURES + 1)
    for part in sorted(learned, key=lambda r: (r["rows"], r["weights"])):
        weights[part["found"]] += np.array(part["weights"]) * part["rows"] / sum(r["rows"] for r in learned)
    return weights


def with_quality(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of column ``text`` as the double column ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # of fixed size

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([probability(shared.value, *features(t)) for t in texts], dtype="float64")

    return docs.withColumn(name, score("text"))
