"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent letter n-grams in order.  A text
gets the language whose profile order is closest to that of the text's own
most frequent n-grams: the out-of-place distance sums how far each n-gram has
moved, and one that the profile lacks counts as moved by the profile's length.

Defined results for unusual rows: a null text, or one without any letter, is
``und`` with score 0; ties go to the language that sorts first; without any
labelled text every document is ``und``, and a filter drops only those without
a letter; an empty table gives an empty
result.  Other columns are passed through untouched.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.llm.tables import unused_name

UNKNOWN = "und"
PROFILE_GRAMS = 400
#: Labelled documents that a language's profile is learned from, about.
DOCS_PER_LANGUAGE = 3_000
_SPACE, _BITS = 32, 21


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The letter 1-, 2- and 3-grams of the whole text as sorted codes, and their counts.

    Letters are lower-cased; a run of anything else is one word boundary,
    which takes part in longer n-grams.  A code packs 21 bits a character.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.concatenate(([_SPACE], np.where(letter, points, _SPACE), [_SPACE])).astype(np.int64)
    points = points[np.r_[True, (points[1:] != _SPACE) | (points[:-1] != _SPACE)]]
    pairs = points[:-1] << _BITS | points[1:]
    codes = np.concatenate((points[points != _SPACE], pairs, pairs[:-1] << _BITS | points[2:]))
    codes.sort()
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return codes[first], np.diff(np.r_[first, len(codes)])


def most_frequent(codes: np.ndarray, counts: np.ndarray, grams: int) -> np.ndarray:
    """Up to ``grams`` codes by falling count, equal counts by code."""
    if len(counts) > grams:
        often = counts >= np.partition(counts, -grams)[-grams]
        codes, counts = codes[often], counts[often]
    return codes[np.argsort(-counts, kind="stable")][:grams]


class Profiles:
    """The learned order of n-grams for each language."""

    def __init__(self, orders: dict[str, np.ndarray], grams: int = PROFILE_GRAMS):
        self.languages, self.grams = sorted(orders), grams
        self.codes = np.unique(np.concatenate([*orders.values(), np.zeros(0, np.int64)]))
        self.ranks = np.full((len(orders), len(self.codes) + 1), -1)
        for row, language in zip(self.ranks, self.languages, strict=True):
            row[np.searchsorted(self.codes, orders[language])] = np.arange(len(orders[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The closest language, and 1 less its distance as a part of the largest possible one."""
        own = most_frequent(*gram_counts(text), self.grams)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, own)
        at[np.r_[self.codes, -1][at] != own] = len(self.codes)
        ranks = self.ranks[:, at]
        moved = np.where(ranks < 0, self.grams, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(moved.argmin())
        return self.languages[best], float(1 - moved[best] / (self.grams * len(own)))


def learn_profiles(labelled: DataFrame, grams: int = PROFILE_GRAMS, docs_per_language: int = DOCS_PER_LANGUAGE) -> Profiles:
    """Profiles from the columns ``text`` and ``lang``; rows that lack either are left out.

    Of a language with more than ``docs_per_language`` documents, about that
    many are used, picked by a hash of the text, so reruns agree.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").count().collect()  # one row a language
    shares = [F.when(F.col("lang") == r["lang"], docs_per_language / r["count"]) for r in sizes]
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.coalesce(*shares, F.lit(0.0)) * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, Counter] = {}
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"], strict=True):
                codes, counts = gram_counts(text)
                totals.setdefault(language, Counter()).update(dict(zip(codes.tolist(), counts.tolist(), strict=True)))
        for language, total in totals.items():
            yield pd.DataFrame({"lang": language, "gram": list(total), "times": list(total.values())})

    counted = sample.mapInPandas(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    orders: dict[str, list[int]] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= grams).orderBy("lang", "place").collect():
        orders.setdefault(row["lang"], []).append(row["gram"])
    return Profiles({language: np.array(codes, np.int64) for language, codes in orders.items()}, grams)


def with_language(docs: DataFrame, profiles: Profiles, name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name`` of ``lang_pred`` and ``score`` (0 to 1)."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn(name, identify("text"))


def keep_identified(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` without those that have no recognisable language; as long as none was learned, those with a letter stay."""
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = unused_name(docs, "language")
    return with_language(docs, profiles, name).where(F.col(name)["lang_pred"] != UNKNOWN).drop(name)
