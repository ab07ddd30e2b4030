"""Documents that contain benchmark items, found with DataFrame functions only.

An item is found in a document if the document holds at least ``containment``
of the item's distinct word shingles, wherever they stand.  Comparing MinHash
signatures of both sides fails here, as a short item is a tiny part of a long
document.  So only the item is sketched: its smallest shingle hashes, a few
more in each larger size class.  They outnumber the shingles that a matching
document may lack, hence every match shares at least one of them with the
item, and looking up a document's hashes among the sketches misses none.  What
is found is then verified on the shingles themselves.

Words are runs of letters and digits, lower-cased.  An item of fewer than five
words is one shingle, found wherever these words stand in a row; leave items that
are mere names or single words out of ``items`` if their mention is no leak.

Defined results for unusual rows: null texts and texts without a word match
nothing; a repeated document row is reported once; items with equal texts are
all reported; empty tables give an empty result.  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.tables import unused_name
from enrichkit.session import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def _each_shingle(text: str, words: int, make) -> Column:
    """``make(words, i)`` for the start ``i`` of every shingle of column ``text``."""
    split = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # The words are bound to a lambda's variable, so they are split once for a text and not once for a shingle.
    starts = lambda w: F.when(F.size(w) > 0, F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))))
    return F.transform(F.array(split), lambda w: F.transform(starts(w), lambda i: make(w, i)))[0]


def shingles(text: str = "text", words: int = SHINGLE_WORDS) -> Column:
    """The distinct word shingles of column ``text``; null if it has no word."""
    return F.array_distinct(_each_shingle(text, words, lambda w, i: F.array_join(F.slice(w, i + 1, words), " ")))


def _over_lengths(make, lengths: list[int]) -> Column:
    """The items of ``make("text", words)`` for each of ``lengths``; null arrays count as empty."""
    return F.flatten(F.array_compact(F.array(*(make("text", words) for words in lengths))))


def shingle_hashes(text: str = "text", words: int = SHINGLE_WORDS) -> Column:
    """A hash for every word shingle of column ``text``."""
    return _each_shingle(text, words, lambda w, i: F.xxhash64(*[F.get(w, i + k) for k in range(words)]))


def item_sketches(items: DataFrame, containment: float = CONTAINMENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``item_id`` and ``hash`` of each item's sketch, sized by the item's size class.

    Classes are powers of two.  A document that holds ``containment`` of an item
    lacks at most ``(1 - containment) * size`` of its shingles; the sketch has one more.
    """
    hashes = items.select("item_id", F.array_sort(F.array_distinct(shingle_hashes("text", words))).alias("hashes"))
    size_class = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    length = (F.floor(size_class * (1 - containment) + 1e-9) + 1).cast("int")
    return hashes.where("size(hashes) > 0").select("item_id", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key``, ``item_id`` and ``containment`` for every item found in a document.

    ``text_key`` tells apart rows that share a ``doc_id``.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    items = items.select("item_id", "text").distinct()
    # Documents are also cut into shingles of the lengths of shorter items: at most four more.
    size = F.size(F.filter(F.split("text", r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    lengths = [words, *(r["n"] for r in items.select(size.alias("n")).where((F.col("n") > 0) & (F.col("n") < words)).distinct().orderBy("n").collect())]
    sketches = stored(item_sketches(items, containment, words), "item-sketches")
    hashed = texts.select("doc_id", "text_key", F.explode(_over_lengths(shingle_hashes, lengths)).alias("hash"))
    found = stored(hashed.join(sketches, "hash").select("doc_id", "text_key").distinct(), "candidate-documents")

    wanted = items.select("item_id", shingles("text", words).alias("own"))
    wanted = stored(wanted.select("item_id", F.size("own").alias("size"), F.explode("own").alias("shingle")), "item-shingles")
    same = F.col("t.text_key").eqNullSafe(F.col("f.text_key")) & F.col("t.doc_id").eqNullSafe(F.col("f.doc_id"))
    suspects = texts.alias("t").join(found.alias("f"), same, "left_semi")
    held = suspects.select("doc_id", "text_key", F.explode(_over_lengths(shingles, lengths)).alias("shingle"))
    shared = held.join(wanted, "shingle").groupBy("doc_id", "text_key", "item_id", "size").agg(F.countDistinct("shingle").alias("shared"))
    part = (F.col("shared") / F.col("size")).alias("containment")
    return shared.select("doc_id", "text_key", "item_id", part).where(F.col("containment") >= containment)


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without those that contain one of ``items``."""
    row_key = lambda text_key: F.concat_ws(":", "doc_id", text_key)
    key = unused_name(docs, "row_key")
    found = stored(contained_items(docs, items, containment, words).select(row_key("text_key").alias(key)).distinct(), "contaminated")
    return docs.withColumn(key, row_key(F.xxhash64("text"))).join(found, key, "left_anti").drop(key)
