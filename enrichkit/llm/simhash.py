"""Near copies of documents by SimHash fingerprints.

A fingerprint has 64 bits, one vote per bit from each word shingle's hash, so
texts that share most shingles differ in few bits.  Fingerprints at most
``max_bits`` apart are linked.  Cut into more blocks than ``max_bits``, two
such fingerprints agree in some of the blocks; fingerprints are therefore
grouped by every choice of that many blocks, and only those in one group are
compared bit by bit.  No link is missed.

Defined results for unusual rows: a null or blank text has fingerprint zero
and is linked like any other; equal texts always share a component; a
component without any ``doc_id`` has a null ``component_id``; an empty table
gives an empty result.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.operators.components import component_labels
from enrichkit.llm.tables import unused_name
from enrichkit.session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Members of a block group that one task compares; larger groups are dealt over several tasks.
GROUP_ROWS = 50_000
#: Groups up to this size are compared pair by pair, all groups of a batch at once.
FEW = 8


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer.

    Only A-Z are lower-cased and only ASCII white space separates words.
    Repeated shingles vote each time; fewer than ``words`` words make one shingle.
    """
    import xxhash

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(found) - words + 1)
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    begin, end = starts[:last].tolist(), ends[min(words, len(found)) - 1 :].tolist()
    for at in range(0, last, 1 << 16):  # a very long text needs no more memory than this many hashes
        hashes = [digest(joined[i:j], 42) for i, j in zip(begin[at : at + (1 << 16)], end[at : at + (1 << 16)], strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > last, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash of column ``text`` as the long column ``name``."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.withColumn(name, simhash(F.col(text)))


def block_masks(rows: int, max_bits: int = MAX_BITS) -> list[int]:
    """Signed 64-bit masks, each covering one choice of blocks two close fingerprints may agree in.

    More fingerprints get more and thereby longer masks, so that unrelated
    fingerprints rarely share a group.  Every choice finds the same links.
    """
    blocks = max_bits + 1
    while blocks < 16 and 64 * (blocks - max_bits) / blocks < log2(rows + 1) + 2:
        blocks += 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct longs in its column ``fingerprint``.  Of a group
    of near copies only a spanning tree is returned, not every pair.
    """
    masks = block_masks(prints.count(), max_bits)
    keys = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]))
    keyed = prints.select("fingerprint", keys.alias("group"))
    large = keyed.groupBy("group").count().where(F.col("count") > group_rows)
    large = stored(large.select("group", F.ceil(F.col("count") / group_rows).cast("int").alias("parts")), "large-groups")
    if large.isEmpty():
        dealt = keyed
    else:
        # Each member of a large group meets every part of it: one group for each pair of parts.
        parts = F.coalesce("parts", F.lit(1))
        own = F.pmod(F.xxhash64("fingerprint"), parts)
        dealt = (
            keyed.join(large, "group", "left")
            .select("group", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
            .select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "fingerprint")
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            group = np.concatenate((group, batch["group"].to_numpy()))
            value = np.concatenate((value, batch["fingerprint"].to_numpy()))
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last group may go on
            yield from _linked(group[:whole], value[:whole], max_bits)
            group, value = group[whole:], value[whole:]
        yield from _linked(group, value, max_bits)

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long").distinct()


def _linked(group: np.ndarray, value: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    if not len(group):
        return
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    found = []
    few = np.repeat(sizes <= FEW, sizes)
    small, v = group[few], value[few]
    for step in range(1, FEW):
        near = (small[step:] == small[:-step]) & (np.bitwise_count(v[step:] ^ v[:-step]) <= max_bits)
        found.append((v[:-step][near], v[step:][near]))
    found += [x for i in np.flatnonzero(sizes > FEW) for x in _spanning(value[starts[i] : starts[i] + sizes[i]], max_bits)]
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _spanning(left: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A spanning tree of each connected set: whatever has been reached is not compared again."""
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.bitwise_count(left ^ x) <= max_bits
            if near.any():
                yield np.full(near.sum(), x), left[near]
                reached += list(left[near])
                left = left[~near]


def near_copy_components(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``fingerprint``, ``component``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included; ``component`` is the smallest such fingerprint.
    ``text_key`` tells apart rows that share a ``doc_id``.
    """
    columns = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    prints = stored(with_fingerprint(columns, words=words).drop("text"), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    labels = component_labels(close_links(nodes.select("fingerprint"), max_bits))
    nodes = nodes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    nodes = stored(nodes.select("fingerprint", "doc_id", F.coalesce("label", "fingerprint").alias("component")), "components")
    first = nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = nodes.select("fingerprint", "component").join(first, "component")
    return prints.join(known, "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")


def _row_key(doc_id: str | Column, text_key: str | Column) -> Column:
    return F.concat_ws(":", doc_id, text_key)


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest ``doc_id``.

    Documents without ``doc_id`` come last; of rows repeated as a whole one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    firsts = near_copy_components(docs, words, max_bits).groupBy("component").agg(F.min(order).alias("first"))
    key = unused_name(docs, "row_key")
    firsts = stored(firsts.select(_row_key("first.doc_id", "first.text_key").alias(key)), "first-documents")
    return docs.withColumn(key, _row_key("doc_id", F.xxhash64("text"))).join(firsts, key, "left_semi").dropDuplicates([key]).drop(key)
