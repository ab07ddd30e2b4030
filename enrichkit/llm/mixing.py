"""Mixing sources to target weights with Sainte-Laguë apportionment.

Sizes are counted in words.  Every source's documents stand in a seeded order
and are cut into blocks of equally many words.  The mix's blocks go to sources
by highest quotients: target / 1, target / 3, target / 5 and so on; what a source
still lacks is less than a block and is taken in single words.  A source
deals its blocks over its shards in the same way, and a shard takes its quota
from a seeded block on, starting over after its last word.  So any block is
taken at most once more than any other, and few documents are taken in part.

Defined results for unusual rows: a null text has size 0 and nothing is taken
of it; a null source is a source of its own; each repeated row counts and is
taken by itself; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.llm.tables import unused_name
from enrichkit.session import stored

BLOCK_WORDS = 16
#: About so many words make a shard, which one task orders.
SHARD_WORDS = 2_000_000
MAX_REPEATS = 3

Weights = Callable[[list[str | None]], Iterable[float]]


def cyclic_weights(sources: list[str | None]) -> list[float]:
    """1, 2, 3, repeating, over the sources in the order given."""
    return [1 + i % 3 for i in range(len(sources))]


def capped_targets(sizes: np.ndarray, weights: np.ndarray, repeats: float = MAX_REPEATS) -> np.ndarray:
    """Words wanted of each source: the sum of ``sizes``, shared by ``weights``.

    No source gives more than ``repeats`` times its size; what it can't give is
    shared anew among the others.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        share = (sizes.sum() - targets[~free].sum()) * weights / weights[free].sum()
        over = free & (share > repeats * sizes)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = repeats * sizes[over]
        free &= ~over
    return targets


def apportion(wanted: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Deal ``seats`` by highest quotients ``wanted / (2 * n + 1)``, none above ``most``; ties go to the first.

    All quotients above a bound are counted at once, and the last few seats are dealt singly.
    """
    wanted, most = np.asarray(wanted, float), np.asarray(most, np.int64)
    dealt = lambda bound: np.minimum(most, np.floor(wanted / bound + 0.5).astype(np.int64))
    seats = min(seats, int(most[wanted > 0].sum()))
    if seats <= 0:
        return np.zeros(len(wanted), np.int64)
    low, high = wanted.sum() / 2e18, 3 * wanted.max()
    for _ in range(200):
        middle = (low * high) ** 0.5
        low, high = (middle, high) if dealt(middle).sum() > seats else (low, middle)
    won = dealt(high)
    queue = [(-w / (2 * n + 1), i) for i, (w, n, m) in enumerate(zip(wanted, won, most, strict=True)) if n < m and w > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        _, i = heapq.heappop(queue)
        won[i] += 1
        if won[i] < most[i]:
            heapq.heappush(queue, (-wanted[i] / (2 * won[i] + 1), i))
    return won


def mix_sources(
    docs: DataFrame, weights: Weights = cyclic_weights, repeats: int = MAX_REPEATS, seed: int = 0,
    block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Words to take of each document so that sources stand in the proportion of ``weights``.

    ``weights`` gets the sources by code point, null last.  Returns ``doc_id``,
    ``text_key``, ``source``, ``size``, ``source_size``, ``target`` and
    ``taken``.  The driver handles one number for each source and each shard.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size"), order.alias("order")), "sizes")

    totals = {r["source"]: r for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = np.array([totals[s]["size"] for s in sources], np.int64)
    targets = capped_targets(sizes, np.fromiter(weights(sources), float, len(sources)), repeats)
    blocks = apportion(targets, round(sizes.sum() / block_words), repeats * sizes // block_words)
    shards = [int(max(totals[s]["size"] // shard_words, totals[s]["rows"] * 16 // shard_words)) + 1 for s in sources]

    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(s, int(n), float(t), k) for s, n, t, k in zip(sources, sizes, targets, shards, strict=True)],
        "source string, source_size long, target double, shards int",
    )
    # A shard is a further hash of the order, so that shards are alike.
    placed = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("order"), F.col("shards")).cast("int"))
    held: dict[str | None, list[tuple[int, int]]] = {}
    for r in placed.groupBy("source", "shard").agg(F.sum("size").alias("size")).orderBy("shard").collect():
        held.setdefault(r["source"], []).append((r["shard"], r["size"]))
    quotas = []
    for source, size, target, seats in zip(sources, sizes, targets, blocks, strict=True):
        own = np.array([n for _, n in held[source]], np.int64)
        won = apportion(own, int(seats), repeats * own // block_words)
        rest = min(round(target), repeats * int(size)) - int(won.sum()) * block_words
        for (shard, n), q in zip(held[source], won.tolist(), strict=True):
            more = max(0, min(rest, repeats * n - q * block_words))
            quotas.append((source, shard, n, q * block_words + more))
            rest -= more
    quota = spark.createDataFrame(quotas, "source string, shard int, shard_size long, quota long")

    same = placed["source"].eqNullSafe(quota["source"]) & (placed["shard"] == quota["shard"])
    rows = placed.join(quota, same).drop(quota["source"], quota["shard"])
    before = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("order", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("before", F.coalesce(before, F.lit(0)))
    length = F.greatest("shard_size", F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(length / block_words)) * block_words
    # Words of the document among the shard's first n words, passes over the whole shard included.
    within = lambda n: F.floor(n / length) * F.col("size") + F.least(F.greatest(n % length - F.col("before"), F.lit(0)), F.col("size"))
    taken = within(start + F.col("quota")) - within(start)
    return rows.select("doc_id", "text_key", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Weights = cyclic_weights, repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: whole, left out or repeated.

    A document taken in part, which is one at either end of a shard's choice, counts as
    taken if at least half of it is.
    """
    key, copies = unused_name(docs, "row_key"), unused_name(docs, "copies")
    plan = mix_sources(docs, weights, repeats, seed).groupBy(F.concat_ws(":", "doc_id", "text_key", "source").alias(key))
    plan = plan.agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias(copies)).where(F.col(copies) > 0)
    rows = docs.withColumn(key, F.concat_ws(":", "doc_id", F.xxhash64("text"), "source")).join(stored(plan, "copies"), key)
    return rows.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).drop(key, copies)
