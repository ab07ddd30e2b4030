"""Exact top-k search by inner product: columnar branch and bound.

Vectors are packed into blocks, dimension by dimension.  A query adds up its
products for one slice of dimensions after the other.  The length of what is
left of both vectors bounds what the remaining dimensions can still add;
candidates that can't reach the query's k-th best score any more are dropped,
and the next slice is read for the others alone.

Vectors hold whole numbers, so scores are exact while they stay below 2**53.
Queries are gathered into full blocks of their own.  Every query block meets every
candidate block; a task handles one query block and a bounded run of candidate
blocks, and returns k rows a query.

Defined results for unusual rows: vectors that are null or hold a null, NaN or
infinite component take no part, nor do rows without ``vec_id``; vectors of
other lengths count as filled up with zeros; rows that share a ``vec_id`` are
searched and found each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.session import stored

BLOCK_VECTORS = 8_192
#: Candidate blocks that one task compares with a query block.
RUN_BLOCKS = 128
#: Dimensions added up between two bounds.
SLICE = 16
#: Bits that number a row within its block, and a block within its partition.
PLACE_BITS = 24
_BLOCK = "block long, is_query boolean, ids binary, vectors binary, kind string, dims int"
_ARROW_BLOCK = pa.schema([("block", pa.int64()), ("is_query", pa.bool_()), ("ids", pa.binary()), ("vectors", pa.binary()), ("kind", pa.string()), ("dims", pa.int32())])


def scaled(embedding: str = "embedding", scale: int = 64) -> Column:
    """The components as whole numbers ``floor(scale * x)``; null if one is null or not finite."""
    x = F.col(embedding)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~F.coalesce(odd, F.lit(True)), F.transform(x, lambda v: F.floor(v.cast("double") * scale)))


def top_products(vectors: DataFrame, is_query: Column, k: int, block_vectors: int = BLOCK_VECTORS, run_blocks: int = RUN_BLOCKS) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of equal
    scores the smaller ``vec_id`` comes first.
    """
    rows = vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    parts = _blocks_for(rows.count(), block_vectors)
    packed = stored(rows.repartition(parts, "vec_id").mapInArrow(_pack(block_vectors), _BLOCK), "vector-blocks")
    offered = packed.where("NOT is_query")
    queries = packed.where("is_query")
    total = queries.agg(F.sum(F.octet_length("ids") / 16)).first()[0] or 0
    query_blocks = _blocks_for(int(total), block_vectors)
    asked = stored(queries.repartition(query_blocks).mapInArrow(_gather(block_vectors), _BLOCK), "query-blocks")

    # Few query blocks need shorter runs to occupy the cluster.
    busy = 2 * rows.sparkSession.sparkContext.defaultParallelism
    runs = max(-(-parts // run_blocks), min(parts, -(-busy // query_blocks)))
    run = (_order("block") % runs).cast("int")
    # Each query block goes to every run of candidates, and each candidate to every query block.
    numbers = F.broadcast(asked.select(F.col("block").alias("for_block")))  # a number for each block
    meet = asked.select("*", F.col("block").alias("for_block"), F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    meet = meet.unionByName(offered.withColumn("run", run).join(numbers))
    spread = meet.repartitionById(query_blocks * runs, (_order("for_block") * runs + F.col("run")).cast("int"))
    ordered = spread.sortWithinPartitions("for_block", "run", F.desc("is_query"), "block")
    found = ordered.mapInArrow(_search(k), "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks_for(vectors: int, block_vectors: int) -> int:
    """Partitions for ``vectors``, with a little room, so that most of them fit into one block."""
    return max(1, -(-vectors * 20 // (19 * block_vectors)))


def _order(block: str) -> Column:
    """A number that spreads blocks evenly: block numbers hold the partition, then the place in it."""
    return F.shiftright(block, PLACE_BITS) + F.col(block).bitwiseAND((1 << PLACE_BITS) - 1)


def _pack(block_vectors: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks = TaskContext.get().partitionId(), 0
        held: list[pa.RecordBatch] = []

        def blocks_of(table: pa.Table) -> Iterator[dict]:
            nonlocal blocks
            ids, asked = table["vec_id"].to_numpy(), table["is_query"].to_numpy()
            lists = table["vector"].combine_chunks()
            sizes = lists.value_lengths().to_numpy()
            grid = np.zeros((int(sizes.max()), len(ids)), np.int64)
            at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            grid[at, np.repeat(np.arange(len(ids)), sizes)] = lists.flatten().to_numpy()
            kind = np.result_type(np.min_scalar_type(min(0, grid.min(initial=0))), np.min_scalar_type(-max(1, grid.max(initial=0))))
            block = part << PLACE_BITS | blocks
            places = np.arange(len(ids)) | block << PLACE_BITS  # a number for each row
            for query in (False, True):
                own = asked if query else np.ones(len(ids), bool)
                if own.any():
                    keys = np.stack((places[own], ids[own])).tobytes()
                    yield {"block": block, "is_query": query, "ids": keys, "vectors": grid[:, own].astype(kind).tobytes(), "kind": kind.str, "dims": len(grid)}
            blocks += 1

        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= block_vectors:
                table = pa.Table.from_batches(held)
                yield pa.RecordBatch.from_pylist(list(blocks_of(table[:block_vectors])), _ARROW_BLOCK)
                held = table[block_vectors:].to_batches()
        if sum(map(len, held)):
            yield pa.RecordBatch.from_pylist(list(blocks_of(pa.Table.from_batches(held))), _ARROW_BLOCK)

    return pack


def _gather(block_vectors: int):
    def joined(rows: list[dict], number: int) -> pa.RecordBatch:
        blocks = [_grid(row) for row in rows]
        dims = max(row["dims"] for row in rows)
        grid = np.concatenate([np.pad(grid, ((0, dims - len(grid)), (0, 0))) for _, grid in blocks], axis=1)
        keys = np.concatenate([keys for keys, _ in blocks], axis=1)
        row = {"block": number, "is_query": True, "ids": keys.tobytes(), "vectors": grid.tobytes(), "kind": grid.dtype.str, "dims": dims}
        return pa.RecordBatch.from_pylist([row], _ARROW_BLOCK)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << PLACE_BITS, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                more = len(row["ids"]) // 16
                if held and size + more > block_vectors:
                    yield joined(held, number)
                    number, held, size = number + 1, [], 0
                held.append(row)
                size += more
        if held:
            yield joined(held, number)

    return gather


def _grid(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The places and ids of a packed row's vectors, and their components, one row for each dimension."""
    keys = np.frombuffer(row["ids"], np.int64).reshape(2, -1)
    return keys, np.frombuffer(row["vectors"], row["kind"]).reshape(row["dims"], keys.shape[1])


class _Block:
    """Vectors of a packed row, one row of the grid for each dimension, and what each has left from each slice on."""

    def __init__(self, row: dict):
        (self.places, self.ids), grid = _grid(row)
        self.grid = grid.astype(float)
        squares = np.add.reduceat(self.grid**2, np.arange(0, max(1, row["dims"]), SLICE)) if row["dims"] else np.zeros((1, len(self.ids)))
        self.left = np.sqrt(np.concatenate((squares[::-1].cumsum(axis=0)[::-1], np.zeros((1, len(self.ids))))))


class _Best:
    """The best candidates so far of each query of a block."""

    def __init__(self, queries: _Block, k: int):
        self.queries, self.k = queries, k
        self.scores = [np.zeros(0)] * len(queries.ids)
        self.ids = [np.zeros(0, np.int64)] * len(queries.ids)

    def meet(self, others: _Block) -> None:
        asked = self.queries
        slices = range(0, min(len(asked.grid), len(others.grid)), SLICE)
        here = asked.places >> PLACE_BITS == others.places[0] >> PLACE_BITS
        for q in range(len(asked.ids)):
            vector = asked.grid[:, q]
            least = self.scores[q][-1] if len(self.scores[q]) == self.k else -np.inf
            alive, scores = np.arange(len(others.ids)), 0.0
            if here[q]:  # a query isn't its own candidate
                alive = np.delete(alive, asked.places[q] & ((1 << PLACE_BITS) - 1))
            for n, d in enumerate(slices):
                part = others.grid[d : d + SLICE]
                scores = scores + vector[d : d + SLICE][: len(part)] @ (part if len(alive) == part.shape[1] else part[:, alive])[: len(vector) - d]
                if n == 0 and least == -np.inf and len(alive) > self.k:
                    continue
                # The margin covers rounding in the square roots.
                stays = scores + asked.left[n + 1, q] * others.left[n + 1, alive] * (1 + 1e-9) + 1e-6 >= least
                alive, scores = alive[stays], scores[stays]
            scores = np.concatenate((self.scores[q], np.broadcast_to(scores, len(alive))))
            ids = np.concatenate((self.ids[q], others.ids[alive]))
            if len(scores) > 4 * self.k:
                good = scores >= np.partition(scores, -self.k)[-self.k]
                scores, ids = scores[good], ids[good]
            first = np.lexsort((ids, -scores))[: self.k]
            self.scores[q], self.ids[q] = scores[first], ids[first]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(x) for x in self.ids]
        columns = [np.repeat(self.queries.places, sizes), np.repeat(self.queries.ids, sizes), np.concatenate(self.ids), np.concatenate(self.scores).astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "query_id", "vec_id", "score"])


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["is_query"]:  # comes first of its task's rows
                    if best:
                        yield best.rows()
                    best = _Best(_Block(row), k)
                else:
                    best.meet(_Block(row))
        if best:
            yield best.rows()

    return search
