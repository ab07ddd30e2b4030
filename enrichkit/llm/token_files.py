"""Token ids in binary files with direct access to every token.

Ids are stored as directly addressable codes.  Each id is split into chunks of
8 bits.  Level 0 has the lowest chunk of every id; a bitmap marks the ids that
go on, and their next chunks follow each other in level 1, and so on.  The rank
directory holds the number of marks before every 512th bit, so the place of
an id in the next level takes one look-up and the count of a few bytes, and
any id is read without decoding others.

The files are Parquet files of segments.  A segment holds the ids of some
documents in a row, each closed by an end id, and its documents' ids and
lengths.  Segments stand in ascending ``doc_id`` order over ``shard`` and
``first``; ``first`` is the number of ids before the segment in its shard.

Defined results for unusual rows: a null text is empty and has only the end
id; documents without ``doc_id`` come first; rows that share a ``doc_id`` are
all kept, ordered by a hash of the text; an empty table gives files without
segments.  Extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichkit.llm.pieces import byte_batches, piece_encoder

#: Bits between two entries of a rank directory.
RANK_BITS = 512
SCHEMA = """shard int, first long, doc_ids array<bigint>, n_tokens array<bigint>,
            levels array<struct<chunks: binary, more: binary, ranks: binary>>"""


@dataclass
class Level:
    """One level: the ids' chunks, which of them go on, and the marks before every 512th."""

    chunks: np.ndarray
    more: np.ndarray
    ranks: np.ndarray

    def rank(self, i: int) -> int:
        """How many of the first ``i`` ids go on."""
        block = i // RANK_BITS
        marks = self.more[block * RANK_BITS // 8 : (i + 7) // 8].copy()
        if i % 8:
            marks[-1] &= (1 << i % 8) - 1
        return int(self.ranks[block]) + int(np.bitwise_count(marks).sum())


class DirectCodes:
    """A sequence of ids as directly addressable codes."""

    def __init__(self, levels: list[Level]):
        self.levels = levels

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], np.asarray(ids, np.uint32)
        while len(rest) or not levels:
            higher = rest >> 8
            more = np.packbits(higher > 0, bitorder="little")
            marks = np.add.reduceat(np.bitwise_count(more), np.arange(0, len(more), RANK_BITS // 8), dtype=np.uint32) if len(more) else []
            levels.append(Level(rest.astype(np.uint8), more, np.concatenate(([0], np.cumsum(marks))).astype(np.uint32)))
            rest = higher[higher > 0]
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0].chunks)

    def __getitem__(self, i: int) -> int:
        """The ``i``-th id."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, level in enumerate(self.levels):
            value |= int(level.chunks[i]) << 8 * depth
            if not level.more[i // 8] >> i % 8 & 1:
                break
            i = level.rank(i)
        return value

    def slice(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``: a range of ids is a range in each level."""
        ids, at = np.zeros(end - start, np.uint32), np.arange(end - start)
        for depth, level in enumerate(self.levels):
            if start >= end:
                break
            ids[at] |= level.chunks[start:end].astype(np.uint32) << np.uint32(8 * depth)
            marks = np.unpackbits(level.more[start // 8 : (end + 7) // 8], bitorder="little")[start % 8 :][: end - start]
            at = at[marks.astype(bool)]
            start = level.rank(start)
            end = start + len(at)
        return ids

    def to_rows(self) -> list[dict[str, bytes]]:
        return [{"chunks": x.chunks.tobytes(), "more": x.more.tobytes(), "ranks": x.ranks.astype("<u4").tobytes()} for x in self.levels]

    @classmethod
    def from_rows(cls, rows: list[dict[str, bytes]]) -> DirectCodes:
        return cls([Level(np.frombuffer(r["chunks"], np.uint8), np.frombuffer(r["more"], np.uint8), np.frombuffer(r["ranks"], "<u4")) for r in rows])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the whole texts of ``docs`` into the new folder ``path``.

    ``tokenizer`` is the path of a tokenizer file that every executor has;
    ``end_id`` closes each document.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, encoder = TaskContext.get().partitionId(), 0, piece_encoder(tokenizer)
        schema = pa.schema(
            [("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
             ("levels", pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])))]
        )
        for batch in batches:
            doc_ids, at = batch["doc_id"].to_pylist(), 0
            for texts in byte_batches(batch["text"].to_pylist()):
                ids, sizes = encoder.ids(texts)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                row = {"shard": shard, "first": first, "doc_ids": doc_ids[at : at + len(texts)], "n_tokens": sizes + 1, "levels": DirectCodes.encode(ids).to_rows()}
                yield pa.RecordBatch.from_pylist([row], schema)
                at, first = at + len(texts), first + len(ids)

    order = ["doc_id", F.xxhash64("text")]
    texts = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    texts.mapInArrow(encode, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a folder of token files, with ``start``: the number of ids before each over all shards."""
    segments = spark.read.schema(SCHEMA).parquet(path)
    # One row a shard: few enough to add up in one task.
    sizes = segments.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return segments.join(starts, "shard").withColumn("start", F.col("before") + F.col("first")).drop("before")


def read_tokens(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """The ids from position ``start`` up to ``end`` over all files: ``start`` and ``ids`` of each segment's part.

    Only the codes of segments that hold some of them are looked at, and only these ids are decoded.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first, last = max(start, row["start"]), min(end, row["start"] + row["size"])
                ids = DirectCodes.from_rows(row["levels"]).slice(first - row["start"], last - row["start"])
                yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([ids.tolist()], pa.list_(pa.int64()))], names=["start", "ids"])

    segments = read_token_files(spark, path).withColumn("size", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n))
    wanted = segments.where((F.col("start") < end) & (F.col("start") + F.col("size") > start) & F.lit(start < end))
    return wanted.select("start", "size", "levels").mapInArrow(cut, "start long, ids array<bigint>")


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` over its ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, ends = DirectCodes.from_rows(row["levels"]), np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                sums = [zlib.crc32(codes.slice(i, j).astype("<u4")) for i, j in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(row["n_tokens"], pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, path).mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
