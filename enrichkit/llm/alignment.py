"""Aligning the tokens that two tokenizers cut the same texts into.

A text's tokens cover its bytes from first to last on either side.  For each
token's start, an as-of join finds the other side's token that covers it; the
pairs found in both directions are all pairs that overlap.  Where tokens of both
sides start together, a new group begins: the shortest stretches of text that
both sides cut out alike.

How many documents hold a pair is counted over the whole corpus, from one row per
document and pair.  The counts are joined to the pairs again by Spark, which
picks the join by their size.

Defined results for unusual rows: a null or empty text has no tokens, nor has one
whose tokens don't give back the text, as with characters that a tokenizer
replaces; repeated rows are aligned and counted each; an empty table gives an
empty result.  Extra columns are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.llm.pieces import byte_batches, piece_encoder
from enrichkit.session import stored

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<struct<a: int, b: int, links: int>>"
#: Tokens that are turned into Python objects at once.
_AT_ONCE = 1 << 20
#: Bytes of text that are aligned together; the joins need some hundred bytes of memory for each.
_BATCH_BYTES = 1_000_000


@cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes of text that each token of a byte-level ``.json`` or a sentencepiece ``.model`` file stands for."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
    from tokenizers import Tokenizer

    # Bytes that print stand for themselves, the others for the characters from 256 on.
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    known = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*prints}))}
    tokenizer = Tokenizer.from_file(path)
    special = {t["id"] for t in json.loads(tokenizer.to_str())["added_tokens"]}
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return [name.encode() if i in special else bytes(map(known.__getitem__, name)) for i, name in enumerate(names)]


def _joined(empty: str | bytes, parts: Sequence[str | bytes], numbers: np.ndarray) -> str | bytes:
    return empty.join(empty.join(map(parts.__getitem__, numbers[i : i + _AT_ONCE].tolist())) for i in range(0, len(numbers), _AT_ONCE))


class _Side:
    """The tokens of one tokenizer: ids, and starts counted in bytes over all texts of a batch."""

    def __init__(self, path: str):
        # sentencepiece puts a space before each text by itself.
        self.encoder = piece_encoder(path, "" if path.endswith(".model") else " ", True)
        self.bytes = token_bytes(path)
        self.lengths = np.array([len(b) for b in self.bytes])

    def read(self, texts: list[str]) -> None:
        self.ids, self.counts = self.encoder.ids(texts)

    def gives_back(self, texts: list[str]) -> np.ndarray:
        ends = np.cumsum(self.counts)
        return np.array([_joined(b"", self.bytes, self.ids[i:j]) == f" {text}".encode() for text, i, j in zip(texts, ends - self.counts, ends, strict=True)], bool)

    def keep(self, whole: np.ndarray) -> pd.DataFrame:
        self.ids, self.counts = self.ids[np.repeat(whole, self.counts)], np.where(whole, self.counts, 0)
        sizes = self.lengths[self.ids]
        return pd.DataFrame({"at": np.cumsum(sizes) - sizes, "doc": np.repeat(np.arange(len(whole)), self.counts), "token": np.arange(len(self.ids))})


class _Aligner:
    def __init__(self, a: str, b: str):
        self.a, self.b = _Side(a), _Side(b)
        self.size = max(len(self.a.bytes), len(self.b.bytes))
        #: Every id with what may follow it: another id of its side, the other side, the next group, nothing.
        self.names = [f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.size)]

    def rows(self, texts: list[str]) -> list[pa.Array]:
        a, b = self.a, self.b
        a.read(texts)
        b.read(texts)
        whole = a.gives_back(texts) & b.gives_back(texts)
        left, right = a.keep(whole), b.keep(whole)
        over_a = pd.merge_asof(left, right, on="at", by="doc", suffixes=("", "_b"))["token_b"].to_numpy()
        over_b = pd.merge_asof(right, left, on="at", by="doc", suffixes=("", "_a"))["token_a"].to_numpy()
        heads_a, heads_b = left["at"].to_numpy() == right["at"].to_numpy()[over_a], right["at"].to_numpy() == left["at"].to_numpy()[over_b]
        n_groups = np.bincount(left["doc"], heads_a, len(texts)).astype(np.int64)

        # The pairs of one direction, and those of the other that don't start together.
        doc = np.concatenate((left["doc"], right["doc"][~heads_b])).astype(np.int64)
        pair = np.concatenate((a.ids, a.ids[over_b[~heads_b]])).astype(np.int64) * self.size + np.concatenate((b.ids[over_a], b.ids[~heads_b]))
        found, links = np.unique(doc * self.size**2 + pair, return_counts=True)
        doc, pair = np.divmod(found, self.size**2)
        ends = np.searchsorted(doc, np.arange(len(texts) + 1))
        pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pair // self.size, pair % self.size, links)], ["a", "b", "links"])
        return [
            pa.array(a.counts), pa.array(b.counts), pa.array(n_groups), pa.array(self._groups(heads_a, heads_b), pa.string()),
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pairs),
        ]

    def _groups(self, heads_a: np.ndarray, heads_b: np.ndarray) -> list[str]:
        """Each text's groups: ids of one side, a bar, ids of the other, and a semicolon between groups."""
        part = np.concatenate((np.cumsum(heads_a) * 2, np.cumsum(heads_b) * 2 + 1))
        order = np.argsort(part, kind="stable")
        part, ids = part[order], np.concatenate((self.a.ids, self.b.ids)).astype(np.int64)[order]
        ends = np.cumsum(self.a.counts + self.b.counts)
        mark = np.where(np.diff(part, append=0) == 0, 0, 1 + part % 2)
        mark[ends[ends > 0] - 1] = 3
        named = mark * self.size + ids
        return [_joined("", self.names, named[i:j]) for i, j in zip([0, *ends[:-1]], ends, strict=True)]


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Align the tokens of tokenizer files ``a`` and ``b`` in the whole texts of ``docs`` (``doc_id``, ``text``).

    Either file is byte-level BPE (``.json``) or sentencepiece (``.model``), and every executor has it.
    Both sides read the text after one space; special strings in a text are plain text.

    Returns for each document the tokens of each side, the number of ``groups``, these as text, such as
    ``5,8|7;3|9,2``, and the distinct ``pairs`` of ids that overlap, with the number of their ``links``.
    ``row`` is a number of the document's own.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, aligner = TaskContext.get().partitionId() << 33, _Aligner(a, b)
        for batch in batches:
            at = 0
            for texts in byte_batches(batch["text"].to_pylist(), _BATCH_BYTES):
                numbers = pa.array(np.arange(row, row + len(texts)))
                columns = [numbers, batch["doc_id"].slice(at, len(texts)), *aligner.rows(texts)]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "pairs"])
                at, row = at + len(texts), row + len(texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of ids ``a`` and ``b``: the ``documents`` that hold it, and whether none of ``a``'s pairs has more (``best``)."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace the ``pairs`` of aligned documents by how common their links are in all of them.

    ``n_links`` is the number of links, ``n_best`` that of links to the partner that the id of side
    ``a`` has in most documents, and ``count_sum`` the documents that hold a link's pair, summed over links.
    """
    aligned = stored(aligned, "aligned")
    counts = stored(pair_counts(aligned), "pair-counts")
    links = aligned.select("row", F.inline("pairs")).join(counts, ["a", "b"])
    sums = links.groupBy("row").agg(
        F.sum("links").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("count_sum"),
    )
    return aligned.drop("pairs").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
