"""Packing documents into training windows with a controlled mixture of sources.

Every source is a queue of tokens, cut into packets.  A round of deficit
round-robin credits each source its share of one window and sends as many whole
packets as its credit covers; the rest is carried into the next round.  So every
window holds the sources in about their target proportion, and over many windows
the proportion is exact.  Documents are cut at packet ends and nowhere else but
at the ends of windows.

How much credit a source has left after any round follows from the round's
number.  A task therefore knows where its documents go as soon as it knows how
many tokens of each source come before them, and all tasks pack at once.

After the last packet come the sources' ends that fill no packet.  What is left
behind the last full window is cut into sequences whose lengths are powers of
two, so nothing is padded.

Defined results for unusual rows: a null text is empty and has only the end id; a
null source is a source of its own; repeated rows are packed each; an empty table
gives an empty result.  Extra columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.llm.pieces import byte_batches, piece_encoder
from enrichkit.session import stored

WINDOW, PACKET = 4096, 256
#: Target shares are rounded up to this part of the whole.
SHARES = 1 << 24
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class Schedule:
    """Where deficit round-robin puts the tokens of queues of ``tokens`` tokens, served in proportion to ``weights``."""

    tokens: np.ndarray
    weights: np.ndarray
    window: int = WINDOW
    packet: int = PACKET

    def __post_init__(self):
        self.tokens, weights = np.asarray(self.tokens, np.int64), np.asarray(self.weights, float)
        self.shares = np.maximum(1, np.ceil(weights / max(weights.sum(), 1e-300) * SHARES)).astype(np.int64)
        self.packets = self.tokens // self.packet
        sent = int(self.packets.sum()) * self.packet
        ends = self.tokens % self.packet
        #: Where each source's last, partial packet starts.
        self.ends = sent + np.cumsum(ends) - ends
        total = int(self.tokens.sum())
        self.full, rest = divmod(total, self.window)
        lengths = [1 << bit for bit in reversed(range(self.window.bit_length())) if rest >> bit & 1]
        #: Starts of the short sequences after the last full window.
        self.short = self.full * self.window + np.cumsum([0, *lengths[:-1]])
        self.cuts = np.union1d(np.arange(sent // self.window * self.window, total, self.window), self.short)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """The packets each source has sent after ``rounds`` rounds, one column a source."""
        credit = self.shares * (self.window // self.packet)
        # After its last round a source has sent all; there the product might also exceed 64 bits.
        return np.where(rounds[:, None] >= -(-self.packets * SHARES // credit), self.packets, rounds[:, None] * credit // SHARES)

    def place(self, source: np.ndarray, packet: np.ndarray) -> np.ndarray:
        """The place in the stream of the first token of each ``packet`` of each ``source``."""
        credit = self.shares[source] * (self.window // self.packet)
        rounds = -(-(packet + 1) * SHARES // credit)
        known, at = np.unique(rounds, return_inverse=True)
        before, after = self.sent(known - 1), self.sent(known)
        # In a round, sources come in order; those that came already have sent this round's packets too.
        served = np.cumsum(after - before, axis=1) - (after - before)
        place = (before.sum(axis=1)[at] + served[at, source] + packet - before[at, source]) * self.packet
        return np.where(packet < self.packets[source], place, self.ends[source])

    def pieces(self, source: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut documents, given by their ``source``, tokens of it before them and ``length``.

        Returns each piece's document, start, length, sequence and offset there.
        """
        packets = (first + length - 1) // self.packet - first // self.packet + 1
        doc = np.repeat(np.arange(len(first)), packets)
        packet = first[doc] // self.packet + np.arange(len(doc)) - np.repeat(np.cumsum(packets) - packets, packets)
        start = np.maximum(packet * self.packet, first[doc])
        end = np.minimum((packet + 1) * self.packet, (first + length)[doc])
        place = self.place(source[doc], packet) + start - packet * self.packet
        # Only partial packets and the end of the stream can lie across a cut.
        cuts = np.searchsorted(self.cuts, place, "right")
        parts = np.searchsorted(self.cuts, place + end - start - 1, "right") - cuts + 1
        row = np.repeat(np.arange(len(doc)), parts)
        cut = cuts[row] + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        bounds = np.concatenate(([0], self.cuts, [np.iinfo(np.int64).max]))
        begin = np.maximum(place[row], bounds[cut])
        stop = np.minimum((place + end - start)[row], bounds[cut + 1])
        doc, start = doc[row], (start - first[doc])[row] + begin - place[row]
        short = np.searchsorted(self.short, begin, "right") - 1
        full = begin < self.full * self.window
        sequence = np.where(full, begin // self.window, self.full + short)
        offset = begin - np.where(full, sequence * self.window, self.short[short])
        # Packets that follow each other in a sequence are one piece.
        joined = (doc[1:] == doc[:-1]) & (sequence[1:] == sequence[:-1]) & (begin[1:] == stop[:-1])
        heads = np.flatnonzero(np.concatenate(([True], ~joined)))
        return doc[heads], start[heads], np.add.reduceat(stop - begin, heads), sequence[heads], offset[heads]


def _binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``ids`` as little-endian 32-bit integers."""
    ends = np.concatenate(([0], np.cumsum(lengths) * 4)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())


def _encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The ids of each document, and the tokens of its source before it in its shard."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, encoder = TaskContext.get().partitionId(), defaultdict(int), piece_encoder(tokenizer)
        for batch in batches:
            at = 0
            for texts in byte_batches(batch["text"].to_pylist()):
                part = batch.slice(at, len(texts))
                at += len(texts)
                ids, sizes = encoder.ids(texts)
                ids, sizes, firsts = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1, []
                for source, size in zip(part["source"].to_pylist(), sizes.tolist(), strict=True):
                    firsts.append(before[source])
                    before[source] += size
                columns = [part["doc_id"], part["source"], pa.array([shard] * len(texts), pa.int32()), pa.array(firsts, pa.int64()), pa.array(sizes), _binary(ids, sizes)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "source", "shard", "first", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return rows.mapInArrow(encode, "doc_id long, source string, shard int, first long, n_tokens long, ids binary")


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, weights: Callable[[list[str | None]], Iterable[float]] | None = None,
    window: int = WINDOW, packet: int = PACKET,
) -> DataFrame:
    """Pack the whole texts of ``docs`` (``doc_id``, ``text``, ``source``) into sequences of ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor has, and
    ``end_id`` closes each document.  ``weights`` gets the sources by code point,
    null last, and gives their target proportions; without it, these are the
    sources' shares of all tokens, which keeps the mixture even to the last
    window.  When a source has run out, the others go on.  ``window`` is a power
    of two, and a multiple of ``packet``.

    Returns the pieces: ``doc_id``, ``start`` in the document, ``ids`` as
    little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence.  The driver handles one number for each source.
    """
    encoded = stored(_encoded(docs, tokenizer, end_id), "packing")
    # One row for each source of each shard: few enough to add up by source.
    parts = encoded.groupBy("source", "shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.select("source", "shard", "n", F.coalesce(before, F.lit(0)).alias("before")), "packing-shards")
    totals = {r["source"]: r["n"] for r in parts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    tokens = [totals[s] for s in sources]
    schedule = Schedule(tokens, list(weights(sources)) if weights else tokens, window, packet)
    number = {s: i for i, s in enumerate(sources)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            source = np.array([number[s] for s in batch["source"].to_pylist()])
            lengths = batch["n_tokens"].to_numpy()
            doc, start, length, sequence, offset = schedule.pieces(source, batch["first"].to_numpy(), lengths)
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u4")
            columns = [batch["doc_id"].take(pa.array(doc)), pa.array(start), _binary(ids, length), pa.array(lengths[doc]), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    same = encoded["source"].eqNullSafe(parts["source"]) & (encoded["shard"] == parts["shard"])
    rows = encoded.join(parts, same).select("doc_id", encoded["source"], (F.col("first") + F.col("before")).alias("first"), "n_tokens", "ids")
    return rows.mapInArrow(cut, PIECES)
