"""Encoding many texts with a tokenizer, each distinct piece once.

No token spans the boundary between a character and a space after it, so a
text may be cut there.  Running text repeats most of its pieces; a worker
keeps what it has encoded and only hands new pieces to the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np

#: Pieces, and their characters, that a worker remembers; beyond either it starts afresh between two batches.
#: Text without spaces comes in pieces of whole sentences or documents, which the second bound covers.
KEPT_PIECES, KEPT_CHARACTERS = 600_000, 8_000_000
#: Bytes of text that are cut and encoded together.
BATCH_BYTES = 4_000_000
_BOUNDARY = re.compile(r"(?<=[^ ]) ")
#: sentencepiece takes U+2581 for a space, and has tokens for runs of spaces.
_MODEL_BOUNDARY = re.compile("(?<=[^ \u2581]) ")


def byte_batches(texts: Sequence[str | None], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Runs of ``texts`` of up to ``most`` bytes; a longer text stands alone.  Null counts as empty."""
    batch, size = [], 0
    for text in texts:
        text = text or ""
        length = len(text) if text.isascii() else len(text.encode())
        if batch and size + length > most:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += length
    if batch:
        yield batch


def cut(text: str) -> list[str]:
    """``text`` without the space after each character that has one; joined by spaces, the pieces give it back."""
    return _BOUNDARY.split(text) if "  " in text or text[:1] == " " else text.split(" ")


def cut_for_model(text: str) -> list[str]:
    """As ``cut``, for sentencepiece: a space after U+2581 stays in its piece."""
    return _MODEL_BOUNDARY.split(text) if "\u2581" in text else cut(text)


class _Numbers(dict):
    """Piece to number; a piece not seen before is added to ``new`` as it stands in the text."""

    def __init__(self, new: list[str], before: str):
        self.new, self.before = new, before

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self.new)
        self.new.append(self.before + piece)
        return number


class PieceEncoder:
    """Token ids of whole texts.

    ``encode`` turns a list of pieces into their token ids, and ``space`` is
    what it wants to see before a piece that had a space there.  ``cut`` cuts a
    text into pieces, and ``lead`` is put before each text that is not empty.
    """

    def __init__(
        self, encode: Callable[[list[str]], Sequence[Sequence[int]]], space: str = " ", kept: int = KEPT_PIECES,
        cut: Callable[[str], list[str]] = cut, lead: str = "",
    ):
        self.encode, self.space, self.kept, self.cut, self.lead = encode, space, kept, cut, lead
        self._forget()

    def _forget(self) -> None:
        self.seen: list[str] = []
        self.characters = 0
        self.first, self.later = _Numbers(self.seen, self.lead), _Numbers(self.seen, self.space)
        self.flat, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _numbered(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each piece, and the pieces of each text; an empty text has none."""
        if len(self.seen) > self.kept or self.characters > KEPT_CHARACTERS:
            self._forget()
        numbers, counts = [], []
        for text in texts:
            before = len(numbers)
            if text:
                head, *rest = self.cut(text)
                numbers.append(self.first[head])
                numbers += map(self.later.__getitem__, rest)
            counts.append(len(numbers) - before)
        new = self.seen[len(self.sizes) :]
        if new:
            self.characters += sum(map(len, new))
            ids = self.encode(new)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
            self.flat, self.sizes = np.concatenate((self.flat, flat)), np.concatenate((self.sizes, sizes))
        return np.array(numbers, np.int64), np.array(counts, np.int64)

    def lengths(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        numbers, counts = self._numbered(texts)
        total = np.concatenate(([0], np.cumsum(self.sizes[numbers])))
        ends = np.cumsum(counts)
        return total[ends] - total[ends - counts]

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and the number of tokens of each text."""
        numbers, counts = self._numbered(texts)
        sizes = self.sizes[numbers]
        total = np.concatenate(([0], np.cumsum(sizes)))
        starts = np.cumsum(self.sizes) - self.sizes
        ids = self.flat[np.repeat(starts[numbers] - total[:-1], sizes) + np.arange(total[-1])]
        ends = np.cumsum(counts)
        return ids, total[ends] - total[ends - counts]


@cache
def piece_encoder(path: str, lead: str = "", special_as_text: bool = False) -> PieceEncoder:
    """The encoder for a tokenizer file, kept by the worker: ``.json`` for tokenizers, ``.model`` for sentencepiece.

    No begin, end or other special token is added.  Special strings in a text
    are handled as the library does by default, or with ``special_as_text`` as
    any other text.  ``lead`` is put before each text.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        # The model itself puts a space before each text, so a piece needs none, and an empty one is a last space.
        last_space = model.encode("a ")[len(model.encode("a")) :]
        encode = lambda pieces: [x if p else last_space for p, x in zip(pieces, model.encode(pieces, num_threads=1), strict=True)]
        return PieceEncoder(encode, "", cut=cut_for_model, lead=lead)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    whole = lambda pieces: [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
    settings = json.loads(tokenizer.to_str())
    if settings["model"]["type"] != "BPE" or any(t["content"].isalpha() for t in settings["added_tokens"]):
        return PieceEncoder(whole, lead=lead)
    splits, normal = settings["pre_tokenizer"] or {}, settings["normalizer"] or {}
    steps = [x["type"] for part in (normal.get("normalizers", []), splits.get("pretokenizers", [])) for x in part]
    if splits.get("type") == "ByteLevel" and splits["use_regex"] and not splits["add_prefix_space"] and not normal:
        whole = _words_first(tokenizer.model, whole, str.isalpha)
    elif steps == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] and r"|[\p{L}]+|" in splits["pretokenizers"][0]["pattern"].get("Regex", ""):
        whole = _words_first(tokenizer.model, whole, _LATIN.fullmatch, lower=True)
    return PieceEncoder(whole, lead=lead)


#: Words that are in normal form already, and that every library puts into lower case alike.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _words_first(
    model, whole: Callable[[list[str]], list[list[int]]], is_word: Callable[[str], object], lower: bool = False
) -> Callable[[list[str]], list[list[int]]]:
    """``whole`` for BPE over bytes, but a word of letters goes straight to the merges, which takes half the time or less.

    Such a tokenizer splits texts between letters and the full stops or commas
    after them, so these are encoded by themselves.  With ``lower``, it puts
    words into lower case and drops the spaces before them.
    """
    # Bytes that print stand for themselves, the others for the characters from 256 on.
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {b: b for b in prints} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*prints}))}
    marks: dict[str, list[int]] = {"": []}

    def encode(pieces: list[str]) -> list[list[int]]:
        ids: list[list[int] | None] = []
        for piece in pieces:
            word = piece.rstrip(".,")
            mark = piece[len(word) :]
            if not is_word(word.removeprefix(" ")) or len(mark) > 3:
                ids.append(None)
                continue
            if mark not in marks:
                marks[mark] = whole([mark])[0]
            if lower:
                word = word.removeprefix(" ").lower()
            ids.append([t.id for t in model.tokenize(word.encode().decode("latin-1").translate(shown))] + marks[mark])
        rest = iter(whole([p for p, x in zip(pieces, ids, strict=True) if x is None]))
        return [next(rest) if x is None else x for x in ids]

    return encode
