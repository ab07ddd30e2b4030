"""Secrets in texts: known forms, and values that are hard to guess where a credential is named.

Known forms are assignments to a credential's name, access keys and long hex
strings.  Besides, values that follow words such as ``pwd`` or ``password is``
are judged by the number of guesses they take: the cheapest way to cut the
value into common words, word-like letters, dates, repeats, keyboard walks and
plain characters is found by dynamic programming.  A value that costs enough is
a secret; ``changeme`` or ``12345678`` is not.

Defined results for unusual rows: a null or empty text has no spans; repeated
rows are searched each; an empty table gives an empty result.  Other columns
are passed through untouched.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from math import log10

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NAME = r"(password|passwd|secret|token|api_?key)"
_ASSIGN = re.compile(_NAME + r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Names of credentials, also as parts of longer names.
#: ``pass``, ``auth`` and ``bearer`` are parts of common words, so only a sign, a digit or a capital may set them off.
_CONTEXT = re.compile(
    r"(?=[pstacb])(?:pass(?:word|wd|phrase|code)|pwd|secret(?!ar[iy])|token|credential|(?:api|access|private|secret)[ _-]?key"
    r"|(?:(?<![a-z])|(?-i:(?<=[a-z])(?=[A-Z])))(?:pass|bearer|auth(?:orization)?)(?:(?![a-z])|(?-i:(?<=[a-z])(?=[A-Z]))))",
    re.IGNORECASE | re.ASCII,
)
_NAME_END = re.compile(r"\w*+", re.ASCII)
#: What may stand between the end of a name and the value.  The value is only looked at, so that a name in it is tried as well.
_LINK = re.compile(r"[\"']?(?:\s*+(?:is\b|[:=]{1,2}|=>)\s*+|\s++)[\"'`]?(?=[^\s\"'`<>,;]{8})", re.IGNORECASE | re.ASCII)
_VALUE = re.compile(r"[^\s\"'`<>,;]+", re.ASCII)
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "credential")
#: Powers of ten of guesses from which on a value counts as a secret.
#: Eight random digits take 8, eight random small letters 11; a common or word-like word with a sign takes less than 7.5.
HARD = 7.5

#: Words common in passwords and in text about them, most common first.
COMMON_WORDS = (
    "password pass admin welcome letmein monkey dragon master login qwerty sunshine princess football baseball shadow "
    "superman batman trustno iloveyou love hello secret test guest user root change changeme default example sample "
    "your my the this that here please enter reset forgot new old and for with from not none null true false token key "
    "value string access account public private server database system service client summer winter spring autumn "
    "january february march april may june july august september october november december monday friday company home "
    "computer internet money freedom whatever killer soccer hockey ranger hunter tiger jordan michael charlie daniel "
    "thomas robert jessica ashley michelle cookie pepper ginger orange purple silver golden flower star magic"
).split()
_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_LONGEST = max(map(len, COMMON_WORDS))
#: Characters that stand in for letters.
_LOOKALIKES = str.maketrans("043157$@!", "oaeistsai")
#: Keyboard rows and columns along which fingers walk.
_WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "1qaz", "2wsx", "3edc", "4rfv", "5tgb", "6yhn", "7ujm", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {pair for row in _WALKS for way in (row, row[::-1]) for pair in zip(way, way[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)\d\d", re.ASCII)
_SEGMENT = 0.3
#: Kinds of characters and how many there are; a plain character is one of all kinds that the value uses.
_ALPHABETS = ((re.compile(r"[a-z]"), 26), (re.compile(r"[A-Z]"), 26), (re.compile(r"[0-9]"), 10), (re.compile(r"[!-/:-@\[-`{-~]"), 33), (re.compile(r"[^!-~]"), 100))
#: Each letter with those that follow it in words.  Few random letters pass for a word, nearly all words of prose do.
_FOLLOWERS = (
    "abcdfgiklmnprstuvwxy babceijloprstuy cacehiklorstuy dabcdefgijlnorstuvy eabcdefghiklmnopqrstuvwxyz faefilorstuy gaeghilmnorsu "
    "haeilmorstuy iabcdefgklmnopqrstvxz jaeou kaeilpsuw labcdefgiklnopstuvy mabeilmopstu nabcdefghijklmnoprstuvy "
    "oabcdefgijklmnoprstuvwx padehiloprstuy qu rabcdefgiklmnoprstuvwy sacdefhiklmnopqstuwy tacdefhilmoprstuwy uabcdefgilmnoprst "
    "vaeio waehinors xaceipt yceilmnopst zaeio"
).split()
_PAIRS = {part[0] + letter for part in _FOLLOWERS for letter in part[1:]}
_WORD = re.compile(r"[^\W\d_]{4,24}(?![^\W\d_])")
#: Such a word is one of some thirty thousand; one joined to another by a sign, as in prose or a path, mostly follows from it.
_WORD_LIKE, _JOINED = 4.5, 1.5
_JOINT = re.compile(r"(?<=[^\W\d_])[-/_.&+](?=[^\W\d_]{4})")
#: The site of an address.
_SITE = re.compile(r"(?:[a-z][a-z0-9+.-]{1,15}://)?+(?:[a-z0-9-]{1,63}\.){1,5}[a-z]{2,10}(?:/|$)", re.IGNORECASE | re.ASCII)
_SITE_COST = 2.5
#: Signs that end a sentence or close a bracket behind a value.
_CLOSING = ".:!?)]}"


def _is_word_like(letters: str) -> bool:
    """Whether ``letters`` are written like a word and each pair of plain letters occurs in words."""
    low = letters.lower()
    return letters in (low, low.capitalize(), low.upper()) and all(a + b in _PAIRS or not (a + b).isascii() for a, b in zip(low, low[1:]))


def guess_cost(value: str) -> float:
    """Power of ten of the guesses that ``value`` takes when its cheapest parts are known kinds.

    ``best[i]`` is the cost of the first ``i`` characters.  A repeat or walk is
    as long as it can be from where it starts, so the work grows with the length.
    """
    low = value.lower()
    plain = low.translate(_LOOKALIKES)
    best = [0.0] + [float("inf")] * len(value)
    character = log10(sum(size for kind, size in _ALPHABETS if kind.search(value)) or 1)

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    repeat = walk = 0  # where the running repeat or walk ends
    for i in range(len(value)):
        base = best[i]
        reach(i + 1, base + character)
        for j in range(i + 3, min(i + _LONGEST, len(value)) + 1):
            if rank := _RANKS.get(low[i:j]) or _RANKS.get(plain[i:j]):
                case = 0 if value[i:j].islower() else 0.5
                reach(j, base + _SEGMENT + log10(rank + 1) + case + 0.5 * (low[i:j] not in _RANKS))
        if (i == 0 or not value[i - 1].isalpha()) and (word := _WORD.match(value, i)) and _is_word_like(word[0]):
            reach(word.end(), base + _SEGMENT + (_JOINED if i and value[i - 1] in "-/_.&+" else _WORD_LIKE))
        if _JOINT.match(value, i):
            reach(i + 1, base + _SEGMENT)
        if i == 0 and (site := _SITE.match(value)):
            reach(site.end(), _SITE_COST)
        if date := _DATE.match(value, i):
            reach(date.end(), base + _SEGMENT + (2.0 if len(date[0]) == 4 else 4.3))
        if i >= repeat:
            repeat = i + 1
            while repeat < len(low) and low[repeat] == low[i]:
                repeat += 1
        if i >= walk - 1:
            walk = i + 1
            while walk < len(low) and (low[walk - 1], low[walk]) in _STEPS:
                walk += 1
        for end in (repeat, walk):
            if end - i >= 3:
                reach(end, base + _SEGMENT + 1 + log10(end - i))
    return best[-1]


def _values(text: str) -> Iterator[int]:
    """Where values start that follow the name of a credential."""
    at = 0
    while name := _CONTEXT.search(text, at):
        # Names that end together share what follows them, so each run of letters is read once.
        at = _NAME_END.match(text, name.end()).end()
        if link := _LINK.match(text, at):
            at = link.end()
            yield at


def find_secrets(text: str | None, hard: float = HARD) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by start and then kind."""
    text = text or ""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in spans)
    ends = [end for _, end in known]
    end = judged = 0  # where the running value and the last secret one end
    for start in _values(text):
        if start < judged:
            continue
        if start >= end:  # values that start in one another end together
            end = _VALUE.match(text, start).end()
            last = start + len(text[start:end].rstrip(_CLOSING))
        # Known forms of one kind never overlap; a value that one of them covers to its end is not reported again.
        at = bisect_left(ends, start + 1)
        covered = any(s < end and e >= last for s, e in known[at : at + 3])
        if not covered and guess_cost(text[start:last]) >= hard:
            spans.append(("credential", start, end))
            judged = end
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def with_secrets(docs: DataFrame, text: str = "text", name: str = "secrets", hard: float = HARD) -> DataFrame:
    """``docs`` with the secrets of column ``text`` as ``name``, an array of ``kind``, ``start``, ``end``; ends are exclusive."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t, hard)] for t in texts], dtype=object)

    return docs.withColumn(name, search(F.col(text)))
