"""Text helpers that Spark's built-ins do not cover."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc_lower(s: pd.Series) -> pd.Series:
    import unicodedata

    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x).lower(), na_action="ignore")


def nfc_lower(col: Column | str) -> Column:
    """Unicode NFC normalisation, then lower case (accents stay significant).

    Spark has no Unicode normaliser, so this is an Arrow-batched pandas UDF;
    callers apply it after aggregation has shrunk the data where they can.
    """
    return _nfc_lower(F.col(col) if isinstance(col, str) else col)


@F.pandas_udf(T.StringType())
def _without_accents(s: pd.Series) -> pd.Series:
    import unicodedata

    def plain(text: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))

    return s.map(plain, na_action="ignore")


def without_accents(col: Column | str) -> Column:
    """The text decomposed (Unicode NFD), with its combining marks dropped."""
    return _without_accents(F.col(col) if isinstance(col, str) else col)
