"""Token counts of whole texts.

Texts reach the tokenizer in batches of about equal bytes, cut at spaces where
no token can span the cut; only the counts come back.

Defined results for unusual rows: a null text counts as empty, with 0 tokens;
repeated rows are counted each; an empty table gives an empty result.  Other
columns are passed through untouched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.pieces import byte_batches, piece_encoder


def with_token_count(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of column ``text`` as the long column ``name``.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file that every executor has.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = piece_encoder(tokenizer)
        return pd.Series(np.concatenate([np.zeros(0, np.int64), *map(encoder.lengths, byte_batches(texts))]))

    return docs.withColumn(name, count(F.col(text)))
