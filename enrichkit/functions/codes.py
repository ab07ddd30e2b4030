"""Normalisation of postal codes before they are used as join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_only(col: Column | str) -> Column:
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"[^0-9]", "")


def cep_norm(col: Column | str) -> Column:
    """A Brazilian CEP with every non-digit removed, NULL unless 8 digits remain.

    '13401-843', '13.401-843' and ' 13401843 ' all become '13401843'; a code
    that lost its leading zero has 7 digits and is rejected rather than guessed.
    """
    d = digits_only(col)
    return F.when(F.length(d) == 8, d)


def mx_code(col: Column | str) -> Column:
    """A Mexican postal code, trimmed, NULL unless exactly 5 ASCII digits."""
    t = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(t.rlike(r"^[0-9]{5}$"), t)


def cpf_digits(col: Column | str) -> Column:
    """A CPF with every non-digit removed, NULL unless 11 digits remain."""
    d = digits_only(col)
    return F.when(F.length(d) == 11, d)


def coord_e7(col: Column | str) -> Column:
    """Degrees times 10^7 rounded half away from zero, as BIGINT.

    Places are matched on this key rather than on raw doubles, so that
    -23.5502784 typed in two systems finds the same row.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(10_000_000.0)).cast("bigint")
