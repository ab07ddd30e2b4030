"""Strict JSON reading with Spark's VARIANT type, inside the JVM.

``try_parse_json`` rejects single quotes, NaN, leading zeros, duplicate keys and
truncated text, but it stops after the first complete value and ignores what
follows, so '{"a":1} and more' would pass.  :func:`strict_json` closes that gap
by parsing the text as the first element of a two-element array whose second
element is a fixed marker string: trailing text then either breaks the parse,
adds elements, or closes the array early, and in each case the marker is not
found at position 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker appended after the text; contains a control character that strict
# JSON text can only carry in escaped form.
_MARKER = "\u0001enrichkit-end"
# A string that holds a decimal number, such as '-23.5502784' or '-27'.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def strict_json(col: Column | str) -> Column:
    """The text as a VARIANT if it is exactly one strict JSON value, else NULL.

    Surrounding white space is allowed, as JSON allows it.  A JSON ``null``
    gives a VARIANT null, which is not a SQL NULL.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _c(col), F.lit('\n,"' + _MARKER.replace("\u0001", "\\u0001") + '"]')))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    ok = (F.size(items) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_MARKER))
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


# Leading word of schema_of_variant's answer -> JSON type name.
_TYPE_NAMES = {
    "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null",
    "TINYINT": "number", "SMALLINT": "number", "INT": "number", "BIGINT": "number",
    "FLOAT": "number", "DOUBLE": "number", "DECIMAL": "number",
}


def json_type(v: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null' of a VARIANT; NULL for NULL.

    The schema is computed once and its leading word looked up in a literal
    map, instead of testing the schema text branch by branch.
    """
    names = F.create_map(*[F.lit(x) for kv in _TYPE_NAMES.items() for x in kv])
    word = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    return F.when(v.isNotNull(), F.coalesce(F.element_at(names, word), F.lit("other")))


def is_falsy(v: Column, t: Column | None = None) -> Column:
    """True for JSON null, false, 0, "", {} and [] -- an empty answer.

    ``t`` is ``json_type(v)`` when the caller has already computed it.
    """
    t = json_type(v) if t is None else t
    return (
        (t == "null")
        | ((t == "boolean") & ~F.try_variant_get(v, "$", "boolean"))
        | ((t == "number") & (F.try_variant_get(v, "$", "double") == 0))
        | ((t == "string") & (F.try_variant_get(v, "$", "string") == ""))
        | ((t == "object") & (F.schema_of_variant(v) == "OBJECT<>"))
        | ((t == "array") & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0))
    )


def field(v: Column, key: str) -> Column:
    """Member ``key`` of a JSON object (exact, case-sensitive) as a VARIANT."""
    return F.try_variant_get(v, "$." + key if key.isidentifier() else f"$['{key}']", "variant")


def number_or_decimal_text(f: Column) -> Column:
    """A JSON number, or a JSON string holding a decimal number, as DOUBLE; else NULL."""
    t = json_type(f)
    text = F.try_variant_get(f, "$", "string")
    return (
        F.when(t == "number", F.try_variant_get(f, "$", "double"))
        .when((t == "string") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    )


def text_or_json(f: Column) -> Column:
    """A JSON string as is; NULL for a missing member or JSON null; other values as compact JSON text.

    One serialisation decides the case: compact JSON of a string starts
    with a quote, of a null is ``null``.
    """
    j = F.to_json(f)
    return (
        F.when(f.isNull() | (j == "null"), F.lit(None).cast("string"))
        .when(F.startswith(j, F.lit('"')), F.try_variant_get(f, "$", "string"))
        .otherwise(j)
    )
