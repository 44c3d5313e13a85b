"""JSON helpers for message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_text(c) -> Column:
    """Binary payload as text; null when it is null or not valid UTF-8."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_validate_utf8(c.cast("string"))


def is_json(text) -> Column:
    """True when the whole text is one JSON value of any kind.

    Spark's JSON functions stop at the end of the first value, so the text is
    read as the only item of an array and the only field of an object, where
    anything behind the value breaks the syntax.
    """
    text = F.col(text) if isinstance(text, str) else text
    field = F.concat(F.lit('{"v":'), text, F.lit("}"))
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (F.size(F.json_object_keys(field)) == 1)
    strict = F.from_json(field, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    return F.coalesce(alone & strict, F.lit(False))


def is_json_object(text) -> Column:
    """True when the whole text is one JSON object (false for arrays, scalars and broken JSON)."""
    text = F.col(text) if isinstance(text, str) else text
    return is_json(text) & F.json_object_keys(text).isNotNull()


def numeric_text(text_field) -> Column:
    """A JSON number or numeric string, read as double; null for anything else, also for ``NaN`` or ``12d``."""
    c = F.col(text_field) if isinstance(text_field, str) else text_field
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
NUMBERS_ONLY = {"allowNonNumericNumbers": "false"}       # "NaN" and "Infinity" are texts, not numbers
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def variant_of(text) -> Column:
    """The text parsed as a VARIANT (null when it is not valid JSON)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(text)


def json_kind(v: Column, path: str) -> Column:
    """Type name of the JSON value at ``path`` of a variant ('STRING', 'BIGINT', ...; null if missing)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def string_at(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(json_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def integer_at(v: Column, path: str) -> Column:
    """The value at ``path`` when it is an integral JSON number, else null."""
    return F.when(json_kind(v, path).isin(INTEGER_KINDS), F.try_variant_get(v, path, "long"))
