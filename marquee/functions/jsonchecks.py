"""Strict JSON checks on payload text, built on Spark's variant type.

``try_parse_json`` rejects single quotes, cut-off text, leading zeros, NaN,
raw control characters and duplicate keys, but it stops reading after the
first complete value, so ``{"a":1} junk`` would pass. ``enclosed`` therefore
parses the payload inside an array, before a number known beforehand: only if
that number comes right after it was the payload one whole value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def enclosed(value: str | Column) -> Column:
    """The payload parsed inside an array, before a number known beforehand; null when it
    is not strict JSON. The other functions take this as ``parsed``."""
    text = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_object(parsed: Column, value: str | Column) -> Column:
    """Whether the payload is one JSON object and nothing else."""
    text = F.col(value) if isinstance(value, str) else value
    is_whole = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return is_whole & F.schema_of_variant(F.variant_get(parsed, "$[0]", "variant")).startswith("OBJECT")


def has_fields(parsed: Column, value: str, well_typed: Column) -> Column:
    """Whether the payload is one JSON object whose fields pass ``well_typed``. Only objects
    have fields, so this need not look at its type."""
    return (F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(value)) & well_typed


def field(parsed: Column, name: str) -> Column:
    """The field as a variant; SQL null when absent, variant null for JSON null."""
    return F.variant_get(parsed, f"$[0].{name}", "variant")


def field_as(parsed: Column, name: str, kind: str) -> Column:
    """The field's value as a Spark type, null where it has none."""
    return F.try_variant_get(parsed, f"$[0].{name}", kind)


def json_type(parsed: Column, name: str) -> Column:
    """Spark's type name for a field value: BIGINT, DECIMAL(p,s), DOUBLE,
    STRING, BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(field(parsed, name))


def is_json_integer(parsed: Column, name: str) -> Column:
    """An integer literal without fraction or exponent that fits 64 bits."""
    return json_type(parsed, name) == F.lit("BIGINT")


def is_json_string(parsed: Column, name: str) -> Column:
    return json_type(parsed, name) == F.lit("STRING")


def is_json_number(parsed: Column, name: str) -> Column:
    t = json_type(parsed, name)
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
