"""Strict parsing of JSON objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    transform,
    when,
    xxhash64,
)

from gablemark.functions.sql import quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "_end_of_text"


def _struct_ddl(keys: Sequence[str], sql_type: str) -> str:
    return "struct<" + ", ".join(f"{quoted(key)}: {sql_type}" for key in keys) + ">"


def parse_string_fields(text: Column, keys: Sequence[str]) -> Column:
    """Parse top-level ``keys`` into a struct of strings; null unless ``text`` is one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and followed by a sentinel containing its checksum. The parser reaches the sentinel
    only if the object is complete and has no trailing content.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_KEY}":"'), checksum, lit('"}]')
    )
    parsed = from_json(
        wrapped,
        f"array<{_struct_ddl([*keys, _SENTINEL_KEY], 'string')}>",
        _STRICT_JSON_OPTIONS,
    )
    validated = transform(
        array(parsed),
        lambda pair: when(get(pair, 1)[_SENTINEL_KEY] == checksum, get(pair, 0)),
    )
    return get(validated, 0)


def parse_numeric_fields(text: Column, keys: Sequence[str]) -> Column:
    """Parse top-level ``keys`` into a struct of doubles. Non-numeric values become null."""
    return from_json(text, _struct_ddl(keys, "double"), _STRICT_JSON_OPTIONS)
