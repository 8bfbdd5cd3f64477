"""Expressions for JSON strings and for ``VARIANT`` values, which preserve their JSON type."""

from __future__ import annotations

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"


def parse_with_checksum(json: str, schema: str) -> str:
    """Parse a JSON string as a struct or map, wrapped in an envelope with a checksum for :func:`unwrap_if_valid`.

    Spark's parser stops after the first value and ignores trailing content. Inside the envelope, it
    reaches the checksum only if the string was exactly one value.
    """
    envelope = f"""concat('{{"body":[', {json}, '],"seal":', xxhash64({json}), '}}')"""
    return f"from_json({envelope}, 'body array<{schema}>, seal bigint, fault string', {_STRICT_JSON_OPTIONS})"


def unwrap_if_valid(parsed: str, json: str) -> str:
    """Return the parsed value if the string is exactly one valid JSON object, otherwise null."""
    is_valid = f"{parsed}.fault IS NULL AND {parsed}.seal = xxhash64({json}) AND array_size({parsed}.body) = 1"
    return f"IF({is_valid}, {parsed}.body[0], NULL)"


def json_type(value: str) -> str:
    """Return a variant's JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    type_names = "map('VOI', 'null', 'BOO', 'boolean', 'STR', 'string', 'ARR', 'array', 'OBJ', 'object')"
    return f"coalesce(try_element_at({type_names}, left(schema_of_variant({value}), 3)), 'number')"


def string_value(value: str) -> str:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS STRING), NULL)"
