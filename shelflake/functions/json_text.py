"""Strict parsing of untrusted JSON.

``from_json`` ignores trailing text and returns partial results for malformed input. To detect both,
each document is wrapped in an envelope as the first element of an array, and is accepted only if
the second element is a sentinel. The array and the sentinel use a secret random key, so a document
can neither close the array early nor spoof the sentinel.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, StructType

_SENTINEL = f"seal_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NAME_STRING_OR_NUMBER = (
    rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")|(\d)[\d.eE+-]++'
)


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value.cast("string"))


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON object. Never returns null."""
    return _read(text, StructType(), forgive=lit(False)).isNotNull()


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct, with null for missing fields and type mismatches.

    Returns null unless the text is a well-formed object. Valid records are parsed once. Only those
    flagged as corrupt are parsed again, to distinguish type mismatches from syntax errors.
    """
    return _read(text, schema, forgive=is_json_object(text))


def json_shape(text: Column) -> Column:
    """Normalize well-formed JSON: keep keys, blank out strings and truncate numbers to a digit."""
    return regexp_replace(text, _NAME_STRING_OR_NUMBER, "$1$2$3$4")


def field_types(shape: Column) -> Column:
    """Return a :func:`json_shape`'s top-level ``(field_name, json_type)`` pairs in source order."""

    def infer_type(field: Column) -> Column:
        first_char = substring(field.value, 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "", "string")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(field.key.alias("field_name"), json_type.alias("json_type"))

    return transform(
        map_entries(from_json(shape, "map<string,string>", _STRICT_JSON_OPTIONS)),
        infer_type,
    )


def _read(text: Column, schema: StructType, forgive: Column) -> Column:
    """Parse a single JSON object. Corrupt records return null unless ``forgive`` is true."""
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    element_schema = StructType([*schema]).add(_SENTINEL, "boolean")
    root_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(element_schema))
        .add("complaint", "string")
    )
    parsed = from_json(
        envelope,
        root_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "complaint"},
    )

    def unwrap(result: Column) -> Column:
        document = get(result[_SENTINEL], 0)
        next_element = get(result[_SENTINEL], 1)
        is_valid = next_element[_SENTINEL] & (result.complaint.isNull() | forgive)
        return when(
            is_valid, document.dropFields(_SENTINEL) if schema.names else document
        )

    # Bind the result to a lambda variable so from_json runs once, not once per reference.
    return transform(array(parsed), unwrap)[0]
