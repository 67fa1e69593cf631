"""Typed access to the semi-structured JSON payload of a message."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTERS = ("views", "forwards")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomly generated so that input data cannot collide with or spoof it.
_SENTINEL = f"k{uuid.uuid4().hex}"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FRACTIONAL_NUMBER = r"-?\d++(?=[.eE])[-+.eE\d]++"
# Matches the start of a numeric value that may exceed a double's precision or range.
_LONG_NUMBER = r"[:,\[]\s*+-?(?=\d++[.eE])(?:[\d.]{17}|[\d.]++[eE][-+]?\d{3})"


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse text as exactly one JSON value of ``data_type``, returning null for anything else.

    On its own, ``from_json`` ignores trailing text, keeps partial results and accepts an object as
    a single-element array. To prevent this, the text is wrapped as a map entry under a sentinel
    field name, and the map's only other entry must be the sentinel key appended after it.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"value":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    schema = f"{_SENTINEL} map<string, {data_type}>, corrupt string"

    def unwrap(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed[_SENTINEL]) == F.lit(["value", _SENTINEL])
        return F.when(
            has_expected_keys & parsed.corrupt.isNull(), parsed[_SENTINEL]["value"]
        )

    return F.transform(
        F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def extract_top_level_fields(raw_data: Column | str, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a JSON object as a struct of strings, leaving nested values as JSON."""
    return parse_json_strict(
        raw_data, f"struct<{', '.join(f'{key}: string' for key in keys)}>"
    )


def has_long_number(json_text: Column) -> Column:
    return json_text.rlike(_LONG_NUMBER)


def quote_fractional_numbers(json_text: Column) -> Column:
    """Quote numbers that Spark would parse as doubles, prefixing each with the sentinel."""
    prefix_pattern = rf'\G((?:{_JSON_STRING}|(?!{_FRACTIONAL_NUMBER})[^"])*+)'
    return F.regexp_replace(
        json_text, f"{prefix_pattern}({_FRACTIONAL_NUMBER})", f'$1"{_SENTINEL}$2"'
    )


def unquote_fractions(json_text: Column) -> Column:
    return F.regexp_replace(json_text, f'"?{_SENTINEL}([^"]*)"?', "$1")


def is_invalid_counter(text: Column) -> Column:
    """Return true if a counter is non-null but not a 32-bit integer, e.g. ``17.5`` or ``1.2K``."""
    return text.isNotNull() & text.try_cast("int").isNull()


def json_int(raw_data: Column | str, counter: str) -> Column:
    """Extract a quoted or unquoted payload counter as a 32-bit integer, or null if invalid."""
    return cast_counter(extract_top_level_fields(raw_data, [counter]), counter)


def cast_counter(fields: Column, counter: str, strict: bool = False) -> Column:
    """Cast a field from ``extract_top_level_fields`` to a 32-bit integer.

    Invalid values become null, or raise an error if ``strict`` is set.
    """
    text = fields[counter]
    if not strict:
        return text.try_cast("int")
    error_message = F.concat(F.lit(f"{counter} is not a 32-bit integer: "), text)
    return F.when(is_invalid_counter(text), F.raise_error(error_message)).otherwise(
        text.try_cast("int")
    )


def is_present(value: Column) -> Column:
    """Return true if a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def variant_as_exact_type(value: Column, sql_type: str) -> Column:
    """Cast a variant if its type matches exactly, otherwise return null.

    For example, ``"7"`` and ``7.5`` are not coerced to bigint.
    """
    return F.when(
        F.schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    json_types = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_lookup = F.map_from_arrays(
        F.lit(list(json_types)), F.lit(list(json_types.values()))
    )
    return F.coalesce(F.try_element_at(type_lookup, variant_type), F.lit("number"))


def serialize_payload(payload: Column) -> Column:
    """Serialize a variant to JSON, using ``{}`` for SQL null and ``null`` for JSON null."""
    return F.coalesce(F.to_json(payload), F.lit("{}"))


def json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def with_nested_json(json_text: Column, key: str, value: Column | str) -> Column:
    """Prepend ``key`` with a JSON ``value`` to a non-empty JSON object, without parsing either."""
    return F.concat(
        F.lit(f'{{"{key}":'), value, F.lit(","), F.substr(json_text, F.lit(2))
    )
