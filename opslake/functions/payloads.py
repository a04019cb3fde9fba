"""Strict JSON payload parsing that distinguishes absent, null and wrongly typed fields."""

from __future__ import annotations

import json
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    when,
)

from opslake.functions.conditions import holds
from opslake.functions.names import column_named
from opslake.functions.text import full_match

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = secrets.token_hex(8)
_DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

JSON_OBJECT_TYPE = "map<string,variant>"


def parse_json(text: Column, schema: str = JSON_OBJECT_TYPE) -> Column:
    """Parse the text as exactly one JSON value with the given schema; null if invalid.

    For duplicate keys at any depth, the last value is used. Spark allows this only with a config
    setting, which ``build_session`` and ``prepare_session`` apply.

    Spark's parsers stop after the first value and ignore trailing content. To reject it, the text
    is wrapped as the first field of an object whose second key is an unguessable sentinel.
    """
    wrapped = concat(lit('{"value":'), text, lit(f',"{_END_SENTINEL}":null}}'))
    value_type = "variant" if schema == JSON_OBJECT_TYPE else schema
    parsed = from_json(wrapped, f"map<string,{value_type}>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        array(parsed), lambda obj: map_keys(obj) == lit(["value", _END_SENTINEL])
    )
    return get(validated, 0)["value"].try_cast(schema)


def with_parsed_json(
    df: DataFrame, name: str, text: Column, schema: str = JSON_OBJECT_TYPE
) -> DataFrame:
    """Add ``parse_json(text)`` as a column that is computed once per row.

    Uses a generator because the optimizer would inline a plain projection into downstream filters.
    """
    return df.withColumn(name, explode(array(parse_json(text, schema))))


def is_missing(member: Column) -> Column:
    """True if the field is absent or JSON null."""
    return member.isNull() | is_variant_null(member)


def is_string(member: Column) -> Column:
    """True if the field is a JSON string."""
    return holds(schema_of_variant(member) == "STRING")


def as_string(member: Column) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return when(is_string(member), member.cast("string"))


def as_string_array(member: Column) -> Column:
    """Return the string elements of a JSON array, or null if the field is not an array."""
    return F.filter(member.try_cast("array<variant>"), is_string).cast("array<string>")


def integer_text(member: Column, quoted: str | None = None) -> Column:
    """Return the text of a JSON integer, or of a string that matches the regex ``quoted``."""
    # Integers beyond 64 bits parse as decimals; lower-precision ones come from literals like 60.0.
    is_valid = schema_of_variant(member).rlike(r"\A(BIGINT|DECIMAL\((19|[23]\d),0\))")
    text = member.cast("string")
    if quoted:
        is_valid |= is_string(member) & full_match(text, quoted)
    return when(is_valid, text)


def as_number(member: Column) -> Column:
    """Cast a JSON number or decimal string to a finite double; null for anything else."""
    text = member.cast("string")
    number = text.try_cast("double")
    return when(
        full_match(text, _DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def to_json_object(*columns: Column | str, **fields: Column) -> Column:
    """Serialize the given columns and named expressions to a JSON object, omitting nulls."""
    aliased_cols = [value.alias(name) for name, value in fields.items()]
    return to_json(
        struct(*columns, *aliased_cols), {"ignoreNullFields": "true", "timeZone": "UTC"}
    )


def to_readable_json(column_names: Sequence[str]) -> Column:
    """Serialize columns to a JSON object, keeping nulls and adding a space after each separator."""

    def serialize_value(value: Column) -> Column:
        json_array = to_json(
            array(value), {"ignoreNullFields": "false", "timeZone": "UTC"}
        )
        return substring(json_array, 2, length(json_array) - 2)

    keys = [lit(f"{json.dumps(name, ensure_ascii=False)}: ") for name in column_names]
    fields = [
        concat(key, serialize_value(column_named(name)))
        for key, name in zip(keys, column_names)
    ]
    return lowercase_unicode_escapes(
        concat(lit("{"), concat_ws(", ", *fields), lit("}"))
    )


def lowercase_unicode_escapes(text: Column) -> Column:
    """Lowercase the hex digits of escaped control characters in Spark's JSON output."""
    lowercased = text
    for digit in "ABCDEF":
        escape_pattern = rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}"
        lowercased = regexp_replace(lowercased, escape_pattern, f"$1{digit.lower()}")
    return when(text.contains(r"\u00"), lowercased).otherwise(text)
