"""String helpers for identifiers, ETags, numbers and previews."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    explode,
    lit,
    make_valid_utf8,
    regexp_replace,
    sequence,
    transform,
    when,
)

from opslake.functions.conditions import holds

# Valid table and column names.
IDENTIFIER_PATTERN = "[A-Za-z_][A-Za-z0-9_]{0,63}"

_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def full_match(text: Column, pattern: str) -> Column:
    """True if the entire string matches; unlike ``$``, this does not ignore a trailing newline."""
    return holds(text.rlike(rf"\A(?:{pattern})\z"))


def is_identifier(text: Column) -> Column:
    """True if the string is safe to use as a table or column name."""
    return full_match(text, IDENTIFIER_PATTERN)


def require_identifier(name: str) -> str:
    """Return ``name``, or raise ``ValueError`` if it is not safe as a table or column name."""
    if not re.fullmatch(IDENTIFIER_PATTERN, name):
        raise ValueError(f"not a valid identifier: {name!r}")
    return name


def is_non_empty(text: Column) -> Column:
    """True if the string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def unquote_etag(etag: Column | str) -> Column:
    """Strip the double quotes that object stores put around an ETag."""
    return btrim(etag, lit('"'))


def number_text(number: Column) -> Column:
    """Format an integer or decimal for JSON, without trailing fractional zeros or a bare point."""
    return regexp_replace(number.cast("string"), r"(\.\d*[1-9])0+\z|\.0+\z", "$1")


def lenient_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subpart with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def explode_ngrams(text: Column, length: Column) -> Column:
    """Explode a string into its distinct character n-grams of the given length."""
    positions = when(
        F.length(text) >= length, sequence(lit(1), F.length(text) - length + 1)
    )
    return explode(
        array_distinct(transform(positions, lambda pos: text.substr(pos, length)))
    )
