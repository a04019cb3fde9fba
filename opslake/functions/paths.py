"""Helpers for object keys and archive member paths. A segment is a slash-delimited component."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    call_function,
    concat,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from opslake.functions.conditions import any_of, first_matching_case
from opslake.functions.text import empty_to_null, full_match, is_non_empty

MAX_KEY_BYTES = 1024


def file_name(key: Column | str) -> Column:
    """Return the last segment of a key; empty if the key ends with a slash."""
    return substring_index(key, "/", -1)


def extension(key: Column | str) -> Column:
    """Return the lowercase file extension, or null if the file name has no dot."""
    name = file_name(key)
    return when(name.contains("."), lower(substring_index(name, ".", -1)))


def has_extension(key: Column | str, *extensions: str) -> Column:
    """True if the key ends with a dot and one of ``extensions``, ignoring case."""
    return any_of(
        right(key, lit(len(ext) + 1)).rlike(rf"(?i)\.{re.escape(ext)}")
        for ext in extensions
    )


def replace_extension(key: Column | str, new_extension: str) -> Column:
    """Replace the key's extension with ``new_extension``."""
    return concat(regexp_replace(key, r"\.[^./]*\z", ""), lit(f".{new_extension}"))


def replace_prefix(key: Column, old_prefix: str, new_prefix: str) -> Column:
    """Replace a leading ``old_prefix`` with ``new_prefix``, leaving other keys unchanged."""
    new_key = concat(lit(new_prefix), substr(key, lit(len(old_prefix) + 1)))
    return when(key.startswith(old_prefix), new_key).otherwise(key)


def relative_key(base_dir: str, path: Column) -> Column:
    """Convert a file's full path to a key relative to its ancestor ``base_dir``."""
    return substr(path, lit(len(base_dir.rstrip("/")) + 2))


def depth(key: Column) -> Column:
    """Count the slashes in a key."""
    return length(key) - length(replace(key, lit("/")))


def parent_folder(key: Column) -> Column:
    """Return the key up to and including its last slash; empty for a top-level key."""
    return left(key, length(key) - length(file_name(key)))


def enclosing_folders(key: Column) -> Column:
    """Return the empty root prefix and every prefix of the key that ends with a slash."""

    def prefix_at_level(level: Column) -> Column:
        prefix = call_function("substring_index", key, lit("/"), level)
        return when(level == 0, "").otherwise(concat(prefix, lit("/")))

    return transform(sequence(lit(0), depth(key)), prefix_at_level)


def url_decode(text: Column, plus_is_space: bool = True) -> Column:
    """Percent-decode once as UTF-8, leaving malformed escapes unchanged."""
    text = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return F.url_decode(text if plus_is_space else replace(text, lit("+"), lit("%2B")))


def folder_prefix(path: Column) -> Column:
    """Convert a path to a key prefix with a trailing slash; empty for the whole bucket."""
    prefix = when(path.endswith("/"), path).otherwise(concat(path, lit("/")))
    return when(is_non_empty(path), prefix).otherwise("")


def matches_glob(name: Column, pattern: str) -> Column:
    """True if the whole name matches a glob with ``*``, ``?``, ``[set]`` and ``[!set]``."""
    tokens = re.findall(r"\[(?:!.|[^!])[^\]]*\]|\*+|.", pattern, flags=re.DOTALL)
    return full_match(name, "(?s)" + "".join(map(_glob_token_regex, tokens)))


def _glob_token_regex(token: str) -> str:
    def escape_char(character: str) -> str:
        return character if character.isalnum() else rf"\x{{{ord(character):x}}}"

    if token.startswith("*"):
        return ".*"
    if len(token) == 1:
        return "." if token == "?" else escape_char(token)
    negated = token[1] == "!"
    bounds = re.findall("(.)(?:-(.))?", token[1 + negated : -1], flags=re.DOTALL)
    ranges = "".join(
        f"{escape_char(lo)}-{escape_char(hi or lo)}"
        for lo, hi in bounds
        if lo <= (hi or lo)
    )
    if not ranges:
        return "." if negated else "(?!)"
    return f"[^{ranges}]" if negated else f"[{ranges}]"


def has_path_traversal(path: Column) -> Column:
    """True if any path segment is ``..``."""
    return concat(lit("/"), path, lit("/")).contains("/../")


def contained_path(name: Column) -> Column:
    """Drop empty and ``.`` segments from a member name; null on path traversal or an empty result."""
    return when(
        ~has_path_traversal(name), empty_to_null(array_join(_path_segments(name), "/"))
    )


def rewritten_path(name: Column) -> Column:
    """Sanitize a member name: normalize it, then remove every ``..`` and any leading slashes."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent_segments = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent_segments).otherwise(
            concat(acc, array(segment))
        )

    segments = aggregate(
        _path_segments(name), array().cast("array<string>"), resolve_segment
    )
    path = regexp_replace(replace(array_join(segments, "/"), lit("..")), "^/+", "")
    return when(~path.isin("", "."), path)


def key_problem(key: Column) -> Column:
    """Return the validation error for an upload key, or null if the key is valid."""
    return first_matching_case(
        {
            "missing_name": ~is_non_empty(key),
            "nul_character": key.contains("\0"),
            "absolute_path": key.startswith("/"),
            "traversal": has_path_traversal(key)
            | get(_path_segments(key), 0).startswith(".."),
            "too_long": octet_length(key) > MAX_KEY_BYTES,
        }
    )


def _path_segments(path: Column) -> Column:
    return array_remove(array_remove(split(path, "/"), ""), ".")
