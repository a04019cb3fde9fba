"""Regex patterns that find candidate PII spans, and the features used to classify them.

All patterns are possessive and start at the boundary of a character run, so they match in linear
time and cannot overflow the stack on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from opslake.llm.expressions import exclusive_scan, let

# Spans with the same start offset are sorted in this order.
PII_TYPES = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "national_id",
    "birth_date",
    "secret",
)

_CONTEXT_CHARS = 40
# Keywords that indicate the PII type when they precede a span.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|reach",
    "ip": "ip|ipv6|address|host|client|login",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|telefon|téléphone|teléfono|mobile|cell|fax|call",
    "iban": "iban|account|konto|compte|cuenta|transfer",
    "national_id": "ssn|social security|tax id|national id|passport",
    "birth_date": "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    "secret": "token|secret|password|passwd|pwd|key|apikey|bearer|credentials?",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|version|build|serial|tracking|sku|total|ticket|released|updated|"
    "commit|sha|sha1|sha256|md5|checksum|hash|digest|uuid"
)


@dataclass(frozen=True)
class _Pattern:
    """A PII regex. ``marker`` is a cheaper prefilter that must match whenever ``regex`` does."""

    kind: str
    regex: str
    marker: str = "[0-9]"
    check: Callable[[Column], Column] | None = None

    def matches(self, text: Column) -> Column:
        """Return the leftmost non-overlapping matches with their offsets and surrounding context."""

        def locate_matches(values: Column, gaps: Column) -> Column:
            def build_match(offset: Column, i: Column) -> Column:
                start = offset + length(gaps[i])
                return struct(
                    start.alias("start"),
                    (start + length(values[i])).alias("end"),
                    lit(self.kind).alias("kind"),
                    values[i].alias("value"),
                    right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
                )

            segment_lengths = transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            )
            return transform(
                exclusive_scan(segment_lengths, lambda a, b: a + b), build_match
            )

        def locate_if_nonempty(values: Column) -> Column:
            gaps = split(text, self.regex)
            return when(
                size(values) > 0, let(gaps, lambda gaps: locate_matches(values, gaps))
            )

        values = regexp_extract_all(text, lit(self.regex), 0)
        spans = coalesce(
            when(text.rlike(self.marker), let(values, locate_if_nonempty)), array()
        )
        return (
            F.filter(spans, lambda match: self.check(match["value"]))
            if self.check
            else spans
        )


def _keep_chars(value: Column, char_class: str) -> Column:
    return regexp_replace(value, f"[^{char_class}]+", "")


def _digit_count(value: Column) -> Column:
    return length(_keep_chars(value, "0-9"))


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    weighted_digits = transform(
        split(reverse(_keep_chars(value, "0-9")), ""),
        lambda digit, i: when(i % 2 == 0, digit).otherwise(
            translate(digit, "0123456789", "0246813579")
        ),
    )
    checksum = aggregate(
        weighted_digits, lit(0), lambda acc, digit: acc + digit.cast("int")
    )
    return when(_digit_count(value).between(12, 19), checksum % 10 == 0).otherwise(
        False
    )


def _is_valid_iban(value: Column) -> Column:
    """Validate the IBAN checksum: 1 modulo 97 after moving the first four characters to the end."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rearranged = regexp_replace(_keep_chars(value, "A-Z0-9"), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_remainder) == 1


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_GROUPED_PHONE = (
    r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
)
_AT = r"[\[({](?i:at)[\])}]"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?|\.)"

_STRICT_PATTERNS = (
    _Pattern(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    _Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_is_valid_ipv4),
    _Pattern("card", r"[0-9](?:[\x20-]?[0-9])++", check=_is_valid_card),
    _Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=lambda value: _digit_count(value).between(9, 15),
    ),
)
_LOOSE_PATTERNS = (
    _Pattern(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?{_AT} ?[\w-]++(?:{_DOT}[\w-]++)++",
        _AT,
    ),
    _Pattern("ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+", ":"),
    _Pattern("card", r"[0-9](?:[ .-]?[0-9]){11,}+"),
    _Pattern("card", r"(?<![0-9])[0-9]{13,19}+(?![0-9])"),
    _Pattern("phone", r"\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"),
    _Pattern("phone", f"(?<![0-9]){_GROUPED_PHONE}(?![0-9])"),
    _Pattern("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?+"),
    _Pattern("national_id", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    _Pattern("birth_date", r"(?<![0-9])[0-9]{1,4}+[./-][0-9]{1,2}+[./-][0-9]{2,4}+"),
    _Pattern("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{8,}+={0,2}"),
)
# Texts that contain none of these characters are skipped after a single scan.
PREFILTER_PATTERN = r"[0-9@:\[({]"


def find_strict_spans(text: Column) -> Column:
    """Return the strict pattern matches that pass validation."""
    return concat(*(pattern.matches(text) for pattern in _STRICT_PATTERNS))


def find_candidate_spans(text: Column) -> Column:
    """Return the loose pattern matches as ``start``, ``end``, ``kind`` and integer ``features``."""

    def build_candidate(match: Column) -> Column:
        span_fields = [match[name].alias(name) for name in ("start", "end", "kind")]
        return struct(*span_fields, _extract_features(match).alias("features"))

    return transform(
        concat(*(pattern.matches(text) for pattern in _LOOSE_PATTERNS)), build_candidate
    )


def _extract_features(match: Column) -> Column:
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )
    has_type_keyword = lit(False)
    for pii_type, keywords in _CONTEXT_KEYWORDS.items():
        has_type_keyword |= (kind == pii_type) & before.rlike(
            _keyword_pattern(keywords)
        )
    format_features = [
        *(kind == pii_type for pii_type in PII_TYPES),
        length(value),
        _digit_count(value),
        *(
            length(_keep_chars(value, char_class))
            for char_class in ("a-z", "A-Z", " ().:/-")
        ),
        size(array_distinct(split(value, ""))),
        regexp_count(value, lit("[0-9][A-Za-z]")),
        when(kind == "iban", _is_valid_iban(value)).otherwise(
            (kind == "card") & _is_valid_card(value)
        ),
        value.rlike(r"^\p{XDigit}++$"),
        value.rlike(f"^{_GROUPED_PHONE}$"),
        value.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
        value.rlike(r"^(AKIA|ghp_|sk_live_|xox[bp]-)"),
    ]
    context_features = [
        has_type_keyword,
        before.rlike(_keyword_pattern(_NON_PII_KEYWORDS)),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"""["']\z""") & after.rlike(r"""^["']"""),
        before.rlike(r"[\w-]\z") | after.rlike(r"^[\w-]"),
    ]
    return array(
        *(feature.cast("int") for feature in format_features + context_features)
    )


def _keyword_pattern(keywords: str) -> str:
    """Build a regex for text that ends with one of ``keywords`` followed by at most two words."""
    return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
