"""Synthetic labelled sentences for training an initial model when no annotated text is available.

All values are randomly generated, not taken from real people. PII values and hard negatives share
the same neutral context, so only their format and context keywords distinguish them.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from opslake.llm.expressions import literal_table

_SCHEMA = "text string, spans array<struct<start: int, end: int, kind: string>>"
# In a format template, each placeholder is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "~": string.ascii_lowercase,
}
_CONTEXT_TEMPLATES = (
    "{} {}",
    "{} {}",
    "{}: {}",
    "{} is {}",
    '{} = "{}"',
    "{}={}",
    '"{}": "{}"',
)

_ValueGenerator = Callable[[Random], str]


def _format_generator(*templates: str) -> _ValueGenerator:
    def generate(random: Random) -> str:
        return "".join(
            random.choice(_ALPHABETS.get(char, char))
            for char in random.choice(templates)
        )

    return generate


def _card_generator(is_valid: bool) -> _ValueGenerator:
    def generate(random: Random) -> str:
        payload = _format_generator("#" * 15)(random)
        luhn_sum = sum(
            sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(payload)
        )
        digits = (
            f"{payload}{(-luhn_sum + (0 if is_valid else random.randint(1, 9))) % 10}"
        )
        return random.choice(["", "", " ", "-", "."]).join(
            digits[i : i + 4] for i in (0, 4, 8, 12)
        )

    return generate


def _generate_iban(random: Random) -> str:
    country, length = random.choice([("DE", 18), ("FR", 23), ("ES", 20), ("BE", 12)])
    account = _format_generator("#" * length)(random)
    check_digits = (
        98
        - int(account + "".join(str(int(letter, 36)) for letter in country) + "00") % 97
    )
    iban = f"{country}{check_digits:02}{account}"
    return random.choice(["", " "]).join(
        iban[i : i + 4] for i in range(0, len(iban), 4)
    )


_DATE_GENERATOR = _format_generator(
    "19##-0#-1#", "1#.0#.19##", "0#/2#/19##", "20##-0#-2#", "#/#/##"
)
_DIGEST_GENERATOR = _format_generator("%" * 32, "%" * 40, "%" * 64, "&" * 32, "&" * 40)
_NUMBER_GENERATOR = _format_generator(
    *("#" * length for length in range(7, 15)), "### ### ###", "0## #######"
)
_NO_KEYWORDS = ("",)

# Each case is (PII type or None for a negative example, value generator, preceding keywords).
_CASES: Sequence[tuple[str | None, _ValueGenerator, Sequence[str]]] = (
    (
        "email",
        _format_generator(
            "~~~~.~~~~~ [at] ~~~~~~ [dot] ~~~",
            "~~~~##(at)~~~~~.~~",
            "~~~ {at} ~~~~~~~.~~~",
        ),
        ("", "email", "contact"),
    ),
    (
        "ip",
        _format_generator("2001:db8:" + ":".join(["%%%%"] * 6), "2001:db8::%%%:%%%%"),
        ("", "ip", "host"),
    ),
    (
        None,
        _format_generator("1#:3#:0#", "#:##:##", "##:##:##:##"),
        ("", "at", "login"),
    ),
    ("card", _card_generator(True), ("", "", "card", "visa")),
    (
        "card",
        _card_generator(False),
        ("card", "card number", "mastercard", "tarjeta", "carte"),
    ),
    (None, _card_generator(False), ("", "", "", "order", "tracking")),
    (None, _card_generator(True), ("order", "tracking number", "serial")),
    (
        "phone",
        _format_generator("(###) 555-01##", "###-555-01##", "###.555.01##"),
        ("", "phone", "fax"),
    ),
    (
        "phone",
        _format_generator("+1 (###) 555-01##", "+1 ###-555-01##"),
        ("", "", "phone"),
    ),
    (
        "phone",
        _format_generator(
            "0## #######", "0# ## ## ## ##", "### ### ###", "##########", "555-01##"
        ),
        ("phone", "tel", "call me on", "mobile", "Telefon", "teléfono"),
    ),
    (None, _NUMBER_GENERATOR, ("", "", "invoice", "ticket", "total")),
    (
        None,
        _format_generator(
            "978-#-###-#####-#", "19##-20##", "#.##.#.####", "## ## ## ##"
        ),
        ("", "isbn"),
    ),
    (
        None,
        _format_generator("###.###.##.###", "####.######", "1##.##.###.#"),
        ("", "", "version"),
    ),
    (
        None,
        _format_generator("###-#### 3##.##.###.###", "#### ####### ##-###.###"),
        _NO_KEYWORDS,
    ),
    ("iban", _generate_iban, ("", "IBAN", "account")),
    (
        None,
        _format_generator("XZ##^^^^^^^^^^^^", "PO##########", "DE" + "#" * 20),
        ("", "sku", "order"),
    ),
    ("national_id", _format_generator("9##-##-####"), ("", "SSN", "tax id")),
    (
        "national_id",
        _format_generator("9########", "9## ## ####"),
        ("SSN", "social security", "passport"),
    ),
    (
        "birth_date",
        _DATE_GENERATOR,
        ("born", "born on", "date of birth", "DOB", "geboren am", "née le"),
    ),
    (None, _DATE_GENERATOR, ("", "", "released", "updated on")),
    (
        "secret",
        _DIGEST_GENERATOR,
        ("token", "api_key", "SECRET", "access token", "Bearer"),
    ),
    (
        "secret",
        _format_generator("*******#**", "~~~~~~##", "#" + "*" * 31),
        ("password", "pwd", "secret"),
    ),
    (
        "secret",
        _format_generator(
            "AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk_live_#" + "*" * 23
        ),
        _NO_KEYWORDS,
    ),
    (None, _DIGEST_GENERATOR, ("", "commit", "sha256", "checksum", "etag")),
    (
        None,
        _format_generator(
            "~~~~~~##", "~~~-#-~~~~", "~~~/~~~~/v#", "%%%%%%%%-%%%%-%%%%"
        ),
        ("", "name"),
    ),
)


def synthetic_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` for ``fit_pii_model``, deterministic per seed."""
    random = Random(seed)
    rows = (_generate_example(random, *_CASES[i % len(_CASES)]) for i in range(count))
    return literal_table(spark, rows, _SCHEMA)


def _generate_example(
    random: Random,
    kind: str | None,
    generate_value: _ValueGenerator,
    keywords: Sequence[str],
) -> tuple[str, list[dict]]:
    value = generate_value(random)
    keyword = random.choice(keywords)
    phrase = (
        random.choice(_CONTEXT_TEMPLATES).format(keyword, value) if keyword else value
    )
    prefix = _format_generator("", "~~~ ~~~~~ ", "~~~~~~ ~~ ~~~~. ", "| ~~~~ | ")(
        random
    )
    text = (
        prefix
        + phrase
        + _format_generator("", ".", " ~~~ ~~~~~~", ", ~~~~", "\n~~~~~")(random)
    )
    start = text.rindex(value)
    return text, (
        [{"start": start, "end": start + len(value), "kind": kind}] if kind else []
    )
