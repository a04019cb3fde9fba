"""Groups error messages into templates by masking their variable tokens.

Tokens that look variable (IDs, quoted names, paths, hosts, numbers) are masked by regex. A plain
word is masked when several log lines differ only in that word. Indented stack trace lines depend on
the caller rather than the error, so messages with traces are counted but the traces do not affect
grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    md5,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from opslake.execution import checkpoint
from opslake.functions.delimited import joined_lines
from opslake.functions.times import utc_date
from opslake.operators.joins import join_lookup
from opslake.operators.logs import FUNCTION_GROUPS, has_error_tag, filter_log_groups

_STACK_TRACE_PATTERN = r"\r?\n[ \t][^\n]*+"

# Applied in order. The second pattern strips the request ID that a runtime prepends to a line.
_MASKS = [
    (_STACK_TRACE_PATTERN, ""),
    (r"\A(?:[^\s\[]++\t)++(?=\[ERROR\])", ""),
    (r"""(?<!\w)(?:'[^'\n]*+'|"[^"\n]*+")""", "<text>"),
    (r"(?<!\S)[^\s/]*+/\S++", "<path>"),
    (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}\b", "<address>"),
    (
        r"(?<![\w-])(?=[\p{XDigit}-]{8})(?=[a-fA-F-]*+\d)(?!\d++(?![\w-]))[\p{XDigit}-]++(?!\w)",
        "<id>",
    ),
    (r"(?U)(?<![\w.-])\p{L}[\w-]*+(?:\.[\w-]++)++", "<name>"),
    (r"(?U)(?<![\w.])-?\d++(?:\.\d++)?", "<number>"),
]
_WORD_MASK = "<word>"
_MIN_WORDS = 3


def mask_patterns(message: Column) -> Column:
    """Replace each token that looks variable with a placeholder for its type."""
    for pattern, mask in _MASKS:
        message = regexp_replace(message, pattern, mask)
    return message


def count_templates(log_lines: DataFrame, min_variants: int = 3) -> DataFrame:
    """Count distinct error lines per function, day and ``template``, with an example line ID.

    A word is treated as variable once ``min_variants`` distinct words appear in its position in
    otherwise identical lines.
    """
    errors = filter_log_groups(
        log_lines.filter(has_error_tag()), FUNCTION_GROUPS, "function_name"
    )
    masked_message = mask_patterns(col("message")).alias("shape")
    has_stack_trace = col("message").rlike(_STACK_TRACE_PATTERN).alias("is_traced")
    counts = checkpoint(
        errors.select(
            "line_id", "function_name", "logged_at", masked_message, has_stack_trace
        )
        .distinct()
        .groupBy("function_name", utc_date("logged_at").alias("log_date"), "shape")
        .agg(
            count("*").alias("lines"),
            count_if("is_traced").alias("traced"),
            F.min(struct("logged_at", "line_id")).alias("first"),
        )
    )
    templates = _derive_templates(counts.select("shape").distinct(), min_variants)
    keyed_counts = counts.withColumn("shape_id", md5("shape")).drop("shape")
    return (
        join_lookup(keyed_counts, templates, ["shape_id"])
        .groupBy("function_name", "log_date", "template")
        .agg(
            F.sum("lines").alias("error_lines"),
            F.sum("traced").alias("lines_with_trace"),
            F.min("first")["logged_at"].alias("first_seen_at"),
            F.min("first")["line_id"].alias("example_line_id"),
        )
    )


def _derive_templates(masked_messages: DataFrame, min_variants: int) -> DataFrame:
    """Derive a ``template`` from each regex-masked ``shape`` by also masking its variable words."""
    text_lines = masked_messages.select(
        md5("shape").alias("shape_id"),
        posexplode(split("shape", "\n")).alias("line_no", "line"),
    ).withColumn("words", split("line", " "))
    # A line's hash is the XOR of its (word, position) hashes, so one more XOR excludes a word.
    word_hashes = transform("words", lambda word, word_no: xxhash64(word, word_no))
    line_hash = aggregate(
        word_hashes, lit(0).cast("long"), lambda acc, h: acc.bitwiseXOR(h)
    )
    has_context = size(array_remove("words", "")) >= _MIN_WORDS
    words = (
        text_lines.withColumn("line_hash", when(has_context, line_hash))
        .select(
            "shape_id",
            "line_no",
            "line_hash",
            posexplode("words").alias("word_no", "word"),
        )
        .withColumn("context", col("line_hash").bitwiseXOR(xxhash64("word", "word_no")))
    )
    variants = (
        words.dropna().groupBy("context").agg(count_distinct("word").alias("variants"))
    )
    words_with_variants = join_lookup(
        words, variants.filter(col("variants") >= min_variants), ["context"], "left"
    )
    word = when(col("variants").isNull(), col("word")).otherwise(_WORD_MASK)
    separator = (
        when(col("word_no") > 0, " ").when(col("line_no") > 0, "\n").otherwise("")
    )
    template = joined_lines(struct("line_no", "word_no"), concat(separator, word))
    return words_with_variants.groupBy("shape_id").agg(template.alias("template"))
