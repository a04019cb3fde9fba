"""Detects each file's license from its text, falling back to the nearest ancestor license file.

Passages are matched to templates by the cosine similarity of sparse TF-IDF vectors over unigrams
and bigrams, using only the DataFrame API. Only distinct passages are scored, and a passage is
pruned only if its terms prove that it cannot match any template.

Licenses in one family differ by a word or a digit, which barely affects the similarity. A passage
must therefore also match its template's *qualifiers*: the version, and conditions such as "no
derivatives".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from opslake.llm.expressions import let
from opslake.llm.frames import block_count, stored
from opslake.llm.license_templates import PROPRIETARY, UNKNOWN
from opslake.operators.joins import Lookup, join_lookup

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[sc]e|copying|copyright)([-._][^/]*)?\z"
_COMMENT_HEADER_PATTERN = (
    r"\A(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:#|//|--|;)[^\n]*+))++"
)
_PARAGRAPH_END_PATTERN = r"\n[ \t\r]*+\n"
_SENTENCE_END_PATTERN = r"\n|(?<=[a-z0-9][.!]) ++(?=[A-Z])"
_COSINE_DIGITS = 6
_PASSAGE_BYTES_PER_TASK = 2 << 20
# Match ranks (lower is better). Rank 0 is a license file's full text and rank 1 is its title.
_ANY_PASSAGE, _NO_GRANT, _UNMATCHED = 2, 3, 4

# Patterns for lowercased text: license conditions, and a version following part of a license name.
_CONDITION_PATTERNS = {
    "nc": r"nc|non\W?commercial",
    "nd": r"nd|no\W?deriv\w*",
    "sa": r"sa|share\W?alike",
    "lesser": r"lesser|library\W+general",
    "affero": r"affero",
    "advertising": r"advertising\W+materials",
    "endorsement": r"endorse\W+or\W+promote",
}
_VERSION_PATTERN = (
    r"(?:gpl|mpl|fdl|bsd|\b(?:licen[cs]e|apache|cc0|by|nc|nd|sa|attribution|either|foundation)"
    r"|commercial|deriv\w*|alike)\W*+(?:version|v)?\W*+(\d(?:\.[1-9])?)(?!\d)"
)


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_cosine: float = 0.7
) -> DataFrame:
    """Detect the license for each row of ``doc_id``, ``path`` and ``text``.

    ``templates`` has ``license`` and ``text`` columns. A file's passages are its comment header and
    all of its paragraphs and sentences. A license file is matched on its full text first, then on
    its title. The most similar template scoring at least ``min_cosine`` determines the license,
    with ties broken by name. "All rights reserved" applies only if no license is granted. A file
    with no match inherits from the best license file in the nearest directory at or above its own.

    The license is ``unknown`` if all similar templates have a different version or conditions, or
    if a license file contains words but matches no template. ``unknown`` is inherited too, so files
    below such a license file never get the license of a higher directory.

    The result has ``doc_id``, ``path``, ``license``, ``cosine``, ``origin`` (``own``, ``inherited``
    or ``none``) and ``license_path``, the file that declared the license.

    A null or empty text declares no license, and a null path is excluded from inheritance. Each
    input row produces one output row, including duplicates and rows with a null id. Texts are never
    truncated. Either input may be empty.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    directory = let(
        path_parts, lambda parts: F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))
    )
    is_license_file = col("path").rlike(_LICENSE_FILE_PATTERN)
    vectors = _TemplateVectors(templates)
    files = stored(
        files.select(
            "doc_id",
            "path",
            directory.alias("directory"),
            (is_license_file & col("text").rlike(r"\p{L}")).alias("has_terms"),
            _extract_passages(
                col("text"), is_license_file, vectors.cues(min_cosine)
            ).alias("passages"),
        ).withColumn("notice", sha2(to_json("passages"), 256))
    )
    matches = Lookup(_match_notices(files, vectors, min_cosine))
    classified = matches.onto(
        files.filter("notice is not null"), ["notice"], "left"
    ).unionByName(files.filter("notice is null"), allowMissingColumns=True)
    fallback_match = when(
        col("has_terms"), _match_struct(lit(UNKNOWN), lit(None), lit(_UNMATCHED))
    )
    own_match = coalesce("own", fallback_match).alias("own")
    classified = stored(classified.select("doc_id", "path", "directory", own_match))
    inherited = _resolve_inherited_licenses(
        classified.filter(is_license_file & isnotnull("own")), classified
    )
    has_own = isnotnull("own")
    has_inherited = isnotnull("grant")
    resolved_match = coalesce("own", "grant.own")
    return join_lookup(classified, inherited, ["directory"], "left").select(
        "doc_id",
        "path",
        resolved_match["license"].alias("license"),
        resolved_match["cosine"].alias("cosine"),
        when(has_own, "own")
        .when(has_inherited, "inherited")
        .otherwise("none")
        .alias("origin"),
        when(has_own, col("path")).otherwise(col("grant.path")).alias("license_path"),
    )


def compute_template_similarities(
    passages: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return ``id``, ``license`` and ``cosine`` for each passage-template pair sharing a term.

    ``passages`` has a unique ``id`` and a ``text``. A term's weight is ``1 + ln(count)`` times
    ``1 + ln(licenses / licenses that use it)``, which favors terms that distinguish licenses.
    Out-of-vocabulary terms, such as a copyright holder's name, get the lowest weight.
    """
    return (
        _TemplateVectors(templates).cosines(passages).select("id", "license", "cosine")
    )


class _TemplateVectors:
    """Normalized TF-IDF template vectors. See ``compute_template_similarities`` for the weights."""

    def __init__(self, templates: DataFrame):
        templates = templates.select("license", "text").dropna().distinct()
        templates = stored(
            templates.withColumn("template", monotonically_increasing_id())
        )
        num_licenses = templates.select("license").distinct().count()
        self._names = templates.select(
            "template", "license", _extract_qualifiers(col("text"))
        )
        template_id = struct("license", "template").alias("id")
        terms = stored(_term_frequencies(templates.select(template_id, "text")))
        idf = 1 + log(num_licenses / count_distinct("id.license"))
        self._vocabulary = Lookup(terms.groupBy("term").agg(idf.alias("idf")))
        postings = self._unit_vectors(terms, 0).select("term", "id.template", "weight")
        self._postings = postings.toDF("term", "template", "template_weight")

    def cosines(self, passages: DataFrame, min_cosine: float = 0) -> DataFrame:
        """Score passages against templates, keeping pairs that reach ``min_cosine``.

        The result includes ``id``, ``cosine``, ``license`` and ``qualifiers``.
        """
        cosine = F.round(F.sum(col("weight") * col("template_weight")), _COSINE_DIGITS)
        vectors = self._unit_vectors(_term_frequencies(passages), min_cosine)
        matches = (
            join_lookup(vectors, self._postings, ["term"])
            .groupBy("id", "template")
            .agg(cosine.alias("cosine"))
            .filter(col("cosine") >= min_cosine)
        )
        return join_lookup(stored(matches), self._names, ["template"])

    def cues(self, min_cosine: float) -> list[str]:
        """Return prefilter terms: any passage that reaches ``min_cosine`` contains at least one.

        Cosine similarity is bounded by the norm of the template vector over the shared terms, so
        terms can be omitted while their combined norm stays below ``min_cosine``. Terms with the
        lowest weight relative to their frequency in ordinary text, estimated from term length, are
        omitted first.
        """
        cumulative_norm = expr(
            "sqrt(sum(template_weight * template_weight) over (partition by template"
            " order by template_weight * pow(2, length(term)), term))"
        )
        is_required = col("reach") >= min_cosine - 10**-_COSINE_DIGITS
        cues = (
            self._postings.withColumn("reach", cumulative_norm)
            .filter(is_required)
            .select("term")
            .distinct()
        )
        return sorted(row.term for row in cues.collect())

    def _unit_vectors(self, terms: DataFrame, min_cosine: float) -> DataFrame:
        """Return normalized in-vocabulary weights for vectors that can reach ``min_cosine``."""
        weight = col("tf") * coalesce("idf", lit(1.0))
        is_known = isnotnull("idf")
        entry = struct("term", weight.alias("weight"))
        vectors = (
            self._vocabulary.onto(terms, ["term"], "left")
            .groupBy("id")
            .agg(
                collect_list(when(is_known, entry)).alias("known"),
                sqrt(F.sum(when(is_known, weight * weight))).alias("reach"),
                sqrt(F.sum(weight * weight)).alias("length"),
            )
        )
        candidates = vectors.filter(
            col("reach") / col("length") >= min_cosine - 10**-_COSINE_DIGITS
        )
        entries = candidates.select("id", "length", inline("known"))
        return entries.select(
            "term", "id", (col("weight") / col("length")).alias("weight")
        )


def _extract_passages(text: Column, is_license_file: Column, cues: list[str]) -> Column:
    """Extract the passages that contain a term from ``cues``, or null if the text contains none.

    The first two elements are a license file's full text and title, and are null for other files.
    """
    terms = [lit(cue) for cue in cues]
    first_words = [lit(word) for word in sorted({cue.split(" ")[0] for cue in cues})]

    def count_cues(words: Column) -> Column:
        def is_cue_start(word: Column, index: Column) -> Column:
            return word.isin(first_words) & (
                word.isin(terms) | _bigram_at(words, index).isin(terms)
            )

        return size(F.filter(words, is_cue_start))

    def has_cue(passage: Column) -> Column:
        return let(_tokenize(passage), count_cues) > 0

    passages = concat(
        array(regexp_extract(text, _COMMENT_HEADER_PATTERN, 0)),
        split(text, _PARAGRAPH_END_PATTERN),
        split(text, _SENTENCE_END_PATTERN),
    )
    title = split(regexp_replace(text, r"\A\s+", ""), _PARAGRAPH_END_PATTERN, 2)[0]
    text_and_title = array(when(is_license_file, text), when(is_license_file, title))
    return when(
        has_cue(text),
        concat(text_and_title, array_distinct(F.filter(passages, has_cue))),
    )


def _extract_qualifiers(text: Column) -> Column:
    lowered = lower(text)
    versions = array_sort(
        array_distinct(regexp_extract_all(lowered, lit(_VERSION_PATTERN)))
    )
    conditions = (
        when(lowered.rlike(rf"\b(?:{pattern})\b"), name)
        for name, pattern in _CONDITION_PATTERNS.items()
    )
    return concat_ws(" ", *conditions, versions).alias("qualifiers")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _bigram_at(words: Column, index: Column) -> Column:
    return concat(get(words, index), lit(" "), get(words, index + 1))


def _term_frequencies(texts: DataFrame) -> DataFrame:
    def append_bigrams(words: Column) -> Column:
        return concat(
            words, array_compact(transform(words, lambda _, i: _bigram_at(words, i)))
        )

    terms = texts.select(
        "id", explode(let(_tokenize(col("text")), append_bigrams)).alias("term")
    )
    return terms.groupBy("id", "term").agg((1 + log(count("*"))).alias("tf"))


def _match_notices(
    files: DataFrame, vectors: _TemplateVectors, min_cosine: float
) -> DataFrame:
    """Return the best match per ``notice`` (a hash of a file's passages) as the struct ``own``."""
    passages = stored(
        files.filter("notice is not null")
        .select("notice", posexplode("passages").alias("place", "text"))
        .dropna()
        .distinct()
        .withColumn("id", unhex(md5("text")))
    )
    # Repartition by id so each passage is scored within its partition, without shuffling its terms.
    (total_bytes,) = passages.agg(F.sum(octet_length("text"))).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(block_count(total_bytes, _PASSAGE_BYTES_PER_TASK), parallelism)
    distinct_passages = (
        passages.select("id", "text").distinct().repartition(num_partitions, "id")
    )
    # The size of each collected list is bounded by the number of templates.
    similar_templates = collect_list(struct("license", "qualifiers", "cosine")).alias(
        "close"
    )
    scored = (
        vectors.cosines(distinct_passages, min_cosine)
        .groupBy("id")
        .agg(similar_templates)
    )

    candidates = join_lookup(passages, scored, ["id"]).select(
        "notice",
        "place",
        _extract_qualifiers(col("text")).alias("own_qualifiers"),
        inline("close"),
    )
    license_id = when(col("qualifiers") == col("own_qualifiers"), col("license"))
    rank = when(license_id == PROPRIETARY, _NO_GRANT).otherwise(
        least("place", lit(_ANY_PASSAGE))
    )
    license_match = _match_struct(
        coalesce(license_id, lit(UNKNOWN)), col("cosine"), rank
    )
    best_match = min_by(
        license_match, struct(license_id.isNull(), license_match)
    ).alias("own")
    passage_matches = candidates.groupBy("notice", "place").agg(best_match)
    return passage_matches.groupBy("notice").agg(F.min("own").alias("own"))


def _match_struct(license_id: Column, cosine: Column, rank: Column) -> Column:
    """Build a struct that sorts better matches first."""
    cosine = cosine.cast("double")
    fields = {
        "rank": rank,
        "distance": 1 - cosine,
        "license": license_id,
        "cosine": cosine,
    }
    return struct(*(value.alias(field) for field, value in fields.items()))


def _resolve_inherited_licenses(
    license_files: DataFrame, files: DataFrame
) -> DataFrame:
    """Map each ``directory`` in ``files`` to the ``grant`` of its nearest licensed ancestor."""
    grants = license_files.groupBy(col("directory").alias("ancestor")).agg(
        F.min(struct("own", "path")).alias("grant")
    )
    ancestors = (
        files.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    ancestor_grants = join_lookup(ancestors, grants, ["ancestor"])
    return ancestor_grants.groupBy("directory").agg(
        max_by("grant", "depth").alias("grant")
    )
