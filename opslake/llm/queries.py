"""Queries that run the corpus operators on the standard tables, each taking ``(spark, data_dir)``.

Queries expressible in SQL have a DuckDB reference in ``sql/<name>.sql``, and tests compare the two.
"""

from __future__ import annotations

from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from opslake.execution import repartition_small_scan
from opslake.llm import bpe, pii, top_k_search, warc, whitening
from opslake.llm.decontamination import find_benchmark_matches
from opslake.llm.digests import compute_list_digests
from opslake.llm.expressions import literal_table
from opslake.llm.frames import freeing_shuffles, stored
from opslake.llm.jaccard_join import cluster_by_jaccard
from opslake.llm.language_id import fit_language_model, identify_languages
from opslake.llm.packing import pack_chunks
from opslake.llm.prefix_trie import build_prefix_trie
from opslake.llm.substring_dedup import remove_duplicate_substrings
from opslake.llm.tokens import tokenize_into_chunks, get_tokenizer_path
from opslake.llm.url_filter import apply_url_rules
from opslake.sources.tables import read_table
from opslake.storage import make_unique_path

SEQUENCE_TOKENS = 2048
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def tokenize_with_standard_vocabulary(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks with the standard vocabulary and add ``ids_crc32``."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    chunks = tokenize_into_chunks(
        docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


@freeing_shuffles
def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back and summarise each."""
    archive_dir = make_unique_path(spark, "warc")
    manifest = warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.read_archives(manifest, archive_dir).withColumns(payload_columns)
    records = stored(
        records.select("page_id", *payload_columns, "record_type", "declared_digest")
    )
    return warc.resolve_revisits(records, list(payload_columns)).drop("declared_digest")


@freeing_shuffles
def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner-product matches of every 20th embedding."""
    vectors = stored(
        top_k_search.quantise(read_table(spark, data_dir, "embeddings"), scale=64)
    )
    index = top_k_search.build_index(vectors)
    return top_k_search.search(index, vectors.filter("vec_id % 20 = 0"), k=20)


@freeing_shuffles
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text and list the spans as ``item_id:start:end``."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_matches(docs, benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_matches"),
        _format_spans(col("matches"), "item_id").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``; pages that match no rule are allowed."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


@freeing_shuffles
def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of ``SEQUENCE_TOKENS`` and return their positions."""
    chunks = tokenize_with_standard_vocabulary(read_table(spark, data_dir, "documents"))
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        size("language.spans").cast("long").alias("n_spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as text, with counts and a digest of the ``certain`` ones."""
    model = pii.fit_pii_model(pii.synthetic_examples(spark))
    docs = read_table(spark, data_dir, "documents")
    detections = docs.select(
        "doc_id", pii.personal_spans(col("text"), model).alias("found")
    )
    certain_spans = F.filter("found", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(certain_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("found"), "kind").alias("spans"),
        size("found").cast("long").alias("n_spans"),
    )


@freeing_shuffles
def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of four-word shingles, with a threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_by_jaccard(docs, shingle_words=4, threshold=0.85)


@freeing_shuffles
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and summarise each document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=20
    ).select(
        "doc_id",
        "deduplicated.n_words",
        "deduplicated.n_removed",
        sha2("deduplicated.kept", 256).alias("kept_sha256"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary(get_tokenizer_path("word_bpe_49k.json"))
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
    encoded = bpe.encode_texts(docs, vocabulary).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        }
    )
    decoded = bpe.decode_ids(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


@freeing_shuffles
def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversation trie, forking each group of five from its first after 0-8 turns."""
    conv_id = col("conv_id")
    trie = build_prefix_trie(
        read_table(spark, data_dir, "conversations"),
        base_id=conv_id - conv_id % 5,
        head_turns=crc32(conv_id.cast("string")) % 9,
    )
    return trie.nodes.join(
        compute_list_digests(trie.endings, "node", "conv_id"), "node", "left"
    ).select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        col("saved_bytes").alias("saved_tokens"),
        coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding with a large offset and return its top eight whitened components.

    ``deviation`` is the exact squared distance from the mean, times ``n`` squared, or null on
    64-bit overflow. Embeddings whose quantised values overflow are excluded.
    """

    def quantise(value: Column) -> Column:
        scaled = value.cast("double") * 1024
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + 100_000)

    vector = transform("embedding", quantise).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    model = whitening.fit_whitening(vectors, components=8)
    n = lit(model.moments.count).cast("long")
    sums = lit(list(map(str, model.moments.sums))).try_cast("array<long>")
    offsets = zip_with(
        "embedding", sums, lambda x, s: try_subtract(try_multiply(n, x), s)
    )
    squares = transform(offsets, lambda offset: try_multiply(offset, offset))
    deviation = aggregate(squares, lit(0).cast("long"), try_add)
    whitened = whitening.whiten(vectors, model)
    whitened = stored(
        whitened.select("vec_id", deviation.alias("deviation"), "whitened")
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = transform(
        spans,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return array_join(formatted, ",")
