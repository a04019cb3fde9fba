"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
input tables. Every stage except the last preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from opslake.llm import pii
from opslake.llm.decontamination import drop_contaminated
from opslake.llm.frames import freeing_shuffles, stored
from opslake.llm.jaccard_join import drop_near_duplicates
from opslake.llm.language_id import fit_language_model, filter_by_language
from opslake.llm.packing import pack_chunks
from opslake.llm.queries import SEQUENCE_TOKENS, tokenize_with_standard_vocabulary
from opslake.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their words in one language, and set ``lang`` to it.

    Texts that are null or contain no letters are dropped; duplicate rows get the same result. The
    model is trained on rows that have a ``lang`` label. If there are none, all remaining documents
    are kept. Ties are broken by language name.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model, min_score=0.5)


@freeing_shuffles
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last. Documents without words are never clustered and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


@freeing_shuffles
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a passage from the ``benchmark`` table.

    Null and empty texts are kept. Only the text is checked, so duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder labels and recompute ``n_chars``.

    No rows are dropped, nulls are preserved, and duplicate rows are redacted identically.
    """
    model = pii.fit_pii_model(pii.synthetic_examples(spark))
    text = col("text")
    redacted_df = docs.withColumn(
        "text", pii.redact(text, pii.personal_spans(text, model))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


@freeing_shuffles
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence position and token ``ids``.

    A null or empty text yields a chunk of one EOS token. ``assemble_sequences`` concatenates chunks.
    """
    packed_df = pack_chunks(tokenize_with_standard_vocabulary(docs), SEQUENCE_TOKENS)
    return packed_df.select(
        *(name for name in packed_df.columns if name != "ids"), "ids"
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


@freeing_shuffles
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder.

    Texts are never truncated, extra columns are passed through until the packing stage, and an
    empty table produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
