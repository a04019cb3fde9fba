"""Helpers for building small test corpora. All text is generated from random syllables."""

from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
# Internal and output column names used by the operators, plus names that require quoting.
CONFLICTING_COLUMNS = """
    key KEY_ copy found accepted matches matches_key language text_hash text_bytes place variant
    deduplicated_key deduplicated_literals literals node root row first block address best host rule
    payload digest size record_id original directory notice own sequence_id offset spans count
    _salt _piece _metadata a.b""".split()


def table(spark, rows, schema=DOCS_SCHEMA):
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def get_preserved_columns(df):
    """Return the conflicting columns that still have their original value in the first row."""
    first_row = df.first().asDict()
    return {name for name in CONFLICTING_COLUMNS if first_row.get(name) == "mine"}


def to_multiset(rows):
    return Counter(tuple(row) for row in rows)


def words(rng, count, syllables="ba be bi bo ku ra si ten mol vi"):
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng, count, **kwargs):
    return " ".join(words(rng, count, **kwargs))


def split_ascii_words(text):
    return [word.decode() for word in (text or "").encode().split()]
