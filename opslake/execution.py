"""Execution helpers: checkpointing, concurrent actions and running Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opslake import storage

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 << 20


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    storage.get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with(
    rows: DataFrame, /, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect the given aggregate metrics in the same pass."""
    observation = Observation()
    metrics = [metric.alias(name) for name, metric in figures.items()]
    return checkpoint(rows.observe(observation, *metrics)), observation.get


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few partitions to spread expensive row processing over all cores.

    A large scan is returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() <= 2 * parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def flat_map_rows(
    rows: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Replace each row with the tuples that ``func`` yields from its ``input_cols`` values.

    ``output_ddl`` is the schema of the tuples. The other columns are passed through to each output
    row without conversion to Python objects. Output is emitted in bounded Arrow batches, so a row
    may expand into more data than fits in memory.
    """
    passthrough_fields = [
        field for field in rows.schema if field.name not in input_cols
    ]
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(output_schema)

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], output_rows: list[tuple]
    ) -> pa.RecordBatch:
        columns = [batch[name].take(row_indices) for name in passthrough_cols]
        columns += [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*output_rows), arrow_schema.types)
        ]
        return pa.RecordBatch.from_arrays(
            columns, passthrough_cols + arrow_schema.names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = []
            output_rows = []
            buffered_size = 0
            for row_index, args in enumerate(
                zip(*(batch[name] for name in input_cols))
            ):
                for values in func(*(arg.as_py() for arg in args)):
                    row_indices.append(row_index)
                    output_rows.append(values)
                    buffered_size += sum(
                        len(value)
                        for value in values
                        if isinstance(value, (bytes, str))
                    )
                    if len(output_rows) >= _BATCH_ROWS or buffered_size >= _BATCH_BYTES:
                        yield build_batch(batch, row_indices, output_rows)
                        row_indices = []
                        output_rows = []
                        buffered_size = 0
            if output_rows:
                yield build_batch(batch, row_indices, output_rows)

    return rows.mapInArrow(
        process_batches, StructType(passthrough_fields + output_schema.fields)
    )
