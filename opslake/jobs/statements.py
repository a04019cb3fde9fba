"""Runs caller-supplied parameterized SELECT statements against a Spark catalog table.

Spark parses each statement and binds its parameters, so values are never interpreted as SQL. The
statement runs as a subquery, where only queries parse: it can read but not modify session data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from opslake.execution import checkpoint, run_concurrently
from opslake.functions.text import require_identifier
from opslake.sinks.operation_log import OperationLog


@dataclass(frozen=True)
class Statement:
    """SQL text and its ``values``: a sequence for ``?`` markers or a mapping for ``:name``."""

    text: str
    values: Sequence[object] | Mapping[str, object] = ()


@dataclass(frozen=True)
class StatementResults:
    """The ``rows`` of successful statements and ``errors`` of failed ones, by 1-based number."""

    spark: SparkSession
    rows: dict[int, DataFrame]
    errors: dict[int, str]

    def all_rows(self) -> DataFrame:
        """Union all results by column name, tagging each row with its ``statement_no``."""
        numbered = (
            df.select(lit(statement_no).alias("statement_no"), "*")
            for statement_no, df in self.rows.items()
        )
        empty_df = self.spark.range(0).select(lit(0).alias("statement_no"))
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), numbered, empty_df
        )


def bind_statement(
    spark: SparkSession, table: str, statement: Statement, alias: str = "items"
) -> DataFrame:
    """Bind a statement's parameters and return its DataFrame, exposing ``table`` as ``alias``."""
    if isinstance(statement.values, Mapping):
        marker = ":bound_table"
        values = {**statement.values, "bound_table": table}
    else:
        marker, values = "?", [table, *statement.values]
    cte = f"WITH `{require_identifier(alias)}` AS (SELECT * FROM IDENTIFIER({marker}))"
    query = statement.text.strip().removesuffix(";")
    return spark.sql(f"{cte} SELECT * FROM (\n{query}\n)", args=values)


def run_statements(
    spark: SparkSession,
    table: str,
    statements: Sequence[Statement],
    alias: str = "items",
    log: OperationLog | None = None,
) -> StatementResults:
    """Run statements concurrently and materialize the results. A failure does not stop the others.

    Parse errors, unbound parameters and runtime errors are recorded in ``log``, if provided.
    """

    def run_statement(statement_no: int, statement: Statement) -> DataFrame | str:
        try:
            return checkpoint(bind_statement(spark, table, statement, alias))
        except (PySparkException, Py4JJavaError) as error:
            message = (
                str(getattr(error, "java_exception", error)).strip().splitlines()[0]
            )
        if log:
            log.note(
                "execute_statement",
                table_name=table,
                statement_no=statement_no,
                error=message,
            )
        return message

    tasks = (partial(run_statement, *numbered) for numbered in enumerate(statements, 1))
    results = dict(enumerate(run_concurrently(spark, *tasks), 1))
    errors = {n: result for n, result in results.items() if isinstance(result, str)}
    return StatementResults(
        spark, {n: df for n, df in results.items() if n not in errors}, errors
    )
