"""Serves paginated reads of stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from opslake import storage
from opslake.functions.text import require_identifier
from opslake.jobs.loading import TableLoader
from opslake.operators.calls import DEFAULT_PAGE_ROWS
from opslake.operators.paging import MAX_PAGE_ROWS, page_by_offset
from opslake.operators.shaping import stringify
from opslake.sinks.operation_log import OperationLog
from opslake.sinks.tables import TableNotFound
from opslake.sources.tables import read_table

_OPERATION = "read_from_rds"


@dataclass(frozen=True)
class PageRequest:
    """Pagination parameters. The unique ``key`` column breaks ties so that pages never overlap."""

    table_name: str
    order_by: str = "id"
    order_dir: str = "DESC"
    limit: int = DEFAULT_PAGE_ROWS
    offset: int = 0
    key: str = "id"


def read_page(
    spark: SparkSession, folder: str, request: PageRequest, log: OperationLog
) -> DataFrame:
    """Read one page of a Parquet or ``TableLoader`` table in ``folder``.

    Returns a ``row`` struct along with ``position``, ``page_rows``, ``total_rows`` and
    ``has_more``. Values with no native JSON type are converted to strings. An invalid request is
    logged and raises ``ValueError`` or ``TableNotFound``.
    """
    try:
        table = _open_validated_table(spark, folder, request)
    except (ValueError, TableNotFound) as error:
        log.note(_OPERATION, table_name=request.table_name, error=str(error))
        raise
    limit = max(min(request.limit, MAX_PAGE_ROWS), 0)
    offset = max(request.offset, 0)
    total_rows = table.count()
    page_rows = max(min(limit, total_rows - offset), 0)
    log.note(
        _OPERATION,
        table_name=request.table_name,
        offset=offset,
        rows_returned=page_rows,
    )
    sort_keys = list(dict.fromkeys([request.order_by, request.key]))
    page = page_by_offset(
        table, sort_keys, request.order_dir.upper() == "DESC", limit, offset
    )
    return page.withColumns(
        {
            "row": stringify(col("row"), table.schema),
            "page_rows": lit(page_rows).cast("long"),
            "total_rows": lit(total_rows).cast("long"),
            "has_more": lit(offset + limit < total_rows),
        }
    )


def _open_validated_table(
    spark: SparkSession, folder: str, request: PageRequest
) -> DataFrame:
    name = require_identifier(request.table_name)
    columns = {require_identifier(request.order_by), require_identifier(request.key)}
    if request.order_dir.upper() not in ("ASC", "DESC"):
        raise ValueError(f"order_dir must be ASC or DESC, not {request.order_dir!r}")
    loader = TableLoader(spark, folder)
    if storage.exists(spark, f"{folder}/{name}.parquet"):
        table = read_table(spark, folder, name)
    elif loader.files.exists():
        table = loader.read(name)
    else:
        raise TableNotFound(f"table {name} does not exist")
    if missing_columns := columns - set(table.columns):
        raise ValueError(f"table {name} has no column {min(missing_columns)}")
    return table
