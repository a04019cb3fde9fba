"""Helpers for combining boolean conditions and building CASE WHEN expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def holds(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def first_matching_case(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first case whose condition is true."""
    (name, condition), *remaining_cases = cases.items()
    case_expr = when(condition, name)
    for name, condition in remaining_cases:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)
