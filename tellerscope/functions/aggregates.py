"""Aggregate expressions with the null rules the reports need.

Spark's ``sum`` of no rows is null and ``count_distinct`` ignores nulls; the
reports want zero totals and a missing value counted as one more value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_where(cond: Column, value: str | Column, cast: str | None = MONEY) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 when nothing qualifies, null values skipped."""
    total = F.coalesce(F.sum(F.when(cond, _col(value))), F.lit(0))
    return total.cast(cast) if cast else total


def total_of(value: str | Column, cast: str | None = MONEY) -> Column:
    """Sum of ``value``, 0 when there is none."""
    return total_where(F.lit(True), value, cast)


def count_distinct_with_null(c: str | Column) -> Column:
    """Distinct values, with null counted as one more value when present."""
    col = _col(c)
    return (F.count_distinct(col) + F.max(col.isNull().cast("int"))).cast("bigint")


def mean_of(c: str | Column) -> Column:
    """Sum over the count of non-null values, as double; null when there are none."""
    col = _col(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def count_nonzero(c: str | Column) -> Column:
    """Values that are neither null nor zero."""
    col = _col(c)
    return F.count_if(col.isNotNull() & (col != 0))
