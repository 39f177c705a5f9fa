"""Small additions to ``pyspark.sql.functions``."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, when

ColumnOrName = Column | str


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the conversion to double in ``floor(a / b)``."""
    return call_function("div", dividend, lit(divisor))


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return coalesce(
        *(when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
