"""Users' own Python functions applied to table columns on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def typed_udf(return_type: DataType | str) -> Callable:
    """Decorator turning a typed Python function into a Spark column function.

    The result takes columns positionally or by keyword and runs on the
    executors. Rows travel to Python in Arrow batches (``useArrow=True``),
    which is far cheaper than row-by-row pickling. Built-in functions stay
    the fast path; use this for logic they cannot express.
    """

    def wrap(func: Callable) -> Callable:
        return F.udf(func, return_type, useArrow=True)

    return wrap
