"""Choosing one row per key among versions, as a skew-safe aggregate.

``latest_by`` keeps, per key, the row that is greatest under an ordering.
It is written as ``max(struct(ordering..., payload...))`` grouped by the
key, an aggregate that Spark evaluates partially on the map side: every
task first reduces its own rows of a key to one, so a key holding a third of
all rows still sends one row per task through the shuffle. A
``row_number()`` window would instead sort and ship every version of the
hot key into a single task. Remaining ties are broken by the payload itself,
so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (descending priority).

    ``order`` items are compared left to right, larger wins, nulls lose.
    All columns of ``df`` are returned unchanged.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        *[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in payload]).select(*df.columns)


def null_safe_equal(columns: Sequence[str], left: str = "o", right: str = "n") -> Column:
    """True when every column is equal on both sides, nulls equal, arrays in order."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond
