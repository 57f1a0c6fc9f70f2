"""Small relational building blocks shared by the catalogue jobs.

Each is a thin, declarative DataFrame step, so Catalyst keeps full freedom to
push filters into the scan, prune nested columns and plan partial
aggregation. None of them collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_nulls(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is not null; empty text and ``'NULL'`` stay."""
    return df.where(F.col(column).isNotNull())


def filter_greater_than(df: DataFrame, column: str, bound: int) -> DataFrame:
    """Keep rows strictly above ``bound``; nulls and unreadable text drop.

    Text columns are read with ``try_cast``, so a non-numeric value fails the
    test instead of failing the job under ANSI mode.
    """
    value = F.col(column)
    if dict(df.dtypes).get(column) == "string":
        value = value.try_cast("bigint")
    return df.where(value > F.lit(bound))


def filter_year_range(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Keep rows whose integer value of ``column`` lies in ``[low, high]``."""
    return df.where(F.col(column).try_cast("int").between(low, high))


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """All rows whose ``column`` equals its maximum; ties all stay.

    Planned as an uncorrelated scalar subquery: one small aggregate, then a
    filter on the same input. Unlike ``max_by`` it keeps every tie.
    """
    return df.where(F.col(column) == df.select(F.max(column)).scalar())


def credit_count(authors: str = "authors") -> Column:
    """Number of credits (elements) of an ``authors`` array; 0 when null.

    Sizing ``authors.key`` rather than ``authors`` lets the scan read only the
    nested ``key`` field.
    """
    return F.coalesce(F.size(F.col(f"{authors}.key")), F.lit(0))


def strip_key_prefix(c: Column, prefix_len: int = 9) -> Column:
    """Drop the first ``prefix_len`` characters (``/authors/OL7A`` -> ``OL7A``)."""
    return F.substr(c, F.lit(prefix_len + 1))


def top_k_by_count(df: DataFrame, value: str, k: int, count_col: str = "cnt") -> DataFrame:
    """Count rows per ``value`` and keep the ``k`` most frequent.

    Ties are broken by the value ascending so the result is deterministic.
    The aggregate is partial (map-side), so a hot value costs one row per
    task before the shuffle; ``orderBy`` next to ``limit`` plans as
    ``TakeOrderedAndProject``, a per-partition top-k with no global sort.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(value).asc_nulls_first()).limit(k)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Row count per key or composite key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def having_count(counts: DataFrame, count_col: str, more_than: int) -> DataFrame:
    """Keep groups whose count is above ``more_than``."""
    return counts.where(F.col(count_col) > F.lit(more_than))


def explode_array(df: DataFrame, column: str, alias: str, *keep: str) -> DataFrame:
    """One row per element of ``column``; null and empty arrays give none."""
    return df.select(*keep, F.explode(F.col(column)).alias(alias))


def semi_join_in(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``keys``; never multiplies rows."""
    return df.join(keys.select(on), on, "left_semi")


def add_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` so that ``value`` is evaluated exactly once per row.

    Catalyst pushes filters down through projections and inlines the
    projected expression into the filter, so a filter on a derived column
    would evaluate an expensive expression again. Producing the column from a
    one-element ``inline`` generator stops that: predicates on a generator's
    output stay above it, and the expression runs once, in generated code.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))
