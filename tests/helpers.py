"""Comparison helpers: Spark results against DuckDB statements."""

from __future__ import annotations

import math
import os

import duckdb

from tests.conftest import DATA_ROOT

TABLES = ["book_records", "author_records", "work_records", "language_codes", "dump_files", "dump_lines"]


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(DATA_ROOT, scale, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_rows(spark_rows, duck_rows, ordered: bool = False) -> bool:
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in duck_rows]
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    return a == b


BOOK_COLUMNS = (
    "key string, revision bigint, last_modified timestamp, title string, subtitle string, "
    "number_of_pages bigint, publish_date string, authors array<struct<key:string>>, genres array<string>, "
    "subjects array<string>, publishers array<string>, languages array<struct<key:string>>, "
    "isbn_13 array<string>, works array<struct<key:string>>, physical_format string, notes string, "
    "source_records array<string>"
)


def book_rows(spark, rows: list[dict]):
    """Made-up edition rows with the full edition schema; missing fields are null."""
    import datetime as dt

    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(BOOK_COLUMNS)
    filled = []
    for r in rows:
        base = {"revision": 1, "last_modified": dt.datetime(2020, 1, 1)}
        base.update(r)
        filled.append(tuple(base.get(f.name) for f in schema.fields))
    return spark.createDataFrame(filled, schema)
