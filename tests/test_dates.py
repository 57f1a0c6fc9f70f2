"""The free-text date rule, case by case."""

import pytest
from pyspark.sql import functions as F

from folio.functions.dates import date_shape, normalize_date, with_normalized_publish_date

CASES = [
    ("1989", "1989-01-01", "year"),
    ("05 1989", "1989-05-01", "year_month"),
    ("March 10 1979", "1979-03-10", "full"),
    ("", "1900-01-01", "fallback"),
    ("abcd", "1900-01-01", "fallback"),
    (None, None, "null"),
    ("1979-03-10", "1979-03-10", "full"),
    ("19790310", "1979-03-10", "full"),
    ("10 March 1979", "1979-03-10", "full"),
    ("Mar 10th, 1979", "1979-03-10", "full"),
    ("September 1979", "1979-09-01", "year_month"),
    ("Sept. 1979", "1979-09-01", "year_month"),
    ("3/10/1979", "1979-03-10", "full"),
    ("13/10/1979", "1979-10-13", "full"),
    ("c1989", "1989-01-01", "year"),
    ("circa 1989", "1989-01-01", "year"),
    ("1989.", "1989-01-01", "year"),
    ("1989?", "1900-01-01", "fallback"),
    ("[1989]", "1900-01-01", "fallback"),
    ("1989-1990", "1900-01-01", "fallback"),
    ("February 30 1979", "1900-01-01", "fallback"),
    ("March", "1900-01-01", "fallback"),
    ("19--", "1900-01-01", "fallback"),
    ("  MARCH   4, 1962 ", "1962-03-04", "full"),
    ("9999", "9999-01-01", "year"),
    ("june 1970", "1970-06-01", "year_month"),
    ("13 1962", "1900-01-01", "fallback"),
    ("March 4,1962", "1962-03-04", "full"),
    ("1900", "1900-01-01", "fallback"),
    ("c March 1962", "1962-03-01", "year_month"),
    ("c. March 1962", "1962-03-01", "year_month"),
    ("C. 4 March 1962", "1962-03-04", "full"),
    ("c. 1962", "1962-01-01", "year"),
    ("circa March 4, 1962", "1962-03-04", "full"),
    ("10 March, 1979", "1900-01-01", "fallback"),
    ("copyright 1962", "1900-01-01", "fallback"),
]


def test_each_shape(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "i int, d string")
    got = {r.i: (r.n, r.s) for r in df.select("i", normalize_date(F.col("d")).alias("n"),
                                              date_shape(F.col("d")).alias("s")).collect()}
    for i, (v, iso, shape) in enumerate(CASES):
        assert got[i] == (iso, shape), v


def test_parts_are_padded(spark):
    df = spark.createDataFrame([("June 7, 1968",), (None,)], "publish_date string")
    rows = with_normalized_publish_date(df).orderBy("publish_date").collect()
    assert (rows[0].publish_year, rows[0].publish_month, rows[0].publish_day) == (None, None, None)
    assert (rows[1].new_publish_date, rows[1].publish_year, rows[1].publish_month, rows[1].publish_day) == (
        "1968-06-07", "1968", "06", "07")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_duckdb_statement(spark, scale):
    from folio.plans.cleaning import run_normalize_publish_dates
    from folio.plans.duckdb_sql import NORMALIZE_PUBLISH_DATES_SQL
    from tests.conftest import tables
    from tests.helpers import duck, same_rows

    got = run_normalize_publish_dates(spark, tables(scale)).collect()
    want = duck(scale).execute(NORMALIZE_PUBLISH_DATES_SQL).fetchall()
    assert same_rows(got, want)
