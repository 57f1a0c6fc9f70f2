"""Cleaning and the five catalogue reports against their DuckDB statements."""

import pytest

from folio.plans import duckdb_sql as Q
from folio.plans import reports
from folio.plans.cleaning import clean_editions, run_clean_rows
from tests.conftest import tables
from tests.helpers import duck, same_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_clean_rows_match(spark, scale):
    got = run_clean_rows(spark, tables(scale)).drop("load_date")
    want = duck(scale).execute(f"SELECT * EXCLUDE (load_date) FROM ({Q.CLEAN_EDITIONS_SQL})").fetchall()
    assert got.count() == len(want)
    assert same_rows(got.select("key", "revision", "new_publish_date", "publish_year").collect(),
                     [(r[0], r[1], r[-4], r[-3]) for r in want])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql,ordered", [
    ("run_top_genres", Q.TOP_GENRES_SQL, True),
    ("run_longest_books", Q.LONGEST_BOOKS_SQL, False),
    ("run_monthly_books_and_authors", Q.MONTHLY_BOOKS_AND_AUTHORS_SQL, True),
    ("run_monthly_counts_by_join", Q.MONTHLY_BOOKS_AND_AUTHORS_SQL, True),
    ("run_yearly_author_credits", Q.YEARLY_AUTHOR_CREDITS_SQL, False),
    ("run_top_coauthors", Q.TOP_COAUTHORS_SQL, True),
])
def test_report_matches_duckdb(spark, scale, name, sql, ordered):
    got = getattr(reports, name)(spark, tables(scale)).collect()
    want = duck(scale).execute(sql).fetchall()
    assert same_rows(got, want, ordered=ordered)


def test_edge_rows(spark):
    # Hand-made rows covering the report rules' corner cases.
    schema = ("key string, title string, number_of_pages bigint, publish_date string, "
              "authors array<struct<key:string>>, genres array<string>")
    rows = [
        ("/books/OL1M", "A", 21, "1955", [{"key": "/authors/OL1A"}], ["Poetry.", "Poetry.", "Poetry"]),
        ("/books/OL1M", "A", 21, "1955", [{"key": "/authors/OL2A"}], None),
        ("/books/OL2M", "B", 20, "1955", [{"key": "/authors/OL3A"}], ["x"]),
        ("/books/OL3M", None, 500, "1955", None, ["x"]),
        ("/books/OL4M", "NULL", 30, "1950", None, []),
        ("/books/OL5M", "", 30, "1960", None, []),
        ("/books/OL6M", "C", 40, "9999", [{"key": None}, {"key": "/authors/OL1A"}], None),
        ("/books/OL7M", "D", 40, "May 1951", [], ["Poetry"]),
    ]
    clean = clean_editions(spark.createDataFrame(rows, schema), "2024-01-02")
    assert sorted(r.key for r in clean.collect()) == ["/books/OL1M", "/books/OL1M", "/books/OL5M",
                                                       "/books/OL6M", "/books/OL7M"]
    assert [r.top_5_genres for r in reports.top_genres(clean).collect()] == ["Poetry", "Poetry."]
    assert sorted(r.title for r in reports.longest_books(clean).collect()) == ["C", "D"]
    monthly = [tuple(r) for r in reports.monthly_books_and_authors(clean).collect()]
    assert monthly == [("1955", "01", 2, 2)]
    yearly = sorted(tuple(r) for r in reports.yearly_author_credits(clean).collect())
    assert yearly == [("1955", 2), ("9999", 2)]
    top = [r.top_5_co_authors for r in reports.top_coauthors(clean).collect()]
    assert top == ["OL1A", None, "OL2A"]


def test_empty_clean_table(spark):
    schema = ("key string, title string, number_of_pages bigint, publish_date string, "
              "authors array<struct<key:string>>, genres array<string>")
    clean = clean_editions(spark.createDataFrame([], schema))
    for fn in (reports.top_genres, reports.longest_books, reports.monthly_books_and_authors,
               reports.yearly_author_credits, reports.top_coauthors):
        assert fn(clean).count() == 0
