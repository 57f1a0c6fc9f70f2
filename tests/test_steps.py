"""Single steps on hand-made editions, and stored-layer jobs without surviving rows."""

import datetime as dt

import pytest

from folio.plans import genres, pipeline, reports, steps
from folio.plans.cleaning import clean_editions
from folio.sources.layers import cap_partitions
from tests.helpers import book_rows


def edition(key, year_text, pages=100, title="A title", authors=("/authors/OL1A",), **other):
    return {"key": key, "title": title, "number_of_pages": pages, "publish_date": year_text,
            "authors": None if authors is None else [{"key": a} for a in authors], **other}


EDITIONS = [
    edition("/books/1", "March 1962"),
    edition("/books/2", "March 1962", pages=300, authors=("/authors/OL1A", "/authors/OL2A")),
    edition("/books/3", "April 1962", authors=None),
    edition("/books/4", "1999", pages=300),
    edition("/books/5", "no date"),
]


@pytest.fixture()
def folder(spark, scratch):
    book_rows(spark, EDITIONS).write.parquet(f"{scratch}/book_records.parquet")
    return scratch


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_joined_monthly_counts(spark):
    clean = clean_editions(book_rows(spark, [*EDITIONS, edition("/books/6", "March 1962", authors=()), edition("/books/7", "May 1970")]))
    expected = [("1962", "03", 3, 3), ("1970", "05", 1, 1)]
    # April 1962 has no credit and so no partner in the join.
    assert rows(reports.monthly_counts_by_join(clean)) == expected
    assert rows(reports.monthly_books_and_authors(clean)) == expected


def test_single_steps(spark, folder):
    assert rows(steps.run_count_by_composite_key(spark, folder)) == [("1962", "03", 2), ("1962", "04", 1), ("1999", "01", 1)]
    assert rows(steps.run_global_max(spark, folder)) == [(300,)]
    assert rows(steps.run_cast_year(spark, folder))[-2:] == [("/books/4", "1999", 1999), ("/books/5", "1900", 1900)]
    assert rows(steps.run_array_struct_field(spark, folder))[1:3] == [("/books/2", ["/authors/OL1A", "/authors/OL2A"]), ("/books/3", None)]
    assert rows(steps.run_project_alias(spark, folder))[0] == ("/books/1", "1962", "03")
    assert rows(reports.run_report_preview(spark, folder)) == [("1962", "03", 3, 2)]


def test_preview_keeps_twenty_rows(spark, scratch):
    book_rows(spark, [edition(f"/books/{i}", str(1951 + i % 20) + f"-{i % 12 + 1:02}-01") for i in range(60)]).write.parquet(f"{scratch}/book_records.parquet")
    found = [tuple(r) for r in reports.run_report_preview(spark, scratch).collect()]
    assert len(found) == 20 and found == sorted(found)


def test_capping_merges_but_never_adds_partitions(spark):
    df = spark.range(100).repartition(6)
    assert cap_partitions(df, 2).rdd.getNumPartitions() == 2
    assert cap_partitions(df, 50).rdd.getNumPartitions() == 6
    assert cap_partitions(df, 2).count() == 100


@pytest.mark.parametrize("run", [pipeline.run_custom_sql_report, pipeline.run_named_monthly_report, steps.run_orc_partitioned_write,
                                 pipeline.run_clean_books, pipeline.run_compact_clean_files])
def test_no_row_passes_the_cleaning(spark, scratch, run):
    book_rows(spark, [edition("/books/1", "no date"), edition("/books/2", "1999", pages=3)]).write.parquet(f"{scratch}/book_records.parquet")
    assert run(spark, scratch).count() == 0


def test_sample_is_the_same_on_any_day_and_draws_copies_apart(spark):
    books = book_rows(spark, [edition(f"/books/{i // 2}", "1999") for i in range(4000)])
    first, second = (rows(genres.sample_by_year(clean_editions(books, day), fraction=0.3)) for day in (dt.date(2026, 1, 1), dt.date(2026, 1, 2)))
    assert first == second and abs(len(first) - 1200) < 120
    pairs = len(first) - len(set(first))
    assert 100 < pairs < 260  # independent draws keep both copies of about 2000 * 0.3**2


def test_titles_survive_a_saved_report(spark, scratch):
    titles = ["\\N", "", "NULL", " padded ", 'say "so"', "back\\slash", "two\nlines", None, "null"]
    report = spark.createDataFrame([(t, i) for i, t in enumerate(titles)], "title string, n int")
    saved = pipeline.export_report_csv(report, f"{scratch}/titles", ["n"])
    assert [r.title for r in saved.orderBy("n").collect()] == titles
