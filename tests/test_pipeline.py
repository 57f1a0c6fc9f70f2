"""Stored clean layer, CSV reports, SQL binding and the daily refresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from folio.plans import pipeline, reports
from folio.plans.cleaning import clean_editions
from folio.session import read_table
from folio.sources.csv_reports import read_report_csv, write_report_csv
from folio.sources.jsonl import read_json_lines
from folio.sources.layers import files_per_load_date, read_layer, rows_per_load_date
from tests.conftest import tables


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, tables("sf0.001"), "book_records")


def test_clean_layer_round_trip(spark, raw, scratch):
    path = os.path.join(scratch, "clean")
    pipeline.load_clean_layer(raw, path, "2026-03-01")
    layer = read_layer(spark, path)
    expected = clean_editions(raw, "2026-03-01")
    assert layer.count() == expected.count()
    assert dict(layer.dtypes)["load_date"] == "date"
    assert set(raw.columns) <= set(layer.columns)
    assert layer.exceptAll(expected.select(layer.columns)).count() == 0
    files = [f for f in os.listdir(os.path.join(path, "load_date=2026-03-01")) if f.endswith(".orc")]
    assert 1 <= len(files) <= spark.sparkContext.defaultParallelism


def test_static_replace_and_dynamic_history(spark, raw, scratch):
    path = os.path.join(scratch, "layer")
    pipeline.load_clean_layer(raw, path, "2026-01-01")
    pipeline.load_clean_layer(raw, path, "2026-01-02")
    assert [r.load_date for r in rows_per_load_date(read_layer(spark, path)).collect()] == [dt.date(2026, 1, 2)]
    hist = os.path.join(scratch, "hist")
    counts = pipeline.append_clean_history(raw, hist, ["2026-01-01", "2026-01-02", "2026-01-02"])
    n = clean_editions(raw).count()
    assert sorted(tuple(r) for r in counts.collect()) == [(dt.date(2026, 1, 1), n), (dt.date(2026, 1, 2), n)]


def test_compaction_keeps_rows(spark, raw, scratch):
    path = os.path.join(scratch, "many")
    pipeline.load_clean_layer(raw.repartition(6), path, "2026-01-01", mode="partition")
    before = read_layer(spark, path)
    before_rows = before.count()
    assert files_per_load_date(before).collect()[0].files > 2
    from folio.sources.layers import compact_layer
    compact_layer(spark, path, max_files=2)
    after = read_layer(spark, path)
    stats = files_per_load_date(after).collect()[0]
    assert 1 <= stats.files <= 2 and stats.rows == before_rows
    assert after.exceptAll(clean_editions(raw, "2026-01-01").select(after.columns)).count() == 0


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up rows with awkward text: commas, quotes, spaces and non-ASCII.
    df = spark.createDataFrame([("1951", "01", 3, 2), ('a, "b"', " 02 ", 1, 1), ("Été", "x", 0, 5)],
                               "publish_year string, publish_month string, no_of_authors bigint, "
                               "no_of_books_published bigint")
    folder = os.path.join(scratch, "report")
    write_report_csv(df, folder, order_by=["publish_year", "publish_month"])
    back = read_report_csv(spark, folder, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1
    with pytest.raises(Exception):
        write_report_csv(df, folder)
    write_report_csv(df, folder, overwrite=True)


def test_export_preserves_report_order(spark, raw, scratch):
    monthly = reports.monthly_books_and_authors(clean_editions(raw))
    back = pipeline.export_report_csv(monthly, os.path.join(scratch, "m"), ["publish_year", "publish_month"])
    assert back.collect() == monthly.collect()


def test_named_report_and_custom_sql(spark, raw, scratch):
    layer = os.path.join(scratch, "clean")
    pipeline.load_clean_layer(raw, layer)
    out = os.path.join(scratch, "out")
    got = pipeline.run_named_report(spark, layer, "top_genres", save_to=out)
    assert got.collect() == reports.top_genres(clean_editions(raw)).collect()
    assert os.path.isdir(os.path.join(out, "top_genres"))
    sql = "SELECT count(*) AS n FROM IDENTIFIER(:table) WHERE number_of_pages > 100"
    n = pipeline.run_sql_report(spark, sql, read_layer(spark, layer), "books").collect()[0].n
    assert n == clean_editions(raw).where("number_of_pages > 100").count()
    assert spark.sql("SELECT count(*) FROM books").collect()[0][0] == clean_editions(raw).count()
    with pytest.raises(ValueError):
        pipeline.run_named_report(spark, layer, "no_such_report")


def test_refresh_reports(spark, raw, scratch):
    result = {r.report: r.rows for r in pipeline.refresh_reports(spark, raw, scratch, "2026-01-05").collect()}
    clean = clean_editions(raw)
    assert result == {
        "top_genres": reports.top_genres(clean).count(),
        "longest_books": reports.longest_books(clean).count(),
        "monthly_books_and_authors": reports.monthly_books_and_authors(clean).count(),
        "yearly_author_credits": reports.yearly_author_credits(clean).count(),
        "top_coauthors": reports.top_coauthors(clean).count(),
    }
    again = {r.report: r.rows for r in pipeline.refresh_reports(spark, raw, scratch, "2026-01-06").collect()}
    assert again == result


def test_json_lines_reader(spark, scratch):
    path = os.path.join(scratch, "j")
    os.makedirs(path)
    with open(os.path.join(path, "a.json"), "w") as f:
        f.write('{"id": 1, "name": "a"},\n{"id": 2, "name": "b"}\n{"id": "xii", "name": "c"}\n{"id": 4,\n')
    inferred = read_json_lines(spark, path)
    assert inferred.where(F.col("name").isNotNull()).count() == 3
    typed = read_json_lines(spark, path, "id bigint, name string")
    rows = {r.name: r.id for r in typed.where(F.col("name").isNotNull()).collect()}
    assert rows == {"a": 1, "b": 2, "c": None}
    bad = typed.where(F.col("_corrupt_record").isNotNull()).select("name", "_corrupt_record").collect()
    assert len(bad) >= 1 and all(r.name is None for r in bad)


def test_user_function(spark):
    df = spark.createDataFrame([("a b  c",), (None,)], "title string")
    got = [r.title_words for r in pipeline.apply_user_function(df).collect()]
    assert got == [3, None]
