"""Small made-up inputs for what the sample tables don't hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio.functions.dates import normalize_date
from folio.plans import pipeline
from folio.session import read_table
from folio.sources.feed import parse_feed_lines, quarantine_bad_lines
from folio.streaming import feed_stream
from tests.conftest import tables


@pytest.mark.parametrize("text, expected", [
    ("circa March 1962", "1962-03-01"), ("c1962", "1962-01-01"), ("March 4, 1962", "1962-03-04"), ("1962-03-04", "1962-03-04"),
    ("19620304", "1962-03-04"), ("M3 1962", "1900-01-01"), ("1962-3-4", "1900-01-01"), ("+12345-1-1", "1900-01-01")])
def test_only_listed_date_shapes_are_read(spark, text, expected):
    assert spark.createDataFrame([(text,)], "d string").select(normalize_date(F.col("d"))).first()[0] == expected


GOOD = '{"type": {"key": "/type/edition"}, "key": "/books/OL1M", "revision": 1, "last_modified": {"value": "2026-10-01T00:00:00"}, "title": "A", "number_of_pages": 100, "publish_date": "1962", "genres": ["Art"]}'


def feed(spark, texts, start=0, day=1):
    rows = [(start + i, 1, i, dt.datetime(2026, 10, day), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, feed_stream.LINE_SCHEMA)


def test_a_line_is_exactly_one_object(spark):
    lines = feed(spark, [GOOD, GOOD + ",", GOOD + GOOD, GOOD + " junk }", GOOD + "," + GOOD, ",", " "])
    parsed = {r.line_id: r.corrupt_record is None for r in parse_feed_lines(lines).collect()}
    assert parsed == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False}
    reasons = {r.line_id: r.reason for r in quarantine_bad_lines(lines).collect()}
    assert reasons == {2: "malformed", 3: "malformed", 4: "malformed", 5: "malformed", 6: "empty"}


def test_streams_count_late_lines_and_drop_late_copies(spark, scratch):
    """One file per batch; the third repeats the first three weeks later."""
    other = GOOD.replace("OL1M", "OL2M")
    for i, (texts, day) in enumerate([([GOOD], 1), ([other], 30), ([GOOD], 22), ([GOOD.replace("OL1M", "OL3M")], 2)]):
        feed(spark, texts, start=10 * i, day=day).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    source = lambda: feed_stream.feed_line_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    feed_stream.clean_load_stream(source(), f"{scratch}/clean", f"{scratch}/c1")
    assert sorted(r.key for r in feed_stream.read_clean_feed(spark, f"{scratch}/clean").collect()) == ["/books/OL1M", "/books/OL2M", "/books/OL3M"]
    feed_stream.genre_count_stream(source(), f"{scratch}/genres", f"{scratch}/c2")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/genres").collect()] == [("Art", 3)]
    feed_stream.hourly_arrival_stream(source(), f"{scratch}/hours", f"{scratch}/c3")
    assert sum(r.lines for r in feed_stream.read_hourly_arrivals(spark, f"{scratch}/hours").collect()) == 4
    feed_stream.quarantine_stream(source(), f"{scratch}/bad", f"{scratch}/good", f"{scratch}/c4")
    assert feed_stream.read_batches(spark, f"{scratch}/bad", feed_stream.QUARANTINE_SCHEMA).count() == 0


def test_loads_without_rows(spark, scratch):
    raw = read_table(spark, tables("sf0.001"), "book_records")
    none = raw.where("false")
    assert pipeline.append_clean_history(raw, f"{scratch}/days", ["2026-01-01", "2026-01-02"]).count() == 2
    pipeline.load_clean_layer(none, f"{scratch}/days", "2026-01-02", mode="partition")
    assert pipeline.rows_per_load_date(pipeline.read_layer(spark, f"{scratch}/days")).count() == 1
    assert {r.rows for r in pipeline.refresh_reports(spark, none, f"{scratch}/refresh").collect()} == {0}


def test_a_users_report_comes_back_unchanged(spark, scratch):
    titles = ["", "NULL", " padded ", 'a "quoted" one', "back\\slash\\", "two\nlines", "dos\r\nlines", "comma, here"]
    table = spark.createDataFrame([(t, 30 + i) for i, t in enumerate(titles)] * 2, "title string, number_of_pages bigint")
    saved = pipeline.save_sql_report(spark, "repeated", pipeline.REPEATED_TITLES_SQL, table, scratch, table_name="mine")
    assert {tuple(r) for r in saved.collect()} == {(t, 2, 30 + i) for i, t in enumerate(titles)}


def test_a_folder_of_json_files_is_cleaned_in_one_call(spark, scratch):
    feed(spark, [GOOD, "{broken", GOOD.replace("100", "5"), ""]).select("line").write.text(f"{scratch}/raw")
    clean = pipeline.load_json_dump(spark, f"{scratch}/raw", f"{scratch}/clean", "2026-10-01")
    assert [(r.key, r.publish_year, str(r.load_date)) for r in clean.collect()] == [("/books/OL1M", "1962", "2026-10-01")]


def test_feed_field_of_another_type_is_null(spark):
    """Each made-up line gives a field a value of every JSON type; only the declared one is read."""
    from folio.sources.feed import checked_lines

    values = {"string": '"12"', "integer": "12", "number": "1.5", "boolean": "true", "null": "null", "object": "{}", "array": "[]"}
    declared = {"title": "string", "number_of_pages": "integer", "genres": "array"}
    rows = [(f"{field} {kind}", f'{{"key": "/books/OL1M", "revision": 1, "{field}": {value}}}') for field in declared for kind, value in values.items()]
    found = {r.line_id: r for r in checked_lines(spark.createDataFrame(rows, "line_id string, line string")).collect()}
    for field, family in declared.items():
        for kind in values:
            row = found[f"{field} {kind}"]
            assert (row[field] is not None) == (kind == family), (field, kind)
            assert row.reason == (None if kind in (family, "null") else "bad_type")
