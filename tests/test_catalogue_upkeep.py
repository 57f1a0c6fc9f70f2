"""The current catalogue's upkeep: references, the monthly report and published dumps."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from folio.plans import duckdb_sql as Q
from folio.plans import monthly_upkeep, publish, references
from folio.plans.catalogue import EDITION_COLUMNS, latest_revision_per_key, snapshot_candidates
from folio.plans.pipeline import load_json_dump
from folio.plans.cleaning import clean_editions
from folio.session import materialize, read_table
from folio.sources.feed import line_reasons
from tests.conftest import tables
from tests.helpers import book_rows, duck, rows_of, same_rows


def table(spark, name, scale="sf0.001"):
    return read_table(spark, tables(scale), name)


def test_references_of_made_up_editions(spark, scratch):
    keys = lambda *names: None if names == (None,) else [None if n == "null" else {"key": n} for n in names]
    editions = book_rows(spark, [
        {"key": "1", "title": "kept", "authors": keys("old", "new", "gone", "null", "other", "new"), "works": keys(None), "languages": keys("xx")},
        {"key": "2", "authors": keys(), "works": keys("w", "w"), "languages": keys("en")}])
    valid = spark.createDataFrame([("authors", "old", "new"), ("authors", "new", "new"), ("authors", "other", "other"), ("works", "w", "w"), ("languages", "en", "en")],
                                  "field string, ref string, target string")
    repaired = references.repair_references(editions, valid, f"{scratch}/first")
    plain = lambda df: [tuple(r) for r in df.orderBy("key").select(
        "key", "title", *(F.col(f"{f}.key") for f in references.FIELDS), "redirected", "broken", "repeated").collect()]
    assert plain(repaired) == [("1", "kept", ["new", "other"], None, [], 1, 3, 2), ("2", None, [], ["w"], ["en"], 0, 0, 1)]
    assert sorted(rows_of(spark.read.parquet(f"{scratch}/first/broken").select("key", "field", "ref")), key=repr) == [
        ("1", "authors", "gone"), ("1", "authors", None), ("1", "languages", "xx")]
    again = references.repair_references(repaired.select(*EDITION_COLUMNS), valid, f"{scratch}/second")
    assert again.select(*EDITION_COLUMNS).exceptAll(repaired.select(*EDITION_COLUMNS)).isEmpty() and again.where("redirected + broken + repeated > 0").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_monthly_report_after_every_run(spark, scratch, scale):
    """Each day's stored report is that of the catalogue as it was known then."""
    log = monthly_upkeep.keep_monthly_report(snapshot_candidates(table(spark, "book_records", scale)), table(spark, "dump_lines", scale), scratch)
    totals, con = spark.read.parquet(f"{scratch}/totals"), duck(scale)
    days = [d for d, in con.execute("SELECT DISTINCT CAST(timezone('UTC', arrived_at) AS DATE) FROM dump_lines ORDER BY 1").fetchall()]
    report = lambda day: {tuple(r[:2]): tuple(r[2:]) for r in con.execute(Q.monthly_report_as_of_sql(f"{day} 23:59:59.999999")).fetchall()}
    before, expected = report(days[0] - dt.timedelta(days=1)), set()
    for day in days:
        after = report(day)
        assert {tuple(r[:2]): tuple(r[2:]) for r in monthly_upkeep.report_after(totals, day).collect()} == after
        expected |= {(day, *m, *after.get(m, (0, 0)), *before.get(m, (0, 0))) for m in {*before, *after} if before.get(m) != after.get(m)}
        before = after
    assert {tuple(r) for r in log.collect()} == expected and log.count() == len(expected)
    assert {tuple(r[:2]): tuple(r[2:]) for r in spark.read.parquet(f"{scratch}/report").collect()} == before


def test_published_dump_reads_back(spark, scratch):
    # Made-up rows with text that JSON must escape.
    odd = book_rows(spark, [{"key": "/books/ 1", "title": ' "a"\\\n é ', "notes": "", "genres": [None, ""], "authors": [None, {"key": None}], "isbn_13": [],
                             "last_modified": dt.datetime(2020, 5, 17, 3, 4, 5, 678901)}])
    editions = latest_revision_per_key(table(spark, "book_records")).unionByName(odd)
    files = publish.publish_dump(editions, f"{scratch}/a", lines_per_file=100).orderBy("file_no").collect()
    n = editions.count()
    assert [f.file_no for f in files] == list(range(1, len(files) + 1)) and [f.lines for f in files] == [100] * (n // 100) + ([n % 100] if n % 100 else [])
    back = publish.read_dump(spark, f"{scratch}/a")
    assert same_rows(back.select(*EDITION_COLUMNS).collect(), editions.select(*EDITION_COLUMNS).collect())
    order = [r.key for r in back.orderBy("file_no", "line_no").collect()]
    assert order == sorted(order)
    lines = spark.read.text(f"{scratch}/a/dump").select(F.col("value").alias("line"))
    assert line_reasons(lines).where("reason IS NOT NULL").isEmpty()
    loaded = load_json_dump(spark, f"{scratch}/a/dump", os.path.join(scratch, "clean"))
    assert loaded.count() == clean_editions(editions).count()
    assert publish.publish_dump(editions.where("false"), f"{scratch}/b").isEmpty() and publish.read_dump(spark, f"{scratch}/b").isEmpty()


def test_publishing_moves_whole_editions_once(spark, scratch, monkeypatch):
    """Only keys are put in order before the dump is written, and files read in one piece or by lines are the same."""
    stored = []
    monkeypatch.setattr(publish, "materialize", lambda df, name: stored.append(df.columns) or materialize(df, name))
    editions = latest_revision_per_key(table(spark, "book_records"))
    publish.publish_dump(editions, scratch, lines_per_file=100)
    assert [set(columns) & set(EDITION_COLUMNS) for columns in stored] == [{"key"}]
    pieces = publish.read_dump(spark, scratch).collect()
    monkeypatch.setattr(publish, "WHOLE_FILE", 0)
    assert same_rows(publish.read_dump(spark, scratch).collect(), pieces) and len(pieces) == editions.count()
    assert [(r.file_no, r.line_no) for r in sorted(pieces, key=lambda r: r.key)] == [(i // 100 + 1, i % 100 + 1) for i in range(len(pieces))]
