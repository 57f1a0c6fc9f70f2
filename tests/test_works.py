"""Works for editions that have none, on made-up records."""

import datetime as dt

from folio.plans.works import assign_works, run_assign_works
from tests.conftest import tables
from tests.helpers import book_rows

DAY = dt.datetime(2020, 1, 1)


def test_existing_new_and_unknown(spark, scratch):
    keys = lambda *names: [None if n is None else {"key": n} for n in names]
    editions = book_rows(spark, [
        {"key": "b1", "title": " The  Sea", "authors": keys("old")},  # the author was merged into "anna"
        {"key": "b2", "title": "Hills", "authors": keys("anna", "bo")},
        {"key": "b3", "title": "HILLS", "authors": keys("bo", "cy")},
        {"key": "b4", "title": "hills", "authors": keys("cy"), "works": keys(None)},
        {"key": "b5", "title": "Hills", "authors": keys("di"), "works": []},
        {"key": "b6", "title": "null", "authors": keys("anna")},
        {"key": "b7", "title": "Hills", "authors": keys(None)},
        {"key": "b8", "title": "Hills", "authors": keys("anna"), "works": keys("w9")}])
    by = lambda *names: [{"author": {"key": n}, "type": None} for n in names]
    works = spark.createDataFrame(
        [("w2", 1, DAY, "the sea", by("anna")), ("w1", 1, DAY, "The sea", by("bo", "anna")), ("w0", 1, DAY, "The Sea", by("anna")), ("w0", 2, DAY, "Other", by("anna"))],
        "key string, revision long, last_modified timestamp, title string, authors array<struct<author struct<key string>, type string>>")
    authors = spark.createDataFrame([("old", 1, DAY, "/type/redirect", "anna"), ("anna", 1, DAY, "/type/author", None)],
                                    "key string, revision long, last_modified timestamp, type string, location string")
    found = {tuple(r) for r in assign_works(editions, works, authors, scratch).collect()}
    assert found == {("b1", "existing", "w1", None), ("b2", "new", None, "b2"), ("b3", "new", None, "b2"), ("b4", "new", None, "b2"),
                     ("b5", "new", None, "b5"), ("b6", "unknown", None, None), ("b7", "unknown", None, None)}
    assert {(r.key, r.title) for r in spark.read.parquet(f"{scratch}/new_works").collect()} == {("b2", "Hills"), ("b5", "Hills")}
    stored = {r.key: r.works and [w and w.key for w in r.works] for r in spark.read.parquet(f"{scratch}/catalogue").collect()}
    assert stored == {"b1": ["w1"], "b2": ["b2"], "b3": ["b2"], "b4": ["b2"], "b5": ["b5"], "b6": None, "b7": None, "b8": ["w9"]}


def test_every_edition_without_a_work_has_one_row(spark):
    found = run_assign_works(spark, tables("odd"))
    assert found.count() == found.select("key").distinct().count() > 0
    assert found.where("(status = 'existing') != (work_key IS NOT NULL) OR (status = 'new') != (new_work IS NOT NULL)").isEmpty()
