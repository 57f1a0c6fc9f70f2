"""Tables that the catalogue jobs keep: what is stored, and that applying a feed again changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from folio.plans import catalogue, pipeline, quality, reports, similarity
from folio.session import read_table
from folio.sources import feed
from tests.conftest import tables
from tests.helpers import same_rows
from tests.test_plans import formatted


def test_applying_the_feed_again_changes_nothing(spark, scratch):
    lines = read_table(spark, tables("sf0.001"), "dump_lines")
    snapshot = catalogue.snapshot_candidates(read_table(spark, tables("sf0.001"), "book_records"))
    once = catalogue.apply_change_feed(snapshot, lines, f"{scratch}/once")
    twice = catalogue.apply_change_feed(once, lines, f"{scratch}/twice")
    assert same_rows(once.collect(), twice.collect())
    assert spark.read.parquet(f"{scratch}/once/quarantine").count() == feed.quarantine_bad_lines(lines).count()


def test_history_only_grows_by_new_versions(spark, scratch):
    table = f"{scratch}/versions"
    candidates = catalogue.snapshot_candidates(read_table(spark, tables("sf0.001"), "book_records"))
    catalogue.distinct_versions(candidates.where("revision <= 2")).write.parquet(table)
    for _ in range(2):
        catalogue.append_versions(candidates, table)
    assert spark.read.parquet(table).count() == catalogue.distinct_versions(candidates).count()


def test_lines_and_rows_are_kept_or_set_aside(spark, scratch):
    lines = read_table(spark, tables("sf0.001"), "dump_lines")
    bad = feed.route_lines(lines, f"{scratch}/lines")
    assert bad.count() + spark.read.parquet(f"{scratch}/lines/table=changes").count() == lines.count()
    assert feed.route_lines(lines.where("false"), f"{scratch}/none").count() == 0
    raw = read_table(spark, tables("sf0.001"), "book_records")
    rejects = pipeline.load_with_rejects(raw, f"{scratch}/books")
    assert rejects.count() + spark.read.orc(f"{scratch}/books/clean").count() == raw.count()


def test_jobs_read_only_what_they_need(spark, scratch):
    raw = read_table(spark, tables("sf0.001"), "book_records")
    scan = [line for line in formatted(quality.format_counts(raw)).splitlines() if "ReadSchema" in line]
    assert scan == ["ReadSchema: struct<key:string,revision:bigint,last_modified:timestamp,physical_format:string>"]
    pipeline.load_clean_layer(raw, f"{scratch}/clean")
    monthly = formatted(reports.monthly_books_and_authors(spark.read.orc(f"{scratch}/clean")))
    assert "GreaterThanOrEqual(publish_year,1950)" in monthly and "LessThanOrEqual(publish_year,1970)" in monthly


def test_authors_with_an_agreeing_name_pair_up(spark):
    """Made-up records: the same words in any order, unless the birth years differ."""
    rows = [("A1", "Venn, Ada", None, ["A. Venn"], "1900"), ("A2", " ADA  Venn", None, None, None), ("A3", "Ada Venn", "a venn", None, "1901"),
            ("A4", "Ada Ada Venn", None, [None, "., "], None), ("A5", None, "VENN. A", ["Ada Venn"], "c1901"), ("A6", None, None, None, None)]
    authors = spark.createDataFrame([(k, "/type/author", 1, dt.datetime(2020, 1, 1), *r) for k, *r in rows],
                                    "key string, type string, revision long, last_modified timestamp, name string, personal_name string, "
                                    "alternate_names array<string>, birth_date string")
    found = {tuple(r) for r in similarity.author_merge_candidates(authors).collect()}
    # 1900 is the year of the fallback date, so A1's is unknown.
    assert found == {("A1", "A2", False), ("A1", "A3", False), ("A1", "A5", False), ("A2", "A3", False), ("A2", "A5", False), ("A3", "A5", True)}


def test_search_documents_of_works_without_editions(spark):
    from folio.plans.search import work_search_documents

    load = lambda name: read_table(spark, tables("sf0.001"), name)
    works = load("work_records")
    found = work_search_documents(works, load("author_records"), load("book_records").where("false"), load("language_codes"))
    assert found.count() == works.select("key").distinct().count()
    assert found.where("editions != 0 OR size(isbns) != 0 OR authors IS NULL OR first_year IS NOT NULL").isEmpty()
    assert found.where(F.size("subjects") > 0).count() > 0
