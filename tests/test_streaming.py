"""Streaming jobs, fed in several micro-batches, against their batch counterparts."""

import os

import pytest
from pyspark.sql import functions as F

from folio.plans import catalogue
from folio.plans.reports import monthly_books_and_authors
from folio.session import read_table
from folio.sources import feed
from folio.streaming import feed_stream as S
from tests.conftest import tables
from tests.helpers import same_rows

PARTS = 4


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """The feed of the smallest tables split into arrival-ordered files."""
    lines = read_table(spark, tables("sf0.001"), "dump_lines")
    folder = str(tmp_path_factory.mktemp("feed"))
    bounds = lines.agg(F.min("line_id"), F.max("line_id")).first()
    step = (bounds[1] - bounds[0]) // PARTS + 1
    for i in range(PARTS):
        lo = bounds[0] + i * step
        (lines.where((F.col("line_id") >= lo) & (F.col("line_id") < lo + step))
         .coalesce(1).write.parquet(os.path.join(folder, f"part{i}")))
    return folder


def stream(spark, feed_dir):
    return S.feed_line_stream(spark, os.path.join(feed_dir, "part*"), base_path=feed_dir, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def lines(spark):
    return read_table(spark, tables("sf0.001"), "dump_lines")


def test_landing_survives_restarts(spark, feed_dir, lines, tmp_path):
    for _ in range(3):
        S.land_lines(stream(spark, feed_dir), str(tmp_path / "t"), str(tmp_path / "c"))
    landed = spark.read.parquet(str(tmp_path / "t"))
    assert landed.count() == lines.count()
    assert landed.select("line_id").distinct().count() == lines.count()
    assert landed.exceptAll(lines.select(landed.columns)).count() == 0


def test_landing_restarts_while_files_arrive(spark, lines, tmp_path):
    # The job is stopped after the first files; more files arrive; it is restarted.
    folder = str(tmp_path / "feed")
    half = lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    lines.where(F.col("line_id") <= half).coalesce(1).write.parquet(folder + "/a")
    S.land_lines(S.feed_line_stream(spark, folder + "/*", base_path=folder), str(tmp_path / "t"), str(tmp_path / "c"))
    first = spark.read.parquet(str(tmp_path / "t")).count()
    assert 0 < first < lines.count()
    lines.where(F.col("line_id") > half).coalesce(1).write.parquet(folder + "/b")
    for _ in range(2):
        S.land_lines(S.feed_line_stream(spark, folder + "/*", base_path=folder),
                     str(tmp_path / "t"), str(tmp_path / "c"))
    landed = spark.read.parquet(str(tmp_path / "t"))
    assert landed.count() == lines.count() == landed.select("line_id").distinct().count()


def test_quarantine_matches_batch(spark, feed_dir, lines, tmp_path):
    S.quarantine_stream(stream(spark, feed_dir), str(tmp_path / "q"), str(tmp_path / "g"), str(tmp_path / "c"))
    got = spark.read.parquet(str(tmp_path / "q")).drop("batch_id")
    want = feed.quarantine_bad_lines(lines)
    assert same_rows(got.select(want.columns).collect(), want.collect())
    good = spark.read.parquet(str(tmp_path / "g"))
    assert good.count() + got.count() == lines.count()


def _batch_accepted(lines):
    return S._first_arrivals(S._accepted_records(lines))


def test_clean_load_matches_batch(spark, feed_dir, lines, tmp_path):
    S.clean_load_stream(stream(spark, feed_dir), str(tmp_path / "t"), str(tmp_path / "c"))
    got = S.read_clean_feed(spark, str(tmp_path / "t"))
    want = S.clean_feed_records(_batch_accepted(lines))
    assert same_rows(got.select(want.columns).collect(), want.collect())
    assert got.groupBy(*S.DEDUP_KEYS).count().where("count > 1").count() == 0


def test_genre_counts_match_batch(spark, feed_dir, lines, tmp_path):
    S.genre_count_stream(stream(spark, feed_dir), str(tmp_path / "t"), str(tmp_path / "c"))
    got = spark.read.parquet(str(tmp_path / "t"))
    want = (_batch_accepted(lines).select(F.explode("genres").alias("genre"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("cnt")))
    assert same_rows(got.collect(), want.collect())


def test_monthly_counts_match_batch(spark, feed_dir, lines, tmp_path):
    S.monthly_count_stream(stream(spark, feed_dir), str(tmp_path / "t"), str(tmp_path / "c"))
    got = S.read_monthly_counts(spark, str(tmp_path / "t"))
    want = monthly_books_and_authors(S.clean_feed_records(_batch_accepted(lines)))
    assert got.collect() == want.collect()


def test_hourly_arrivals_count_every_line(spark, feed_dir, lines, tmp_path):
    S.hourly_arrival_stream(stream(spark, feed_dir), str(tmp_path / "t"), str(tmp_path / "c"))
    got = S.read_hourly_arrivals(spark, str(tmp_path / "t"))
    assert got.agg(F.sum("lines")).first()[0] == lines.count()
    bad = feed.line_reasons(lines).where(F.col("reason").isin("empty", "malformed")).count()
    assert got.agg(F.sum("corrupt")).first()[0] == bad
    deletes = feed.parse_feed_lines(lines).where(F.col("type") == feed.DELETE).count()
    assert got.agg(F.sum("deletes")).first()[0] == deletes
    want = lines.groupBy(F.window("arrived_at", "1 hour")).count()
    assert got.count() == want.count()


def test_upsert_stream_matches_batch(spark, feed_dir, tmp_path):
    books = read_table(spark, tables("sf0.001"), "book_records")
    table = str(tmp_path / "cat")
    S.init_catalogue(books, table)
    S.upsert_stream(stream(spark, feed_dir), table, str(tmp_path / "c"), str(tmp_path / "q"))
    got = S.read_catalogue(spark, table)
    want = catalogue.run_upsert_change_feed(spark, tables("sf0.001"))
    cols = ["key", "revision", "last_modified", "title", "source"]
    assert same_rows(got.select(cols).collect(), want.select(cols).collect())
    # Compaction keeps the catalogue, and applying the same feed again changes nothing.
    S.compact_catalogue(spark, table, str(tmp_path / "cat2"))
    S.upsert_stream(stream(spark, feed_dir), str(tmp_path / "cat2"), str(tmp_path / "c2"))
    again = S.read_catalogue(spark, str(tmp_path / "cat2"))
    assert same_rows(again.select(cols).collect(), want.select(cols).collect())
