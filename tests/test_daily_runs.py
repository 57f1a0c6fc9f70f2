"""Daily runs: one pass over the backlog equals single runs, and the log adds up."""

import pytest
from pyspark.sql import functions as F

from folio.plans import catalogue
from folio.plans.daily_runs import catch_up
from folio.session import read_table
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_one_pass_equals_single_runs(spark, scratch, scale):
    books = read_table(spark, tables(scale), "book_records")
    lines = read_table(spark, tables(scale), "dump_lines")
    snapshot = catalogue.snapshot_candidates(books)
    after, log = catch_up(snapshot, lines, f"{scratch}/all")
    whole = sorted(log.collect())
    state, parts = snapshot, None
    for i, when in enumerate(["arrived_at < '2026-11-01'", "arrived_at >= '2026-11-01'", "arrived_at >= '2026-12-01'"]):
        state, parts = catch_up(state, lines.where(when), f"{scratch}/{i}", parts)
    assert sorted(parts.collect()) == whole and state.count() == after.count()
    rows = books.select("key").distinct().count()
    for run in whole:
        rows += run.added - run.removed
        assert run.catalogue_rows == rows
    assert rows == catalogue.current_editions(after).count()
    assert sum(r.lines for r in whole) == lines.where("arrived_at IS NOT NULL").count()
    # The first half of the days, counted from the catalogue as it was known then.
    middle = whole[len(whole) // 2]
    records = catalogue.feed_records(catalogue.parse_feed_lines(lines))
    known = catalogue.snapshot_as_of(books, records.where(F.col("arrived_at").isNotNull()), f"{middle.run_day} 23:59:59.999999Z")
    assert known.count() == middle.catalogue_rows
