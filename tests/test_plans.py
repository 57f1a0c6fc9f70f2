"""Physical-plan properties the jobs rely on at scale."""

from folio.plans import authors, reports
from folio.plans.cleaning import clean_editions
from folio.plans.catalogue import latest_revision_per_key
from folio.session import read_table
from tests.conftest import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def raw(spark):
    return read_table(spark, tables("sf0.01"), "book_records")


def test_cleaning_has_no_python_and_pushes_filters(spark):
    text = formatted(clean_editions(raw(spark)))
    assert "PythonEval" not in text and "EvalPython" not in text
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    for f in ("IsNotNull(title)", "IsNotNull(number_of_pages)", "GreaterThan(number_of_pages,20)"):
        assert f in pushed


def test_monthly_report_reads_only_needed_columns_and_has_no_join(spark):
    text = formatted(reports.monthly_books_and_authors(clean_editions(raw(spark))))
    assert "Join" not in text
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "authors:array<struct<key:string>>" in read_schema
    assert "genres" not in read_schema and "subjects" not in read_schema


def test_top_k_reports_avoid_a_global_sort(spark):
    for df in (reports.top_genres(clean_editions(raw(spark))), reports.top_coauthors(clean_editions(raw(spark)))):
        assert "TakeOrderedAndProject" in plan(df)


def test_counts_are_partially_aggregated(spark):
    text = formatted(authors.yearly_distinct_authors(clean_editions(raw(spark))))
    assert text.count("HashAggregate") >= 2


def test_latest_version_is_an_aggregate_not_a_window(spark):
    text = formatted(latest_revision_per_key(raw(spark)))
    assert "Window" not in text
    assert "SortAggregate" in text or "HashAggregate" in text or "ObjectHashAggregate" in text


def test_merging_a_feed_parses_each_line_once(spark, scratch, monkeypatch):
    from folio.plans import catalogue, daily_runs
    from folio.sources import feed

    parsed, parse = [], feed.with_variant
    monkeypatch.setattr(feed, "with_variant", lambda lines: parsed.append(1) or parse(lines))
    books, lines = (read_table(spark, tables("odd"), name) for name in ("book_records", "dump_lines"))
    catalogue.apply_change_feed(catalogue.snapshot_candidates(books), lines, f"{scratch}/a")
    assert len(parsed) == 1
    daily_runs.catch_up(catalogue.snapshot_candidates(books), lines, f"{scratch}/b")
    assert len(parsed) == 2
