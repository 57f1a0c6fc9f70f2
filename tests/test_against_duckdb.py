"""Every job that has a DuckDB statement of its result, compared row for row."""

import pytest

from folio.plans import authors, duckdb_sql as Q
from tests.conftest import tables
from tests.helpers import duck, same_rows


def test_stored_clean_layer_matches_statement(spark):
    from folio.plans.pipeline import run_clean_books

    got = run_clean_books(spark, tables("sf0.01"))
    want = duck("sf0.01").execute(Q.CLEAN_BOOKS_SQL)
    assert [d[0] for d in want.description] == got.columns
    assert same_rows(got.collect(), want.fetchall())
