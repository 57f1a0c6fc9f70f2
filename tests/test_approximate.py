"""Approximate and sampling jobs against exact answers and their stated bounds."""

import math

import pytest
from pyspark.sql import functions as F

from folio.plans import authors, genres
from folio.plans.cleaning import run_clean_rows
from tests.conftest import tables


@pytest.fixture(scope="module")
def clean(spark):
    rows = run_clean_rows(spark, tables("sf0.01")).persist()
    yield rows
    rows.unpersist()


def test_distinct_author_estimates(clean):
    exact = {r.publish_year: r.authors for r in authors.yearly_distinct_authors(clean).collect()}
    est = {r.publish_year: r.authors_est for r in authors.approx_distinct_authors_per_year(clean).collect()}
    assert set(est) == set(exact)
    for year, n in exact.items():
        bound = 1 if n < 20 else 0.05 * n
        assert abs(est[year] - n) <= bound, year


def test_page_quartiles_lie_near_exact_ranks(clean):
    pages = {}
    for r in clean.select("publish_year", "number_of_pages").collect():
        pages.setdefault(r.publish_year, []).append(r.number_of_pages)
    for r in genres.approx_page_quantiles(clean).collect():
        values = sorted(pages[r.publish_year])
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_top_genres_sketch_within_bounds(clean):
    exact = {r.genre: r.cnt for r in genres.genre_counts(clean).collect()}
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = {r.genre: r.est_count for r in genres.approx_top_genres(clean).collect()}
    assert len(got) <= 10
    for g, c in exact.items():
        if c > tenth + 0.01 * total:
            assert g in got
        if c < tenth - 0.01 * total:
            assert g not in got
    for g, e in got.items():
        assert abs(e - exact[g]) <= 0.01 * total


def test_sample_is_stratified_and_repeatable(clean):
    f = 0.2
    sample = genres.sample_by_year(clean, fraction=f, seed=3)
    again = genres.sample_by_year(clean, fraction=f, seed=3)
    rows = sorted(tuple(r) for r in sample.collect())
    assert rows == sorted(tuple(r) for r in again.collect())
    per_year = {r.publish_year: r.n for r in clean.groupBy("publish_year").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {}
    for _, _, year in rows:
        got[year] = got.get(year, 0) + 1
    for year, n in per_year.items():
        assert abs(got.get(year, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    clean_keys = {(r.key, r.revision) for r in clean.select("key", "revision").collect()}
    assert all((k, rev) in clean_keys for k, rev, _ in rows)
