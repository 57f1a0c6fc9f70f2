"""Title duplicates against a plain-Python grouping of the current editions."""

import re
import unicodedata
from collections import defaultdict

import pytest

from folio.plans.catalogue import latest_revision_per_key
from folio.plans.quality import title_duplicates
from folio.session import read_table
from tests.conftest import tables
from tests.helpers import book_rows


def expected(rows):
    groups = defaultdict(list)
    for key, title, authors in rows:
        if title is None:
            continue
        norm = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", title).lower()).strip()
        if norm in ("", "null"):
            continue
        keys = tuple(sorted({a for a in authors or [] if a is not None}))
        groups[(norm, keys)].append(key)
    return {(t, a): sorted(ks) for (t, a), ks in groups.items() if len(ks) >= 2}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_python_grouping(spark, scale):
    books = read_table(spark, tables(scale), "book_records")
    current = latest_revision_per_key(books).select("key", "title", "authors.key").collect()
    want = expected([(r[0], r[1], r[2]) for r in current])
    got = {(r.norm_title, tuple(r.authors)): list(r.keys) for r in title_duplicates(books).collect()}
    assert got == want
    assert all(r.n == len(r.keys) for r in title_duplicates(books).collect())


def test_unicode_forms_and_spacing(spark):
    # Made-up titles: full-width letters, a ligature and odd spacing fold together.
    rows = [
        {"key": "/books/OL1M", "title": "Ｔｈｅ  Ｏﬃce ", "authors": [{"key": "/authors/OL1A"}]},
        {"key": "/books/OL2M", "title": "the office", "authors": [{"key": "/authors/OL1A"}, {"key": None}]},
        {"key": "/books/OL3M", "title": "THE OFFICE", "authors": [{"key": "/authors/OL2A"}]},
        {"key": "/books/OL4M", "title": "NULL", "authors": None},
        {"key": "/books/OL5M", "title": "null", "authors": []},
    ]
    got = [(r.norm_title, list(r.authors), list(r.keys)) for r in title_duplicates(book_rows(spark, rows)).collect()]
    assert got == [("the office", ["/authors/OL1A"], ["/books/OL1M", "/books/OL2M"])]
