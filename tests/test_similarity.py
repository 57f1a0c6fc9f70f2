"""Near-duplicate titles and subject itemsets against brute force on made-up rows."""

import itertools
import random

from pyspark.sql import functions as F

from folio.plans.similarity import near_duplicate_titles, subject_itemsets, title_candidates

# Invented vocabulary for made-up titles.
WORDS = ["river", "stone", "garden", "night", "map", "songs", "winter", "harbor", "glass", "tower"]


def _books(spark, rows):
    from tests.helpers import book_rows
    return book_rows(spark, [{"key": k, "title": t, "authors": a} for k, t, a in rows])


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(220):
        author = [{"key": f"/authors/OL{rng.randint(1, 4)}A"}] if i % 9 else []
        n = rng.randint(2, 7)
        title = " ".join(rng.sample(WORDS, n))
        if i % 5 == 0:
            title = title.upper() + "!"
        rows.append((f"/books/OL{i}M", title, author))
    rows.append(("/books/OL999M", None, [{"key": "/authors/OL1A"}]))
    books = _books(spark, rows)
    got = {(r.key_a, r.key_b): round(r.similarity, 9) for r in near_duplicate_titles(books).collect()}
    import re
    docs = []
    for k, t, a in rows:
        if not a or t is None:
            continue
        w = {x for x in re.split(r"[^\w]+|_", t.lower()) if x}
        if len(w) >= 3:
            docs.append((k, a[0]["key"], w))
    want = {}
    for (k1, a1, w1), (k2, a2, w2) in itertools.combinations(docs, 2):
        j = len(w1 & w2) / len(w1 | w2)
        if a1 == a2 and j >= 0.8:
            want[tuple(sorted([k1, k2]))] = round(j, 9)
    assert want and got == want


def test_long_titles_match_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(80)]
    titles = []
    for size in (8, 9, 10, 13, 18, 27, 45):
        first = rng.sample(words, size)
        for _ in range(25):  # made-up variants: some words left out, some others added
            titles.append(rng.sample(first, size - rng.randint(0, size // 6)) + rng.sample(words, rng.randint(0, size // 6)))
    books = _books(spark, [(f"/books/OL{i}M", " ".join(t), [{"key": "/authors/OL1A"}]) for i, t in enumerate(titles)])
    want = set()
    for (i, x), (j, y) in itertools.combinations(enumerate(map(set, titles)), 2):
        if 5 * len(x & y) >= 4 * len(x | y):
            want.add(tuple(sorted([f"/books/OL{i}M", f"/books/OL{j}M"])))
    found = [(r.key_a, r.key_b) for r in near_duplicate_titles(books).collect()]
    assert len(want) > 300 and len(found) == len(want) and set(found) == want


def test_few_titles_of_a_prolific_author_are_compared(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(100)]
    titles = spark.createDataFrame([(f"/books/OL{i}M", "/authors/OL1A", sorted(rng.sample(vocabulary, rng.randint(3, 8)))) for i in range(5000)],
                                   "key string, author_key string, words array<string>")
    assert title_candidates(titles, 4, 5).count() < 1000


def test_itemsets_match_brute_force(spark):
    rng = random.Random(5)
    subjects = [f"S{i}" for i in range(12)]
    rows = []
    for i in range(300):
        basket = rng.sample(subjects, rng.randint(0, 5)) if i % 7 else None
        rows.append((f"/works/OL{i}W", 1, basket))
    rows.append(("/works/OL1W", 0, ["old"]))  # an older revision, ignored
    import datetime as dt
    works = spark.createDataFrame([(k, r, dt.datetime(2020, 1, 1), s) for k, r, s in rows],
                                  "key string, revision bigint, last_modified timestamp, subjects array<string>")
    got = {tuple(r.items): r.support for r in subject_itemsets(works, min_support=0.05).collect()}
    baskets = [set(s or []) for k, r, s in rows if r == 1]
    want = {}
    for size in (1, 2, 3):
        for combo in itertools.combinations(sorted(subjects), size):
            sup = sum(1 for b in baskets if set(combo) <= b)
            if sup >= 0.05 * len(baskets):
                want[combo] = sup
    assert got == want
