"""Misspelt author names against a comparison of all pairs."""

import datetime as dt
import unicodedata

from folio.plans.similarity import LONG_NAME, author_name_typos

BASE = "maria de los angeles fernandez y rodriguez"
# Made-up names, short and long ones, and some with odd spacing, case and letters.
NAMES = ["Ann Lee", "Anne Lee", "Ana Lee", "ann  LEE ", "An", "A", "Bo", "", None, "  ", "Jürgen Groß", "Jurgen Gross", "Ｊürgen Groß", "Иван", "Ивон",
         *(BASE[:n] for n in range(LONG_NAME - 3, LONG_NAME + 3)), BASE, "x" + BASE, BASE + "yz", "M" + BASE[2:], BASE.replace("los", "las"),
         BASE.replace("angeles", "angles").replace("y ", "i "), BASE * 30, BASE * 30 + "s", "q" + (BASE * 30)[3:], "Ann Lea"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_typos_match_all_pairs(spark):
    born = [None, "1950", "c1950", "1951"]
    day = dt.datetime(2020, 1, 1)
    rows = [(f"/authors/{i:03}", 2, day, "/type/author", name, born[i % 4]) for i, name in enumerate(NAMES)]
    rows += [("/authors/000", 1, day, "/type/author", "Bob", None), ("/authors/900", 1, day, "/type/redirect", "Ann Lee", None)]
    authors = spark.createDataFrame(rows, "key string, revision long, last_modified timestamp, type string, name string, birth_date string")
    tidy = [" ".join(unicodedata.normalize("NFKC", n or "").lower().split()) for n in NAMES]
    years = [None, 1950, 1950, 1951]
    expected = set()
    for i, a in enumerate(tidy):
        for j in range(i + 1, len(tidy)):
            b = tidy[j]
            if a and b and a != b and abs(len(a) - len(b)) <= 2 and (edits := distance(a, b)) <= 2:
                x, y = years[i % 4], years[j % 4]
                expected.add((f"/authors/{i:03}", f"/authors/{j:03}", edits, None if x is None or y is None else x == y))
    found = [tuple(r) for r in author_name_typos(authors).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 20
    assert author_name_typos(authors.where("false")).count() == 0
