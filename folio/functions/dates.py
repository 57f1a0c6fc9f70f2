"""Free-text publication dates to ISO text, as native Spark column expressions.

Catalogue dates are typed by hand: ``1962``, ``March 4, 1962``, ``03 1962``,
``3/4/1962``, ``c1962``, ``Sept. 1962`` and plenty of junk. The rule:

* the text is trimmed, inner white space collapsed and read case-insensitively;
* a leading ``c`` or ``circa``, ordinal suffixes (``4th``),
  a full stop after a month abbreviation and one trailing full stop are ignored;
* accepted shapes are ``yyyy``, ``MM yyyy``, ``Month yyyy``, ``Month d yyyy``,
  ``Month d, yyyy``, ``d Month yyyy``, ``yyyy-MM-dd``, ``yyyyMMdd`` and
  ``a/b/yyyy`` (month first unless ``a`` exceeds 12);
* a missing month or day is 01;
* anything else, including impossible calendar dates, becomes ``1900-01-01``;
* null stays null.

Everything is built from ``regexp_replace``, ``regexp_extract`` and
``try_to_date``, so it runs inside whole-stage code generation with no Python
worker, and Catalyst can still push filters on other columns into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.relational import add_computed_once

FALLBACK_DATE = "1900-01-01"

# English month names accepted in dates: full names, three-letter
# abbreviations, and the common four-letter "sept".
MONTH_NUMBERS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6, "jul": 7,
    "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "sept": 9,
}

# Stands before what the rules below have read; typed text has no such character.
MARK = "\x01"
# Accepted shapes. The tidied text is first given month numbers for month
# names ("march 4, 1962" -> "<MARK>3 4, 1962"); each shape is then rewritten to
# "<MARK>y-m-d" by one anchored replacement. The rewrites cannot match each other's
# output, so applying them in sequence applies exactly the one that fits.
_REWRITES = [
    (r"^(\d{4})$", MARK + "$1-1-1"),  # yyyy
    (r"^(\d{1,2}) (\d{4})$", MARK + "$2-$1-1"),  # MM yyyy
    ("^" + MARK + r"(\d{1,2}) (\d{4})$", MARK + "$2-$1-1"),  # Month yyyy
    ("^" + MARK + r"(\d{1,2}) (\d{1,2})(?:, ?| )(\d{4})$", MARK + "$3-$1-$2"),  # Month d[,] yyyy
    (rf"^(\d{{1,2}}) {MARK}(\d{{1,2}}) (\d{{4}})$", MARK + "$3-$2-$1"),  # d Month yyyy
    (r"^(\d{4})(-?)(\d{2})\2(\d{2})$", MARK + "$1-$3-$4"),  # yyyyMMdd, yyyy-MM-dd
    (r"^(1[3-9]|[2-9]\d)/(\d{1,2})/(\d{4})$", MARK + "$3-$2-$1"),  # d/M/yyyy when d > 12
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", MARK + "$3-$1-$2"),  # M/d/yyyy
]
_YEAR_ONLY = r"^\d{4}$"
_YEAR_MONTH = rf"^{MARK}?\d{{1,2}} \d{{4}}$"


def tidy_date_text(c: Column) -> Column:
    """Lower-case, collapse and trim white space, drop ignorable decorations.

    Removed: a leading ``circa`` or ``c`` (unless a word begins with it), ordinal
    suffixes, the full stop after an abbreviation and one trailing full stop.
    """
    t = F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))
    t = F.regexp_replace(t, r"^(?:circa\.? ?|c(?:\. ?| |(?=\d)))|(?<=\d)(?:st|nd|rd|th)\b", "")
    return F.regexp_replace(t, r"([a-z])\.|\.$", "$1")


def _with_month_numbers(t: Column) -> Column:
    """Replace a month name by ``MARK`` and its number; other text is left unchanged."""
    lookup = F.create_map(*[x for k, v in MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(str(v)))])
    number = F.try_element_at(lookup, F.regexp_extract(t, "([a-z]+)", 1))
    # "$0" re-inserts the matched word when it names no month.
    return F.regexp_replace(t, "[a-z]+", F.coalesce(F.concat(F.lit(MARK), number), F.lit("$0")))


def shaped_date_text(c: Column) -> Column:
    """The tidied text with month names turned into numbers."""
    return _with_month_numbers(tidy_date_text(c))


def _canonical(shaped: Column) -> Column:
    for pattern, replacement in _REWRITES:
        shaped = F.regexp_replace(shaped, pattern, replacement)
    return shaped


def parsed_date(c: Column) -> Column:
    """The calendar date a free-text value names, or null when it names none.

    ``try_to_date`` parses the whole text strictly, so anything the rewrites
    left in another form (ranges, brackets, words) and impossible dates such
    as February 30 give null.
    """
    return F.try_to_date(_canonical(shaped_date_text(c)), f"{MARK}yyyy-M-d")


def normalize_date(c: Column) -> Column:
    """ISO ``yyyy-MM-dd`` text for a free-text date; ``1900-01-01`` if unreadable."""
    iso = F.coalesce(F.date_format(parsed_date(c), "yyyy-MM-dd"), F.lit(FALLBACK_DATE))
    return F.when(c.isNotNull(), iso)


def date_shape(c: Column) -> Column:
    """Class of a free-text date: null, fallback, year, year_month or full."""
    coded = F.regexp_replace(
        F.regexp_replace(shaped_date_text(c), _YEAR_ONLY, "#year"), _YEAR_MONTH, "#year_month")
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(normalize_date(c) == F.lit(FALLBACK_DATE), F.lit("fallback"))
        .when(coded.startswith("#"), F.substring(coded, 2, 20))
        .otherwise(F.lit("full"))
    )


def split_date_parts(df: DataFrame, iso_col: str = "new_publish_date",
                     prefix: str = "publish") -> DataFrame:
    """Add zero-padded ``<prefix>_year``, ``_month`` and ``_day`` text columns."""
    iso = F.col(iso_col)
    return df.withColumns({
        f"{prefix}_year": F.substring(iso, 1, 4),
        f"{prefix}_month": F.substring(iso, 6, 2),
        f"{prefix}_day": F.substring(iso, 9, 2),
    })


def with_normalized_publish_date(df: DataFrame, source_col: str = "publish_date") -> DataFrame:
    """Add ``new_publish_date`` and its year, month and day parts."""
    return split_date_parts(add_computed_once(df, "new_publish_date", normalize_date(F.col(source_col))))


def year_of(iso: Column) -> Column:
    """Integer year of ISO date text; null for null or the fallback date."""
    return F.when(iso != F.lit(FALLBACK_DATE), F.substring(iso, 1, 4).try_cast("int"))


def add_date_shape(df: DataFrame, source_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` with :func:`date_shape` of ``source_col``."""
    return df.withColumn(out_col, date_shape(F.col(source_col)))
