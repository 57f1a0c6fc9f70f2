"""The catalogue jobs' results stated independently in DuckDB SQL.

These statements run over the input tables registered as views under their
own names (``book_records``, ``author_records`` ...). The test suite runs each
one in DuckDB and compares it with the Spark job, so every rule here is
written again from its definition rather than derived from the Spark code.
The date rule in particular is restated with RE2 patterns and ``strptime``.
"""

from __future__ import annotations

# Free-text publish date -> ISO text, by the rule documented in
# folio.functions.dates, as a DuckDB expression over the column `d`.
_TIDY = r"""regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    trim(regexp_replace(lower(d), '\s+', ' ', 'g')),
    '^(?:circa\.? ?|c\. ?|c |c([0-9]))', '\1'),
    '([0-9])(st|nd|rd|th)\b', '\1', 'g'),
    '([a-z])\.', '\1', 'g'),
    '\.$', '')"""

_MONTH_CASE = """CASE regexp_extract(t, '([a-z]+)', 1)
    WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2
    WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4
    WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7
    WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9
    WHEN 'sept' THEN 9 WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11
    WHEN 'nov' THEN 11 WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END"""


def shaped_date_sql(column: str) -> str:
    """Tidied date text with month names replaced by ``m<number>``."""
    tidy = _TIDY.replace("(d)", f"({column})")
    return (f"(SELECT CASE WHEN m IS NULL THEN t ELSE regexp_replace(t, '[a-z]+', 'm' || m, 'g') END "
            f"FROM (SELECT t, {_MONTH_CASE} AS m FROM (SELECT {tidy} AS t)))")


def iso_date_sql(column: str) -> str:
    """A DuckDB expression normalising the free-text date ``column`` to ISO text."""
    d = f"({column})"
    s = shaped_date_sql(column)
    for pattern, repl in [
        (r"^([0-9]{4})$", r"\1-1-1"),
        (r"^([0-9]{1,2}) ([0-9]{4})$", r"\2-\1-1"),
        (r"^m([0-9]{1,2}) ([0-9]{4})$", r"\2-\1-1"),
        (r"^m([0-9]{1,2}) ([0-9]{1,2})(, ?| )([0-9]{4})$", r"\4-\1-\2"),
        (r"^([0-9]{1,2}) m([0-9]{1,2}) ([0-9]{4})$", r"\3-\2-\1"),
        (r"^([0-9]{4})([0-9]{2})([0-9]{2})$", r"\1-\2-\3"),
        (r"^(1[3-9]|[2-9][0-9])/([0-9]{1,2})/([0-9]{4})$", r"\3-\2-\1"),
        (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", r"\3-\1-\2"),
    ]:
        s = f"regexp_replace({s}, '{pattern}', '{repl}')"
    parsed = (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
              f"THEN try_strptime({s}, '%Y-%m-%d') END)")
    return (f"(CASE WHEN {d} IS NULL THEN NULL ELSE coalesce("
            f"printf('%04d-%02d-%02d', year({parsed}), month({parsed}), day({parsed})), '1900-01-01') END)")


CLEAN_EDITIONS_SQL = f"""
SELECT *, substr(new_publish_date, 1, 4) AS publish_year, substr(new_publish_date, 6, 2) AS publish_month,
       substr(new_publish_date, 9, 2) AS publish_day, current_date AS load_date
FROM (SELECT *, {iso_date_sql('publish_date')} AS new_publish_date
      FROM book_records WHERE title IS NOT NULL AND number_of_pages > 20)
WHERE try_cast(substr(new_publish_date, 1, 4) AS INTEGER) > 1950
"""

CLEAN_BOOKS_SQL = f"""
SELECT * REPLACE (timezone('UTC', last_modified) AS last_modified) FROM ({CLEAN_EDITIONS_SQL})
"""

NORMALIZE_PUBLISH_DATES_SQL = f"""
SELECT key, publish_date, n AS new_publish_date, substr(n, 1, 4) AS publish_year,
       substr(n, 6, 2) AS publish_month, substr(n, 9, 2) AS publish_day
FROM (SELECT key, publish_date, {iso_date_sql('publish_date')} AS n FROM book_records)
"""

_WITH_CLEAN = f"WITH clean AS ({CLEAN_EDITIONS_SQL})\n"

TOP_GENRES_SQL = _WITH_CLEAN + """
SELECT genre AS top_5_genres FROM (
  SELECT genre, count(*) AS cnt FROM (SELECT unnest(genres) AS genre FROM clean) GROUP BY genre
) ORDER BY cnt DESC, genre ASC NULLS FIRST LIMIT 5
"""

LONGEST_BOOKS_SQL = _WITH_CLEAN + """
SELECT title FROM clean WHERE number_of_pages = (SELECT max(number_of_pages) FROM clean)
"""

MONTHLY_BOOKS_AND_AUTHORS_SQL = _WITH_CLEAN + """
, in_range AS (SELECT * FROM clean WHERE try_cast(publish_year AS INTEGER) BETWEEN 1950 AND 1970)
SELECT b.publish_year, b.publish_month, a.no_of_authors, b.no_of_books_published
FROM (SELECT publish_year, publish_month, count(*) AS no_of_authors
      FROM (SELECT publish_year, publish_month, unnest(authors) AS author FROM in_range)
      GROUP BY ALL) a
JOIN (SELECT publish_year, publish_month, count(*) AS no_of_books_published FROM in_range GROUP BY ALL) b
  ON a.publish_year = b.publish_year AND a.publish_month = b.publish_month
ORDER BY b.publish_year, b.publish_month
"""

YEARLY_AUTHOR_CREDITS_SQL = _WITH_CLEAN + """
SELECT publish_year, count(*) AS no_of_authors_with_one_book
FROM (SELECT publish_year, unnest(authors) AS author FROM clean)
GROUP BY publish_year HAVING count(*) > 1
"""

TOP_COAUTHORS_SQL = _WITH_CLEAN + """
, credits AS (SELECT key, unnest(authors).key AS author_key FROM clean)
SELECT substr(author_key, 10) AS top_5_co_authors FROM (
  SELECT author_key, count(*) AS cnt FROM credits
  WHERE key IN (SELECT key FROM credits WHERE key IS NOT NULL GROUP BY key HAVING count(*) > 1)
  GROUP BY author_key
) ORDER BY cnt DESC, author_key ASC NULLS FIRST LIMIT 5
"""


# One row per key: highest revision, then latest edit; remaining ties broken by
# the row content, largest first, as the Spark aggregate does.
LATEST_BOOKS = """SELECT * FROM book_records QUALIFY row_number() OVER (PARTITION BY key ORDER BY
    revision DESC, last_modified DESC, title DESC NULLS LAST, subtitle DESC NULLS LAST,
    number_of_pages DESC NULLS LAST, publish_date DESC NULLS LAST, authors DESC NULLS LAST,
    genres DESC NULLS LAST, subjects DESC NULLS LAST, publishers DESC NULLS LAST, languages DESC NULLS LAST,
    isbn_13 DESC NULLS LAST, works DESC NULLS LAST, physical_format DESC NULLS LAST, notes DESC NULLS LAST,
    source_records DESC NULLS LAST) = 1"""
LATEST_AUTHORS = """SELECT * FROM author_records
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY revision DESC, last_modified DESC) = 1"""
LATEST_WORKS = """SELECT * FROM work_records
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY revision DESC, last_modified DESC) = 1"""
_ALL_BOOK_COLUMNS = ("key, revision, last_modified, title, subtitle, number_of_pages, publish_date, authors, "
                     "genres, subjects, publishers, languages, isbn_13, works, physical_format, notes, "
                     "source_records")

CLEAN_REJECTS_SQL = f"""
SELECT key, revision, title, number_of_pages, publish_date, reason FROM (
  SELECT *, CASE WHEN title IS NULL THEN 'null_title'
                 WHEN number_of_pages IS NULL OR number_of_pages <= 20 THEN 'few_pages'
                 WHEN y IS NULL OR y <= 1950 THEN 'early_or_bad_date' END AS reason
  FROM (SELECT *, try_cast(substr({iso_date_sql('publish_date')}, 1, 4) AS INTEGER) AS y FROM book_records))
WHERE reason IS NOT NULL
"""

LOAD_AUDIT_SQL = f"""
WITH b AS (SELECT title, number_of_pages,
                  try_cast(substr({iso_date_sql('publish_date')}, 1, 4) AS INTEGER) AS y FROM book_records)
SELECT 1::INTEGER AS stage_no, 'input' AS stage, count(*) AS rows FROM b
UNION ALL SELECT 2, 'title_not_null', count(*) FILTER (WHERE title IS NOT NULL) FROM b
UNION ALL SELECT 3, 'pages_over_20', count(*) FILTER (WHERE title IS NOT NULL AND number_of_pages > 20) FROM b
UNION ALL SELECT 4, 'year_over_1950',
  count(*) FILTER (WHERE title IS NOT NULL AND number_of_pages > 20 AND y > 1950) FROM b
"""

AUTHOR_CREDITS_SQL = _WITH_CLEAN + """
SELECT key, publish_year, publish_month, unnest(authors).key AS author_key,
       CAST(unnest(range(1, len(authors) + 1)) AS INTEGER) AS position
FROM clean
"""

GENRE_COUNTS_SQL = _WITH_CLEAN + """
SELECT genre, count(*) AS cnt FROM (SELECT unnest(genres) AS genre FROM clean) GROUP BY genre
"""

YEARLY_DISTINCT_AUTHORS_SQL = _WITH_CLEAN + """
SELECT publish_year, count(DISTINCT author_key) AS authors
FROM (SELECT publish_year, unnest(authors).key AS author_key FROM clean)
WHERE author_key IS NOT NULL GROUP BY publish_year
"""

TOP_AUTHORS_BY_BOOKS_SQL = _WITH_CLEAN + """
SELECT substr(author_key, 10) AS author, books FROM (
  SELECT author_key, count(DISTINCT key) AS books
  FROM (SELECT key, unnest(authors).key AS author_key FROM clean)
  WHERE author_key IS NOT NULL GROUP BY author_key)
ORDER BY books DESC, author_key LIMIT 5
"""

COAUTHOR_PAIRS_SQL = _WITH_CLEAN + """
, r AS (SELECT row_number() OVER () AS rid, key, authors FROM clean)
, c AS (SELECT rid, key, unnest(authors).key AS a FROM r)
, p AS (SELECT DISTINCT x.key, x.a AS author_a, y.a AS author_b FROM c x JOIN c y ON x.rid = y.rid AND x.a < y.a)
SELECT author_a, author_b, count(*) AS books FROM p GROUP BY author_a, author_b
"""

PAGES_BY_GENRE_SQL = _WITH_CLEAN + """
SELECT genre, count(*) AS books, avg(number_of_pages) AS avg_pages, min(number_of_pages) AS min_pages,
       max(number_of_pages) AS max_pages
FROM (SELECT unnest(genres) AS genre, number_of_pages FROM clean) GROUP BY genre
"""

GENRE_YEAR_TREND_SQL = _WITH_CLEAN + """
, g AS (SELECT publish_year, genre, count(*) AS books
        FROM (SELECT publish_year, unnest(genres) AS genre FROM clean) GROUP BY publish_year, genre)
SELECT publish_year, genre, books, books / sum(books) OVER (PARTITION BY publish_year) AS share FROM g
"""

AUTHOR_ACTIVE_YEARS_SQL = _WITH_CLEAN + """
SELECT author_key, min(try_cast(publish_year AS INTEGER)) AS first_year,
       max(try_cast(publish_year AS INTEGER)) AS last_year, count(DISTINCT key) AS books
FROM (SELECT key, publish_year, unnest(authors).key AS author_key FROM clean)
WHERE author_key IS NOT NULL GROUP BY author_key
"""

MONTHLY_RUNNING_TOTALS_SQL = f"""
WITH m AS ({MONTHLY_BOOKS_AND_AUTHORS_SQL})
SELECT publish_year, publish_month, no_of_books_published,
       CAST(sum(no_of_books_published) OVER w AS BIGINT) AS cumulative_books,
       CAST(sum(no_of_authors) OVER w AS BIGINT) AS cumulative_credits,
       no_of_books_published - lag(no_of_books_published) OVER (ORDER BY publish_year, publish_month)
         AS books_change
FROM m WINDOW w AS (ORDER BY publish_year, publish_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TITLE_WORD_COUNTS_SQL = _WITH_CLEAN + r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(lower(title), '[^\p{L}\p{N}]+')) AS word FROM clean)
WHERE word <> '' GROUP BY word
"""

MEDIAN_PAGES_BY_YEAR_SQL = _WITH_CLEAN + """
SELECT publish_year, count(*) AS books, CAST(median(number_of_pages) AS DOUBLE) AS median_pages,
       min(number_of_pages) AS min_pages, max(number_of_pages) AS max_pages
FROM clean GROUP BY publish_year
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT key, revision, timezone('UTC', last_modified) AS last_modified, count(*) AS copies
FROM book_records GROUP BY {_ALL_BOOK_COLUMNS} HAVING count(*) > 1
"""

DISTINCT_RECORDS_SQL = """
SELECT DISTINCT * REPLACE (timezone('UTC', last_modified) AS last_modified) FROM book_records
"""

REPEATED_KEY_REPORT_SQL = f"""
WITH contents AS (SELECT key, revision, count(*) AS n FROM book_records GROUP BY {_ALL_BOOK_COLUMNS}),
per_revision AS (SELECT key, revision, sum(n) AS rows, count(*) AS variants FROM contents GROUP BY key, revision)
SELECT key, CAST(sum(rows) AS BIGINT) AS rows, count(revision) AS revisions, max(revision) AS max_revision,
       bool_or(variants > 1) AS has_conflict
FROM per_revision GROUP BY key HAVING sum(rows) > 1
"""

LATEST_REVISION_PER_KEY_SQL = f"""
SELECT * REPLACE (timezone('UTC', last_modified) AS last_modified) FROM ({LATEST_BOOKS})
"""


def _completeness_part(name: str, kind: str) -> str:
    if kind == "text":
        empty = rf"regexp_replace({name}, '^\s+|\s+$', '', 'g') = ''"
    elif kind == "array":
        empty = f"len({name}) = 0"
    else:
        empty = "false"
    return (f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {empty}) AS empties FROM book_records")


_COLUMN_KINDS = [("key", "text"), ("revision", "other"), ("last_modified", "other"), ("title", "text"),
                 ("subtitle", "text"), ("number_of_pages", "other"), ("publish_date", "text"),
                 ("authors", "array"), ("genres", "array"), ("subjects", "array"), ("publishers", "array"),
                 ("languages", "array"), ("isbn_13", "array"), ("works", "array"), ("physical_format", "text"),
                 ("notes", "text"), ("source_records", "array")]
FIELD_COMPLETENESS_SQL = "\nUNION ALL\n".join(_completeness_part(n, k) for n, k in _COLUMN_KINDS)

DATE_SHAPE_PROFILE_SQL = f"""
SELECT shape, count(*) AS rows FROM (
  SELECT CASE WHEN publish_date IS NULL THEN 'null'
              WHEN {iso_date_sql('publish_date')} = '1900-01-01' THEN 'fallback'
              WHEN regexp_full_match({shaped_date_sql('publish_date')}, '[0-9]{{4}}') THEN 'year'
              WHEN regexp_full_match({shaped_date_sql('publish_date')}, 'm?[0-9]{{1,2}} [0-9]{{4}}')
                THEN 'year_month'
              ELSE 'full' END AS shape
  FROM book_records)
GROUP BY shape
"""

_ISBN_PAIRS = r"""
SELECT key, isbn, d AS isbn_digits,
       coalesce(CASE WHEN regexp_full_match(d, '97[89][0-9]{10}') THEN
         list_sum(list_transform(range(13),
           lambda i: CAST(substr(d, i + 1, 1) AS INTEGER) * CASE WHEN i % 2 = 0 THEN 1 ELSE 3 END)) % 10 = 0
       END, false) AS valid
FROM (SELECT DISTINCT key, isbn, regexp_replace(isbn, '[-\s]', '', 'g') AS d
      FROM (SELECT key, unnest(isbn_13) AS isbn FROM book_records) WHERE isbn IS NOT NULL)
"""
ISBN_CHECK_SQL = _ISBN_PAIRS

ISBN_SHARED_KEYS_SQL = f"""
SELECT isbn_digits, count(DISTINCT key) AS keys, list_sort(list(DISTINCT key)) AS key_list
FROM ({_ISBN_PAIRS}) WHERE valid GROUP BY isbn_digits HAVING count(DISTINCT key) > 1
"""

BOOKS_PER_LANGUAGE_SQL = f"""
WITH cur AS ({LATEST_BOOKS}),
per AS (SELECT unnest(CASE WHEN coalesce(len(l), 0) > 0 THEN l ELSE [NULL::VARCHAR] END) AS language_key
        FROM (SELECT list_distinct(list_transform(languages, lambda x: x.key)) AS l FROM cur))
SELECT per.language_key, lc.name, count(*) AS books
FROM per LEFT JOIN language_codes lc ON lc.key = per.language_key
GROUP BY per.language_key, lc.name
"""

PUBLISHER_COUNTS_SQL = rf"""
WITH cur AS ({LATEST_BOOKS})
SELECT publisher, count(DISTINCT key) AS editions FROM (
  SELECT key, trim(regexp_replace(p, '\s+', ' ', 'g')) AS publisher
  FROM (SELECT key, unnest(publishers) AS p FROM cur))
WHERE publisher IS NOT NULL AND publisher <> '' GROUP BY publisher
"""

FORMAT_COUNTS_SQL = rf"""
WITH cur AS ({LATEST_BOOKS})
SELECT CASE WHEN f <> '' THEN f END AS format, count(*) AS editions
FROM (SELECT lower(regexp_replace(physical_format, '^\s+|\s+$', '', 'g')) AS f FROM cur)
GROUP BY CASE WHEN f <> '' THEN f END
"""

EDITIONS_PER_WORK_SQL = f"""
WITH cur AS ({LATEST_BOOKS}), lw AS ({LATEST_WORKS}),
ew AS (SELECT key, unnest(works).key AS work_key FROM cur)
SELECT ew.work_key, lw.title, count(DISTINCT ew.key) AS editions
FROM ew LEFT JOIN lw ON lw.key = ew.work_key
WHERE ew.work_key IS NOT NULL GROUP BY ew.work_key, lw.title
"""

WORK_FIRST_EDITION_YEAR_SQL = f"""
WITH cur AS ({LATEST_BOOKS}), lw AS ({LATEST_WORKS}),
ew AS (SELECT work_key, CASE WHEN iso <> '1900-01-01' THEN try_cast(substr(iso, 1, 4) AS INTEGER) END AS y
       FROM (SELECT unnest(works).key AS work_key, {iso_date_sql('publish_date')} AS iso FROM cur)
       WHERE work_key IS NOT NULL),
fy AS (SELECT work_key, min(y) AS first_edition_year FROM ew GROUP BY work_key),
st AS (SELECT key AS work_key, CASE WHEN iso <> '1900-01-01' THEN try_cast(substr(iso, 1, 4) AS INTEGER) END
         AS stated_year
       FROM (SELECT key, {iso_date_sql('first_publish_date')} AS iso FROM lw))
SELECT coalesce(fy.work_key, st.work_key) AS work_key, fy.first_edition_year, st.stated_year,
       fy.first_edition_year = st.stated_year AS agree
FROM fy FULL OUTER JOIN st ON fy.work_key = st.work_key
"""

DANGLING_AUTHOR_REFS_SQL = """
SELECT author_key, count(DISTINCT key) AS editions
FROM (SELECT key, unnest(authors).key AS author_key FROM book_records)
WHERE author_key IS NOT NULL AND author_key NOT IN (SELECT key FROM author_records)
GROUP BY author_key
"""

REDIRECTED_CREDITS_SQL = f"""
WITH cur AS ({LATEST_BOOKS}), la AS ({LATEST_AUTHORS})
SELECT c.author_key, la.location, count(DISTINCT c.key) AS editions
FROM (SELECT key, unnest(authors).key AS author_key FROM cur) c
JOIN la ON la.key = c.author_key AND la.type = '/type/redirect'
GROUP BY c.author_key, la.location
"""

AUTHOR_DATES_NORMALIZED_SQL = f"""
SELECT key, revision, birth_date, death_date, birth_iso, death_iso,
       CASE WHEN birth_iso <> '1900-01-01' AND death_iso <> '1900-01-01'
            THEN CAST(substr(death_iso, 1, 4) AS INTEGER) - CAST(substr(birth_iso, 1, 4) AS INTEGER) END
         AS lifespan_years
FROM (SELECT key, revision, birth_date, death_date, {iso_date_sql('birth_date')} AS birth_iso,
             {iso_date_sql('death_date')} AS death_iso
      FROM author_records WHERE type = '/type/author')
"""

TOP_COAUTHORS_NAMED_SQL = _WITH_CLEAN + f"""
, credits AS (SELECT key, unnest(authors).key AS author_key FROM clean)
, top AS (SELECT author_key, count(*) AS credits FROM credits
          WHERE key IN (SELECT key FROM credits WHERE key IS NOT NULL GROUP BY key HAVING count(*) > 1)
          GROUP BY author_key ORDER BY credits DESC, author_key ASC NULLS FIRST LIMIT 5)
, la AS ({LATEST_AUTHORS})
SELECT CAST(row_number() OVER (ORDER BY top.credits DESC, top.author_key ASC NULLS FIRST) AS INTEGER) AS rank,
       top.author_key, top.credits,
       CASE WHEN la.type <> '/type/redirect' THEN trim(la.name) END AS name
FROM top LEFT JOIN la ON la.key = top.author_key
"""

RESOLVE_AUTHOR_REDIRECTS_SQL = f"""
WITH RECURSIVE la AS ({LATEST_AUTHORS}),
walk(author_key, here, hops, visited) AS (
  SELECT key, location, 1, [key] FROM la WHERE type = '/type/redirect'
  UNION ALL
  SELECT w.author_key, n.location, w.hops + 1, list_append(w.visited, w.here)
  FROM walk w JOIN la n ON n.key = w.here
  WHERE n.type = '/type/redirect' AND NOT list_contains(w.visited, w.here)),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY author_key ORDER BY hops DESC) = 1)
SELECT last.author_key,
       CASE WHEN last.here IS NULL THEN NULL WHEN list_contains(last.visited, last.here) THEN NULL ELSE last.here END
         AS target,
       CAST(last.hops AS INTEGER) AS hops,
       CASE WHEN last.here IS NULL THEN 'dangling'
            WHEN list_contains(last.visited, last.here) THEN 'cycle'
            WHEN n.key IS NULL THEN 'dangling'
            ELSE 'resolved' END AS status
FROM last LEFT JOIN la n ON n.key = last.here
"""

VALIDATE_FEED_FILES_SQL = """
WITH recv AS (SELECT file_id, count(*) AS received_lines,
                     list(struct_pack(n := line_no, t := line) ORDER BY line_no, line) AS content
              FROM dump_lines GROUP BY file_id),
allf AS (SELECT coalesce(f.file_id, r.file_id) AS file_id, f.file_name, f.published_at, f.declared_lines,
                coalesce(r.received_lines, 0) AS received_lines, r.content
         FROM dump_files f FULL OUTER JOIN recv r ON f.file_id = r.file_id)
SELECT a.file_id, a.file_name, timezone('UTC', a.published_at) AS published_at, a.declared_lines,
       a.received_lines,
       CASE WHEN a.declared_lines IS NULL THEN 'unknown' WHEN a.received_lines = 0 THEN 'missing'
            WHEN a.received_lines < a.declared_lines THEN 'short'
            WHEN a.received_lines > a.declared_lines THEN 'over' ELSE 'complete' END AS status,
       (SELECT b.file_id FROM allf b
        WHERE b.published_at < a.published_at AND b.content = a.content AND b.received_lines > 0
        ORDER BY b.published_at, b.file_id LIMIT 1) AS resend_of
FROM allf a
"""


# Change feed. A line's text loses a leading byte-order mark, outer white
# space and one trailing comma; it is a record when it is one JSON object.
_FEED_TEXT = r"""regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''),
    '^\s+|\s+$', '', 'g'), '\s*,$', '')"""
_STRING_FIELDS = ["title", "subtitle", "publish_date", "physical_format"]
_ARRAY_FIELDS = {"authors": "[{\"key\": \"VARCHAR\"}]", "genres": "VARCHAR[]", "subjects": "VARCHAR[]",
                 "publishers": "VARCHAR[]", "languages": "[{\"key\": \"VARCHAR\"}]", "isbn_13": "VARCHAR[]",
                 "works": "[{\"key\": \"VARCHAR\"}]", "source_records": "VARCHAR[]"}
_INTEGER = "('BIGINT', 'UBIGINT')"


def _feed_field(name: str) -> str:
    t = f"json_type(j, '$.{name}')"
    if name in _STRING_FIELDS or name == "key":
        return f"CASE WHEN ok AND {t} = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END"
    if name in ("revision", "number_of_pages"):
        return f"CASE WHEN ok AND {t} IN {_INTEGER} THEN CAST(json_extract(j, '$.{name}') AS BIGINT) END"
    shape = _ARRAY_FIELDS[name]
    if shape == "VARCHAR[]":
        value = f"CAST(json_extract(j, '$.{name}') AS VARCHAR[])"
    else:
        value = f"from_json(json_extract(j, '$.{name}'), '{shape}')"
    return f"CASE WHEN ok AND {t} = 'ARRAY' THEN {value} END"


_FEED_COLUMNS = ["title", "subtitle", "number_of_pages", "publish_date", "authors", "genres", "subjects",
                 "publishers", "languages", "isbn_13", "works", "physical_format", "source_records"]

# `j` is the text of lines that are one JSON object, else null, so the JSON
# functions below never see malformed input.
FEED_TEXT_SQL = f"""
SELECT *, j IS NOT NULL AS ok FROM (
  SELECT *, CASE WHEN text LIKE '{{%}}' AND coalesce(json_valid(text), false)
                 THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS j
  FROM (SELECT line_id, file_id, line_no, arrived_at, line, {_FEED_TEXT} AS text FROM dump_lines))
"""

PARSE_FEED_LINES_SQL = f"""
SELECT line_id, file_id, timezone('UTC', arrived_at) AS arrived_at,
       CASE WHEN ok AND json_type(j, '$.type') = 'OBJECT' THEN json_extract_string(j, '$.type.key') END
         AS type,
       {_feed_field('key')} AS key,
       {_feed_field('revision')} AS revision,
       CASE WHEN ok AND json_type(j, '$.last_modified') = 'OBJECT'
            THEN timezone('UTC', try_cast(json_extract_string(j, '$.last_modified.value') || 'Z' AS TIMESTAMPTZ))
       END AS last_modified,
       {", ".join(f"{_feed_field(c)} AS {c}" for c in _FEED_COLUMNS)},
       CASE WHEN NOT ok THEN line END AS corrupt_record
FROM ({FEED_TEXT_SQL}) WHERE text <> ''
"""

_FAMILIES = {"type": "('OBJECT')", "last_modified": "('OBJECT')", "notes": "('VARCHAR')",
             **{c: "('VARCHAR')" for c in _STRING_FIELDS},
             "number_of_pages": _INTEGER, **{c: "('ARRAY')" for c in _ARRAY_FIELDS}}
_MISTYPED = " OR ".join(
    f"coalesce(json_type(j, '$.{name}') NOT IN {fams} AND json_type(j, '$.{name}') <> 'NULL', false)"
    for name, fams in _FAMILIES.items())

QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, file_id, line_no, reason, line FROM (
  SELECT *, CASE WHEN text = '' THEN 'empty'
                 WHEN NOT ok THEN 'malformed'
                 WHEN coalesce(json_type(j, '$.key'), '') <> 'VARCHAR'
                      OR coalesce(json_type(j, '$.revision'), '') NOT IN {_INTEGER} THEN 'missing_key'
                 WHEN {_MISTYPED} THEN 'bad_type' END AS reason
  FROM ({FEED_TEXT_SQL}))
WHERE reason IS NOT NULL
"""

FEED_RECORDS_SQL = f"""
SELECT * FROM ({PARSE_FEED_LINES_SQL})
WHERE corrupt_record IS NULL AND key IS NOT NULL AND revision IS NOT NULL
"""

LATE_FEED_RECORDS_SQL = f"""
SELECT line_id, key, last_modified, arrived_at,
       (epoch_us(arrived_at) - epoch_us(last_modified)) / 3600000000.0 AS lateness_hours
FROM ({PARSE_FEED_LINES_SQL})
WHERE corrupt_record IS NULL AND last_modified IS NOT NULL
  AND (epoch_us(arrived_at) - epoch_us(last_modified)) / 3600000000.0 > 24
"""

_CANDIDATES = f"""
SELECT key, revision, timezone('UTC', last_modified) AS last_modified, title, subtitle, number_of_pages,
       publish_date, authors, genres, subjects, publishers, languages, isbn_13, works, physical_format, notes,
       source_records, '/type/edition' AS type, 0 AS is_feed, NULL::TIMESTAMP AS arrived_at,
       NULL::BIGINT AS line_id
FROM book_records
UNION ALL
SELECT key, revision, last_modified, title, subtitle, number_of_pages, publish_date, authors, genres, subjects,
       publishers, languages, isbn_13, works, physical_format, NULL::VARCHAR AS notes, source_records, type,
       1 AS is_feed, arrived_at, line_id
FROM ({FEED_RECORDS_SQL})
"""

_WINNER_ORDER = """revision DESC, is_feed DESC, last_modified DESC NULLS LAST, arrived_at DESC NULLS LAST,
    line_id DESC NULLS LAST, title DESC NULLS LAST, subtitle DESC NULLS LAST, number_of_pages DESC NULLS LAST,
    publish_date DESC NULLS LAST, authors DESC NULLS LAST, genres DESC NULLS LAST, subjects DESC NULLS LAST,
    publishers DESC NULLS LAST, languages DESC NULLS LAST, isbn_13 DESC NULLS LAST, works DESC NULLS LAST,
    physical_format DESC NULLS LAST, notes DESC NULLS LAST, source_records DESC NULLS LAST"""


def _upsert_sql(candidates: str) -> str:
    return f"""
SELECT key, revision, last_modified, title, subtitle, number_of_pages, publish_date, authors, genres, subjects,
       publishers, languages, isbn_13, works, physical_format, notes, source_records,
       CASE WHEN is_feed = 1 THEN 'feed' ELSE 'snapshot' END AS source
FROM ({candidates}) QUALIFY row_number() OVER (PARTITION BY key ORDER BY {_WINNER_ORDER}) = 1
   AND (type IS NULL OR type <> '/type/delete')
"""


UPSERT_CHANGE_FEED_SQL = _upsert_sql(_CANDIDATES)

# The as-of moment used by the snapshot_as_of job's default.
SNAPSHOT_AS_OF_SQL = _upsert_sql(_CANDIDATES.replace(
    f"FROM ({FEED_RECORDS_SQL})", f"FROM ({FEED_RECORDS_SQL}) WHERE arrived_at <= TIMESTAMP '2026-11-15 00:00:00'"))

SNAPSHOT_DIFF_SQL = f"""
WITH o AS ({LATEST_REVISION_PER_KEY_SQL}), n AS ({UPSERT_CHANGE_FEED_SQL})
SELECT coalesce(o.key, n.key) AS key,
       CASE WHEN o.key IS NULL THEN 'added' WHEN n.key IS NULL THEN 'removed' ELSE 'updated' END AS change,
       o.revision AS old_revision, n.revision AS new_revision
FROM o FULL OUTER JOIN n ON o.key = n.key
WHERE o.key IS NULL OR n.key IS NULL
   OR o.revision IS DISTINCT FROM n.revision OR o.last_modified IS DISTINCT FROM n.last_modified
   OR o.title IS DISTINCT FROM n.title OR o.subtitle IS DISTINCT FROM n.subtitle
   OR o.number_of_pages IS DISTINCT FROM n.number_of_pages OR o.publish_date IS DISTINCT FROM n.publish_date
   OR o.authors IS DISTINCT FROM n.authors OR o.genres IS DISTINCT FROM n.genres
   OR o.subjects IS DISTINCT FROM n.subjects OR o.publishers IS DISTINCT FROM n.publishers
   OR o.languages IS DISTINCT FROM n.languages OR o.isbn_13 IS DISTINCT FROM n.isbn_13
   OR o.works IS DISTINCT FROM n.works OR o.physical_format IS DISTINCT FROM n.physical_format
   OR o.notes IS DISTINCT FROM n.notes OR o.source_records IS DISTINCT FROM n.source_records
"""

REVISION_HISTORY_SQL = f"""
WITH reps AS (
  SELECT * FROM ({_CANDIDATES})
  QUALIFY row_number() OVER (PARTITION BY key, revision ORDER BY last_modified DESC NULLS LAST, is_feed DESC,
          arrived_at DESC NULLS LAST, line_id DESC NULLS LAST, type DESC NULLS LAST, title DESC NULLS LAST,
          number_of_pages DESC NULLS LAST, publish_date DESC NULLS LAST) = 1)
SELECT key, revision, last_modified AS valid_from,
       lead(last_modified) OVER (PARTITION BY key ORDER BY revision) AS valid_to,
       lead(revision) OVER (PARTITION BY key ORDER BY revision) IS NULL AS is_current,
       coalesce(type = '/type/delete', false) AS is_delete,
       title, number_of_pages, publish_date
FROM reps
"""

EDIT_ACTIVITY_MONTHLY_SQL = f"""
SELECT month, sum(s)::BIGINT AS snapshot_edits, sum(f)::BIGINT AS feed_edits, sum(d)::BIGINT AS deletes FROM (
  SELECT CAST(date_trunc('month', timezone('UTC', last_modified)) AS DATE) AS month, 1 AS s, 0 AS f, 0 AS d
  FROM book_records
  UNION ALL
  SELECT CAST(date_trunc('month', last_modified) AS DATE), 0, 1, CASE WHEN type = '/type/delete' THEN 1 ELSE 0 END
  FROM ({PARSE_FEED_LINES_SQL}) WHERE corrupt_record IS NULL AND last_modified IS NOT NULL)
GROUP BY month
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH fields AS (
  SELECT line_id, k AS field, json_type(j, '$."' || k || '"') AS t
  FROM (SELECT line_id, j, unnest(json_keys(j)) AS k FROM ({FEED_TEXT_SQL}) WHERE ok)),
declared(field, fams) AS (VALUES {", ".join(f"('{n}', {f.replace('(', '[').replace(')', ']')})"
                                           for n, f in {"key": "('VARCHAR')", "revision": _INTEGER,
                                                        **_FAMILIES}.items())})
SELECT f.field, count(*) AS lines, bool_or(d.field IS NOT NULL) AS declared,
       CASE WHEN bool_or(d.field IS NOT NULL)
            THEN count(*) FILTER (WHERE f.t <> 'NULL' AND NOT list_contains(d.fams, f.t)) END AS wrong_type
FROM fields f LEFT JOIN declared d ON d.field = f.field
GROUP BY f.field
"""

CLEAN_CURRENT_CATALOGUE_SQL = f"""
SELECT *, substr(new_publish_date, 1, 4) AS publish_year, substr(new_publish_date, 6, 2) AS publish_month,
       substr(new_publish_date, 9, 2) AS publish_day, current_date AS load_date
FROM (SELECT *, {iso_date_sql('publish_date')} AS new_publish_date
      FROM ({UPSERT_CHANGE_FEED_SQL}) WHERE title IS NOT NULL AND number_of_pages > 20)
WHERE try_cast(substr(new_publish_date, 1, 4) AS INTEGER) > 1950
"""

# Single steps.
DROP_NULLS_SQL = "SELECT key, revision, title FROM book_records WHERE title IS NOT NULL"
FILTER_GREATER_THAN_SQL = "SELECT key, revision, number_of_pages FROM book_records WHERE number_of_pages > 20"
FILTER_YEAR_RANGE_SQL = f"""
SELECT * FROM ({NORMALIZE_PUBLISH_DATES_SQL.replace('SELECT key, publish_date,', 'SELECT key, revision, publish_date,')
                .replace('FROM (SELECT key, publish_date,', 'FROM (SELECT key, revision, publish_date,')})
WHERE try_cast(publish_year AS INTEGER) BETWEEN 1950 AND 1970
"""
ROWS_AT_MAX_SQL = _WITH_CLEAN + """
SELECT key, title, number_of_pages FROM clean WHERE number_of_pages = (SELECT max(number_of_pages) FROM clean)
"""
PROJECT_ALIAS_SQL = _WITH_CLEAN + "SELECT key AS book_key, publish_year AS year, publish_month AS month FROM clean"
ADD_LOAD_DATE_SQL = "SELECT key, revision, DATE '2026-12-31' AS load_date FROM book_records"
SEMI_JOIN_IN_SQL = _WITH_CLEAN + """
SELECT key, title FROM clean
WHERE key IN (SELECT key FROM clean WHERE key IS NOT NULL GROUP BY key HAVING sum(coalesce(len(authors), 0)) > 1)
"""
COUNT_BY_COMPOSITE_KEY_SQL = _WITH_CLEAN + """
SELECT publish_year, publish_month, count(*) AS books FROM clean GROUP BY publish_year, publish_month
"""
GLOBAL_MAX_SQL = _WITH_CLEAN + "SELECT max(number_of_pages) AS max_pages FROM clean"
STRIP_KEY_PREFIX_SQL = """
SELECT author_key, substr(author_key, 10) AS short_key
FROM (SELECT DISTINCT unnest(authors).key AS author_key FROM book_records)
"""
CAST_YEAR_SQL = f"""
SELECT key, publish_year, try_cast(publish_year AS INTEGER) AS year FROM ({NORMALIZE_PUBLISH_DATES_SQL})
"""
ARRAY_STRUCT_FIELD_SQL = """
SELECT key, list_transform(authors, lambda a: a.key) AS author_keys FROM book_records
"""
TEMP_VIEW_SQL = f"""
SELECT * REPLACE (timezone('UTC', last_modified) AS last_modified, DATE '2026-12-31' AS load_date)
FROM ({CLEAN_EDITIONS_SQL})
"""

TOP_COAUTHORS_RESOLVED_SQL = _WITH_CLEAN + f"""
, resolved AS ({RESOLVE_AUTHOR_REDIRECTS_SQL.replace('WITH RECURSIVE ', 'WITH RECURSIVE ', 1)})
, credits AS (SELECT key, unnest(authors).key AS author_key FROM clean)
, mapped AS (SELECT coalesce(r.target, c.author_key) AS author
             FROM credits c LEFT JOIN resolved r ON r.author_key = c.author_key AND r.status = 'resolved'
             WHERE c.key IN (SELECT key FROM credits WHERE key IS NOT NULL GROUP BY key HAVING count(*) > 1))
SELECT substr(author, 10) AS top_5_co_authors FROM (
  SELECT author, count(*) AS cnt FROM mapped GROUP BY author
) ORDER BY cnt DESC, author ASC NULLS FIRST LIMIT 5
"""

_CLEAN_PAIRS_SQL = f"""
SELECT DISTINCT x.author AS a, y.author AS b
FROM (SELECT row_number() OVER () AS i, authors FROM ({CLEAN_EDITIONS_SQL})) r,
     unnest(list_transform(r.authors, lambda e: e.key)) AS x(author), unnest(list_transform(r.authors, lambda e: e.key)) AS y(author)
WHERE x.author != y.author
"""

COAUTHOR_CLUSTERING_SQL = f"""
WITH links AS MATERIALIZED ({_CLEAN_PAIRS_SQL}),
     nodes AS (SELECT DISTINCT e.key AS author_key FROM (SELECT unnest(authors) AS e FROM ({CLEAN_EDITIONS_SQL})) WHERE e.key IS NOT NULL),
     closed AS (SELECT x.a, count(*) AS n FROM links x JOIN links y ON x.a = y.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY x.a),
     known AS (SELECT a, count(*) AS n FROM links GROUP BY a)
SELECT author_key, coalesce(known.n, 0) AS coauthors, coalesce(closed.n, 0) AS triangles,
       CASE WHEN known.n > 1 THEN coalesce(closed.n, 0) / (known.n * (known.n - 1) / 2) END AS clustering
FROM nodes LEFT JOIN known ON known.a = author_key LEFT JOIN closed ON closed.a = author_key
"""

CATALOGUE_CUBE_SQL = f"""
WITH listed AS (
       SELECT try_cast(publish_year AS INTEGER) AS publish_year, key, works, authors,
              list_filter(list_transform(languages, lambda e: e.key), lambda e: e IS NOT NULL) AS languages, list_filter(genres, lambda e: e IS NOT NULL) AS genres
       FROM ({CLEAN_EDITIONS_SQL})),
     split AS (
       SELECT publish_year, unnest(CASE WHEN len(languages) > 0 THEN languages ELSE [NULL] END) AS language, genres, key, works, authors FROM listed),
     cells AS (
       SELECT publish_year, language, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END) AS genre, key, works, authors FROM split),
     items AS (
       SELECT publish_year, language, genre, key AS edition, NULL AS work, NULL AS author FROM cells
       UNION ALL SELECT publish_year, language, genre, NULL, unnest(works).key, NULL FROM cells
       UNION ALL SELECT publish_year, language, genre, NULL, NULL, unnest(authors).key FROM cells)
SELECT CASE grouping(publish_year, language, genre) WHEN 0 THEN 'year,language,genre' WHEN 1 THEN 'year,language' WHEN 2 THEN 'year,genre'
         WHEN 3 THEN 'year' WHEN 4 THEN 'language,genre' WHEN 5 THEN 'language' WHEN 6 THEN 'genre' ELSE 'total' END AS grouped_by,
       publish_year, language, genre, count(DISTINCT edition) AS editions, count(DISTINCT work) AS works, count(DISTINCT author) AS authors
FROM items GROUP BY CUBE (publish_year, language, genre)
"""

INCOMPLETE_FILES_SQL = """
WITH arrivals AS (SELECT file_id, arrived_at, row_number() OVER (PARTITION BY file_id ORDER BY arrived_at) AS place FROM dump_lines),
     counted AS (
       SELECT f.file_id, f.published_at, f.declared_lines,
              (SELECT count(*) FROM dump_lines l WHERE l.file_id = f.file_id AND l.arrived_at <= f.published_at + INTERVAL 4 HOUR) AS lines_in_time,
              CASE WHEN f.declared_lines <= 0 THEN f.published_at ELSE a.arrived_at END AS complete_at
       FROM dump_files f LEFT JOIN arrivals a ON a.file_id = f.file_id AND a.place = f.declared_lines)
SELECT file_id, timezone('UTC', published_at) AS published_at, declared_lines, lines_in_time, timezone('UTC', complete_at) AS complete_at,
       coalesce(complete_at > published_at + INTERVAL 4 HOUR, true) AS alarm
FROM counted
UNION ALL SELECT DISTINCT file_id, NULL, NULL, NULL, NULL, true FROM dump_lines WHERE file_id NOT IN (SELECT file_id FROM dump_files)
"""

REPAIRED_REFERENCES_SQL = f"""
WITH editions AS MATERIALIZED ({UPSERT_CHANGE_FEED_SQL}),
     valid AS (
       SELECT 'authors' AS field, key AS ref, key AS target FROM ({LATEST_AUTHORS}) WHERE type != '/type/redirect'
       UNION ALL SELECT 'authors', author_key, target FROM ({RESOLVE_AUTHOR_REDIRECTS_SQL}) WHERE status = 'resolved'
       UNION ALL SELECT DISTINCT 'works', key, key FROM work_records
       UNION ALL SELECT 'languages', key, key FROM language_codes),
     refs AS (
       SELECT key, 'authors' AS field, unnest(authors) AS e, generate_subscripts(authors, 1) AS place FROM editions
       UNION ALL SELECT key, 'works', unnest(works), generate_subscripts(works, 1) FROM editions
       UNION ALL SELECT key, 'languages', unnest(languages), generate_subscripts(languages, 1) FROM editions),
     judged AS (SELECT r.key, r.field, r.place, r.e.key AS ref, v.target FROM refs r LEFT JOIN valid v ON v.field = r.field AND v.ref = r.e.key),
     first AS (SELECT key, field, target, min(place) AS place FROM judged WHERE target IS NOT NULL GROUP BY ALL),
     arrays AS (SELECT key, field, list({{'key': target}} ORDER BY place) AS kept FROM first GROUP BY ALL),
     counts AS (
       SELECT key, count(*) FILTER (target != ref) AS redirected, count(*) FILTER (target IS NULL) AS broken,
              count(target) - count(DISTINCT CASE WHEN target IS NOT NULL THEN field || target END) AS repeated
       FROM judged GROUP BY key)
SELECT e.key,
       CASE WHEN e.authors IS NOT NULL THEN coalesce(a.kept, []) END AS authors, CASE WHEN e.works IS NOT NULL THEN coalesce(w.kept, []) END AS works,
       CASE WHEN e.languages IS NOT NULL THEN coalesce(l.kept, []) END AS languages,
       coalesce(redirected, 0) AS redirected, coalesce(broken, 0) AS broken, coalesce(repeated, 0) AS repeated
FROM editions e LEFT JOIN counts USING (key)
     LEFT JOIN arrays a ON a.key = e.key AND a.field = 'authors' LEFT JOIN arrays w ON w.key = e.key AND w.field = 'works'
     LEFT JOIN arrays l ON l.key = e.key AND l.field = 'languages'
"""


def monthly_report_as_of_sql(moment: str) -> str:
    """The monthly report of the catalogue as it was known at ``moment``."""
    snapshot = SNAPSHOT_AS_OF_SQL.replace("2026-11-15 00:00:00", moment)
    return f"WITH known AS MATERIALIZED ({snapshot}), book_records AS (SELECT * FROM known) SELECT * FROM ({MONTHLY_BOOKS_AND_AUTHORS_SQL})"
