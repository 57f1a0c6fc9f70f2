"""Stored-layer jobs: load the clean layer, refresh the reports, run SQL on it.

The daily refresh is one Spark application: clean the dump into the ORC
layer, read the layer back as stored and save each named report as CSV.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from folio.functions.udf import typed_udf
from folio.plans import reports
from folio.plans.cleaning import clean_editions, clean_rejects
from folio.session import new_output_dir, read_table
from folio.sources.csv_reports import read_report_csv, write_report_csv
from folio.sources.feed import parse_feed_lines
from folio.sources.layers import (
    PARTITION_COLUMN,
    compact_layer,
    files_per_load_date,
    read_layer,
    rows_per_load_date,
    write_layer,
)

DEFAULT_TABLE_NAME = "p_books_data"

# Named reports: name -> (function of the clean layer, columns to sort the
# saved file by; top-k reports are already in rank order).
NAMED_REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "top_genres": (reports.top_genres, []),
    "longest_books": (reports.longest_books, []),
    "monthly_books_and_authors": (reports.monthly_books_and_authors, ["publish_year", "publish_month"]),
    "yearly_author_credits": (reports.yearly_author_credits, []),
    "top_coauthors": (reports.top_coauthors, []),
}

def load_clean_layer(raw: DataFrame, path: str, run_date: dt.date | str | None = None,
                     mode: str = "replace", max_files: int | None = None) -> None:
    """Clean ``raw`` and store it at ``path``.

    ``mode='replace'`` replaces the whole layer; ``mode='partition'`` replaces
    only the day being loaded, so loads of other days are kept and a rerun of
    the same day is idempotent. A load without rows leaves its day empty.
    """
    clean = clean_editions(raw, run_date)
    write_layer(clean, path, mode=mode, max_files=max_files)
    if mode == "partition" and clean.isEmpty():  # a dynamic overwrite replaces only days that it has rows for
        clean.drop(PARTITION_COLUMN).write.mode("overwrite").orc(f"{path.rstrip('/')}/{PARTITION_COLUMN}={run_date or dt.date.today()}")


def load_with_rejects(raw: DataFrame, folder: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Store the clean layer in ``<folder>/clean`` and what it drops, with the reason,
    in ``<folder>/rejects``. Returns the stored rejects."""
    load_clean_layer(raw, f"{folder}/clean", run_date)
    rejects = clean_rejects(raw)
    rejects.write.mode("overwrite").parquet(f"{folder}/rejects")
    return raw.sparkSession.read.schema(rejects.schema).parquet(f"{folder}/rejects")


def load_json_dump(spark: SparkSession, folder: str, path: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Clean all JSON Lines files of a folder into the layer at ``path``, replacing it.

    Mistyped fields are null, and lines that are no JSON object are left out. The
    layer also keeps each record's own text in ``record``, with every field that the
    dump has. Returns the stored layer without it.
    """
    lines = spark.read.text(folder).select(F.col("value").alias("line"), F.col("value").alias("record"))
    records = parse_feed_lines(lines, keep=["record"]).where("corrupt_record IS NULL").drop("corrupt_record")
    load_clean_layer(records, path, run_date)
    return read_layer(spark, path, clean_editions(records).schema).drop("record")


def bind_table(df: DataFrame, table_name: str) -> DataFrame:
    """Make ``df`` queryable by name in SQL, replacing any earlier view."""
    df.createOrReplaceTempView(table_name)
    return df


def run_sql_report(spark: SparkSession, sql_text: str, table: DataFrame,
                   table_name: str = DEFAULT_TABLE_NAME) -> DataFrame:
    """Run a user's SQL against ``table`` bound at call time under ``table_name``.

    The statement names the table either literally or as ``IDENTIFIER(:table)``,
    a named parameter, so table names never need string formatting.
    """
    bind_table(table, table_name)
    if ":table" in sql_text:
        return spark.sql(sql_text, args={"table": table_name})
    return spark.sql(sql_text)


def save_sql_report(spark: SparkSession, name: str, sql_text: str, table: DataFrame, folder: str,
                    table_name: str = DEFAULT_TABLE_NAME, overwrite: bool = False) -> DataFrame:
    """Run a user's SQL, save the result as one CSV file in ``<folder>/<name>``, show its
    first 20 rows and return it read back. ``{parsed_table_name}`` in the text stands
    for the table."""
    result = run_sql_report(spark, sql_text.replace("{parsed_table_name}", table_name), table, table_name)
    target = f"{folder.rstrip('/')}/{name}"
    write_report_csv(result, target, overwrite=overwrite)
    saved = read_report_csv(spark, target, result.schema)
    saved.show(20, truncate=False)
    return saved


def run_named_report(spark: SparkSession, layer_path: str, report: str,
                     table_name: str = DEFAULT_TABLE_NAME, save_to: str | None = None,
                     overwrite: bool = False, preview: bool = False, schema: StructType | None = None) -> DataFrame:
    """Read the stored layer, bind it under ``table_name`` and run one named report.

    With ``save_to`` the result is saved as ``<save_to>/<report>`` CSV; with
    ``preview`` its first 20 rows are printed untruncated. ``schema`` declares the
    layer's columns, which a layer without rows doesn't tell.
    """
    if report not in NAMED_REPORTS:
        raise ValueError(f"unknown report {report!r}; choose from {sorted(NAMED_REPORTS)}")
    build, order = NAMED_REPORTS[report]
    bind_table(read_layer(spark, layer_path, schema), table_name)
    result = build(spark.table(table_name))
    if save_to is not None:
        write_report_csv(result, f"{save_to.rstrip('/')}/{report}", order_by=order, overwrite=overwrite)
    if preview:
        result.show(20, truncate=False)
    return result


def refresh_reports(spark: SparkSession, raw: DataFrame, root: str,
                    run_date: dt.date | str | None = None) -> DataFrame:
    """The daily refresh: clean into ``<root>/clean``, save every report as CSV.

    Reports read the stored layer, not the raw dump, and replace the output
    of earlier runs. Returns one row per report with the rows written,
    counted from the saved files.
    """
    layer_path = f"{root.rstrip('/')}/clean"
    out = f"{root.rstrip('/')}/reports"
    load_clean_layer(raw, layer_path, run_date)
    written = []
    for name in NAMED_REPORTS:
        report = run_named_report(spark, layer_path, name, save_to=out, overwrite=True, schema=clean_editions(raw).schema)
        written.append((name, read_report_csv(spark, f"{out}/{name}", report.schema).count()))
    return spark.createDataFrame(written, "report string, rows bigint")


def export_report_csv(report: DataFrame, folder: str, order_by: list[str],
                      overwrite: bool = False) -> DataFrame:
    """Save a report as one headed CSV file and return it read back with its types."""
    write_report_csv(report, folder, order_by=order_by, overwrite=overwrite)
    return read_report_csv(report.sparkSession, folder, report.schema)


def append_clean_history(raw: DataFrame, path: str, run_dates: list[dt.date | str]) -> DataFrame:
    """Load each run date into the same layer, replacing only its own day."""
    for day in run_dates:
        load_clean_layer(raw, path, day, mode="partition")
    return rows_per_load_date(read_layer(raw.sparkSession, path, clean_editions(raw).schema))


@typed_udf(IntegerType())
def title_word_total(title: str | None) -> int | None:
    """Example user function: number of white-space separated words in a title."""
    return None if title is None else len(title.split())


def apply_user_function(df: DataFrame, func: Callable = title_word_total,
                        columns: tuple[str, ...] = ("title",), name: str = "title_words") -> DataFrame:
    """Add the result of a user's typed column function as column ``name``."""
    return df.withColumn(name, func(*[F.col(c) for c in columns]))


def run_clean_books(spark: SparkSession, tables_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    path, raw = new_output_dir(spark, "clean"), read_table(spark, tables_dir, "book_records")
    load_clean_layer(raw, path, run_date)
    return read_layer(spark, path, clean_editions(raw).schema)


def run_clean_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_with_rejects(read_table(spark, tables_dir, "book_records"), new_output_dir(spark, "audited"))


REPEATED_TITLES_SQL = """
SELECT title, count(*) AS records, max(number_of_pages) AS most_pages
FROM {parsed_table_name} GROUP BY title HAVING count(*) > 1
"""


def run_save_repeated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's report of titles on more than one clean edition, saved as CSV."""
    clean = clean_editions(read_table(spark, tables_dir, "book_records"))
    return save_sql_report(spark, "repeated_titles", REPEATED_TITLES_SQL, clean, new_output_dir(spark, "custom"))


def run_refresh_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_reports(spark, read_table(spark, tables_dir, "book_records"),
                           new_output_dir(spark, "refresh"))


def run_named_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean layer, then run the monthly report by name with a CSV copy."""
    root = new_output_dir(spark, "named")
    raw = read_table(spark, tables_dir, "book_records")
    load_clean_layer(raw, f"{root}/clean")
    return run_named_report(spark, f"{root}/clean", "monthly_books_and_authors", save_to=f"{root}/reports", schema=clean_editions(raw).schema)


EXAMPLE_SQL = """
SELECT publish_year, count(*) AS editions, count(DISTINCT key) AS keys,
       max(number_of_pages) AS max_pages
FROM IDENTIFIER(:table)
GROUP BY publish_year
"""


def run_custom_sql_report(spark: SparkSession, tables_dir: str, sql_text: str = EXAMPLE_SQL) -> DataFrame:
    root, raw = new_output_dir(spark, "custom-sql"), read_table(spark, tables_dir, "book_records")
    load_clean_layer(raw, root)
    return run_sql_report(spark, sql_text, read_layer(spark, root, clean_editions(raw).schema))


def run_export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = reports.monthly_books_and_authors(clean_editions(read_table(spark, tables_dir, "book_records")))
    folder = f"{new_output_dir(spark, 'export')}/monthly_books_and_authors"
    return export_report_csv(monthly, folder, ["publish_year", "publish_month"])


def run_append_clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "book_records")
    return append_clean_history(raw, new_output_dir(spark, "history"),
                                [dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 2)])


def run_compact_clean_files(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    path = new_output_dir(spark, "compact")
    raw = read_table(spark, tables_dir, "book_records")
    load_clean_layer(raw, path, dt.date(2026, 1, 1), mode="partition")
    load_clean_layer(raw, path, dt.date(2026, 1, 2), mode="partition")
    compact_layer(spark, path, max_files)
    return files_per_load_date(read_layer(spark, path))


def run_apply_user_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    books = read_table(spark, tables_dir, "book_records").select("key", "revision", "title")
    return apply_user_function(books)
