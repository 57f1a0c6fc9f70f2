"""The current catalogue: edition versions, the change feed and their merge.

The snapshot dump may hold several versions of a key; the change feed adds
newer (and sometimes stale) versions and deletions. Every job here is a set
of aggregates and equi-joins on ``key``; none collects data to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.operators.revisions import latest_by, null_safe_equal
from folio.plans.cleaning import clean_editions
from folio.session import materialize, new_output_dir, read_table
from folio.sources.layers import read_layer, write_layer
from folio.sources.feed import DELETE, EDITION, EDITION_FIELDS, checked_lines, feed_records, parse_feed_lines

EDITION_COLUMNS = ["key", "revision", "last_modified", "title", "subtitle", "number_of_pages",
                   "publish_date", "authors", "genres", "subjects", "publishers", "languages",
                   "isbn_13", "works", "physical_format", "notes", "source_records"]
# Columns compared to tell whether an edition changed (all but the key).
CONTENT_COLUMNS = [c for c in EDITION_COLUMNS if c != "key"]
# What the history keeps of each version.
VERSION_COLUMNS = ["key", "revision", "last_modified", "is_feed", "arrived_at", "line_id", "type",
                   "title", "number_of_pages", "publish_date"]


def latest_revision_per_key(books: DataFrame, *columns: str) -> DataFrame:
    """One row per key: highest revision, then latest ``last_modified``.

    The aggregate carries every column it is given, so a caller that needs few names
    them in ``columns``; only these are read and shuffled beside the key.
    """
    wanted = ["key", "revision", "last_modified", *columns] if columns else EDITION_COLUMNS
    return latest_by(books.select(*wanted), ["key"], ["revision", "last_modified"])


def snapshot_candidates(books: DataFrame) -> DataFrame:
    """Snapshot rows as merge candidates (an edition, never from the feed)."""
    return books.select(
        *EDITION_COLUMNS,
        F.lit(EDITION).alias("type"), F.lit(0).alias("is_feed"),
        F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("bigint").alias("line_id"),
    )


def feed_candidates(records: DataFrame) -> DataFrame:
    """Applicable feed records as merge candidates (``notes`` is not in the feed)."""
    return records.select(
        "key", "revision", "last_modified", *EDITION_FIELDS,
        F.lit(None).cast("string").alias("notes"),
        "type", F.lit(1).alias("is_feed"), "arrived_at", "line_id",
    ).select(*EDITION_COLUMNS, "type", "is_feed", "arrived_at", "line_id")


def merge_state(candidates: DataFrame) -> DataFrame:
    """Each key's winner, deletions included.

    Order: highest revision, then feed before snapshot, then later
    ``last_modified``, later ``arrived_at`` and higher ``line_id``. Stale
    revisions therefore never replace newer ones or bring a deleted key back, and
    re-sent lines (same content) change nothing, so applying a feed twice gives the
    same table.
    """
    return latest_by(candidates, ["key"], ["revision", "is_feed", "last_modified", "arrived_at", "line_id"])


def current_editions(state: DataFrame) -> DataFrame:
    """The live editions among the winners of :func:`merge_state`."""
    return (state.where(F.col("type").isNull() | (F.col("type") != DELETE))
            .select(*EDITION_COLUMNS,
                    F.when(F.col("is_feed") == 1, "feed").otherwise("snapshot").alias("source")))


def merge_candidates(candidates: DataFrame) -> DataFrame:
    """Pick each key's winner and drop keys whose winner is a deletion."""
    return current_editions(merge_state(candidates))


def apply_change_feed(state: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Merge raw feed lines into a catalogue and store the new one in ``folder``.

    ``state`` has the columns of :func:`snapshot_candidates`: the edition snapshot at
    first, later the stored result of an earlier call. ``<folder>/catalogue`` keeps
    deletions as rows; ``<folder>/quarantine`` has the faulty lines with their reason.
    Returns the stored catalogue, deletions included.
    """
    return apply_checked_lines(state, materialize(checked_lines(lines), "checked-lines"), folder)


def apply_checked_lines(state: DataFrame, checked: DataFrame, folder: str) -> DataFrame:
    """:func:`apply_change_feed` for lines that are parsed and stored already."""
    checked.where("reason IS NOT NULL").select("line_id", "file_id", "line_no", "reason", "line").write.parquet(f"{folder}/quarantine")
    merged = merge_state(state.unionByName(feed_candidates(feed_records(checked))))
    merged.write.parquet(f"{folder}/catalogue")
    return state.sparkSession.read.schema(merged.schema).parquet(f"{folder}/catalogue")


def upsert_change_feed(books: DataFrame, records: DataFrame) -> DataFrame:
    """Merge applicable feed records into the edition snapshot."""
    return merge_candidates(snapshot_candidates(books).unionByName(feed_candidates(records)))


def snapshot_as_of(books: DataFrame, records: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The catalogue as known at ``as_of``: only feed records arrived by then count."""
    arrived = records.where(F.col("arrived_at") <= F.lit(as_of).cast("timestamp"))
    return upsert_change_feed(books, arrived)


def distinct_versions(candidates: DataFrame) -> DataFrame:
    """One representative per (key, revision), chosen by a skew-safe aggregate."""
    return latest_by(candidates.select(*VERSION_COLUMNS), ["key", "revision"],
                     ["last_modified", "is_feed", "arrived_at", "line_id"])


def append_versions(candidates: DataFrame, table: str) -> None:
    """Add the versions that the history in ``table`` doesn't hold yet. Rows already
    there are never rewritten; validity follows when the history is read."""
    versions = distinct_versions(candidates)
    stored = candidates.sparkSession.read.schema(versions.schema).parquet(table)
    (versions.alias("n").join(stored.alias("o"), null_safe_equal(VERSION_COLUMNS), "left_anti")
     .write.mode("append").parquet(table))


def revision_history(versions: DataFrame) -> DataFrame:
    """Every known (key, revision) with its validity interval, a type-2 history.

    The validity window runs per key over its distinct revisions only.
    """
    reps = distinct_versions(versions)
    by_revision = Window.partitionBy("key").orderBy("revision")
    next_from = F.lead("last_modified").over(by_revision)
    return reps.select(
        "key", "revision",
        F.col("last_modified").alias("valid_from"),
        next_from.alias("valid_to"),
        F.lead("revision").over(by_revision).isNull().alias("is_current"),
        F.coalesce(F.col("type") == DELETE, F.lit(False)).alias("is_delete"),
        "title", "number_of_pages", "publish_date",
    )


def exact_duplicate_rows(books: DataFrame) -> DataFrame:
    """Row contents delivered more than once, with their number of copies."""
    counts = books.groupBy(*books.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1).select("key", "revision", "last_modified", "copies")


def distinct_records(books: DataFrame) -> DataFrame:
    """One row per distinct full row content (partial aggregation absorbs hot copies)."""
    return books.distinct()


def repeated_key_report(books: DataFrame) -> DataFrame:
    """Keys on more than one row: rows, revisions, max revision and content conflicts."""
    contents = books.groupBy(*books.columns).agg(F.count(F.lit(1)).alias("n"))
    per_revision = contents.groupBy("key", "revision").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"))
    return (per_revision.groupBy("key")
            .agg(F.sum("rows").alias("rows"),
                 F.count("revision").alias("revisions"),
                 F.max("revision").alias("max_revision"),
                 F.max(F.col("variants") > 1).alias("has_conflict"))
            .where(F.col("rows") > 1))


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys added, removed or updated between two one-row-per-key catalogues."""
    joined = old.alias("o").join(new.alias("n"), F.col("o.key") == F.col("n.key"), "full_outer")
    change = (F.when(F.col("o.key").isNull(), "added")
              .when(F.col("n.key").isNull(), "removed")
              .when(~null_safe_equal(CONTENT_COLUMNS), "updated"))
    return (joined.select(F.coalesce(F.col("o.key"), F.col("n.key")).alias("key"),
                          change.alias("change"),
                          F.col("o.revision").alias("old_revision"),
                          F.col("n.revision").alias("new_revision"))
            .where(F.col("change").isNotNull()))


def late_feed_records(parsed: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Feed lines that arrived more than ``max_delay_hours`` after their edit."""
    lateness = (F.unix_micros("arrived_at") - F.unix_micros("last_modified")) / F.lit(3_600_000_000.0)
    return (parsed.where(F.col("corrupt_record").isNull() & F.col("last_modified").isNotNull())
            .select("line_id", "key", "last_modified", "arrived_at", lateness.alias("lateness_hours"))
            .where(F.col("lateness_hours") > max_delay_hours))


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str) -> F.Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def edit_activity_monthly(books: DataFrame, parsed: DataFrame) -> DataFrame:
    """Snapshot edits, feed edits and feed deletions per UTC calendar month."""
    snap = books.select(utc_month("last_modified").alias("month"), F.lit(1).alias("s"),
                        F.lit(0).alias("f"), F.lit(0).alias("d"))
    feed = (parsed.where(F.col("corrupt_record").isNull() & F.col("last_modified").isNotNull())
            .select(utc_month("last_modified").alias("month"), F.lit(0).alias("s"), F.lit(1).alias("f"),
                    F.coalesce((F.col("type") == DELETE).cast("int"), F.lit(0)).alias("d")))
    return (snap.unionByName(feed).groupBy("month")
            .agg(F.sum("s").cast("long").alias("snapshot_edits"),
                 F.sum("f").cast("long").alias("feed_edits"),
                 F.sum("d").cast("long").alias("deletes")))


def _books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_records")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_records(parse_feed_lines(read_table(spark, tables_dir, "dump_lines")))


def run_latest_revision_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_revision_per_key(_books(spark, tables_dir))


def run_upsert_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole feed to the edition snapshot and read the stored catalogue."""
    return current_editions(apply_change_feed(snapshot_candidates(_books(spark, tables_dir)),
                                              read_table(spark, tables_dir, "dump_lines"), new_output_dir(spark, "current")))


def run_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2026-11-15 00:00:00") -> DataFrame:
    return snapshot_as_of(_books(spark, tables_dir), _records(spark, tables_dir), as_of)


def run_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start the history table with the snapshot, append the feed's versions, read it."""
    table = new_output_dir(spark, "versions")
    first = distinct_versions(snapshot_candidates(_books(spark, tables_dir)))
    first.write.parquet(table)
    append_versions(feed_candidates(_records(spark, tables_dir)), table)
    return revision_history(spark.read.schema(first.schema).parquet(table))


def run_exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicate_rows(_books(spark, tables_dir))


def run_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(_books(spark, tables_dir))


def run_repeated_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_key_report(_books(spark, tables_dir))


def run_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    books = _books(spark, tables_dir)
    new = upsert_change_feed(books, _records(spark, tables_dir)).drop("source")
    return snapshot_diff(latest_revision_per_key(books), new)


def run_late_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_feed_records(parse_feed_lines(read_table(spark, tables_dir, "dump_lines")))


def run_clean_current_catalogue(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Clean the merged catalogue and store it as a clean layer by ``load_date``."""
    path = new_output_dir(spark, "clean-current")
    clean = clean_editions(run_upsert_change_feed(spark, tables_dir), run_date)
    write_layer(clean, path)
    return read_layer(spark, path, clean.schema)


def run_edit_activity_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edit_activity_monthly(_books(spark, tables_dir),
                                 parse_feed_lines(read_table(spark, tables_dir, "dump_lines")))
