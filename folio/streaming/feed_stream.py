"""Structured Streaming jobs over the change feed.

The feed arrives as files of raw lines (``line_id``, ``file_id``,
``line_no``, ``arrived_at``, ``line``); the file source reads them in
arrival order. Every job keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off:

* sinks that are plain files use Spark's file sink, which commits each
  micro-batch exactly once through its own metadata log;
* jobs that maintain a table use ``foreachBatch`` and write each batch
  idempotently, keyed by the batch id (dynamic partition overwrite), so a
  batch replayed after a failure replaces its own output instead of adding
  to it;
* the current catalogue is log-structured (a base plus one delta per batch,
  merged on read), so a micro-batch costs what its own records cost.

Re-sent feed files repeat lines under new ``line_id``s. Jobs that must count
a record once drop copies with equal ``key``, ``revision`` and
``last_modified``, however late a copy comes. The counting jobs keep those
keys as state, which for a long feed belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.functions.dates import with_normalized_publish_date
from folio.operators.relational import credit_count
from folio.operators.revisions import null_safe_equal
from folio.plans.catalogue import EDITION_COLUMNS, feed_candidates, merge_candidates, merge_state, snapshot_candidates, utc_day
from folio.session import new_output_dir, read_table, table_path
from folio.sources.feed import DELETE, EDITION, checked_lines, cleaned_text, feed_records, line_reasons, parse_feed_lines
from folio.sources.layers import PARTITION_COLUMN

LINE_SCHEMA = "line_id bigint, file_id bigint, line_no int, arrived_at timestamp, line string"
QUARANTINE_SCHEMA = "line_id bigint, file_id bigint, line_no int, reason string, line string, batch_id bigint"
CLEAN_FEED_SCHEMA = (
    "key string, revision bigint, last_modified timestamp, title string, number_of_pages bigint, publish_date string, "
    "authors array<struct<key: string>>, genres array<string>, new_publish_date string, publish_year string, "
    "publish_month string, publish_day string, run int, batch_id bigint, load_date date")
DEDUP_KEYS = ["key", "revision", "last_modified"]
SEEN_SCHEMA = "key string, revision bigint, last_modified timestamp, batch_id bigint"


def feed_line_stream(spark: SparkSession, path: str, base_path: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw feed lines from Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_query(writer, until_done: bool) -> StreamingQuery:
    """Start a query; with ``until_done`` process what is available and stop."""
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def land_lines(lines: DataFrame, table: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Land raw lines unchanged into a Parquet table, exactly once across restarts."""
    writer = (lines.select("line_id", "file_id", "line_no", "arrived_at", "line").writeStream
              .format("parquet").option("checkpointLocation", checkpoint).option("path", table))
    return run_query(writer, until_done)


def write_batch(df: DataFrame, table: str, batch_id: int, partition_cols: list[str] | None = None) -> None:
    """Write one micro-batch so that replaying the batch replaces its own output."""
    cols = ["batch_id"] + (partition_cols or [])
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(table))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """A table written batch by batch; it may have no rows yet."""
    return spark.read.schema(schema).parquet(table)


def quarantine_stream(lines: DataFrame, quarantine_table: str, good_table: str, checkpoint: str,
                      until_done: bool = True) -> StreamingQuery:
    """Route failing lines, with their reason, to a quarantine table; pass the rest on."""

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = line_reasons(batch).persist()
        write_batch(checked.where(F.col("reason").isNotNull())
                     .select("line_id", "file_id", "line_no", "reason", "line"), quarantine_table, batch_id)
        write_batch(checked.where(F.col("reason").isNull())
                     .select("line_id", "file_id", "line_no", "arrived_at", "line"), good_table, batch_id)
        checked.unpersist()

    return run_query(lines.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint), until_done)


def _accepted_records(lines: DataFrame) -> DataFrame:
    """Applicable edition records of a batch of raw lines."""
    return feed_records(parse_feed_lines(lines)).where(F.col("type") == EDITION)


def _first_arrivals(records: DataFrame) -> DataFrame:
    """One row per (key, revision, last_modified): its first arrival (re-sends dropped)."""
    order = F.struct("arrived_at", "line_id")
    payload = [c for c in records.columns if c not in DEDUP_KEYS]
    best = records.groupBy(*DEDUP_KEYS).agg(F.min_by(F.struct(*payload), order).alias("r"))
    return best.select(*DEDUP_KEYS, *[F.col("r")[c].alias(c) for c in payload])


def clean_feed_records(records: DataFrame) -> DataFrame:
    """Edition records cleaned by the clean-layer rules, stamped with their UTC arrival day."""
    kept = records.where(F.col("title").isNotNull() & (F.col("number_of_pages") > 20))
    dated = with_normalized_publish_date(kept).where(F.col("publish_year").try_cast("int") > 1950)
    arrival_day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int"))
    return dated.select("key", "revision", "last_modified", "title", "number_of_pages", "publish_date",
                        "authors", "genres", "new_publish_date", "publish_year", "publish_month",
                        "publish_day", arrival_day.alias(PARTITION_COLUMN))


def clean_load_stream(lines: DataFrame, table: str, checkpoint: str,
                      until_done: bool = True, run: int = 1) -> StreamingQuery:
    """Append cleaned feed edition records to a clean table partitioned by ``load_date``.

    The first arrival of every (key, revision, last_modified) stands for all, whether
    it passes the cleaning or not. Each batch drops what earlier batches have seen,
    however long ago (a ``left_anti`` join with ``<table>_seen``, nulls being equal),
    and writes the rest under its own batch id, so a replayed batch replaces its own
    rows. ``run`` is stored with the rows that this start of the stream adds.
    """
    seen = f"{table}_seen"

    def load(batch: DataFrame, batch_id: int) -> None:
        fresh = _first_arrivals(_accepted_records(batch))
        if batch_id > 0:
            earlier = read_batches(batch.sparkSession, seen, SEEN_SCHEMA).where(F.col("batch_id") < batch_id)
            fresh = fresh.alias("n").join(earlier.alias("o"), null_safe_equal(DEDUP_KEYS), "left_anti")
        fresh.persist()
        write_batch(fresh.select(*DEDUP_KEYS), seen, batch_id)
        write_batch(clean_feed_records(fresh).withColumn("run", F.lit(run)), table, batch_id, [PARTITION_COLUMN])
        fresh.unpersist()

    return run_query(lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint), until_done)


def read_clean_feed(spark: SparkSession, table: str) -> DataFrame:
    """The clean feed table with the ``run`` that added each row."""
    stored = read_batches(spark, table, CLEAN_FEED_SCHEMA)
    return stored.select(*(c for c in stored.columns if c not in ("batch_id", "run")), "run")


def _deduplicated_records(lines: DataFrame) -> DataFrame:
    """Accepted records with re-sent copies dropped, however late they come. The state
    holds the keys of all records so far."""
    return _accepted_records(lines).dropDuplicates(DEDUP_KEYS)


def _complete_to_table(agg: DataFrame, table: str, checkpoint: str, until_done: bool) -> StreamingQuery:
    """Keep ``table`` equal to a streaming aggregate's latest complete result."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = agg.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    return run_query(writer, until_done)


def genre_count_stream(lines: DataFrame, table: str, checkpoint: str,
                       until_done: bool = True) -> StreamingQuery:
    """Running count of each exact genre string over accepted feed records."""
    genres = _deduplicated_records(lines).select(F.explode("genres").alias("genre"))
    counts = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("cnt"))
    return _complete_to_table(counts, table, checkpoint, until_done)


def monthly_count_stream(lines: DataFrame, table: str, checkpoint: str,
                         first_year: int = 1950, last_year: int = 1970,
                         until_done: bool = True) -> StreamingQuery:
    """Monthly credits and records of cleaned feed records, updated every micro-batch.

    State is one row per month. The month-without-credits rule is applied
    when reading the result (:func:`read_monthly_counts`).
    """
    cleaned = clean_feed_records(_deduplicated_records(lines))
    in_range = cleaned.where(F.col("publish_year").try_cast("int").between(first_year, last_year))
    counts = in_range.groupBy("publish_year", "publish_month").agg(
        F.sum(credit_count()).alias("no_of_authors"), F.count(F.lit(1)).alias("no_of_books_published"))
    return _complete_to_table(counts, table, checkpoint, until_done)


def read_monthly_counts(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.parquet(table).where(F.col("no_of_authors") > 0)
            .orderBy("publish_year", "publish_month"))


def hourly_arrival_stream(lines: DataFrame, table: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Lines, corrupt-or-empty lines and deletions per one-hour window of arrival.

    Windows are aligned to whole UTC hours. Each batch's updated windows
    replace their earlier rows in the result table (update mode). No line is too
    late to count, so the state keeps a row for every hour.
    """
    checked = line_reasons(lines)
    parsed_type = F.try_variant_get(F.try_parse_json(cleaned_text(F.col("line"))), "$.type.key", "string")
    flags = checked.select(
        "arrived_at",
        F.coalesce(F.col("reason").isin("empty", "malformed"), F.lit(False)).cast("int").alias("bad"),
        F.coalesce((F.col("reason").isNull() | ~F.col("reason").isin("empty", "malformed"))
                   & (parsed_type == DELETE), F.lit(False)).cast("int").alias("del"))
    counts = (flags.groupBy(F.window("arrived_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("bad").cast("long").alias("corrupt"),
                   F.sum("del").cast("long").alias("deletes"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "lines", "corrupt", "deletes"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return run_query(writer, until_done)


def read_hourly_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """The latest row of every window (later batches supersede earlier ones)."""
    rows = spark.read.parquet(table)
    latest = rows.groupBy("window_start").agg(F.max_by(F.struct(*[c for c in rows.columns if c not in
                                                                   ("window_start", "batch_id")]),
                                                       F.col("batch_id")).alias("r"))
    return latest.select("window_start", "r.window_end", "r.lines", "r.corrupt", "r.deletes")


def daily_edit_stream(lines: DataFrame, table: str, checkpoint: str, lateness: str = "2 days",
                      until_done: bool = True) -> StreamingQuery:
    """Feed edits per UTC day of ``last_modified``, with a watermark on edit time.

    Days are emitted once the watermark passes their end (append mode), and
    records edited more than ``lateness`` before the latest edit seen are
    dropped as too late, which bounds the state to a few open days.
    """
    edits = (parse_feed_lines(lines).where(F.col("corrupt_record").isNull() & F.col("last_modified").isNotNull())
             .withWatermark("last_modified", lateness)
             .groupBy(F.window("last_modified", "1 day"))
             .agg(F.count(F.lit(1)).alias("edits"),
                  F.sum((F.col("type") == DELETE).cast("int")).cast("long").alias("deletes"))
             .select(utc_day("window.start").alias("day"), "edits", "deletes"))
    writer = (edits.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", table))
    return run_query(writer, until_done)


def upsert_stream(lines: DataFrame, table: str, checkpoint: str, quarantine_table: str | None = None,
                  until_done: bool = True) -> StreamingQuery:
    """Merge feed lines into the current catalogue table as they arrive.

    The table is log-structured: a ``base`` (see :func:`init_catalogue`) and
    one ``deltas`` partition per micro-batch holding that batch's applicable
    records. A batch writes only its own records, under its batch id, so its
    cost does not grow with the catalogue and a replayed batch replaces its
    own delta. Readers (:func:`read_catalogue`) take each key's winner over
    base and deltas with the catalogue's total order, so the result does not
    depend on batch boundaries; deletions stay as records, so a stale
    revision arriving later cannot bring a key back. :func:`compact_catalogue`
    folds the deltas into a new base.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        checked = checked_lines(batch).persist()
        if quarantine_table:
            write_batch(checked.where(F.col("reason").isNotNull())
                         .select("line_id", "file_id", "line_no", "reason", "line"), quarantine_table, batch_id)
        # Lines with a mistyped field are logged above but still applied, with
        # that field null, exactly as the batch merge applies them.
        write_batch(merge_state(feed_candidates(feed_records(checked))), f"{table}/deltas", batch_id)
        checked.unpersist()

    return run_query(lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), until_done)


def init_catalogue(books: DataFrame, table: str) -> None:
    """First load of the streaming catalogue table from the edition snapshot."""
    merge_state(snapshot_candidates(books)).write.mode("overwrite").parquet(f"{table}/base")


def _catalogue_state(spark: SparkSession, table: str) -> DataFrame:
    base = spark.read.parquet(f"{table}/base")
    try:
        deltas = spark.read.parquet(f"{table}/deltas").drop("batch_id")
    except Exception as exc:  # no micro-batch has been applied yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return base
    return base.unionByName(deltas)


def read_catalogue(spark: SparkSession, table: str) -> DataFrame:
    """The current catalogue: one row per live key, deletions removed."""
    return merge_candidates(_catalogue_state(spark, table)).select(*EDITION_COLUMNS, "source")


def compact_catalogue(spark: SparkSession, table: str, new_table: str) -> None:
    """Fold base and deltas into the base of ``new_table`` (deletions kept)."""
    merge_state(_catalogue_state(spark, table)).write.mode("overwrite").parquet(f"{new_table}/base")


def _feed_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``dump_lines`` table of a tables folder, read as a stream."""
    return feed_line_stream(spark, table_path(tables_dir, "dump_lines") + "*", base_path=tables_dir)


def run_stream_bad_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_output_dir(spark, "stream-quarantine")
    quarantine_stream(_feed_source(spark, tables_dir), f"{root}/quarantine", f"{root}/good", f"{root}/checkpoint")
    return read_batches(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def run_stream_clean_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_output_dir(spark, "stream-clean")
    clean_load_stream(_feed_source(spark, tables_dir), f"{root}/table", f"{root}/checkpoint")
    return read_clean_feed(spark, f"{root}/table").drop("run")


def run_stream_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_output_dir(spark, "stream-genres")
    genre_count_stream(_feed_source(spark, tables_dir), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def run_stream_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_output_dir(spark, "stream-monthly")
    monthly_count_stream(_feed_source(spark, tables_dir), f"{root}/table", f"{root}/checkpoint")
    return read_monthly_counts(spark, f"{root}/table")


def run_stream_arrivals_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_output_dir(spark, "stream-hourly")
    hourly_arrival_stream(_feed_source(spark, tables_dir), f"{root}/table", f"{root}/checkpoint")
    return read_hourly_arrivals(spark, f"{root}/table")


def run_stream_daily_edits_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_output_dir(spark, "stream-daily")
    daily_edit_stream(_feed_source(spark, tables_dir), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def run_stream_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_output_dir(spark, "stream-upsert")
    init_catalogue(read_table(spark, tables_dir, "book_records"), f"{root}/catalogue")
    upsert_stream(_feed_source(spark, tables_dir), f"{root}/catalogue", f"{root}/checkpoint",
                  quarantine_table=f"{root}/quarantine")
    return read_catalogue(spark, f"{root}/catalogue")
