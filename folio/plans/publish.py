"""The current catalogue published as a dump of JSON Lines files."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.plans.catalogue import EDITION_COLUMNS, run_upsert_change_feed
from folio.session import materialize, new_output_dir
from folio.sources.feed import EDITION, EDITION_FIELDS

LINES_PER_FILE = 10_000
#: Bytes up to which a file is read back in one piece.
WHOLE_FILE = 64 << 20
#: What a published line holds beside the edition's fields.
_HEAD = "type struct<key:string>, key string, revision bigint, last_modified struct<value:string>"
LINE_SCHEMA = f"{_HEAD}, {', '.join(f'{name} {kind}' for name, kind in EDITION_FIELDS.items())}, notes string"


def json_line(session_zone: str) -> F.Column:
    """An edition as one JSON object, in the form of the change feed's lines."""
    utc = F.to_utc_timestamp("last_modified", session_zone)
    fields = [c for c in EDITION_COLUMNS if c not in ("key", "revision", "last_modified")]
    return F.to_json(F.struct(F.struct(F.lit(EDITION).alias("key")).alias("type"), "key", "revision",
                              F.struct(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("value")).alias("last_modified"), *fields))


def numbered(editions: DataFrame) -> DataFrame:
    """Rows with ``number``, their place from 0 in the order of keys.

    Each partition holds one range of keys; it counts its own rows, and starts where those
    before it end, so no task sees all rows.
    """
    ranged = materialize(editions.repartitionByRange("key").sortWithinPartitions("key")
                         .select(F.spark_partition_id().alias("part"), (F.monotonically_increasing_id() % (1 << 33)).alias("place"), *editions.columns), "ranges")
    sizes = ranged.groupBy("part").agg(F.count("*").alias("size"))
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"))  # one row a partition
    return ranged.join(starts, "part").withColumn("number", F.col("start") + F.col("place")).drop("part", "place", "start")


def file_of(keys: DataFrame, lines_per_file: int) -> Column:
    """The number of the file in which each ``key`` belongs, found by the first key of every file."""
    place = F.coalesce(F.concat(F.lit("/"), "key"), F.lit(""))  # null keys come first
    rows = numbered(keys).where(F.col("number") % lines_per_file == 0).select("number", place.alias("place")).collect()
    firsts = np.array([r.place for r in sorted(rows)], object)

    @F.pandas_udf("long")
    def file_no(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, places.to_numpy(object), side="right"))

    return file_no(place)


def _dump_text(spark: SparkSession, folder: str, whole: bool = False) -> DataFrame:
    """The dump's lines, or ``whole`` files, with name, number and size of the file; the dump may have none."""
    path = F.col("_metadata.file_path")
    return (spark.read.schema("value string").text(f"{folder}/dump", wholetext=whole)
            .select("value", path.alias("file_name"), F.regexp_extract(path, r"file_no=(\d+)/", 1).cast("bigint").alias("file_no"),
                    F.col("_metadata.file_size").alias("size")))


def publish_dump(editions: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE) -> DataFrame:
    """Write a catalogue with one row per key as numbered files, in the order of keys.

    ``<folder>/dump/file_no=<n>`` holds one UTF-8 text file with ``lines_per_file`` lines,
    the last one perhaps fewer; ``<folder>/files`` lists them with name and lines. Returns
    the list. ``editions`` is read twice, first for its keys alone; only then do whole
    editions move, straight to their files.
    """
    spark = editions.sparkSession
    (editions.select(file_of(editions.select("key"), lines_per_file).alias("file_no"), "key", json_line(spark.conf.get("spark.sql.session.timeZone")).alias("value"))
     .repartition("file_no").sortWithinPartitions("file_no", "key").select("file_no", "value")
     .write.partitionBy("file_no").text(f"{folder}/dump"))
    files = _dump_text(spark, folder).groupBy("file_no", "file_name").agg(F.count("*").alias("lines"))
    files.write.parquet(f"{folder}/files")
    return spark.read.schema(files.schema).parquet(f"{folder}/files")


def read_dump(spark: SparkSession, folder: str) -> DataFrame:
    """A published dump's editions, each with its ``file_no`` and ``line_no`` from 1.

    A file of usual size is read in one piece and its lines are counted on the spot. The
    lines of larger ones are brought in the order of their keys, which is that of the file.
    """
    edition = F.from_json("value", LINE_SCHEMA).alias("e")
    whole = (_dump_text(spark, folder, whole=True).where(F.col("size") <= WHOLE_FILE)
             .select("file_no", F.posexplode(F.split("value", "\n")).alias("place", "value")).where("value != ''")
             .select("file_no", (F.col("place") + 1).cast("long").alias("line_no"), edition))
    place = F.row_number().over(Window.partitionBy("file_no").orderBy("e.key")).cast("long")
    large = _dump_text(spark, folder).where(F.col("size") > WHOLE_FILE).select("file_no", edition).select("file_no", place.alias("line_no"), "e")
    lines = whole.unionByName(large).select("file_no", "line_no", "e.*")
    modified = F.concat("last_modified.value", F.lit("Z")).cast("timestamp")
    return lines.withColumn("last_modified", modified).select("file_no", "line_no", *EDITION_COLUMNS)


def run_publish_catalogue_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the current catalogue and read the dump."""
    folder = new_output_dir(spark, "published")
    publish_dump(run_upsert_change_feed(spark, tables_dir).select(*EDITION_COLUMNS), folder)
    return read_dump(spark, folder)
