"""JSON Lines dumps read as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CORRUPT_COLUMN = "_corrupt_record"


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a folder of JSON Lines files, keeping malformed lines.

    Without a schema the nested schema is inferred (one extra pass over the
    data; unknown fields are kept). With a schema, nothing is inferred and a
    value of another type becomes null in its own field. Lines that are not
    valid JSON are kept, their text in ``_corrupt_record``.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    if schema is not None:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if CORRUPT_COLUMN not in schema.fieldNames():
            schema = schema.add(CORRUPT_COLUMN, "string")
        reader = reader.schema(schema)
    return reader.json(path)
