"""Reports saved as one headed CSV file per report folder, and read back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Standard CSV quoting, identical for writing and reading, with white space
# kept as is, so any text round-trips unchanged; null is written as a control
# character, which no typed text consists of.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
    "nullValue": "\x01",
}


def write_report_csv(report: DataFrame, folder: str, order_by: Sequence[str] = (),
                     overwrite: bool = False) -> None:
    """Save ``report`` as a single CSV file with a header row in ``folder``.

    Reports are aggregates, so one writer task is cheap. The rows are sorted
    inside that single partition, which keeps the report's order in the
    file (a sort before ``repartition(1)`` would not be kept). Writing fails
    when ``folder`` exists unless ``overwrite`` is set.
    """
    one = report.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    one.write.mode("overwrite" if overwrite else "errorifexists").options(**CSV_OPTIONS).csv(folder)


def read_report_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a saved report with its declared types (so ``'01'`` stays text)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(folder)
