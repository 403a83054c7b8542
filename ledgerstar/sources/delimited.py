"""Read and write delimited UTF-8 files with lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_FILE = 2_000_000

# RFC 4180 quoting. An explicit line separator preserves carriage returns inside values.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(
    df: DataFrame, path: str, folder_by: str, sort_by: Sequence[str]
) -> None:
    """Write sorted CSV files partitioned by ``folder_by``. The path must not already exist."""
    (
        df.sortWithinPartitions(folder_by, *sort_by)
        .write.partitionBy(folder_by)
        .options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by :func:`write_delimited`. A malformed record fails the job."""
    # An unquoted empty field is always null. A random sentinel stops "" from being read as null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST")
