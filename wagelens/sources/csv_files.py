"""CSV readers and writers with lossless round-tripping."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.functions.csv_text import null_if_missing

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An explicit line separator makes the parser preserve line breaks inside quoted fields.
_CSV_EXPORT_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Cap the file size because a multiline CSV file is not splittable and is read by a single task.
_RECORDS_PER_FILE = 2_000_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with headers to a new directory. Nulls are unquoted empty fields; empty strings are quoted."""
    rows.write.options(**_CSV_EXPORT_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a directory written by `write_csv`."""
    # Spark reads a quoted empty field as null unless `nullValue` is set to a string that never occurs in the data.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(**_CSV_EXPORT_OPTIONS, multiLine=True, nullValue=null_sentinel)
        .csv(path)
    )


def read_csv_by_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by another tool, matching columns to `schema` by name.

    Missing columns, missing-value markers and values that fail to cast become null. Extra columns are
    ignored. All files under `path` must have the same header.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    ).csv(path)
    return raw_df.select(
        *[
            (
                null_if_missing(F.col(field.name))
                if field.name in raw_df.columns
                else F.lit(None)
            )
            .try_cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )
