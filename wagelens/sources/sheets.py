"""Parse stored files into sheets: one row per file, with a `header` array and an array of `rows`.

Each element of `rows` has a `row_idx`, zero-based from the first row after the header, and `cells`, with null for
missing values. `rows` is null for an unreadable file. Each file is a single column value, so parsing needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.frames import with_columns_evaluated_once
from wagelens.functions.csv_text import (
    has_unclosed_quote,
    null_if_missing,
    split_fields,
    split_records,
)
from wagelens.functions.links import is_csv_address
from wagelens.sources.workbooks import first_sheet_rows

HTTP_OK = 200


def with_csv_sheet(files_df: DataFrame, text: Column) -> DataFrame:
    """Add `header` and `rows` from CSV text. `rows` is null if a quote is unclosed or a record has too many fields."""
    parsed_df = with_columns_evaluated_once(files_df, _records=split_records(text))
    parsed_df = with_columns_evaluated_once(
        parsed_df, _fields=F.transform("_records", split_fields)
    )
    header = F.get("_fields", 0)
    has_extra_fields = F.exists(
        "_fields", lambda fields: F.size(fields) > F.size(header)
    )
    has_open_quote = F.coalesce(
        has_unclosed_quote(F.try_element_at("_records", F.lit(-1))), F.lit(False)
    )
    data_records = F.filter("_fields", lambda _, index: index > 0)
    rows = F.transform(data_records, lambda cells, index: _sheet_row(index, cells))
    return with_columns_evaluated_once(
        parsed_df,
        header=header,
        rows=F.when(~(has_extra_fields | has_open_quote), rows),
    ).drop("_records", "_fields")


def with_workbook_sheet(
    files_df: DataFrame, content: Column, header_row: int = 1
) -> DataFrame:
    """Add `header` and `rows` from a workbook's first sheet, skipping rows above the one-based `header_row`."""
    header = F.get(F.filter("_stored", lambda row: row["number"] == header_row), 0)[
        "cells"
    ]
    rows = F.transform(
        F.filter("_stored", lambda row: row["number"] > header_row),
        lambda row: _sheet_row(
            row["number"] - header_row - 1, F.transform(row["cells"], null_if_missing)
        ),
    )
    parsed_df = files_df.withColumn("_stored", first_sheet_rows(content))
    return with_columns_evaluated_once(
        parsed_df, header=F.transform(header, null_if_missing), rows=rows
    ).drop("_stored")


def parse_csv_downloads(stat_files_df: DataFrame) -> DataFrame:
    """Parse successful CSV downloads into sheets, with their length in `characters`. Only UTF-8 is supported."""
    return _with_csv_content(
        stat_files_df.filter((F.col("status") == HTTP_OK) & _is_csv_download()),
        F.col("content"),
    )


def parse_workbook_downloads(
    stat_files_df: DataFrame, header_row: int = 1
) -> DataFrame:
    """Parse successful non-CSV downloads into sheets. Only .xlsx workbooks are supported."""
    files_df = stat_files_df.filter((F.col("status") == HTTP_OK) & ~_is_csv_download())
    return with_workbook_sheet(files_df, F.col("content"), header_row).drop("content")


def parse_all_downloads(stat_files_df: DataFrame) -> DataFrame:
    """Parse all successful downloads into sheet `rows` in a single scan. Only workbooks are parsed in Python."""
    is_csv = _is_csv_download()
    content = F.col("content")
    files_df = with_workbook_sheet(
        stat_files_df.filter(F.col("status") == HTTP_OK), F.when(~is_csv, content)
    )
    files_df = _with_csv_content(
        files_df.drop("header").withColumnRenamed("rows", "_workbook"),
        F.when(is_csv, content),
    )
    return files_df.withColumn("rows", F.coalesce("_workbook", "rows")).drop(
        "header", "_workbook"
    )


def _with_csv_content(files_df: DataFrame, content: Column) -> DataFrame:
    decoded_df = with_columns_evaluated_once(
        files_df, _text=F.try_validate_utf8(content.cast("string"))
    ).drop("content")
    return with_csv_sheet(
        decoded_df.withColumn("characters", F.char_length("_text")), F.col("_text")
    ).drop("_text")


def _is_csv_download() -> Column:
    return F.col("tier").isin(1, 2) | is_csv_address(F.col("url"))


def _sheet_row(index: Column, cells: Column) -> Column:
    return F.struct(index.cast("bigint").alias("row_idx"), cells.alias("cells"))
