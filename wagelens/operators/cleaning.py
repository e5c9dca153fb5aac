"""Normalize messy statistics sheets into `region` and `value` rows.

A column is populated (`live`) if it is non-null in any row. The first two populated columns are the key and the
value. Empty rows are dropped. The first remaining row is also dropped if it is null in most populated columns,
since that indicates a caption or a unit note.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls, with_columns_evaluated_once
from wagelens.functions.csv_text import column_index
from wagelens.functions.numbers import parse_number

OUTCOME_KEPT = "kept_rows"
ROW_OUTCOMES = [
    "empty_rows",
    "sparse_rows",
    "narrow_rows",
    "missing_keys",
    "missing_values",
    "bad_numbers",
    OUTCOME_KEPT,
]

_ROWS_PER_STRIPE_BITS = 12
_NUM_STRIPES = 4_096


def classify_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return each distinct sheet row with its outcome (`fate`), `region`, `value` and `live_columns`.

    Each sheet's layout is a small aggregate. It is joined back on a key salted with `stripe`, so the rows of one
    long sheet are distributed across many tasks.
    """
    stripe = F.pmod(
        F.xxhash64(F.shiftright("row_idx", _ROWS_PER_STRIPE_BITS)), _NUM_STRIPES
    )
    salted_rows = sheet_rows.select(
        "sheet_id", "row_idx", "cells", stripe.alias("stripe")
    )
    is_populated = F.isnotnull("cell")
    layouts = (
        salted_rows.select(
            "sheet_id",
            "row_idx",
            "stripe",
            F.posexplode_outer("cells").alias("column", "cell"),
        )
        .groupBy("sheet_id")
        .agg(
            F.sort_array(F.collect_set(F.when(is_populated, F.col("column")))).alias(
                "live"
            ),
            F.min(F.when(is_populated, F.col("row_idx"))).alias("first_row"),
            F.collect_set("stripe").alias("stripes"),
        )
        .select("sheet_id", "live", "first_row", F.explode("stripes").alias("stripe"))
    )
    cells = F.col("cells")
    return (
        salted_rows.distinct()
        .join(layouts, ["sheet_id", "stripe"])
        .select(
            "sheet_id",
            "row_idx",
            _row_outcome(F.col("row_idx"), cells).alias("fate"),
            _get_populated_column_cell(cells, 0).alias("region"),
            parse_number(_get_populated_column_cell(cells, 1)).alias("value"),
            F.size("live").alias("live_columns"),
        )
    )


def normalize_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return the sheet rows that pass the cleaning rules. Totals and duplicate keys are retained."""
    return (
        classify_rows(sheet_rows)
        .filter(F.col("fate") == OUTCOME_KEPT)
        .select("sheet_id", "row_idx", "region", "value")
    )


def audit_dropped_rows(sheet_rows: DataFrame) -> DataFrame:
    """Count each sheet's rows by outcome. The counts add up to `total_rows`."""
    return (
        classify_rows(sheet_rows)
        .groupBy("sheet_id")
        .agg(
            F.count("*").alias("total_rows"),
            F.max("live_columns").alias("live_columns"),
            *[
                F.count_if(F.col("fate") == outcome).alias(outcome)
                for outcome in ROW_OUTCOMES
            ],
        )
    )


def with_clean_rows(sheets: DataFrame) -> DataFrame:
    """Apply the cleaning rules to sheets stored as one row per file, without a shuffle.

    Adds `clean_rows`, an array of `row_idx`, `region` and `value` structs, which is empty for an unreadable file.
    """

    def get_populated_indices(row: Column) -> Column:
        return F.array_compact(
            F.transform(
                row["cells"], lambda cell, col_idx: F.when(cell.isNotNull(), col_idx)
            )
        )

    def normalize_row(row: Column) -> Column:
        key = _get_populated_column_cell(row["cells"], 0)
        value = parse_number(_get_populated_column_cell(row["cells"], 1))
        return F.struct(
            row["row_idx"].alias("row_idx"), key.alias("region"), value.alias("value")
        )

    non_empty_rows = F.filter("rows", lambda row: F.exists(row["cells"], F.isnotnull))
    sheets_with_layout = with_columns_evaluated_once(
        sheets,
        live=F.sort_array(
            F.array_distinct(F.flatten(F.transform("rows", get_populated_indices)))
        ),
        first_row=F.array_min(non_empty_rows["row_idx"]),
    )
    data_rows = F.filter("rows", lambda row: ~_is_caption(row["row_idx"], row["cells"]))
    valid_rows = F.filter(
        F.transform(data_rows, normalize_row),
        lambda row: row["region"].isNotNull() & row["value"].isNotNull(),
    )
    return with_columns_evaluated_once(
        sheets_with_layout, clean_rows=F.coalesce(valid_rows, F.array())
    ).drop("live", "first_row")


def explode_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Return one row per non-null cell of a downloaded file, with its row index, column index and column name."""
    rows = sheets.select("file_id", "header", F.inline("rows"))
    cells = rows.select("*", F.posexplode("cells").alias("col_idx", "cell"))
    return drop_nulls(cells, "cell").select(
        "file_id",
        "row_idx",
        "col_idx",
        F.get("header", "col_idx").alias("column_name"),
        "cell",
    )


def extract_wages_by_header(
    sheets: DataFrame, region_column: str, wage_column: str
) -> DataFrame:
    """Extract `region` and `avg_wage` from the columns with the given headers. Non-numeric wages are kept as null."""
    indexed_rows = sheets.select(
        "file_id",
        column_index(F.col("header"), region_column).alias("region_at"),
        column_index(F.col("header"), wage_column).alias("wage_at"),
        F.inline("rows"),
    )
    raw_wages = indexed_rows.select(
        "file_id",
        "row_idx",
        F.get("cells", "region_at").alias("region"),
        F.get("cells", "wage_at").alias("avg_wage"),
    )
    return drop_nulls(raw_wages, "region", "avg_wage").withColumn(
        "avg_wage", parse_number(F.col("avg_wage"))
    )


def _get_populated_column_cell(cells: Column, populated_idx: int) -> Column:
    return F.get(cells, F.get("live", populated_idx))


def _is_caption(row_idx: Column, cells: Column) -> Column:
    return (row_idx == F.col("first_row")) & (
        F.size(F.array_compact(cells)) * 2 < F.size("live")
    )


def _row_outcome(row_idx: Column, cells: Column) -> Column:
    """Return the first of `ROW_OUTCOMES` that applies to a row, given its sheet's `live` columns and `first_row`."""
    value = _get_populated_column_cell(cells, 1)
    return (
        F.when(~F.exists(cells, F.isnotnull), "empty_rows")
        .when(_is_caption(row_idx, cells), "sparse_rows")
        .when(F.size("live") < 2, "narrow_rows")
        .when(_get_populated_column_cell(cells, 0).isNull(), "missing_keys")
        .when(value.isNull(), "missing_values")
        .when(parse_number(value).isNull(), "bad_numbers")
        .otherwise(OUTCOME_KEPT)
    )
