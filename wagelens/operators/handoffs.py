"""Parse hand-off files: the CSV files that stage batches of offers and wages for publishing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.frames import with_columns_evaluated_once
from wagelens.functions.csv_text import column_index
from wagelens.functions.numbers import parse_integer, parse_number
from wagelens.functions.periods import parse_time
from wagelens.operators.ordered import assign_blocks, with_window_columns
from wagelens.session import materialize
from wagelens.sources.sheets import with_csv_sheet

OFFERS_FILE = "job_listings.csv"

# Ordered from narrowest to widest. A column's inferred type is the widest type among its values.
_TYPES = ["empty", "integer", "number", "text"]


def parse_handoff_records(
    files: DataFrame, column_aliases: Mapping[str, list[str]]
) -> DataFrame:
    """Return one row per record with `batch_id`, `file_name`, a 1-based `record_no` and the mapped columns as strings.

    Each column in `column_aliases` is read from the first of its aliases found in the header, or is null if none match.
    A file with no records yields one row with a null `record_no`; `malformed` flags whether it failed to parse.
    """
    header = F.col("header")
    column_indexes = {
        f"{column}_at": F.coalesce(
            *[F.nullif(column_index(header, alias), F.lit(-1)) for alias in aliases]
        )
        for column, aliases in column_aliases.items()
    }
    sheets = with_csv_sheet(
        files.withColumn("present", F.isnotnull("content")), F.col("content")
    )
    indexed_sheets = with_columns_evaluated_once(
        sheets, malformed=F.col("present") & F.isnull("rows"), **column_indexes
    )
    return indexed_sheets.select("*", F.inline_outer("rows")).select(
        "batch_id",
        "file_name",
        "malformed",
        (F.col("row_idx") + 1).alias("record_no"),
        *[F.get("cells", f"{column}_at").alias(column) for column in column_aliases],
    )


def parse_typed_offers(files: DataFrame) -> DataFrame:
    """Parse the offer files into typed records. `bad_fields` counts the non-null fields that failed type conversion."""
    column_names = [
        "region",
        "salary_offer",
        "job_title",
        "source",
        "page",
        "scraped_at",
    ]
    records = parse_handoff_records(
        files.filter(F.col("file_name") == OFFERS_FILE),
        {name: [name] for name in column_names},
    )
    parsers = {
        "salary_offer": parse_integer,
        "page": parse_integer,
        "scraped_at": parse_time,
    }
    typed_columns = {name: parse(F.col(name)) for name, parse in parsers.items()}
    bad_fields = sum(
        (F.isnotnull(name) & value.isNull()).cast("int")
        for name, value in typed_columns.items()
    )
    return records.withColumns({**typed_columns, "bad_fields": bad_fields})


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Infer each readable file's column types and compare them to the previous batch's file of the same name."""

    def profile_column(name: Column, index: Column) -> Column:
        values = F.array_compact(
            F.transform("rows", lambda row: F.get(row["cells"], index))
        )
        max_type_rank = F.coalesce(
            F.array_max(F.transform(F.array_distinct(values), _type_rank)), F.lit(0)
        )
        return F.struct(
            index.alias("col_idx"),
            name.alias("column_name"),
            F.get(F.lit(_TYPES), max_type_rank).alias("inferred_type"),
            (F.size("rows") - F.size(values)).cast("bigint").alias("missing_values"),
        )

    sheets = with_csv_sheet(files, F.col("content")).filter(F.size("rows") > 0)
    schemas = materialize(
        sheets.select(
            "batch_id",
            "file_name",
            F.transform("header", profile_column).alias("layout"),
        )
    )
    with_previous_schema = with_window_columns(
        assign_blocks(schemas, ["file_name"], "batch_id"),
        ["file_name"],
        "batch_id",
        previous={"before": F.col("layout")},
    )
    previous_column = F.get(
        F.filter(
            "before", lambda column: column["column_name"] == F.col("column_name")
        ),
        0,
    )
    drift = (
        F.when(F.isnull("before"), "first")
        .when(previous_column.isNull(), "new")
        .when(previous_column["inferred_type"] != F.col("inferred_type"), "retyped")
        .otherwise("same")
    )
    column_profiles = with_previous_schema.select(
        "batch_id", "file_name", "before", F.inline("layout")
    )
    return column_profiles.withColumn("drift", drift).drop("before")


def _type_rank(text: Column) -> Column:
    return (
        F.when(parse_integer(text, "bigint").isNotNull(), _TYPES.index("integer"))
        .when(parse_number(text).isNotNull(), _TYPES.index("number"))
        .otherwise(_TYPES.index("text"))
    )
