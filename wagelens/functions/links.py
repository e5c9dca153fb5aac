"""Expressions for classifying and resolving the URLs of statistics files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions that identify a data link, matched anywhere in the URL.
_DATA_FILE_PATTERN = r"(?i)\.xlsx|\.xls|\.csv"


def is_data_link(href: Column) -> Column:
    """Check whether a link may point to a CSV file or a workbook."""
    return href.rlike(_DATA_FILE_PATTERN)


def resolve_link(href: Column, base_url: Column) -> Column:
    """Return the link's absolute URL. Nothing is trimmed or encoded, so it matches the URL that was fetched."""
    return F.when(href.startswith("http"), href).otherwise(F.concat(base_url, href))


def is_csv_address(url: Column) -> Column:
    """Check whether the URL ends in .csv (case-insensitive), ignoring its query string and fragment."""
    return url.rlike(r"(?i)\A[^?#]*\.csv(?:[?#]|\z)")
