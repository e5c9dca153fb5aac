"""Date and timestamp expressions. None of them depends on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def day_of(timestamp_col: str) -> Column:
    """Return the date of a timestamp column."""
    return F.col(timestamp_col).cast("date")


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return F.trunc(day_of(timestamp_col), "month")


def quarter_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of the quarter."""
    return F.trunc(day_of(timestamp_col), "quarter")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index that increases by one each month."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_label(date_col: Column | str) -> Column:
    """Format a date as a month label, e.g. 2025-03."""
    return F.date_format(date_col, "yyyy-MM")


def quarter_label(date_col: Column | str) -> Column:
    """Format a date as a quarter label, e.g. 2025Q3."""
    return F.date_format(date_col, "yyyy'Q'Q")


def parse_time(text: Column) -> Column:
    """Parse a YYYY-MM-DD HH:MM:SS timestamp with up to six fractional digits. Return null if it is invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def load_time() -> Column:
    """Return the current time as a literal, so that all writes in a load share the same timestamp."""
    return F.lit(datetime.now(UTC).isoformat()).cast("timestamp")


def load_time_ntz() -> Column:
    """Return the current UTC time as a `timestamp_ntz` literal."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
