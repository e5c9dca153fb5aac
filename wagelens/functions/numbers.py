"""Numeric parsing and rounding. These expressions never raise on any input, with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"

# A cast alone would also accept 12d, NaN and inf as numbers, and " 12" as an integer.
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinity, null for null."""
    return F.abs(value) < math.inf


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def parse_integer(text: Column, integer_type: str = "int") -> Column:
    """Parse digits with an optional sign as an integer. Return null for invalid input or on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def to_money(value: Column) -> Column:
    """Round to two decimals, half away from zero. Return null for NaN, infinity or overflow."""
    return value.try_cast(MONEY_TYPE)


def round_to_int(value: Column) -> Column:
    """Round to the nearest integer, half to even."""
    return F.rint(value).try_cast("int")


def truncate_to_int(value: Column) -> Column:
    """Truncate toward zero to an integer."""
    return value.try_cast("bigint")


def percentage(part: Column, total: Column) -> Column:
    """Return one count as a percentage of another, to one decimal, half up. Integer arithmetic keeps ties exact."""
    return (
        F.call_function("div", part * 2000 + total, F.nullif(total * 2, F.lit(0))) / 10
    )


def exact_mean_money(total: Column, count: Column) -> Column:
    """Return the mean of integers as money, rounded once, half away from zero. Null for no values or on overflow."""
    cents = F.abs(total).cast("decimal(30,0)") * 100
    rounded = F.call_function("div", cents * 2 + count, F.nullif(count * 2, F.lit(0)))
    return to_money(
        F.when(total < 0, -rounded).otherwise(rounded).cast("decimal(20,0)") / 100
    )
