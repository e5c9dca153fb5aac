"""Extract monthly salaries from free text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds for a plausible monthly salary, in Kč.
MIN_SALARY = 15_000
MAX_SALARY = 200_000

# Currency spellings used in job adverts.
CURRENCIES = ("Kč", "CZK")

# An amount is a run of digits and whitespace. Only regular and non-breaking spaces are valid thousands separators.
_AMOUNT_PATTERN = r"(?U)[0-9][0-9\s]++"
_AMOUNT_RANGE_PATTERN = rf"{_AMOUNT_PATTERN}(?:[-–]\s*+({_AMOUNT_PATTERN}))?"
_SEPARATOR_PATTERN = r"(?U)[ \xA0]|\s++\z"


def mentions_currency(text: Column, currencies: tuple[str, ...] = CURRENCIES) -> Column:
    """Check whether the text contains two digits followed by one of `currencies`, ignoring case."""
    return text.rlike(rf"(?iU)[0-9][0-9]\s*+(?:{'|'.join(map(re.escape, currencies))})")


def is_plausible(
    salary: Column, low: int = MIN_SALARY, high: int = MAX_SALARY
) -> Column:
    """Check whether an amount is plausible monthly pay rather than an hourly rate, annual pay or a parsing error."""
    return salary.between(low, high)


def parse_salary(text: Column, low: int = MIN_SALARY, high: int = MAX_SALARY) -> Column:
    """Extract the first amount if it is a plausible salary, otherwise null. For a range, return the lower bound."""
    return _parse_plausible_amount(
        F.regexp_extract(text, _AMOUNT_PATTERN, 0), low, high
    )


def parse_range_end(
    text: Column, low: int = MIN_SALARY, high: int = MAX_SALARY
) -> Column:
    """Extract the upper bound that follows the first amount and a dash. Return null if missing or implausible."""
    return _parse_plausible_amount(
        F.regexp_extract(text, _AMOUNT_RANGE_PATTERN, 1), low, high
    )


def rejection_reason(text: Column) -> Column:
    """Explain a null from `parse_salary`: `unreadable` for an invalid whitespace separator, else `out_of_range`."""
    digits = _strip_separators(F.regexp_extract(text, _AMOUNT_PATTERN, 0))
    return F.when(digits.rlike("[^0-9]"), "unreadable").otherwise("out_of_range")


def _strip_separators(amount: Column) -> Column:
    return F.regexp_replace(amount, _SEPARATOR_PATTERN, "")


def _parse_plausible_amount(amount: Column, low: int, high: int) -> Column:
    number = _strip_separators(amount).try_cast("int")
    # Filtering a single-element array evaluates the regexes once; `when` would evaluate them three times.
    return F.get(
        F.filter(F.array(number), lambda salary: is_plausible(salary, low, high)), 0
    )
