"""Strict parsers for ledger dates, amounts and transaction types. Invalid values become null.

Spark's casts alone are too lenient: they accept a date with a trailing time, or non-ASCII digits.
Values are therefore validated with a regex before they are cast.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lower, when

from tallyloom.functions.money import CREDIT, DEBIT
from tallyloom.functions.text import strip
from tallyloom.schemas import AMOUNT

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A{_DIGITS}\z"
_SCIENTIFIC_NUMBER = rf"\A{_DIGITS}[eE][+-]?[0-9]++\z"


def parse_date(text: Column) -> Column:
    """Parse a valid YYYY-M-D date, with or without leading zeros in the month and day."""
    return _parse_with_strip_fallback(_try_parse_date, text)


def parse_amount(text: Column) -> Column:
    """Parse a signed amount of magnitude below 10^10, rounding half away from zero to cents."""
    return _parse_with_strip_fallback(_try_parse_amount, text)


def parse_type(text: Column) -> Column:
    """Parse `credit` or `debit`, ignoring case."""
    return coalesce(_try_parse_type(text), _try_parse_type(lower(strip(text))))


def _parse_with_strip_fallback(
    parse: Callable[[Column], Column], text: Column
) -> Column:
    # Stripping costs more than parsing and few values need it, so try the raw value first.
    return coalesce(parse(text), parse(strip(text)))


def _try_parse_date(text: Column) -> Column:
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def _try_parse_amount(text: Column) -> Column:
    # Values such as 0e999 and 1e-999999999 round to zero, but the decimal cast can't handle them.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    number = when(text.rlike(_PLAIN_NUMBER), text).when(
        text.rlike(_SCIENTIFIC_NUMBER),
        when(is_near_zero, "0").when(F.abs(text.try_cast("double")) < 1e11, text),
    )
    return number.try_cast(AMOUNT)


def _try_parse_type(text: Column) -> Column:
    return when(text.isin(CREDIT, DEBIT), text)
