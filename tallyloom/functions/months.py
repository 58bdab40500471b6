"""Calendar month expressions. Jobs group by month start and format only the aggregated rows."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, lit, month, trunc, year


def month_start(date_col: Column | str = "date_id") -> Column:
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_partition(date_col: Column | str) -> Column:
    """Return a date's month partition value, like 202403, or 0 for a null date."""
    return coalesce(year(date_col) * 100 + month(date_col), lit(0))


def month_key(date_col: Column | str) -> Column:
    """Format a date as a month key like 2024-03, which sorts chronologically."""
    return date_format(date_col, "yyyy-MM")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a month label like Mar 2024."""
    return date_format(date_col, "MMM yyyy")
