"""Report filters. Values are bound as literals, never interpolated into SQL."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyloom.functions.money import CREDIT, DEBIT
from tallyloom.functions.months import month_partition
from tallyloom.schemas import MONTH_PARTITION

ALL = "All"
DIRECTIONS = {"Income": CREDIT, "Expenses": DEBIT}


def filter_by_date_range(
    facts: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter facts to the inclusive range from `start` to `end`. None leaves that side unbounded.

    If the month partition column is present, partition pruning skips months outside the range.
    """
    if start is None and end is None:
        return facts
    start, end = start or date.min, end or date.max
    if start > end:
        raise ValueError(f"The range starts on {start}, after its end on {end}.")
    lower_bound, upper_bound = (
        lit(day.isoformat()).cast("date") for day in (start, end)
    )
    if MONTH_PARTITION in facts.columns:
        facts = facts.filter(
            col(MONTH_PARTITION).between(
                month_partition(lower_bound), month_partition(upper_bound)
            )
        )
    return facts.filter(col("date_id").between(lower_bound, upper_bound))


def filter_by_categories(df: DataFrame, category_names: Sequence[str]) -> DataFrame:
    """Filter rows by category name. An empty sequence disables the filter."""
    return (
        df.filter(col("category_name").isin(list(category_names)))
        if category_names
        else df
    )


def filter_listing(
    df: DataFrame, category: str = ALL, direction: str = ALL
) -> DataFrame:
    """Filter rows by category and direction (Income or Expenses). `ALL` disables either filter."""
    if direction != ALL:
        if direction not in DIRECTIONS:
            raise ValueError(
                f"The direction must be All, Income or Expenses, not {direction!r}."
            )
        df = df.filter(col("transaction_type") == DIRECTIONS[direction])
    return df if category == ALL else filter_by_categories(df, [category])
