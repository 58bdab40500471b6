"""Sums, ratios and formatting of monetary amounts. Amounts stay exact decimals until divided."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_number, lit, try_divide, when

from tallyloom.schemas import TOTAL_TYPE

CREDIT = "credit"
DEBIT = "debit"
CURRENCY_SIGN = "₹"


@cache
def is_credit() -> Column:
    return F.col("transaction_type") == CREDIT


@cache
def is_debit() -> Column:
    return F.col("transaction_type") == DEBIT


@cache
def credited() -> Column:
    """Return a fact row's income: its amount if a credit, else 0, whatever its sign or category."""
    return when(is_credit(), F.col("amount")).otherwise(0)


@cache
def debited() -> Column:
    """Return a fact row's expense: its amount if a debit, else 0."""
    return when(is_debit(), F.col("amount")).otherwise(0)


def signed_amount() -> Column:
    """Return a fact row's effect on its account balance, or 0 if its amount is null."""
    amount = coalesce("amount", lit(0))
    return when(is_credit(), amount).otherwise(-amount)


def sum_known_amounts(amounts: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amounts).cast(TOTAL_TYPE)


def total(amounts: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amounts), lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as an unrounded double, or null if `denominator` is 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def format_amount(amount: Column | str) -> Column:
    """Format an amount like ₹1,234, rounded half to even to whole units."""
    return concat(lit(CURRENCY_SIGN), format_number(amount, 0))
