"""Parsers for the dates, amounts and transaction types in bank and spreadsheet exports.

Each parser applies one explicit format and returns null for values that don't match it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, regexp_replace, translate, when

from tallyloom.functions.money import CREDIT, CURRENCY_SIGN, DEBIT
from tallyloom.functions.parsing import parse_amount, parse_date
from tallyloom.functions.text import is_blank, strip

# Regex replacements that rewrite a year-last date as year-month-day.
DATE_ORDER_REPLACEMENTS = {"day_first": "$4-$3-$1", "month_first": "$4-$1-$3"}
# The thousands separator implied by each decimal mark.
THOUSANDS_SEPARATOR_BY_DECIMAL_MARK = {".": ",", ",": "."}
# The labels that bank statements use for each transaction type.
TRANSACTION_TYPE_ALIASES = {
    CREDIT: ("credit", "cr", "c", "deposit"),
    DEBIT: ("debit", "dr", "d", "withdrawal"),
}

_YEAR_FIRST = r"\A(\d{4})([-/.])(\d{1,2})\2(\d{1,2})\z"
_YEAR_LAST = r"\A(\d{1,2})([-/.])(\d{1,2})\2(\d{4})\z"
# Match only the ledger's own currency. Rs.45 is rejected, since it would parse as 0.45.
_CURRENCY_PREFIX = rf"\A([+-]?)(?:{CURRENCY_SIGN}|Rs(?![.,])|INR) ?"


def parse_dialect_date(text: Column, date_order: str) -> Column:
    """Parse a date with a four-digit year. `date_order` has no effect on year-first dates."""
    date_text = regexp_replace(strip(text), _YEAR_FIRST, "$1-$3-$4")
    return parse_date(
        regexp_replace(date_text, _YEAR_LAST, DATE_ORDER_REPLACEMENTS[date_order])
    )


def parse_dialect_amount(text: Column, decimal_mark: str) -> Column:
    """Parse an amount, allowing a currency prefix, digit grouping and parenthesised negatives."""
    separator = THOUSANDS_SEPARATOR_BY_DECIMAL_MARK[decimal_mark]
    number = regexp_replace(strip(text), r"\A(?:\((.*)\)|\x{2212}(.*))\z", "-$1$2")
    number = regexp_replace(number, _CURRENCY_PREFIX, "$1")
    # Remove separators only if they form valid thousands or lakh grouping.
    integer_pattern = rf"[1-9]\d{{0,2}}(?:[{separator}]\d{{2,3}}(?=[{separator}]))*+[{separator}]\d{{3}}(?!\d)"
    has_valid_grouping = number.rlike(
        rf"\A[+-]?{integer_pattern}[^{separator}]*+\z"
    ) | ~number.contains(separator)
    return when(
        has_valid_grouping,
        parse_amount(translate(number, decimal_mark + separator, ".")),
    )


def parse_dialect_type(text: Column, amount: Column) -> Column:
    """Map a type alias to `credit` or `debit`. Use the amount's sign only if the text is blank."""
    type_from_sign = when(amount > 0, CREDIT).when(amount < 0, DEBIT)
    label = lower(strip(text))
    alias_matches = [
        when(label.isin(*aliases), txn_type)
        for txn_type, aliases in TRANSACTION_TYPE_ALIASES.items()
    ]
    return when(is_blank(text), type_from_sign).otherwise(coalesce(*alias_matches))
