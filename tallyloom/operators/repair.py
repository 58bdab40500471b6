"""Recovery of rejected uploads that are valid ledgers in a different CSV dialect.

A dialect combines a delimiter, a date order and a decimal mark, and matches a file if it parses
every record. A file is recovered only if at least one dialect matches and all matching dialects
produce the same records. Nothing is guessed: any other file stays rejected, with the reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    array_position,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    lit,
    size,
    transform,
    when,
)

from tallyloom.functions.csv_text import extract_first_record, parse_header
from tallyloom.functions.dialects import (
    DATE_ORDER_REPLACEMENTS,
    THOUSANDS_SEPARATOR_BY_DECIMAL_MARK,
    parse_dialect_amount,
    parse_dialect_date,
    parse_dialect_type,
)
from tallyloom.functions.text import clean_text, is_blank
from tallyloom.operators.skew import lookup_join
from tallyloom.operators.uploads import RECORD_IDS, parse_file_records
from tallyloom.schemas import LEDGER_FIELDS

RECOVERED = "recovered"
DELIMITERS = (",", ";", "\t", "|")

# The type column is optional: without it, the type is inferred from the amount's sign.
_REQUIRED_FIELDS = [name for name in LEDGER_FIELDS if name != "type"]
_UNRECOVERABLE_STATUSES = ("empty", "malformed", "missing_columns", "duplicate_columns")


def build_candidate_parses(files: DataFrame) -> DataFrame:
    """Parse each record's date in every order, and its amount and type with every decimal mark."""
    dates = [
        parse_dialect_date(col("date"), order) for order in DATE_ORDER_REPLACEMENTS
    ]
    amounts = [
        parse_dialect_amount(col("amount"), mark)
        for mark in THOUSANDS_SEPARATOR_BY_DECIMAL_MARK
    ]
    candidates = parse_file_records(files, _detect_delimiter(col("content"))).select(
        *RECORD_IDS,
        "delimiter",
        "empty",
        "malformed",
        arrays_overlap("absent", lit(_REQUIRED_FIELDS)).alias("missing_columns"),
        col("duplicate_fields").alias("duplicate_columns"),
        clean_text("description").alias("description"),
        clean_text("category").alias("category"),
        array(*dates).alias("dates"),
        array(*amounts).alias("amounts"),
        is_blank("amount").alias("no_amount"),
        "type",
    )
    types = transform("amounts", lambda amount: parse_dialect_type(col("type"), amount))
    return candidates.withColumn("types", types).drop("type")


def detect_file_dialects(candidates: DataFrame) -> DataFrame:
    """Return each file's dialect and its `outcome`: recovered, or the rejection reason."""
    rejection_rules = {
        **{name: col(name) for name in _UNRECOVERABLE_STATUSES},
        "no_records": col("records") == 0,
        "unreadable_date": ~array_max("orders_fit"),
        "unreadable_amount": ~array_max("amounts_fit"),
        "unreadable_type": ~array_max("marks_fit"),
        "ambiguous_date": array_min("orders_fit") & col("order_matters"),
        "ambiguous_amount": array_min("marks_fit") & col("mark_matters"),
    }
    outcome = coalesce(
        *[when(condition, name) for name, condition in rejection_rules.items()],
        lit(RECOVERED),
    )
    dialect_exprs = {
        "date_order": _element_at_or_null(
            lit([*DATE_ORDER_REPLACEMENTS]), array_position("orders_fit", True)
        ),
        "decimal_mark": _element_at_or_null(
            lit([*THOUSANDS_SEPARATOR_BY_DECIMAL_MARK]),
            array_position("marks_fit", True),
        ),
    }
    dialect_cols = [
        when(col("outcome") == RECOVERED, expr).alias(name)
        for name, expr in dialect_exprs.items()
    ]
    evaluated = _evaluate_dialects(candidates).withColumn("outcome", outcome)
    return evaluated.select("file_id", "outcome", "records", "delimiter", *dialect_cols)


def get_recovered_records(candidates: DataFrame, dialects: DataFrame) -> DataFrame:
    """Return the typed records of the recovered files, each with the dialect used to parse it."""
    recovered = dialects.filter(col("outcome") == RECOVERED).drop("delimiter")
    records = candidates.filter(col("record_no") > 0)
    date_order_pos = array_position(lit([*DATE_ORDER_REPLACEMENTS]), col("date_order"))
    decimal_mark_pos = array_position(
        lit([*THOUSANDS_SEPARATOR_BY_DECIMAL_MARK]), col("decimal_mark")
    )
    return lookup_join(records, recovered, ["file_id"], spread_by=["record_no"]).select(
        *RECORD_IDS,
        _element_at_or_null("dates", date_order_pos).alias("date"),
        "description",
        "category",
        _element_at_or_null("amounts", decimal_mark_pos).alias("amount"),
        _element_at_or_null("types", decimal_mark_pos).alias("type"),
        "delimiter",
        "date_order",
        "decimal_mark",
    )


def _evaluate_dialects(candidates: DataFrame) -> DataFrame:
    """Determine which dialects parse all of a file's records, and whether their results differ."""
    date_checks = [
        col("dates")[i].isNotNull() for i in range(len(DATE_ORDER_REPLACEMENTS))
    ]
    mark_indices = range(len(THOUSANDS_SEPARATOR_BY_DECIMAL_MARK))
    amount_checks = [
        col("amounts")[i].isNotNull() | col("no_amount") for i in mark_indices
    ]
    amount_and_type_checks = [
        amount_checks[i] & col("types")[i].isNotNull() for i in mark_indices
    ]

    def any_record(condition: Column) -> Column:
        return count_if((col("record_no") > 0) & condition) > 0

    def all_records_pass(conditions: list[Column]) -> Column:
        return array(*[~any_record(~condition) for condition in conditions])

    return candidates.groupBy("file_id", "delimiter").agg(
        F.max("record_no").alias("records"),
        *[bool_or(name).alias(name) for name in _UNRECOVERABLE_STATUSES],
        all_records_pass(date_checks).alias("orders_fit"),
        all_records_pass(amount_checks).alias("amounts_fit"),
        all_records_pass(amount_and_type_checks).alias("marks_fit"),
        any_record(array_min("dates") != array_max("dates")).alias("order_matters"),
        any_record(array_min("amounts") != array_max("amounts")).alias("mark_matters"),
    )


def _detect_delimiter(content: Column) -> Column:
    """Return the first delimiter that yields all required header columns, or a comma by default."""

    def has_required_fields(delimiter: str) -> Column:
        header = parse_header(extract_first_record(content, delimiter), delimiter)
        return size(array_except(lit(_REQUIRED_FIELDS), header)) == 0

    return coalesce(
        *[when(has_required_fields(delimiter), delimiter) for delimiter in DELIMITERS],
        lit(","),
    )


def _element_at_or_null(values: Column | str, position: Column) -> Column:
    return get(values, position.cast("int") - 1)
