"""Parse and validate raw lines into a typed ledger.

A line is valid if it has a valid calendar date, its type is credit or debit, and its amount is
numeric or missing. All other lines are invalid. Description and category are optional.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull, struct

from tallyloom.functions.parsing import parse_amount, parse_date, parse_type
from tallyloom.functions.text import (
    WHITE_SPACE,
    clean_text,
    is_blank,
    true_condition_names,
)
from tallyloom.schemas import LEDGER_FIELDS, LINE_IDS, require_columns

# Maps each validation rule to the field it checks.
RULE_FIELDS = {
    "null_date": "date",
    "bad_date": "date",
    "bad_amount": "amount",
    "bad_type": "type",
}


def normalize_column_names(
    lines: DataFrame, required_cols: Sequence[str] = LEDGER_FIELDS
) -> DataFrame:
    """Trim and lowercase column names. Raise an error listing any missing or ambiguous columns."""
    names = [name.strip(WHITE_SPACE).lower() for name in lines.columns]
    require_columns(names, required_cols, "The ledger")
    return lines if names == lines.columns else lines.toDF(*names)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and flag validation failures. Also supports streaming DataFrames.

    Replaces the five ledger fields with cleaned values and keeps their original text in the `raw`
    struct. Adds `is_good` and one boolean column per rule. Other columns are preserved.
    """
    parsed_struct, validation_cols = _build_validation_columns()
    # Spark inlines a column's expression into each filter that uses it, but not through a
    # generator. Using explode parses each line once, however many filters reference its values.
    lines = normalize_column_names(lines).withColumn(
        "_parsed", explode(array(parsed_struct))
    )
    return lines.withColumns(validation_cols).drop("_parsed")


def filter_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the IDs and cleaned fields of valid lines. Amounts keep their sign."""
    return validated_lines.filter("is_good").select(*LINE_IDS, *LEDGER_FIELDS)


def clean_ledger(lines: DataFrame) -> DataFrame:
    """Validate raw lines and return the valid ones, for jobs that don't need rejected lines."""
    return filter_valid_lines(validate_lines(lines))


def faulty_lines(validated_lines: DataFrame) -> DataFrame:
    """Return invalid lines with their raw values and rejection `reasons`."""
    return validated_lines.filter(~col("is_good")).select(
        *LINE_IDS, "raw.*", failed_rule_names().alias("reasons")
    )


def failed_rule_names() -> Column:
    """Return the names of the rules that a validated line failed."""
    return true_condition_names(**{rule: col(rule) for rule in RULE_FIELDS})


@cache
def _build_validation_columns() -> tuple[Column, dict[str, Column]]:
    """Build the struct of parsed values and the output columns, which expect it as `_parsed`."""
    raw_cols = {name: col(name).cast("string") for name in LEDGER_FIELDS}
    parsed_struct = struct(
        parse_date(raw_cols["date"]).alias("date"),
        parse_amount(raw_cols["amount"]).alias("amount"),
        parse_type(raw_cols["type"]).alias("type"),
    )
    no_date = isnull("_parsed.date")
    blank_date = is_blank(raw_cols["date"])
    bad_amount = isnull("_parsed.amount") & ~is_blank(raw_cols["amount"])
    bad_type = isnull("_parsed.type")
    return parsed_struct, {
        "raw": struct(*[value.alias(name) for name, value in raw_cols.items()]),
        "date": col("_parsed.date"),
        "description": clean_text(raw_cols["description"]),
        "category": clean_text(raw_cols["category"]),
        "amount": col("_parsed.amount"),
        "type": col("_parsed.type"),
        "null_date": no_date & blank_date,
        "bad_date": no_date & ~blank_date,
        "bad_amount": bad_amount,
        "bad_type": bad_type,
        "is_good": ~(no_date | bad_amount | bad_type),
    }
