"""Data quality queries for incoming lines, uploaded files and staged tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import arrivals, integrity, quality, uploads
from tallyloom.operators.cleaning import validate_lines
from tallyloom.operators.star import Star
from tallyloom.queries import inputs
from tallyloom.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    FACTS,
    LEDGER_FILES,
    STAGED_CATEGORIES,
    STAGED_DATES,
    STAGED_FACTS,
)
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import open_tables


def csv_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed check for each uploaded file, or ok if all checks pass."""
    records = uploads.parse_file_records(inputs.table(spark, data_dir, LEDGER_FILES))
    return uploads.validate_files(uploads.validate_records(records))


def upload_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload can be loaded, with validation error counts by type."""
    return quality.validate_uploads(validate_lines(inputs.lines(spark, data_dir)))


def ledger_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid date, amount and type for users to correct."""
    return quality.list_validation_errors(validate_lines(inputs.lines(spark, data_dir)))


def invalid_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose type is neither credit nor debit."""
    return quality.find_invalid_types(validate_lines(inputs.lines(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in each column of the raw lines."""
    return quality.profile_nulls(inputs.lines(spark, data_dir))


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines by transaction type."""
    return quality.type_counts(inputs.ledger(spark, data_dir))


def direction_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose amount sign or category contradicts their transaction type."""
    return quality.find_direction_mismatches(
        inputs.ledger(spark, data_dir), inputs.master(spark, data_dir)
    )


def unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories missing from the category master and suggest spelling corrections."""
    return quality.find_unknown_categories(
        inputs.ledger(spark, data_dir), inputs.master(spark, data_dir)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null keys, duplicate keys and missing required values in the staged star schema."""
    table_names = {
        DIM_CATEGORY: STAGED_CATEGORIES.name,
        DIM_DATE: STAGED_DATES.name,
        FACTS: STAGED_FACTS.name,
    }
    return integrity.find_key_violations(
        inputs.read_staged_star(spark, data_dir), table_names
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged facts whose date or category has no matching staged dimension row."""
    orphans = integrity.find_orphan_facts(inputs.read_staged_star(spark, data_dir))
    return orphans.select("transaction_id", "batch_id", "rule", "missing_key")


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored table's total rows and rows that violate a key or not-null constraint."""
    counts = integrity.count_invalid_rows(Star.read(open_tables(spark, data_dir)))
    return counts.withColumnRenamed("rows_offered", "row_count")


def overlapping_uploads_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid lines across overlapping uploads."""
    return arrivals.deduplicate_overlapping_uploads(
        materialize(inputs.ledger(spark, data_dir))
    )


def late_line_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increase in each month's expenses caused by late-arriving lines."""
    return arrivals.compute_late_arrival_restatement(
        validate_lines(inputs.lines(spark, data_dir))
    )
