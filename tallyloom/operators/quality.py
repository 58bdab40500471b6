"""Data quality reports on incoming lines. They list invalid or suspect data and never raise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    sequence,
    struct,
    transform,
    when,
)

from tallyloom.functions.money import CREDIT, DEBIT, total
from tallyloom.functions.text import (
    clean_text,
    quoted_col,
    is_blank,
    true_condition_names,
)
from tallyloom.operators.categories import EXPENSE, INCOME, classify_categories
from tallyloom.operators.cleaning import RULE_FIELDS, failed_rule_names
from tallyloom.operators.skew import lookup_join
from tallyloom.schemas import LINE_IDS
from tallyloom.sources.scratch import materialize

_INGESTION_COLUMNS = (*LINE_IDS, "received_at")


def get_source_columns(lines: DataFrame) -> list[str]:
    """Return the columns that came from the source file: the ledger fields and any extras."""
    return [name for name in lines.columns if name not in _INGESTION_COLUMNS]


def is_missing(name: str) -> Column:
    """Check whether a raw column is null or blank. Unparseable values don't count as missing."""
    return is_blank(quoted_col(name).cast("string"))


def profile_nulls(lines: DataFrame) -> DataFrame:
    """Count null or blank values per source column, omitting columns that have none."""
    source_cols = get_source_columns(lines)
    counts = lines.agg(
        *[count_if(is_missing(name)).alias(name) for name in source_cols]
    )
    profile = counts.unpivot(
        [], [quoted_col(name) for name in source_cols], "column_name", "null_count"
    )
    return profile.filter(col("null_count") > 0)


def type_counts(ledger: DataFrame) -> DataFrame:
    """Count lines per transaction type, most frequent first."""
    counts = ledger.groupBy("type").agg(count("*").alias("row_count"))
    return counts.orderBy(desc("row_count"), "type")


def list_validation_errors(validated: DataFrame) -> DataFrame:
    """Return one row per line and failed rule, with the raw value of the offending field."""
    raw_value = coalesce(
        *[
            when(col("rule") == rule, col(f"raw.{name}"))
            for rule, name in RULE_FIELDS.items()
        ]
    )
    return (
        validated.filter(~col("is_good"))
        .withColumn("rule", explode(failed_rule_names()))
        .select(
            "line_id", "rule", "upload_id", raw_value.alias("raw_value"), "description"
        )
    )


def find_invalid_types(validated: DataFrame) -> DataFrame:
    """Return lines that are neither credit nor debit, with date and description for context."""
    normalized_type = lower(clean_text("raw.type")).alias("type")
    return validated.filter("bad_type").select(
        "line_id", "date", "description", normalized_type
    )


def validate_uploads(validated: DataFrame) -> DataFrame:
    """Count each upload's validation errors by rule. Only error-free uploads are accepted."""
    upload_results = validated.groupBy("upload_id").agg(
        count("*").alias("line_count"),
        *[count_if(rule).alias(f"{rule}s") for rule in RULE_FIELDS],
        count_if(~col("is_good")).alias("faulty_lines"),
        F.min(when(~col("is_good"), col("line_id"))).alias("first_faulty_line"),
    )
    return upload_results.withColumn("accepted", col("faulty_lines") == 0)


def find_direction_mismatches(ledger: DataFrame, master: DataFrame) -> DataFrame:
    """Return lines whose sign or category contradicts their type. Loading trusts only the type."""
    is_credit = col("type") == CREDIT
    is_debit = col("type") == DEBIT
    violated_rules = true_condition_names(
        positive_debit=is_debit & (col("amount") > 0),
        negative_credit=is_credit & (col("amount") < 0),
        debit_in_income=is_debit & (col("category_type") == INCOME),
        credit_in_expense=is_credit & (col("category_type") == EXPENSE),
    )
    return classify_categories(ledger, master).select(
        "line_id",
        explode(violated_rules).alias("rule"),
        "account_id",
        col("category_name").alias("category"),
        "amount",
    )


def find_unknown_categories(
    ledger: DataFrame, master: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return categories missing from the master, with usage totals and a suggested correction."""
    usage = (
        ledger.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(
            count("*").alias("line_count"),
            count_distinct("account_id").alias("accounts"),
            total(F.abs("amount")).alias("total_amount"),
        )
        .transform(materialize)
        .join(master, "category", "left_anti")
    )
    return with_suggested_category(usage, master, max_distance)


def with_suggested_category(
    categories: DataFrame, master: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Add the master name closest to `category` as `suggestion`, with its edit `distance`.

    Input rows must be distinct. Matching is case-insensitive, and ties go to the name that sorts
    first.
    """
    # Symmetric delete matching: names within k edits share a variant with up to k deletions each,
    # so an equi-join on the variants finds the candidates. Names too long to match aren't expanded.
    lower_name = lower("category")
    max_length = master.agg(F.max(length(lower_name))).scalar()
    unknown = categories.withColumn(
        "name", when(length(lower_name) <= max_length + max_distance, lower_name)
    )
    unknown = unknown.withColumn(
        "stub", explode(_deletion_variants(col("name"), max_distance))
    )
    known = master.select(
        col("category").alias("suggestion"),
        explode(_deletion_variants(lower_name, max_distance)).alias("stub"),
    )
    distance = levenshtein("name", lower("suggestion"))
    match = when(
        distance <= max_distance, struct(distance.alias("distance"), "suggestion")
    )
    return (
        lookup_join(unknown, known, ["stub"], "left", spread_by=["category"])
        .groupBy(*categories.columns)
        .agg(F.min(match).alias("nearest"))
        .select(*categories.columns, "nearest.suggestion", "nearest.distance")
    )


def _deletion_variants(name: Column, max_deletions: int) -> Column:
    """Return the name and all its variants with up to `max_deletions` characters deleted."""

    def delete_one_char(text: Column) -> Column:
        # The last position is past the end, so the unchanged text is included too.
        positions = sequence(lit(1), coalesce(length(text), lit(0)) + 1)
        return transform(positions, lambda pos: overlay(text, lit(""), pos, 1))

    variants = array(name)
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants
