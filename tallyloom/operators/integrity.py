"""Primary key, foreign key and not-null checks. Parquet enforces none of them, so jobs must."""

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from tallyloom.functions.text import true_condition_names
from tallyloom.operators.reports import compute_daily_and_grouped_totals, fact_count
from tallyloom.operators.skew import lookup_join, with_window_columns, running_sum
from tallyloom.operators.star import Star, compute_star_totals
from tallyloom.schemas import DIM_CATEGORY, DIM_DATE, FACTS, Table

# Non-nullable columns, by table and rule.
_NOT_NULL_RULES = {
    DIM_CATEGORY: {"null_name": "category_name", "null_type": "category_type"}
}
_FOREIGN_KEYS = {"missing_date": DIM_DATE, "missing_category": DIM_CATEGORY}


def find_key_violations(
    star: Star, table_names: dict[Table, str] | None = None
) -> DataFrame:
    """Count null keys, duplicate keys and missing required values per table, rule and key."""
    violations = [
        _find_table_key_violations(
            table, df, (table_names or {}).get(table, table.name)
        )
        for table, df in star.tables().items()
    ]
    return reduce(DataFrame.unionByName, violations)


def find_orphan_facts(star: Star) -> DataFrame:
    """Return one row per fact and violated foreign key `rule`, with the `missing_key`.

    A null foreign key is not a violation. Null or duplicate dimension keys don't affect the result.
    """
    violated_rules = true_condition_names(**{rule: col(rule) for rule in _FOREIGN_KEYS})
    missing_key = coalesce(
        *[
            when(col("rule") == rule, col(dimension.key[0]).cast("string"))
            for rule, dimension in _FOREIGN_KEYS.items()
        ]
    )
    return (
        _with_orphan_flags(star)
        .filter(_is_orphan())
        .select(*star.facts.columns, explode(violated_rules).alias("rule"))
        .withColumn("missing_key", missing_key)
    )


def count_invalid_rows(star: Star) -> DataFrame:
    """Count total and invalid rows per table. A row with several violations counts once."""
    counts = []
    for table, df in star.tables().items():
        key = col(table.key[0])
        if table is FACTS:
            df = _with_orphan_flags(star)
            is_invalid = _is_orphan()
        else:
            is_invalid = _has_null_required_value(table)
        per_key = df.groupBy(key).agg(
            count("*").alias("held"), count_if(is_invalid).alias("flawed")
        )
        invalid_count = when(key.isNull() | (col("held") > 1), col("held")).otherwise(
            col("flawed")
        )
        counts.append(
            per_key.agg(
                lit(table.name).alias("table_name"),
                coalesce(F.sum("held"), lit(0)).alias("rows_offered"),
                coalesce(F.sum(invalid_count), lit(0)).alias("bad_rows"),
            )
        )
    return reduce(DataFrame.unionByName, counts)


def audit_star(star: Star) -> tuple[DataFrame, DataFrame]:
    """Return the `compute_star_totals` result and each `table_name` that has invalid rows.

    The facts are scanned once, and foreign keys are checked on the daily totals. Ids are packed
    into 64-bit bitmaps, so far fewer rows are shuffled. A null or duplicate id leaves a bitmap
    with fewer set bits than facts.
    """
    facts = star.facts.withColumn("_word", shiftright("transaction_id", 6))
    distinct_id_count = bit_count(
        bit_or(expr("shiftleft(1L, int(transaction_id & 63))"))
    ).alias("ids")
    daily_totals, word_totals = compute_daily_and_grouped_totals(
        facts, "_word", distinct_id_count
    )
    id_violations = word_totals.filter(
        coalesce("ids", lit(0)) < fact_count(word_totals)
    ).select(lit(FACTS.name))
    composite_key = struct("date_id", "category_id", "transaction_type")
    keyed_totals = daily_totals.withColumn("transaction_id", composite_key)
    other_violations = (
        count_invalid_rows(replace(star, facts=keyed_totals))
        .filter("bad_rows > 0")
        .select("table_name")
    )
    return (
        compute_star_totals(replace(star, facts=daily_totals)),
        other_violations.union(id_violations).distinct(),
    )


def drop_invalid_rows(star: Star) -> Star:
    """Drop invalid rows from each table, then drop facts orphaned from the cleaned dimensions."""
    dim_category, dim_date, facts = (
        _filter_unique_key_rows(table, df).filter(~_has_null_required_value(table))
        for table, df in star.tables().items()
    )
    flagged = _with_orphan_flags(Star(dim_category, dim_date, facts))
    return Star(
        dim_category, dim_date, flagged.filter(~_is_orphan()).select(*facts.columns)
    )


def find_existing_rows(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose unique key also occurs in the batch.

    The batch's key range is pushed down to the Parquet scan, so checking new ids against old ones
    skips most files. No stored row is shuffled as long as the batch is small enough to broadcast.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    in_range = stored.filter(col(key).between(lit(min_key), lit(max_key)))
    return in_range.join(batch.select(key).distinct(), key, "left_semi")


def find_id_conflicts(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ids that block a batch from being appended: null, duplicate or already stored."""
    existing_ids = find_existing_rows(stored, staged, "transaction_id").select(
        "transaction_id"
    )
    id_counts = staged.groupBy("batch_id", "transaction_id").agg(
        count("*").alias("clashing_rows")
    )
    reason = when(col("is_stored"), "stored").when(col("uses") > 1, "repeated")
    conflicts = (
        id_counts.groupBy("transaction_id")
        .agg(F.sum("clashing_rows").alias("uses"))
        .join(existing_ids.withColumn("is_stored", lit(True)), "transaction_id", "left")
        .select("transaction_id", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
    return (
        lookup_join(
            id_counts, conflicts, ["transaction_id"], "left", spread_by=["batch_id"]
        )
        .withColumn(
            "reason", when(isnull("transaction_id"), "null").otherwise(col("reason"))
        )
        .filter(col("reason").isNotNull())
        .select("batch_id", "transaction_id", "reason", "clashing_rows")
    )


def validate_batches(staged: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Count total and conflicting rows per batch. Only conflict-free batches may be appended."""
    batch_sizes = staged.groupBy("batch_id").agg(count("*").alias("batch_rows"))
    conflict_counts = conflicts.groupBy("batch_id").agg(
        F.sum("clashing_rows").alias("clashing_rows")
    )
    batch_results = batch_sizes.join(conflict_counts, "batch_id", "left").fillna(
        {"clashing_rows": 0}
    )
    return batch_results.withColumn("appended", col("clashing_rows") == 0)


def with_table_sizes(batch_results: DataFrame, stored_row_count: int) -> DataFrame:
    """Add `table_rows`, the fact table's row count after each batch is processed."""
    appended_rows = when(col("appended"), col("batch_rows")).otherwise(0)
    cumulative = with_window_columns(
        batch_results, [], ["batch_id"], table_rows=running_sum(appended_rows)
    )
    return cumulative.withColumn("table_rows", col("table_rows") + stored_row_count)


def _find_table_key_violations(
    table: Table, df: DataFrame, table_name: str
) -> DataFrame:
    key = col(table.key[0])
    rows_per_key = col("held")
    not_null_rules = _NOT_NULL_RULES.get(table, {})
    per_key = df.groupBy(key).agg(
        count("*").alias("held"),
        *[count_if(isnull(name)).alias(rule) for rule, name in not_null_rules.items()],
    )
    row_counts = {
        "null_key": when(key.isNull(), rows_per_key),
        "duplicate_key": when(key.isNotNull() & (rows_per_key > 1), rows_per_key),
    }
    return (
        per_key.withColumns(row_counts)
        .withColumn("key_value", coalesce(key.cast("string"), lit("null")))
        .unpivot("key_value", [*row_counts, *not_null_rules], "rule", "row_count")
        .filter(col("row_count") > 0)
        .select(lit(table_name).alias("table_name"), "rule", "key_value", "row_count")
    )


def _filter_unique_key_rows(table: Table, df: DataFrame) -> DataFrame:
    """Keep the rows whose key is non-null and occurs exactly once."""
    per_key = (
        df.dropna(subset=table.key)
        .groupBy(*table.key)
        .agg(count("*").alias("held"), first(struct(*df.columns)).alias("row"))
    )
    return per_key.filter(col("held") == 1).select("row.*")


def _has_null_required_value(table: Table) -> Column:
    return reduce(or_, map(isnull, _NOT_NULL_RULES.get(table, {}).values()), lit(False))


def _with_orphan_flags(star: Star) -> DataFrame:
    facts = star.facts
    for rule, dimension in _FOREIGN_KEYS.items():
        (key,) = dimension.key
        dim_keys = (
            star.tables()[dimension]
            .select(key)
            .distinct()
            .withColumn("_found", lit(True))
        )
        facts = lookup_join(
            facts, dim_keys, [key], "left", spread_by=["transaction_id"]
        )
        facts = facts.withColumn(rule, isnotnull(key) & isnull("_found")).drop("_found")
    return facts


def _is_orphan() -> Column:
    return col("missing_date") | col("missing_category")
