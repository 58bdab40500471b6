"""Category suggestions learned from transactions that account owners have already labelled.

The model is a decision list (Yarowsky, 1994). A transaction's features are its payee, description
words, amount bucket and type. For each feature (the `clue` column), the model stores the most
frequent category and a confidence; a transaction gets the category of its highest-confidence
feature. The model is an ordinary table, so it scales to any number of payees and can be queried to
explain a suggestion.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    lower,
    min_by,
    regexp_extract_all,
    struct,
)

from tallyloom.functions.text import payee
from tallyloom.operators.categories import with_category
from tallyloom.operators.skew import lookup_join
from tallyloom.schemas import Table

CATEGORY_RULES = Table(
    "category_rules",
    {
        "clue": "string",
        "category_name": "string",
        "confidence": "double",
        "facts": "bigint",
    },
    key=("clue",),
)

_FALLBACK_FEATURE = "any:"
# Pseudo-count of errors added to every feature, to avoid overconfidence in rare features.
_PRIOR_ERROR_COUNT = 1.0


def with_labels(facts: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Add `actual_category`: the transaction's assigned category name, or null."""
    labelled = with_category(facts, dim_category, "left")
    return labelled.withColumnRenamed("category_name", "actual_category")


def split_by_date(labelled: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into a training set of labelled rows before `cutoff`, and the remaining rows."""
    is_train = isnotnull("actual_category") & (col("date_id") < cutoff)
    return labelled.filter(is_train), labelled.filter(~is_train)


def train_rules(train_df: DataFrame) -> DataFrame:
    """Train the decision list on transactions that have an `actual_category`."""
    feature = explode(array_append(_extract_features(), _FALLBACK_FEATURE)).alias(
        "clue"
    )
    counts = (
        train_df.select("actual_category", feature)
        .groupBy("clue", "actual_category")
        .count()
    )
    top_category = min_by("actual_category", struct(-col("count"), "actual_category"))
    return counts.groupBy("clue").agg(
        top_category.alias("category_name"),
        (F.max("count") / (F.sum("count") + _PRIOR_ERROR_COUNT)).alias("confidence"),
        F.sum("count").alias("facts"),
    )


def suggest_categories(
    facts: DataFrame, rules: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return each transaction's id, `keep_cols`, `predicted_category` and `confidence`."""
    prediction = struct("confidence", "category_name")
    fallback = (
        rules.filter(col("clue") == _FALLBACK_FEATURE).agg(F.max(prediction)).scalar()
    )
    features = facts.select(
        "transaction_id", *keep_cols, explode(_extract_features()).alias("clue")
    )
    rule_predictions = rules.select("clue", prediction.alias("verdict"))
    return (
        lookup_join(
            features, rule_predictions, ["clue"], "left", spread_by=["transaction_id"]
        )
        .groupBy("transaction_id", *keep_cols)
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("verdict", coalesce("verdict", fallback))
        .select(
            "transaction_id",
            *keep_cols,
            col("verdict.category_name").alias("predicted_category"),
            "verdict.confidence",
        )
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled rows predicted correctly, or None if no row is labelled."""
    is_correct = col("predicted_category") == col("actual_category")
    return predictions.agg(avg(is_correct.cast("int"))).first()[0]


def _extract_features() -> Column:
    """Build a transaction's feature array. Non-word features contain a colon to avoid collisions."""
    words = regexp_extract_all(lower("description"), lit(r"[\p{L}\p{M}]{2,}+"), 0)
    amount_bucket = floor(2 * log2(col("amount") + 1))
    prefixed_features = array(
        concat(lit("payee:"), coalesce(payee(), lit(""))),
        concat_ws(":", lit("size"), "transaction_type", amount_bucket),
        concat(lit("type:"), "transaction_type"),
    )
    return concat(prefixed_features, coalesce(array_distinct(words), array()))
