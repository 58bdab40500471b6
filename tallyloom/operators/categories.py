"""Category master data (known names) and the category dimension (names in use).

Any name is allowed, and names are matched exactly. Names missing from the master table are
classified as expenses.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, map_from_arrays

from tallyloom.operators.skew import lookup_join, with_window_columns, row_number
from tallyloom.schemas import DIM_CATEGORY
from tallyloom.sources.scratch import materialize

INCOME = "income"
EXPENSE = "expense"
FALLBACK_CATEGORY = "Other"

# Default category-to-type mapping for callers without their own master table.
DEFAULT_CATEGORIES = {
    "Income": INCOME,
    "Rent": EXPENSE,
    "Groceries": EXPENSE,
    "Food": EXPENSE,
    "Transport": EXPENSE,
    "Utilities": EXPENSE,
    "Shopping": EXPENSE,
    "Health": EXPENSE,
    "Entertainment": EXPENSE,
    "Other": EXPENSE,
}


def build_default_master(spark: SparkSession) -> DataFrame:
    type_map = map_from_arrays(
        lit([*DEFAULT_CATEGORIES]), lit([*DEFAULT_CATEGORIES.values()])
    )
    master = spark.range(1, numPartitions=1).select(explode(type_map))
    return master.selectExpr(
        "key AS category", "key AS category_name", "value AS category_type"
    )


def category_name() -> Column:
    """Return a ledger line's category name, or the fallback category if it is null."""
    return coalesce("category", lit(FALLBACK_CATEGORY)).alias("category_name")


def with_category_type(df: DataFrame, master: DataFrame, spread_by: str) -> DataFrame:
    """Add `category_type` to rows that have a `category_name`."""
    type_lookup = master.select(col("category").alias("category_name"), "category_type")
    joined = lookup_join(
        df, type_lookup, ["category_name"], "left", spread_by=[spread_by]
    )
    return joined.fillna({"category_type": EXPENSE})


def classify_categories(ledger: DataFrame, master: DataFrame) -> DataFrame:
    """Add `category_name` and `category_type` to every line."""
    return with_category_type(
        ledger.withColumn("category_name", category_name()), master, "line_id"
    )


def resolve_category_ids(
    ledger: DataFrame, dim_category: DataFrame, spread_by: str = "line_id"
) -> DataFrame:
    """Add `category_id` to every line: the lowest ID matching its name, or null if unmatched."""
    id_lookup = dim_category.groupBy("category_name").agg(
        F.min("category_id").alias("category_id")
    )
    with_names = ledger.withColumn("category_name", category_name())
    return lookup_join(
        with_names, id_lookup, ["category_name"], "left", spread_by=[spread_by]
    )


def build_category_dimension(
    ledger: DataFrame,
    master: DataFrame,
    existing_dim: DataFrame | None = None,
    last_id: int = 0,
) -> DataFrame:
    """Build the category dimension, assigning surrogate keys by name in code-point order.

    To extend a dimension, pass it as `existing_dim`. Only new categories are returned, with IDs
    starting after `last_id`.
    """
    names = ledger.select(category_name()).distinct()
    if existing_dim is not None:
        names = names.join(existing_dim, "category_name", "left_anti")
    numbered = with_window_columns(
        materialize(names), [], ["category_name"], category_id=row_number()
    )
    numbered = numbered.withColumn("category_id", col("category_id") + last_id)
    return DIM_CATEGORY.conform(with_category_type(numbered, master, "category_id"))


def with_category(
    df: DataFrame,
    dim_category: DataFrame,
    how: str = "inner",
    spread_by: str = "transaction_id",
) -> DataFrame:
    """Add the name and type of each row's category. An inner join drops unmatched rows."""
    return lookup_join(df, dim_category, ["category_id"], how, spread_by=[spread_by])
