"""K-means segmentation of accounts by their distribution of spending across categories."""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    map_from_entries,
    sqrt,
    struct,
    when,
)

from tallyloom.functions.money import is_debit, safe_divide, total
from tallyloom.operators.categories import with_category
from tallyloom.sources.scratch import materialize

# Categories with their own feature in a profile. All other debits are combined into one more.
PROFILE_CATEGORIES = (
    "Rent",
    "Groceries",
    "Food",
    "Transport",
    "Utilities",
    "Shopping",
    "Health",
    "Entertainment",
)
SHARE_NAMES = (*[name.lower() for name in PROFILE_CATEGORIES], "everything_else")

_ACCOUNTS_PER_TASK = 250_000
_MIN_TASKS = 8


@dataclass(frozen=True)
class Segmentation:
    """Each account's segment and distance to its centroid, and each segment's mean profile."""

    accounts: DataFrame
    centres: DataFrame


def build_spending_profiles(facts: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Return `total_spent` and a `profile` of category shares for each account with spending."""
    category_totals = [
        total(when(col("category_name") == name, col("amount")))
        for name in PROFILE_CATEGORIES
    ]
    shares = [
        safe_divide(subtotal, total("amount"))
        for subtotal in [*category_totals, total("amount") - sum(category_totals)]
    ]
    return (
        with_category(facts.filter(is_debit()), dim_category, "left")
        .groupBy("account_id")
        .agg(total("amount").alias("total_spent"), array(*shares).alias("profile"))
        .filter(col("total_spent") > 0)
    )


def segment_accounts(
    facts: DataFrame, dim_category: DataFrame, num_segments: int = 5, seed: int = 1
) -> Segmentation:
    """Cluster accounts by spending profile, independently of input partitioning and row order."""
    profiles = materialize(build_spending_profiles(facts, dim_category))
    assignments = _with_segments(profiles, num_segments, seed)
    shares = {name: get("profile", index) for index, name in enumerate(SHARE_NAMES)}
    means = [avg(share).alias(name) for name, share in shares.items()]
    centroids = materialize(
        assignments.groupBy("segment").agg(count("*").alias("accounts"), *means)
    )
    centroid_map = map_from_entries(
        collect_list(struct("segment", struct(*SHARE_NAMES)))
    )
    with_centroids = assignments.withColumn(
        "centre", centroids.agg(centroid_map).scalar()[col("segment")]
    )
    distance = sqrt(
        sum((share - col("centre")[name]) ** 2 for name, share in shares.items())
    )
    accounts = with_centroids.select(
        "account_id", "total_spent", "segment", distance.alias("distance")
    )
    return Segmentation(accounts, centroids)


def _with_segments(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    num_accounts, profiles_differ = profiles.agg(
        count("*"), F.min("profile") != F.max("profile")
    ).first()
    if not profiles_differ:
        return profiles.withColumn("segment", lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    # k-means samples its initial centroids by row position, so partitioning and sort order must
    # depend only on the data.
    num_partitions = max(math.ceil(num_accounts / _ACCOUNTS_PER_TASK), _MIN_TASKS)
    repartitioned = features.repartition(num_partitions, "account_id")
    kmeans = KMeans(
        predictionCol="segment", k=num_segments, seed=seed, maxIter=100, tol=1e-3
    )
    return kmeans.fit(repartitioned.sortWithinPartitions("account_id")).transform(
        features
    )
