"""Consolidation of misspelled categories into their master category, so that reports group them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, min_by, struct

from tallyloom.operators.quality import with_suggested_category
from tallyloom.operators.skew import lookup_join
from tallyloom.schemas import CATEGORY_MERGES, DIM_CATEGORY, FACTS, MOVED_FACTS
from tallyloom.sources.scratch import materialize, scratch_scope
from tallyloom.sources.warehouse import Snapshot, Warehouse


def consolidate_categories(warehouse: Warehouse, master: DataFrame) -> Snapshot:
    """Merge categories that map to the same master category and reassign their facts.

    The dimension and facts are published together, with an audit record of each merge and each
    reassigned fact. The job is idempotent: a rerun finds nothing to merge and publishes nothing.
    """
    current_snapshot = warehouse.snapshot()
    draft = warehouse.draft()
    with scratch_scope():
        merges = materialize(plan_category_merges(draft.read(DIM_CATEGORY), master))
        if merges.isEmpty():
            return current_snapshot
        id_mapping = merges.filter("old_category_id != category_id")
        deletes = id_mapping.select(col("old_category_id").alias("category_id"))
        upserts = DIM_CATEGORY.conform(merges).distinct()
        changes = upserts.unionByName(deletes, allowMissingColumns=True)
        draft.upsert(DIM_CATEGORY, changes, delete_if=isnull("category_name"))

        facts = draft.read(FACTS).withColumnRenamed("category_id", "old_category_id")
        moved_facts = materialize(
            lookup_join(
                facts, id_mapping, ["old_category_id"], spread_by=["transaction_id"]
            )
        )
        draft.upsert(FACTS, moved_facts)
        draft.upsert(MOVED_FACTS, moved_facts)
        counts = moved_facts.groupBy("old_category_id").agg(
            count("*").alias("facts_moved")
        )
        merge_audit = merges.join(counts, "old_category_id", "left").fillna(
            {"facts_moved": 0}
        )
        draft.append(CATEGORY_MERGES, merge_audit)
    return draft.publish()


def plan_category_merges(dim_category: DataFrame, master: DataFrame) -> DataFrame:
    """Return the old id and name of each changed category, with its replacement dimension row.

    Each category maps to the master category of the same name, or else the closest within edit
    distance 2. A target keeps the lowest id among its exact matches, or else among all its matches.
    """
    categories = dim_category.selectExpr(
        "category_id AS old_category_id",
        "category_name AS category",
        "category_type AS old_type",
    )
    exact_names = master.select("category", col("category").alias("same"))
    targets = materialize(
        with_suggested_category(categories, master)
        .join(exact_names, "category", "left")
        .withColumnRenamed("category", "old_category_name")
        .withColumn("category", coalesce("same", "suggestion"))
    )
    canonical_id = min_by("old_category_id", struct(isnull("same"), "old_category_id"))
    canonical_rows = (
        targets.groupBy("category")
        .agg(canonical_id.alias("category_id"))
        .join(master, "category")
    )
    is_changed = (
        "old_category_id != category_id OR old_category_name != category_name "
        "OR old_type != category_type"
    )
    merged = lookup_join(
        targets, canonical_rows, ["category"], spread_by=["old_category_id"]
    ).filter(is_changed)
    return merged.select("old_category_id", "old_category_name", *DIM_CATEGORY.columns)
