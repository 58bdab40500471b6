"""Shared query helpers for reading input tables and writing outputs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays

from tallyloom.operators.cleaning import clean_ledger, normalize_column_names
from tallyloom.operators.skew import ensure_parallelism
from tallyloom.operators.star import Star
from tallyloom.plans.staging import import_tables
from tallyloom.schemas import (
    CATEGORY_MASTER,
    DIM_CATEGORY,
    FACTS,
    FOREIGN_FILES,
    LEDGER_FIELDS,
    LEDGER_FILES,
    LEDGER_LINES,
    LINE_IDS,
    MODEL_SCORES,
    STAGED_CATEGORIES,
    STAGED_DATES,
    STAGED_FACTS,
    Table,
)
from tallyloom.sources.exports import export_csv
from tallyloom.sources.scratch import new_output_path
from tallyloom.sources.tables import TableFolder, open_tables
from tallyloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def table(spark: SparkSession, data_dir: str, table_spec: Table) -> DataFrame:
    """Read an input table. `data_dir` may also be a warehouse managed by this library."""
    source = TableFolder(spark, data_dir)
    if not source.has(table_spec) and Warehouse(spark, data_dir).has(table_spec):
        source = Warehouse(spark, data_dir).snapshot()
    return source.read(table_spec, with_partition=True)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, FACTS)


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, DIM_CATEGORY)


def read_facts_and_categories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the fact table and the category dimension from the same snapshot."""
    tables = open_tables(spark, data_dir)
    return tables.read(FACTS, with_partition=True), tables.read(DIM_CATEGORY)


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, CATEGORY_MASTER)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines, including extra columns. Fail if a required column is missing."""
    raw_df = TableFolder(spark, data_dir).read_as_delivered(LEDGER_LINES)
    return normalize_column_names(raw_df, (*LINE_IDS, *LEDGER_FIELDS))


def read_lines_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines with enough parallelism for a job that parses and writes all of them."""
    return ensure_parallelism(lines(spark, data_dir), "line_id")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ledger(lines(spark, data_dir))


def read_uploaded_files(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read `ledger_files` and, if present, `foreign_files`, keyed by table name."""
    optional_tables = (
        [FOREIGN_FILES] if TableFolder(spark, data_dir).has(FOREIGN_FILES) else []
    )
    return {t.name: table(spark, data_dir, t) for t in (LEDGER_FILES, *optional_tables)}


def read_staged_star(spark: SparkSession, data_dir: str) -> Star:
    return Star(
        *[
            table(spark, data_dir, t)
            for t in (STAGED_CATEGORIES, STAGED_DATES, STAGED_FACTS)
        ]
    )


def get_output_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    warehouse = Warehouse(spark, output or new_output_path(spark, "warehouse"))
    log.info("Writing to the warehouse at %s.", warehouse.root)
    return warehouse


def get_or_create_working_copy(
    spark: SparkSession, data_dir: str, output: str | None, *tables: Table
) -> Warehouse:
    """Return the output warehouse, seeding any missing `tables` from `data_dir`."""
    warehouse = get_output_warehouse(spark, output)
    if missing := {
        t: table(spark, data_dir, t) for t in tables if not warehouse.has(t)
    }:
        import_tables(warehouse, missing)
    return warehouse


def export_report(df: DataFrame, output: str | None, name: str) -> None:
    """Export a query's supplementary report as CSV."""
    root = f"{output}/{name}" if output else new_output_path(df.sparkSession, name)
    log.info("Exported %s to %s.", name, export_csv(df, root))


def save_model_scores(warehouse: Warehouse, model: str, **scores: float | None) -> None:
    """Upsert a model's evaluation metrics into `model_scores`."""
    log.info("Scores of %s: %s", model, scores)
    metrics = map_from_arrays(
        lit([*scores]), lit([*scores.values()]).cast("array<double>")
    )
    scores_df = warehouse.spark.range(1, numPartitions=1).select(
        lit(model).alias("model"), explode(metrics).alias("measure", "value")
    )
    draft = warehouse.draft()
    draft.upsert(MODEL_SCORES, scores_df)
    draft.publish()
