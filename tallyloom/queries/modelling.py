"""Queries that extract a ledger from raw lines and files and transform it into a star schema."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import categories, star
from tallyloom.plans.extract import extract_files, extract_lines
from tallyloom.plans.recovery import recover_files
from tallyloom.plans.staging import import_tables
from tallyloom.queries import inputs
from tallyloom.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    FACT_COLUMNS,
    LEDGER_FILES,
    QUARANTINE,
    RECOVERED_RECORDS,
    STAR_TABLES,
    STAR_TOTALS,
)


def ledger_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the valid lines, typed and cleaned, and write invalid lines to a quarantine table."""
    extract = extract_lines(inputs.read_lines_for_load(spark, data_dir))
    import_tables(
        inputs.get_output_warehouse(spark, output), {QUARANTINE: extract.quarantine}
    )
    return extract.ledger


def csv_files_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the records from valid uploaded files, and export rejected files with the reasons."""
    extract = extract_files(inputs.table(spark, data_dir, LEDGER_FILES))
    inputs.export_report(extract.refused, output, "refused_files")
    return extract.ledger


def refused_upload_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load recoverable records from rejected files into a copy of the star schema and return them.

    Each record includes the dialect used to parse its file. The `recovery_report` table in
    `output` records why the remaining files could not be recovered.
    """
    warehouse = inputs.get_or_create_working_copy(spark, data_dir, output, *STAR_TABLES)
    files = inputs.read_uploaded_files(spark, data_dir)
    master = inputs.master(spark, data_dir)
    return recover_files(warehouse, files, master).read(RECOVERED_RECORDS)


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension from the valid lines, with surrogate keys and category types."""
    return categories.build_category_dimension(
        inputs.ledger(spark, data_dir), inputs.master(spark, data_dir)
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the valid lines, sorted by date."""
    return star.date_dimension(inputs.ledger(spark, data_dir)).orderBy("date_id")


def resolve_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line's category name, type and ID in the stored dimension, if any."""
    classified = categories.classify_categories(
        inputs.ledger(spark, data_dir), inputs.master(spark, data_dir)
    )
    resolved = categories.resolve_category_ids(
        classified, inputs.dim_category(spark, data_dir)
    )
    return resolved.select("line_id", "category_name", "category_type", "category_id")


def star_transform(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the facts built from the valid lines, and write both dimensions and `star_totals`."""
    ledger = extract_lines(inputs.read_lines_for_load(spark, data_dir)).ledger_in_blocks
    star_schema, totals = star.build_star(ledger, inputs.master(spark, data_dir))
    tables = {
        DIM_CATEGORY: star_schema.dim_category,
        DIM_DATE: star_schema.dim_date,
        STAR_TOTALS: star.unpivot_totals(totals),
    }
    import_tables(inputs.get_output_warehouse(spark, output), tables)
    return star_schema.facts.select(*FACT_COLUMNS)
