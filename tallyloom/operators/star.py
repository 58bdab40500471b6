"""The star schema: one fact per ledger line, with category and date dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    year,
)

from tallyloom.functions.money import credited, debited, total
from tallyloom.operators.categories import (
    build_category_dimension,
    resolve_category_ids,
    with_category,
)
from tallyloom.operators.ranks import with_id_ranks
from tallyloom.operators.reports import (
    compute_daily_and_grouped_totals,
    daily_totals,
    fact_count,
)
from tallyloom.operators.skew import with_window_columns, row_number
from tallyloom.schemas import BALANCE_TYPE, DIM_CATEGORY, DIM_DATE, FACTS, Table
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import TableFolder
from tallyloom.sources.warehouse import Snapshot

# Optional ledger column holding the `equal_width_block_id` of each line id.
LINE_BLOCK = "line_block"


@dataclass(frozen=True)
class Star:
    dim_category: DataFrame
    dim_date: DataFrame
    facts: DataFrame

    @classmethod
    def read(cls, source: Snapshot | TableFolder) -> "Star":
        return cls(source.read(DIM_CATEGORY), source.read(DIM_DATE), source.read(FACTS))

    def tables(self) -> dict[Table, DataFrame]:
        """Map each of the three tables to its DataFrame, dimensions first."""
        return {
            DIM_CATEGORY: self.dim_category,
            DIM_DATE: self.dim_date,
            FACTS: self.facts,
        }


def build_star(ledger: DataFrame, master: DataFrame) -> tuple[Star, DataFrame]:
    """Build a ledger's star schema and return it with its expected `compute_star_totals` result.

    One pass aggregates the ledger by day and category to derive both dimensions and the totals.
    Building the facts scans it again, so pass a parsed, materialized ledger. Lines are numbered
    without a shuffle if their ids allow it. Otherwise, if the ledger has a `LINE_BLOCK` column,
    the first pass also counts the rows per block, so numbering needs no extra pass.
    """
    lines = map_to_fact_schema(ledger)
    numbered = with_id_ranks(lines, "line_id", "transaction_id")
    if numbered is not None:
        daily_summary = materialize(daily_totals(lines, "category"))
    elif LINE_BLOCK in lines.columns:
        daily_summary, block_totals = compute_daily_and_grouped_totals(
            lines, LINE_BLOCK, category="category"
        )
        numbered = _assign_ids_by_block(lines, block_totals)
    else:
        daily_summary = materialize(daily_totals(lines, "category"))
        numbered = with_window_columns(
            lines, [], ["line_id"], transaction_id=row_number()
        )
    dim_category = materialize(build_category_dimension(daily_summary, master))
    facts = FACTS.conform(resolve_category_ids(numbered, dim_category))
    star = Star(dim_category, date_dimension(daily_summary, "date_id"), facts)
    return star, compute_star_totals(replace(star, facts=daily_summary))


def date_dimension(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Build the date dimension with one row per distinct date. Gaps aren't filled."""
    dates = df.select(col(date_col).alias("date_id")).distinct()
    return dates.select(
        "date_id",
        year("date_id").alias("year"),
        month("date_id").alias("month"),
        date_format("date_id", "MMMM").alias("month_name"),
        quarter("date_id").alias("quarter"),
        dayofmonth("date_id").alias("day"),
        date_format("date_id", "EEEE").alias("weekday"),
    )


def map_to_fact_schema(ledger: DataFrame) -> DataFrame:
    """Rename columns to the fact schema and make amounts absolute; the type gives the direction."""
    renamed = ledger.withColumnsRenamed({"date": "date_id", "type": "transaction_type"})
    return renamed.withColumn("amount", F.abs("amount"))


def assign_transaction_ids(
    df: DataFrame, order_by: Sequence[str] = ("line_id",), last_id: int = 0
) -> DataFrame:
    """Assign consecutive transaction ids after `last_id`, regardless of storage or partitioning."""
    numbered = (
        with_id_ranks(df, order_by[0], "transaction_id") if len(order_by) == 1 else None
    )
    if numbered is None:
        numbered = with_window_columns(df, [], order_by, transaction_id=row_number())
    return numbered.withColumn("transaction_id", col("transaction_id") + last_id)


def build_transaction_facts(
    ledger: DataFrame,
    dim_category: DataFrame,
    last_id: int = 0,
    order_by: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Build one fact per line, numbered in input order. Identical lines are not deduplicated."""
    numbered = assign_transaction_ids(map_to_fact_schema(ledger), order_by, last_id)
    return FACTS.conform(resolve_category_ids(numbered, dim_category, "transaction_id"))


def with_category_columns(facts: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Add the category name and type to the facts, directly after `category_id`."""
    columns = facts.columns
    index = columns.index("category_id")
    columns[index : index + 1] = DIM_CATEGORY.columns
    return with_category(facts, dim_category, "left").select(*columns)


def compute_star_totals(star: Star) -> DataFrame:
    """Return one row with a row count named after each table, plus income, expenses and net."""
    amount_cols = [credited().alias("income"), debited().alias("expenses")]
    combined = star.facts.select(fact_count(star.facts).alias(FACTS.name), *amount_cols)
    for table in (DIM_CATEGORY, DIM_DATE):
        row_markers = star.tables()[table].select(lit(1).alias(table.name))
        combined = combined.unionByName(row_markers, allowMissingColumns=True)
    totals = combined.agg(
        *[
            coalesce(F.sum(table.name), lit(0)).alias(table.name)
            for table in star.tables()
        ],
        total("income").alias("income"),
        total("expenses").alias("expenses"),
    )
    return totals.withColumn("net", col("income") - col("expenses"))


def count_table_rows(star: Star) -> DataFrame:
    """Return the `table_name` and `row_count` of each of the three tables."""
    table_names = [table.name for table in star.tables()]
    return compute_star_totals(star).unpivot([], table_names, "table_name", "row_count")


def unpivot_totals(totals: DataFrame, value_col: str = "value") -> DataFrame:
    """Unpivot a `compute_star_totals` result into one row per `measure`."""
    return totals.unpivot(
        [], [col(c).cast(BALANCE_TYPE) for c in totals.columns], "measure", value_col
    )


def control_totals(before_load: DataFrame, after_load: DataFrame) -> DataFrame:
    """Join two `compute_star_totals` results for reconciliation, with one row per `measure`."""
    before = unpivot_totals(before_load, "before_load")
    after = unpivot_totals(after_load, "after_load")
    return before.join(after, "measure")


def _assign_ids_by_block(lines: DataFrame, block_totals: DataFrame) -> DataFrame:
    # The block count is bounded, so one partition is safe. A computed key avoids Spark's warning.
    block_size = fact_count(block_totals)
    window = Window.partitionBy(col(LINE_BLOCK) % 1).orderBy(LINE_BLOCK)
    offsets = block_totals.select(
        LINE_BLOCK, (F.sum(block_size).over(window) - block_size).alias("_before")
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(LINE_BLOCK).orderBy("line_id")
    )
    ranked = lines.withColumn("_place", rank_in_block).join(
        broadcast(offsets), LINE_BLOCK
    )
    return ranked.withColumn("transaction_id", col("_before") + col("_place"))
