"""Expose the warehouse's three tables and three reports as SQL views.

Each session's temporary views reference global temporary views shared across the application. The
global views are replaced on every publish, so readers see the new version without reopening.
"""

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    last_day,
    lit,
    make_date,
    pmod,
    sequence,
)

from tallyloom.operators import reports
from tallyloom.operators.skew import lookup_join
from tallyloom.operators.star import Star, with_category_columns
from tallyloom.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    FACT_COLUMNS,
    FACTS,
    MONTH_PARTITION,
)
from tallyloom.sources.files import Location
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import TableFolder, open_tables
from tallyloom.sources.warehouse import Snapshot, Warehouse, publish_lock

KPI_VIEW = "vw_kpi_summary"
MONTHLY_VIEW = "vw_monthly_summary"
SPENDING_VIEW = "vw_spending_by_category"
REPORT_VIEWS = (KPI_VIEW, MONTHLY_VIEW, SPENDING_VIEW)


class _SharedViewState(NamedTuple):
    """The data currently backing a warehouse's global temporary views."""

    state: object
    star: Star
    daily_totals: DataFrame


_shared_view_states: dict[str, _SharedViewState] = {}


def build_report_views(star: Star) -> dict[str, DataFrame]:
    return {
        KPI_VIEW: reports.kpi_summary(star.facts),
        MONTHLY_VIEW: reports.monthly_summary(star.facts),
        SPENDING_VIEW: reports.spending_by_category(star.facts, star.dim_category),
    }


def aggregate_star_by_day(star: Star) -> Star:
    """Return the star schema with facts pre-aggregated by day, so the reports share one scan."""
    return replace(star, facts=materialize(reports.daily_totals(star.facts)))


def build_combined_report(star: Star) -> DataFrame:
    """Union the three report views, with a `report` column of kpi, monthly or spending."""
    return union_views(build_report_views(aggregate_star_by_day(star)))


def union_views(views: Mapping[str, DataFrame]) -> DataFrame:
    dfs = [
        views[KPI_VIEW].selectExpr("'kpi' AS report", "'all' AS label", "*"),
        views[MONTHLY_VIEW].selectExpr(
            "'monthly' AS report", "month AS label", "* EXCEPT (month)"
        ),
        views[SPENDING_VIEW].selectExpr(
            "'spending' AS report",
            "category_name AS label",
            "total_spent AS total_expenses",
        ),
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def denormalize_facts(star: Star) -> DataFrame:
    """Enrich each fact with its weekday, category name and category type."""
    weekdays = star.dim_date.select("date_id", "weekday")
    joined = lookup_join(
        star.facts, weekdays, ["date_id"], "left", spread_by=["transaction_id"]
    )
    id_column, date_column, *other_columns = FACT_COLUMNS
    return with_category_columns(
        joined.select(id_column, date_column, "weekday", *other_columns),
        star.dim_category,
    )


def open_warehouse(spark: SparkSession, root: str) -> Star:
    """Register the six views in the session and return the latest star schema.

    Fails if the warehouse does not exist. The views track versions published by any session in this
    application. Versions published by other applications become visible once any session in this
    application reopens the warehouse.
    """
    with publish_lock:
        star = _register_shared_views(open_tables(spark, root))
        Warehouse(spark, root).follow(_register_shared_views)
    prefix = f"{spark.conf.get('spark.sql.globalTempDatabase')}.{_get_view_prefix(spark, root)}"
    for name in (*[table.name for table in star.tables()], *REPORT_VIEWS):
        # Views defined in SQL re-resolve their sources on every read.
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {prefix}_{name}"
        )
    return star


def run_sql(
    spark: SparkSession,
    root: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against the latest snapshot, binding `:name` parameters as literal values."""
    with publish_lock:
        open_warehouse(spark, root)
        return spark.sql(sql, args=dict(parameters or {}))


def _get_view_prefix(spark: SparkSession, root: str) -> str:
    identity = f"{spark.sparkContext.applicationId} {Location(spark, root).uri()}"
    return f"tallyloom_{hashlib.sha256(identity.encode()).hexdigest()[:16]}"


def _register_shared_views(tables: Snapshot | TableFolder) -> Star:
    """Register global temporary views over `tables`, unless they are already up to date."""
    prefix = _get_view_prefix(tables.spark, tables.root)
    cache_token = uuid.uuid4().hex
    state = tables.folders() if isinstance(tables, Snapshot) else cache_token
    if (previous := _shared_view_states.get(prefix)) and previous.state == state:
        return previous.star
    star = Star.read(tables)
    # The reports share one lazily cached scan. The unique token stops other plans from reusing it.
    totals = (
        reports.daily_totals(star.facts).withColumn("_mark", lit(cache_token)).persist()
    )
    facts = (
        _build_prunable_facts(tables) if isinstance(tables, Snapshot) else star.facts
    )
    views = {
        DIM_CATEGORY.name: star.dim_category,
        DIM_DATE.name: star.dim_date,
        FACTS.name: facts.select(*FACT_COLUMNS),
        **build_report_views(replace(star, facts=totals)),
    }
    for name, df in views.items():
        df.createOrReplaceGlobalTempView(f"{prefix}_{name}")
    _shared_view_states[prefix] = _SharedViewState(state, star, totals)
    if previous:
        previous.daily_totals.unpersist()
    return star


def _build_prunable_facts(snapshot: Snapshot) -> DataFrame:
    """Return the facts in a form that lets a `date_id` filter prune month partitions.

    Joining the facts to a calendar of their months leaves the rows unchanged. Spark pushes the
    filter down to the calendar too and scans only the partitions for the remaining months.
    """
    facts = snapshot.read(FACTS, with_partition=True)
    months = sorted(
        {int(name.rpartition("=")[2]) for name in snapshot.files(FACTS).folders} - {0}
    )
    month = col(MONTH_PARTITION)
    month_start = make_date(floor(month / 100).cast("int"), pmod(month, 100), lit(1))
    calendar = (
        snapshot.spark.range(1, numPartitions=1)
        .select(explode(lit(months).cast("array<int>")).alias(MONTH_PARTITION))
        .withColumn("date_id", explode(sequence(month_start, last_day(month_start))))
    )
    joined = facts.join(broadcast(calendar), [MONTH_PARTITION, "date_id"])
    return joined.unionByName(facts.filter(~month.isin(months)))
