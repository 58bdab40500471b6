"""The command line: `python -m tallyloom COMMAND`, or the same through spark-submit."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import LedgerError
from tallyloom.operators.filters import ALL, DIRECTIONS
from tallyloom.plans.corrections import merge_edits
from tallyloom.plans.dashboard import open_dashboard
from tallyloom.plans.incremental import load_lines
from tallyloom.plans.refresh import OnFault, refresh_from_csv
from tallyloom.plans.upkeep import compact_tables, find_unused_folders
from tallyloom.plans.views import build_report_views, run_sql, aggregate_star_by_day
from tallyloom.queries.catalog import QUERIES
from tallyloom.schemas import CATEGORY_MASTER, FACT_EDITS, LEDGER_FIELDS
from tallyloom.session import build_session
from tallyloom.sources.ledger_csv import (
    DEFAULT_ACCOUNT_ID,
    read_ledger_csv,
    source_errors,
)
from tallyloom.sources.scratch import scratch_scope
from tallyloom.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    try:
        with scratch_scope(), source_errors():
            options.run(spark or build_session(), options)
    except (LedgerError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the warehouse from CSV files and print its three reports."""
    done = refresh_from_csv(
        spark,
        options.source,
        options.warehouse,
        _read_category_master(spark, options),
        options.on_fault,
        account_id=options.account_id,
    )
    for name, report in build_report_views(aggregate_star_by_day(done.star)).items():
        _show(name, report, options)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the new lines of CSV files, which need a line_id column, to the warehouse."""
    lines = read_ledger_csv(
        spark,
        options.source,
        required=("line_id", *LEDGER_FIELDS),
        account_id=options.account_id,
    )
    load_lines(
        Warehouse(spark, options.warehouse),
        lines,
        _read_category_master(spark, options),
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a Parquet table of edits into the stored facts."""
    edits = FACT_EDITS.conform(spark.read.parquet(options.edits))
    merge_edits(Warehouse(spark, options.warehouse), edits)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge small files, then list the folders that the newest versions no longer use."""
    warehouse = Warehouse(spark, options.warehouse)
    compact_tables(warehouse)
    print(*find_unused_folders(warehouse, options.keep_versions), sep="\n")


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL on the warehouse's tables and views."""
    _save_or_show(
        "result",
        run_sql(spark, options.warehouse, options.text, dict(options.param)),
        options,
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the dashboard's figures and listing for the chosen filters."""
    page = open_dashboard(
        spark,
        options.warehouse,
        options.start,
        options.end,
        options.categories,
        options.list_category,
        options.direction,
    )
    print(f"{page.start} to {page.end}")
    for name in ("kpis", "monthly", "spending", "listing"):
        _show(name, getattr(page, name), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables or on a warehouse."""
    query = QUERIES[options.name]
    parameters = inspect.signature(query).parameters
    arguments = {"output": options.output} if "output" in parameters else {}
    for name, text in options.param:
        default = parameters[name].default if name in parameters else None
        if not isinstance(default, date | str):
            raise ValueError(f"{options.name} has no date or text parameter {name!r}.")
        arguments[name] = (
            date.fromisoformat(text) if isinstance(default, date) else text
        )
    _save_or_show(options.name, query(spark, options.folder, **arguments), options)


def _read_category_master(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    path = options.category_master
    return CATEGORY_MASTER.conform(spark.read.parquet(path)) if path else None


def _save_or_show(title: str, rows: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        rows.write.parquet(options.save)
    else:
        _show(title, rows, options)


def _show(title: str, rows: DataFrame, options: argparse.Namespace) -> None:
    print(title)
    rows.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Ledger analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print of each result"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *positional: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in positional:
            sub.add_argument(name)
        return sub

    refresh = command(_refresh, "source", "warehouse")
    refresh.add_argument(
        "--on-fault", type=OnFault, choices=list(OnFault), default=OnFault.FAIL
    )
    for sub in (refresh, command(_load, "source", "warehouse")):
        sub.add_argument(
            "--category-master", help="a Parquet table in place of the built-in one"
        )
        sub.add_argument(
            "--account-id",
            type=int,
            default=DEFAULT_ACCOUNT_ID,
            help="for files without that column",
        )

    command(_merge, "edits", "warehouse")
    command(_compact, "warehouse").add_argument("--keep-versions", type=int, default=2)

    dashboard = command(_dashboard, "warehouse")
    dashboard.add_argument("--start", type=date.fromisoformat)
    dashboard.add_argument("--end", type=date.fromisoformat)
    dashboard.add_argument(
        "--categories", nargs="*", help="for the spending; none means no filter"
    )
    dashboard.add_argument("--list-category", default=ALL)
    dashboard.add_argument("--direction", choices=[ALL, *DIRECTIONS], default=ALL)

    query = command(_query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in QUERIES.items()
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("folder")
    query.add_argument(
        "--output", help="where a query that writes keeps its tables and exports"
    )
    for sub in (query, command(_sql, "warehouse", "text")):
        sub.add_argument(
            "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
        )
        sub.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
    return parser
