"""Schema definitions for the tables that the jobs read and write."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyloom.errors import SourceError

AMOUNT = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"
BALANCE_TYPE = "decimal(23,2)"

# User-entered ledger fields, and the IDs assigned to each line at ingestion.
LEDGER_FIELDS = ("date", "description", "category", "amount", "type")
LINE_IDS = ("line_id", "upload_id", "account_id")
# Map column that holds any additional CSV columns, which vary by file.
EXTRAS_COLUMN = "extras"

# Partition column for large tables, as a yyyyMM integer such as 202403.
MONTH_PARTITION = "year_month"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and warehouse storage settings.

    `month_of` is the SQL date expression used to partition the table by month. `serial` is an
    ID column whose high-water mark the warehouse tracks, so new rows can continue the sequence.
    `optional` columns may be missing from the input, in which case they are filled with nulls.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    month_of: str | None = None
    serial: str | None = None
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the declared columns by name, followed by `extra_columns`."""
        missing = set(self.optional) - set(df.columns)
        casts = [
            f"CAST({'NULL' if name in missing else name} AS {dtype}) AS {name}"
            for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*casts, *extra_columns)


def require_columns(
    columns: Sequence[str], required: Sequence[str], source: str
) -> None:
    """Raise `SourceError` naming the source and any missing required or duplicate columns."""
    if missing := sorted(set(required) - set(columns)):
        raise SourceError(f"{source} lacks required columns: {', '.join(missing)}")
    if duplicates := sorted(
        name for name, count in Counter(columns).items() if count > 1
    ):
        raise SourceError(f"{source} has colliding columns: {', '.join(duplicates)}")


FACT_VALUE_COLUMNS = {
    "date_id": "date",
    "category_id": "bigint",
    "description": "string",
    "amount": AMOUNT,
    "transaction_type": "string",
    "account_id": "bigint",
}
FACT_COLUMNS = {"transaction_id": "bigint", **FACT_VALUE_COLUMNS}

# Star schema tables.

DIM_CATEGORY = Table(
    "dim_category",
    {"category_id": "bigint", "category_name": "string", "category_type": "string"},
    key=("category_id",),
    serial="category_id",
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "date",
        "year": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "day": "int",
        "weekday": "string",
    },
    key=("date_id",),
)
# line_id references the fact's source ledger line; null if its values came from another source.
FACTS = Table(
    "fact_transactions",
    {**FACT_COLUMNS, "line_id": "bigint"},
    key=("transaction_id",),
    month_of="date_id",
    serial="transaction_id",
    optional=("line_id",),
)
STAR_TABLES = (DIM_CATEGORY, DIM_DATE, FACTS)

# Control and audit tables stored with the star schema to make jobs rerunnable and traceable.

LOADED_LINES = Table("loaded_lines", {"line_id": "bigint"}, key=("line_id",))
QUARANTINE = Table(
    "quarantined_lines",
    {
        **dict.fromkeys(LINE_IDS, "bigint"),
        **dict.fromkeys(LEDGER_FIELDS, "string"),
        "reasons": "array<string>",
    },
    key=("line_id",),
)
CONTROL_TOTALS = Table(
    "control_totals",
    {"measure": "string", "before_load": BALANCE_TYPE, "after_load": BALANCE_TYPE},
)
DAMAGED_FILES = Table("damaged_files", {"file": "string", "fault": "string"})
EXTRA_NULL_COUNTS = Table(
    "extra_null_counts", {"column_name": "string", "null_count": "bigint"}
)
EDIT_COLUMNS = {
    "edit_id": "bigint",
    "transaction_id": "bigint",
    "edited_at": "timestamp_ntz",
    "is_delete": "boolean",
    **FACT_VALUE_COLUMNS,
}
APPLIED_EDITS = Table("applied_edits", EDIT_COLUMNS, key=("transaction_id",))
_DIALECT_COLUMNS = dict.fromkeys(("delimiter", "date_order", "decimal_mark"), "string")
RECOVERED_RECORDS = Table(
    "recovered_records",
    {
        "source": "string",
        "file_id": "bigint",
        "record_no": "bigint",
        "account_id": "bigint",
        "date": "date",
        "description": "string",
        "category": "string",
        "amount": AMOUNT,
        "type": "string",
        **_DIALECT_COLUMNS,
    },
    key=("source", "file_id", "record_no"),
)
RECOVERY_REPORT = Table(
    "recovery_report",
    {
        "source": "string",
        "file_id": "bigint",
        "status": "string",
        "outcome": "string",
        "records": "bigint",
        **_DIALECT_COLUMNS,
    },
    key=("source", "file_id"),
)
CATEGORY_MERGES = Table(
    "category_merges",
    {
        "old_category_id": "bigint",
        "old_category_name": "string",
        "category_id": "bigint",
        "category_name": "string",
        "facts_moved": "bigint",
    },
)
MOVED_FACTS = Table(
    "moved_facts",
    {"transaction_id": "bigint", "old_category_id": "bigint"},
    key=("transaction_id",),
)
STAR_HISTORY_TABLES = (
    LOADED_LINES,
    QUARANTINE,
    CONTROL_TOTALS,
    DAMAGED_FILES,
    EXTRA_NULL_COUNTS,
    APPLIED_EDITS,
    RECOVERED_RECORDS,
    RECOVERY_REPORT,
    CATEGORY_MERGES,
    MOVED_FACTS,
)

# Metrics tables that queries write alongside their results.

STAR_TOTALS = Table("star_totals", {"measure": "string", "value": BALANCE_TYPE})
MODEL_SCORES = Table(
    "model_scores",
    {"model": "string", "measure": "string", "value": "double"},
    key=("model", "measure"),
)

# Input tables.

LEDGER_LINES = Table(
    "ledger_lines",
    {
        **dict.fromkeys(LINE_IDS, "bigint"),
        "received_at": "timestamp_ntz",
        **dict.fromkeys(LEDGER_FIELDS, "string"),
    },
)
LEDGER_FILES = Table(
    "ledger_files",
    {
        "file_id": "bigint",
        "account_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
)
FOREIGN_FILES = Table("foreign_files", LEDGER_FILES.columns)
CATEGORY_MASTER = Table(
    "category_master",
    {"category": "string", "category_name": "string", "category_type": "string"},
)
STAGED_CATEGORIES = Table("staged_categories", DIM_CATEGORY.columns)
STAGED_DATES = Table("staged_dates", DIM_DATE.columns)
STAGED_FACTS = Table("staged_facts", {**FACT_COLUMNS, "batch_id": "bigint"})
FACT_EDITS = Table("fact_edits", EDIT_COLUMNS)
REPORT_REQUESTS = Table(
    "report_requests",
    {
        "request_id": "bigint",
        "account_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "categories": "array<string>",
        "list_category": "string",
        "direction": "string",
    },
)
