"""Parse incoming lines or files once and split them into valid and invalid records."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    map_filter,
    map_keys,
    size,
    try_subtract,
    when,
)

from tallyloom.functions.money import CREDIT, DEBIT
from tallyloom.functions.text import is_blank
from tallyloom.operators import uploads
from tallyloom.operators.cleaning import (
    validate_lines,
    normalize_column_names,
    faulty_lines,
    filter_valid_lines,
)
from tallyloom.operators.quality import is_missing, get_source_columns
from tallyloom.operators.skew import equal_width_block_id
from tallyloom.operators.star import LINE_BLOCK
from tallyloom.schemas import EXTRAS_COLUMN, LEDGER_FIELDS, LINE_IDS
from tallyloom.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractResult:
    """Extracted lines and their data quality metrics.

    Every line is in either `ledger` or `quarantine`. Both are materialized, so rereads are cheap.
    `null_counts` covers top-level columns. The extras map can have any number of keys, so its null
    counts are held in a DataFrame.
    """

    ledger: DataFrame
    quarantine: DataFrame
    faulty_count: int
    type_counts: dict[str, int]
    null_counts: dict[str, int]
    extra_null_counts: DataFrame | None
    id_span: int | None

    @property
    def ledger_in_blocks(self) -> DataFrame:
        """The ledger, with a `LINE_BLOCK` column if its line ids are dense enough."""
        row_count = sum(self.type_counts.values())
        block_id = equal_width_block_id(self.ledger, "line_id", row_count, self.id_span)
        return (
            self.ledger
            if block_id is None
            else self.ledger.withColumn(LINE_BLOCK, block_id)
        )


@dataclass(frozen=True)
class FileExtractResult:
    """Records from accepted files and the validation result for each rejected file."""

    ledger: DataFrame
    refused: DataFrame


def extract_lines(lines: DataFrame) -> ExtractResult:
    """Parse raw lines and collect metrics in a single pass.

    Missing columns raise an error; missing values log a warning.
    """
    lines = normalize_column_names(lines, (*LINE_IDS, *LEDGER_FIELDS))
    has_extras_map = dict(lines.dtypes).get(EXTRAS_COLUMN) == "map<string,string>"
    source_columns = get_source_columns(
        lines.drop(EXTRAS_COLUMN) if has_extras_map else lines
    )
    extra_columns = [name for name in source_columns if name not in LEDGER_FIELDS]
    blank_keys = map_keys(map_filter(EXTRAS_COLUMN, lambda _, value: is_blank(value)))
    flagged = lines.select(
        *LINE_IDS,
        *LEDGER_FIELDS,
        array(*map(is_missing, extra_columns)).alias("_missing"),
        (blank_keys if has_extras_map else array().cast("array<string>")).alias(
            "blank_extras"
        ),
    )
    is_valid = col("is_good")
    null_conditions = {
        "date": col("null_date"),
        "description": isnull("description"),
        "category": isnull("category"),
        "amount": isnull("amount") & ~col("bad_amount"),
        "type": col("bad_type") & is_blank("raw.type"),
        **{name: get("_missing", index) for index, name in enumerate(extra_columns)},
    }
    type_conditions = {
        name: is_valid & (col("type") == name) for name in (CREDIT, DEBIT)
    }
    observation = Observation()
    validated = materialize(
        validate_lines(flagged)
        .withColumn("raw", when(~is_valid, col("raw")))
        .observe(
            observation,
            count_if(~is_valid).alias("faulty"),
            try_subtract(F.max("line_id"), F.min("line_id")).alias("id_span"),
            bool_or(size("blank_extras") > 0).alias("has_blank_extras"),
            *_build_counters("type", type_conditions),
            *_build_counters("missing", null_conditions),
        )
        .drop("_missing"),
        partition_by="is_good",
    )
    metrics = observation.get
    extra_nulls = validated.select(explode("blank_extras").alias("column_name"))
    extra_nulls = extra_nulls.groupBy("column_name").agg(count("*").alias("null_count"))
    extract = ExtractResult(
        ledger=filter_valid_lines(validated),
        quarantine=faulty_lines(validated),
        faulty_count=metrics["faulty"],
        type_counts=_get_nonzero_counts("type", metrics),
        null_counts=_get_nonzero_counts("missing", metrics),
        extra_null_counts=extra_nulls if metrics["has_blank_extras"] else None,
        id_span=metrics["id_span"],
    )
    log.info(
        "Good lines by type: %s. Faulty lines: %d.",
        extract.type_counts,
        extract.faulty_count,
    )
    if extract.null_counts:
        log.warning("Missing values by column: %s", extract.null_counts)
    return extract


def extract_files(files: DataFrame) -> FileExtractResult:
    """Parse uploaded files into one ledger. Any validation error rejects the entire file."""
    validated = materialize(uploads.validate_records(uploads.parse_file_records(files)))
    rejected_files = materialize(
        uploads.validate_files(validated).filter(col("status") != uploads.ACCEPTED)
    )
    return FileExtractResult(
        uploads.get_accepted_records(validated, rejected_files), rejected_files
    )


def _build_counters(prefix: str, conditions: dict[str, Column]) -> list[Column]:
    return [
        count_if(cond).alias(f"{prefix}:{name}") for name, cond in conditions.items()
    ]


def _get_nonzero_counts(prefix: str, metrics: dict[str, int]) -> dict[str, int]:
    """Return the nonzero counters with the given prefix, sorted by descending count."""
    counts = [
        (key.partition(":")[2], n)
        for key, n in metrics.items()
        if n and key.startswith(f"{prefix}:")
    ]
    return dict(sorted(counts, key=lambda item: -item[1]))
