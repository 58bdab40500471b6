"""Read ledger lines from CSV files, resolving each file's columns from its own header.

Every file is read as splittable text and parsed with the grammar in `functions.csv_text`, so its
rows don't depend on its size or on the other input files. Most lines are "plain": they look like
complete records and contain a date. The rest, such as headers and fragments of multiline records,
are stored in a separate partition. Only those are shuffled for reassembly.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    nullif,
    raise_error,
    size,
    struct,
    transform,
    trim,
    when,
)

from tallyloom.errors import SourceError
from tallyloom.functions.csv_text import (
    can_close_quote,
    field_count,
    parse_header,
    split_fields,
    strip_carriage_return,
)
from tallyloom.operators.skew import (
    lookup_join,
    with_window_columns,
    row_number,
    running_sum,
)
from tallyloom.schemas import EXTRAS_COLUMN, LEDGER_FIELDS, LINE_IDS, require_columns
from tallyloom.sources.files import Location
from tallyloom.sources.multiline_csv import merge_multiline_records
from tallyloom.sources.scratch import materialize

DEFAULT_ACCOUNT_ID = 1

_SPLIT_KEYS = ["_file", "_split"]


@dataclass(frozen=True)
class CsvScanResult:
    """The lines from valid files, plus each malformed `file` and its `fault`."""

    lines: DataFrame
    damaged_files: DataFrame

    def require_sound(self) -> None:
        if malformed := self.damaged_files.orderBy("file").first():
            raise SourceError(f"{malformed.file} has {malformed.fault}")


def read_ledger_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Return the lines from `scan_ledger_csv`, or raise a `SourceError` naming a malformed file."""
    scan_result = scan_ledger_csv(spark, path, **options)
    scan_result.require_sound()
    return scan_result.lines


def scan_ledger_csv(
    spark: SparkSession,
    path: str,
    *,
    required: Sequence[str] = LEDGER_FIELDS,
    account_id: int = DEFAULT_ACCOUNT_ID,
) -> CsvScanResult:
    """Read a file, or all files under a folder, as raw ledger lines.

    Each line has three ids, the five ledger fields as strings, and an `extras` map of its file's
    other columns, with blank column names numbered by position. Missing id columns are generated:
    `line_id` numbers the lines across files in path order, `upload_id` treats each file as one
    upload, and `account_id` defaults to the argument given here.

    A file with broken quoting or inconsistent field counts is reported as malformed and yields no
    lines. Missing or duplicate columns fail the scan. A non-numeric id fails whichever job reads
    it; inside `source_errors()`, that failure is raised as a `SourceError`.
    """
    path = str(path)
    if not Location(spark, path).exists():
        raise SourceError(f"Source not found: {path}")
    records, splits = _assemble_records(
        materialize(_read_text_lines(spark, path), partition_by="is_plain")
    )
    files = materialize(_summarize_files(splits))
    provided_ids = _validate_headers(files, records, required, path)
    if "upload_id" not in provided_ids:
        files = materialize(
            with_window_columns(files, [], ["_file"], upload_id=row_number())
        )
    valid_files = files.filter(isnull("fault"))

    lines = _map_fields_to_columns(records, valid_files, provided_ids)
    if "line_id" not in provided_ids:
        lines = _assign_line_ids(lines, splits, valid_files)
    if "account_id" not in provided_ids:
        lines = lines.withColumn("account_id", lit(account_id).cast("bigint"))
    malformed_files = files.filter(isnotnull("fault")).select(
        col("_file").alias("file"), "fault"
    )
    return CsvScanResult(
        lines.select(*LINE_IDS, *LEDGER_FIELDS, EXTRAS_COLUMN), malformed_files
    )


@contextmanager
def source_errors() -> Iterator[None]:
    """Re-raise record validation errors from executors as `SourceError`."""
    try:
        yield
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise SourceError(error.getMessageParameters()["errorMessage"]) from error


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their position, field count and parsing flags. A leading BOM is skipped."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_row"),
        col("value").alias("line"),
        field_count(strip_carriage_return(col("value"))).alias("width"),
        can_close_quote(strip_carriage_return(col("value"))).alias("closes"),
    )
    may_be_header = reduce(
        and_, [lower("line").contains(name) for name in LEDGER_FIELDS]
    )
    has_enough_fields = coalesce("width", lit(0)) >= len(LEDGER_FIELDS)
    is_plain = (
        has_enough_fields
        & col("line").rlike(r"\d-\d")
        & ~col("closes")
        & ~may_be_header
    )
    return lines.withColumns({"opens": isnull("width"), "is_plain": is_plain})


def _assemble_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assemble lines into records, including headers, and return them with per-split summaries."""

    def to_records(df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.select(
            *_SPLIT_KEYS,
            "_row",
            strip_carriage_return(col("line")).alias("record"),
            *extra_columns,
        )

    plain = lines.filter("is_plain")
    null_string = lit(None).cast("string")
    splits = materialize(_summarize_splits(plain, null_string))
    non_plain, consumed = merge_multiline_records(
        lines.filter("NOT is_plain"), plain, splits
    )
    if consumed is not None and not consumed.isEmpty():
        plain = plain.join(consumed, "_row", "left_anti")
        splits = materialize(_summarize_splits(plain, null_string))
    non_plain = to_records(non_plain).filter(trim("record") != "")
    non_plain = materialize(non_plain.withColumn("width", field_count(col("record"))))
    records = to_records(plain, "width").unionByName(non_plain)
    return records, splits.unionByName(
        _summarize_splits(non_plain, min_by("record", "_row"))
    )


def _summarize_splits(records: DataFrame, first_record: Column) -> DataFrame:
    return records.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("records"),
        F.min("_row").alias("first_row"),
        F.max("_row").alias("last_row"),
        first_record.alias("first_record"),
        F.min(coalesce("width", lit(0))).alias("narrowest"),
        F.max("width").alias("widest"),
    )


def _summarize_files(splits: DataFrame) -> DataFrame:
    """Return each file's column `names`, `header_row` and `fault` (null for a valid file)."""
    fault = when(F.min("narrowest") == 0, "broken quoting").when(
        F.min("narrowest") != F.max("widest"),
        "a record with more or fewer fields than its header",
    )
    header = F.min(struct("_split", "first_row", "first_record")).alias("header")
    files = splits.groupBy("_file").agg(header, fault.alias("fault"))
    return files.select(
        "_file",
        _parse_column_names(col("header.first_record")).alias("names"),
        col("header.first_row").alias("header_row"),
        "fault",
    )


def _parse_column_names(header: Column) -> Column:
    def fill_blank_name(name: Column, index: Column) -> Column:
        return when(name == "", format_string("unnamed: %d", index)).otherwise(name)

    return coalesce(transform(parse_header(header), fill_blank_name), array())


def _validate_headers(
    files: DataFrame, records: DataFrame, required: Sequence[str], path: str
) -> list[str]:
    """Return the id columns the files provide. Raise on the first file with an invalid header."""
    # If quoting breaks before a header is found, report the file as malformed instead of raising.
    has_header = (size("names") > 0) | ~col("fault").eqNullSafe("broken quoting")

    def first_file_where(condition: Column) -> Column:
        return F.min(when(condition & has_header, struct("_file", "header_row")))

    is_missing_required = size(array_except(lit(list(required)), "names")) > 0
    has_duplicates = size(array_distinct("names")) < size("names")
    has_ids = [array_contains("names", name) for name in LINE_IDS]
    file_count, first_invalid, id_used_flags, first_missing_per_id = files.agg(
        count("*"),
        first_file_where(is_missing_required | has_duplicates),
        array(*map(bool_or, has_ids)),
        array(*[first_file_where(~has_id) for has_id in has_ids]),
    ).first()
    if not file_count:
        raise SourceError(f"No CSV header found in {path}")
    # An id column can't be generated for some files and provided by others.
    provided_ids = {
        name: file
        for name, file, is_used in zip(LINE_IDS, first_missing_per_id, id_used_flags)
        if is_used
    }
    if invalid_files := [
        file for file in (first_invalid, *provided_ids.values()) if file
    ]:
        file, header_row = min(invalid_files)
        header = records.filter(col("_row") == header_row)
        (names,) = header.select(_parse_column_names(col("record"))).first()
        require_columns(names, [*required, *provided_ids], file)
    return list(provided_ids)


def _map_fields_to_columns(
    records: DataFrame, files: DataFrame, provided_ids: list[str]
) -> DataFrame:
    known_columns = [*provided_ids, *LEDGER_FIELDS]

    def get_positions(names: Column) -> Column:
        return transform(
            names, lambda name: array_position("names", name).cast("int") - 1
        )

    def get_field(position: Column) -> Column:
        return nullif(get("cells", position), lit(""))

    extras = array_except("names", lit(known_columns))
    layouts = files.withColumns(
        {
            "places": get_positions(lit(known_columns)),
            "extra_names": extras,
            "extra_places": get_positions(extras),
        }
    )
    columns = {
        name: get_field(col("places")[index])
        for index, name in enumerate(known_columns)
    }
    for name in provided_ids:
        error_message = concat("_file", lit(f" has a record with no valid {name}"))
        columns[name] = coalesce(
            columns[name].try_cast("bigint"), raise_error(error_message)
        )
    columns[EXTRAS_COLUMN] = map_from_arrays(
        "extra_names", transform("extra_places", get_field)
    )
    return (
        lookup_join(records, layouts.drop("names"), ["_file"], spread_by=["_row"])
        .filter("_row != header_row")
        .withColumn("cells", split_fields(col("record")))
        .withColumns(columns)
    )


def _assign_line_ids(
    lines: DataFrame, splits: DataFrame, files: DataFrame
) -> DataFrame:
    """Add `line_id`: the row number within a split, offset by the row count of earlier splits."""
    data_row_count = col("records") - (col("first_row") == col("header_row")).cast(
        "int"
    )
    split_sizes = (
        splits.join(files, "_file")
        .groupBy(*_SPLIT_KEYS)
        .agg(F.sum(data_row_count).alias("size"))
    )
    end_offsets = with_window_columns(
        materialize(split_sizes), [], _SPLIT_KEYS, end=running_sum(col("size"))
    )
    start_offsets = materialize(
        end_offsets.select(*_SPLIT_KEYS, expr("end - size AS lines_before"))
    )
    row_in_split = F.row_number().over(Window.partitionBy(*_SPLIT_KEYS).orderBy("_row"))
    lines_with_offsets = lookup_join(
        lines, start_offsets, _SPLIT_KEYS, spread_by=["_row"]
    )
    return lines_with_offsets.withColumn("line_id", col("lines_before") + row_in_split)
