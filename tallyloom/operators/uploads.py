"""Parsing and validation of uploaded CSV files, stored one per row, each with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    floor,
    get,
    isnull,
    lit,
    nvl,
    octet_length,
    posexplode_outer,
    size,
    struct,
    when,
)

from tallyloom.functions.csv_text import parse_header, split_fields, split_records
from tallyloom.operators.cleaning import RULE_FIELDS, validate_lines
from tallyloom.operators.skew import lookup_join
from tallyloom.schemas import LEDGER_FIELDS

ACCEPTED = "ok"
# Rejection reasons in priority order. The first that applies becomes the file's status.
REJECTION_REASONS = (
    "empty",
    "malformed",
    "missing_columns",
    "duplicate_columns",
    "bad_date",
    "bad_amount",
    "bad_type",
    "null_date",
)
RECORD_IDS = ("file_id", "record_no", "account_id")

_LARGE_FILE_BYTES = 128 << 10
_RECORDS_PER_CHUNK = 256


def parse_file_records(files: DataFrame, delimiter: Column | str = ",") -> DataFrame:
    """Extract each record's five ledger fields as raw strings, using its file's header.

    Record 0 is the header, and is emitted even for an empty file. Small files are parsed without
    a shuffle. Large files are split into records first, then repartitioned so that their fields
    are parsed across many tasks.
    """
    files = files.withColumn("delimiter", lit(delimiter))
    delimiter_col = col("delimiter")
    records = (
        files.withColumn(
            "is_large", nvl(octet_length("content"), lit(0)) > _LARGE_FILE_BYTES
        )
        .withColumn("records", split_records(col("content"), delimiter_col))
        .withColumn("names", parse_header(get("records", 0), delimiter_col))
        .withColumn("header", _header_layout(col("names")))
        .select("*", posexplode_outer("records").alias("place", "record"))
        .withColumn("record_no", coalesce("place", lit(0)).cast("bigint"))
        .select(*RECORD_IDS, "is_large", "delimiter", "header", "record")
    )
    chunk_id = floor(col("record_no") / _RECORDS_PER_CHUNK)
    large_file_records = records.filter("is_large").repartition("file_id", chunk_id)
    records = records.filter(~col("is_large")).unionByName(large_file_records)
    records = records.withColumn("cells", split_fields(col("record"), delimiter_col))
    return records.select(
        *RECORD_IDS,
        "delimiter",
        "header.absent",
        isnull("record").alias("empty"),
        (isnull("cells") | (size("cells") != col("header.width"))).alias("malformed"),
        (size("header.absent") > 0).alias("missing_columns"),
        col("header.collides").alias("duplicate_columns"),
        col("header.fields_collide").alias("duplicate_fields"),
        *[get("cells", col(f"header.{name}")).alias(name) for name in LEDGER_FIELDS],
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse and validate records. `refusal` is the first failure's index in `REJECTION_REASONS`."""
    is_data = col("record_no") > 0
    failure_flags = [
        col(name) & is_data if name in RULE_FIELDS else col(name)
        for name in REJECTION_REASONS
    ]
    return validate_lines(records).select(
        *RECORD_IDS,
        *LEDGER_FIELDS,
        coalesce(
            *[when(failed, index) for index, failed in enumerate(failure_flags)]
        ).alias("refusal"),
        when(~is_data, array_join("absent", ",")).alias("absent"),
    )


def validate_files(validated_records: DataFrame) -> DataFrame:
    """Return each file's status, missing columns and, if structurally valid, its record count."""
    files = validated_records.groupBy("file_id").agg(
        coalesce(F.min("refusal"), lit(len(REJECTION_REASONS))).alias("refusal"),
        F.max("absent").alias("absent"),
        F.max("record_no").alias("records"),
    )
    status = get(lit([*REJECTION_REASONS, ACCEPTED]), col("refusal"))
    return files.select(
        "file_id",
        status.alias("status"),
        when(status == "missing_columns", col("absent")).alias("missing_columns"),
        when(status.isin(ACCEPTED, *RULE_FIELDS), col("records")).alias("records"),
    )


def get_accepted_records(
    validated_records: DataFrame, file_statuses: DataFrame
) -> DataFrame:
    """Return the parsed records of the files that passed validation."""
    rejected_files = file_statuses.filter(col("status") != ACCEPTED).select("file_id")
    records = validated_records.filter(col("record_no") > 0).select(
        *RECORD_IDS, *LEDGER_FIELDS
    )
    return lookup_join(
        records, rejected_files, ["file_id"], "left_anti", spread_by=["record_no"]
    )


def _header_layout(names: Column) -> Column:
    """Build the header metadata needed to parse a record, in a struct of bounded size."""
    fields = F.filter(names, lambda name: name.isin(*LEDGER_FIELDS))
    return struct(
        size(names).alias("width"),
        array_except(lit(sorted(LEDGER_FIELDS)), names).alias("absent"),
        (size(array_distinct(names)) < size(names)).alias("collides"),
        (size(array_distinct(fields)) < size(fields)).alias("fields_collide"),
        *[
            (array_position(names, name) - 1).cast("int").alias(name)
            for name in LEDGER_FIELDS
        ],
    )
