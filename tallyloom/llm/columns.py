"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)


def valid_utf8_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same `doc_id`.

    Keys sort by `doc_id`, with null IDs first.
    """
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.alias("doc_id"), xxhash64("text").alias("version"))


def key_documents(docs: DataFrame) -> DataFrame:
    """Add the join key `doc` and nest all columns under `row` to avoid name collisions in joins."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash `seed` and `columns` to a uniform value in (0, 1) that is stable across task retries."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *columns), 12)
    return (bits + 0.5) / float(1 << 52)
