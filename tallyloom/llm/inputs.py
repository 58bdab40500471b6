"""Corpus tables and tokenizer files used by the built-in queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR, to the folder of {name}."
        )
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Flag the 20% of documents held out from language model training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
