"""A size-bounded Bloom filter that avoids shuffling unmatched rows in a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum size of the broadcast filter in 64-bit words, regardless of the number of keys.
MAX_WORDS = 1 << 21

_KEYS_PER_WORD = 3
_BITS_PER_KEY = 4


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, *keys: str
) -> DataFrame:
    """Return rows of `probe_df` whose `keys` may occur in the materialized `build_df`.

    This is a blocked Bloom filter. Its false positive rate climbs beyond roughly ten million keys.
    It is only an optimization and must be followed by an exact join.
    """
    return _join_bloom_filter(probe_df, build_df, keys, "inner").select(
        *probe_df.columns
    )


def with_bloom_filter_flag(
    probe_df: DataFrame, flag_col: str, build_df: DataFrame, *keys: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether `apply_bloom_filter` would keep each row."""
    joined = _join_bloom_filter(probe_df, build_df, keys, "left")
    return joined.select(*probe_df.columns, isnotnull("_word").alias(flag_col))


def _join_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: tuple[str, ...], how: str
) -> DataFrame:
    num_words = min(MAX_WORDS, build_df.count() // _KEYS_PER_WORD + 1)
    word_index = pmod(shiftright("_hash", 6 * _BITS_PER_KEY), lit(num_words))
    mask = _bit_mask("_hash")
    bloom_filter = (
        build_df.select(xxhash64(*keys).alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return probe_df.withColumn("_hash", xxhash64(*keys)).join(
        broadcast(bloom_filter), might_contain, how
    )


def _bit_mask(hash_col: str) -> Column:
    bit_positions = [
        f"int(shiftright({hash_col}, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    ]
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
