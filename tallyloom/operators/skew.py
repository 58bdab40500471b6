"""Skew-resistant joins and window functions for keys that hold a large share of the rows.

A single shop account, category or upload can make up a third of a ledger. Aggregations tolerate
this because Spark partially aggregates before the shuffle. Joins and windows don't, so operators
use these helpers wherever the rows per key aren't bounded by something like the calendar.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from tallyloom.sources.scratch import materialize

# Session setting: keys with fewer rows than this aren't worth splitting.
SPLIT_ROWS_SETTING = "spark.tallyloom.splitRows"
DEFAULT_SPLIT_ROWS = 4096

# Hard limits on the size of the broadcast helper tables. They only affect parallelism: join and
# window results are exact whether or not a key was salted or a group was split.
MAX_HOT_KEYS = 10_000
MAX_CUTS = 1 << 18

_BLOCKS_PER_TASK = 8


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def ensure_parallelism(df: DataFrame, spread_by: str) -> DataFrame:
    """Repartition ahead of expensive work if there are far fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, spread_by)
        if 2 * df.rdd.getNumPartitions() < cores
        else df
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    read_often: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup `table` with few rows per key.

    `how` is inner, left, left_semi or left_anti. A small table is broadcast. Otherwise each hot
    key's rows are salted by a hash of `spread_by`, columns that vary within a key, and the table's
    rows for that key are replicated for every salt. If `read_often` is set, a join that requires
    a shuffle is materialized eagerly.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)

    key_hash = xxhash64(*[col(key).cast(rows.schema[key].dataType) for key in keys])
    split_rows = _get_split_rows(rows)
    num_salts = least(
        ceil(col("count") / split_rows), lit(_get_target_block_count(rows))
    )
    hot_keys = (
        rows.groupBy(key_hash.alias("_key"))
        .count()
        .filter(col("count") > split_rows)
        .orderBy(desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .select("_key", num_salts.alias("_salts"))
    )

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        salted = df.join(broadcast(hot_keys), key_hash == col("_key"), "left")
        salted = salted.withColumn("_salt", salt_fn(coalesce("_salts", lit(1))))
        return salted.drop("_key", "_salts")

    salted_rows = add_salt(rows, lambda n: pmod(xxhash64(*spread_by), n))
    replicated_table = add_salt(table, lambda n: explode(sequence(lit(0), n - 1)))
    joined = salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")
    return materialize(joined) if read_often else joined


class BlockWindowFunction(NamedTuple):
    """A window function that can be evaluated per block and then merged across blocks."""

    within_block: Callable[[WindowSpec], Column]
    block_summary: Callable[[Column], Column]
    from_other_blocks: Callable[[Column, WindowSpec], Column]
    stitch: Callable[[Column, Column], Column]


def running_sum(value: Column) -> BlockWindowFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    return BlockWindowFunction(
        lambda window: F.sum(value).over(_cumulative_frame(window, Window.currentRow)),
        lambda sort_key: F.sum(value),
        lambda block_sum, window: F.sum(block_sum).over(_cumulative_frame(window, -1)),
        lambda local, carry: local + coalesce(carry, lit(0)),
    )


def row_number() -> BlockWindowFunction:
    """Return the 1-based row number within each group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: Column) -> BlockWindowFunction:
    """Return the sum of a non-null value over each row's entire group."""
    return BlockWindowFunction(
        lambda window: F.sum(value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        lambda sort_key: F.sum(value),
        lambda block_sum, window: F.sum(block_sum).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        lambda local, carry: coalesce(carry, local),
    )


def group_size() -> BlockWindowFunction:
    """Return the number of rows in each row's group."""
    return group_sum(lit(1))


def last_non_null_before(value: Column) -> BlockWindowFunction:
    """Return the last non-null value preceding the current row."""
    return BlockWindowFunction(
        lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        lambda last_value, window: last(last_value, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        coalesce,
    )


def next_value(value: Column) -> BlockWindowFunction:
    """Return the next row's value (lead), or null for the last row of a group."""
    wrapped = struct(value.alias("value"))
    return BlockWindowFunction(
        lambda window: lead(wrapped).over(window),
        lambda sort_key: min_by(wrapped, sort_key),
        lambda first_value, window: lead(first_value).over(window),
        lambda local, carry: coalesce(local, carry)["value"],
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: BlockWindowFunction,
) -> DataFrame:
    """Add window columns over groups of any size, or over the whole table if `keys` is empty.

    `order` lists ascending sort columns that uniquely identify a row within its group. Large groups
    are split into blocks of consecutive rows. Each block uses a regular window, and one summary row
    per block carries results across block boundaries. The input is shuffled once but scanned up to
    four times (all but one scan read only a few columns), so materialize an expensive input first.
    """
    sort_key = struct(*order)
    # Without keys, all rows get group 0. Compute it, or Spark would optimize the join key away.
    group_id = xxhash64(*keys) if keys else pmod(xxhash64(*order), lit(1))
    rows = rows.withColumn("_group", group_id)
    is_global_id_order = not keys and [dict(rows.dtypes)[name] for name in order] == [
        "bigint"
    ]
    span_expr = (
        try_subtract(F.max(order[0]), F.min(order[0]))
        if is_global_id_order
        else lit(None)
    )
    row_count, id_span = rows.agg(count("*"), span_expr).collect()[0]
    if row_count <= _get_split_rows(rows):
        window = Window.partitionBy("_group", *keys).orderBy(*order)
        window_exprs = {
            name: fn.stitch(fn.within_block(window), lit(None))
            for name, fn in columns.items()
        }
        return rows.withColumns(window_exprs).drop("_group")

    if (
        block_id := equal_width_block_id(rows, order[0], row_count, id_span)
    ) is not None:
        blocks = rows.withColumns({"_block": block_id, "_is_cut": lit(True)})
    else:
        blocks = _with_sampled_blocks(
            rows, sort_key, row_count, _compute_block_size(rows, row_count)
        )
    return _apply_block_window(blocks, keys, order, columns)


def equal_width_block_id(
    rows: DataFrame, id_col: str, row_count: int, id_span: int | None
) -> Column | None:
    """Bucket dense ids into at most `MAX_CUTS` equal-width blocks, numbered in id order.

    This avoids sampling for split points. Returns None if the ids are sparse or `id_span` is None.
    """
    if id_span is None or id_span > 2 * row_count:
        return None
    return call_function("div", col(id_col), lit(_compute_block_size(rows, row_count)))


def _apply_block_window(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, BlockWindowFunction],
) -> DataFrame:
    """Evaluate window functions per block, then merge in values from the group's other blocks."""
    group_cols = ["_group", *keys]
    block_key = col("_block")
    if keys:
        block_key = struct(
            *[_to_fixed_width_key(blocks, key) for key in keys], block_key
        )
    summaries = [
        fn.block_summary(struct(*order)).alias(f"_{name}")
        for name, fn in columns.items()
    ]
    cross_block_window = Window.partitionBy(*group_cols).orderBy("_block")
    carry_exprs = {
        f"_{name}": fn.from_other_blocks(col(f"_{name}"), cross_block_window)
        for name, fn in columns.items()
    }
    # Only split groups are included, so there are at most two narrow rows per split point.
    carry_df = (
        blocks.filter("_is_cut")
        .groupBy(*group_cols, "_block")
        .agg(*summaries)
        .withColumns(carry_exprs)
        .select(block_key.alias("_block_key"), *carry_exprs)
    )
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(*order)
    same_block = when(col("_is_cut"), block_key) == col("_block_key")
    return (
        blocks.withColumns(
            {name: fn.within_block(block_window) for name, fn in columns.items()}
        )
        .join(broadcast(carry_df), same_block, "left")
        .withColumns(
            {
                name: fn.stitch(col(name), col(f"_{name}"))
                for name, fn in columns.items()
            }
        )
        .drop("_group", "_block", "_is_cut", *carry_df.columns)
    )


def _with_sampled_blocks(
    rows: DataFrame, sort_key: Column, row_count: int, block_size: int
) -> DataFrame:
    """Add `_block`, which increases with `sort_key` within each group, and the `_is_cut` flag.

    Every row whose hash is a multiple of the block size starts a new block. This gives similarly
    sized blocks for any value distribution, and is deterministic across task retries.
    """
    search_steps = math.ceil(math.log2(min(2 * row_count / block_size + 2, MAX_CUTS)))
    sample_hash = xxhash64("_group", "_cut")
    split_points = (
        rows.select("_group", sort_key.alias("_cut"))
        .filter(pmod(sample_hash, lit(block_size)) == 0)
        .orderBy(sample_hash, "_group", "_cut")
        .limit(2**search_steps - 1)
        .groupBy("_group")
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
    )
    initial_columns = {
        "_position": sort_key,
        "_block": lit(0),
        "_is_cut": col("_cuts").isNotNull(),
    }
    blocks = rows.join(broadcast(split_points), "_group", "left").withColumns(
        initial_columns
    )
    # Binary search for the number of split points at or before the row.
    for step in (2**power for power in reversed(range(search_steps))):
        step_expr = (
            f"if(get(_cuts, _block + {step - 1}) <= _position, _block + {step}, _block)"
        )
        blocks = blocks.withColumn("_block", expr(step_expr))
    return blocks.drop("_cuts", "_position")


def _to_fixed_width_key(rows: DataFrame, key: str) -> Column:
    return sha2(key, 256).alias(key) if dict(rows.dtypes)[key] == "string" else col(key)


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _compute_block_size(rows: DataFrame, row_count: int) -> int:
    return max(
        _get_split_rows(rows),
        math.ceil(row_count / min(_get_target_block_count(rows), MAX_CUTS // 2)),
    )


def _get_split_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SPLIT_ROWS_SETTING, str(DEFAULT_SPLIT_ROWS)))


def _get_target_block_count(rows: DataFrame) -> int:
    """Return the number of blocks needed to balance the load across shuffle tasks."""
    return _BLOCKS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
