"""Ranking of unique ids with a bitmap index, which avoids shuffling the input rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    count,
    element_at,
    expr,
    shiftright,
)

from tallyloom.sources.scratch import materialize

# Maximum number of bitmap pages to broadcast. Each holds 64 words of 64 ids in under a kilobyte.
MAX_PAGES = 1 << 16

# Below either threshold (ids per page or total ids), sorting the rows is cheaper.
_MIN_IDS_PER_PAGE = 64
_MIN_IDS = 1024


def with_id_ranks(df: DataFrame, id_col: str, rank_col: str) -> DataFrame | None:
    """Add `rank_col`, the 1-based rank by the bigint `id_col`, to a materialized DataFrame.

    Returns None if any id is null or duplicated, or if the ids are too few, too sparse or not
    bigint. Fall back to a window function in that case.
    """
    if dict(df.dtypes)[id_col] != "bigint":
        return None
    page_id = shiftright(id_col, 12)
    row_count, approx_page_count = df.agg(
        count("*"), approx_count_distinct(page_id)
    ).first()
    if row_count < _MIN_IDS or approx_page_count > min(
        MAX_PAGES, row_count // _MIN_IDS_PER_PAGE
    ):
        return None
    bit_mask = expr(f"shiftleft(1L, int({id_col} & 63))")
    words = df.groupBy(shiftright(id_col, 6).alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    pages = materialize(
        words.filter("word IS NOT NULL")
        .groupBy(shiftright("word", 6).alias("_page"))
        .agg(expr("map_from_entries(collect_list((int(word & 63), bits))) AS words"))
        .withColumn(
            "_bits", expr("transform(sequence(0, 63), n -> coalesce(words[n], 0L))")
        )
        .selectExpr(
            "_page",
            "_bits",
            "aggregate(_bits, array(0), (sums, bits) ->"
            " array_append(sums, element_at(sums, -1) + bit_count(bits))) AS _before",
        )
    )
    ids_per_page = element_at("_before", -1)
    page_count, distinct_id_count = pages.agg(count("*"), F.sum(ids_per_page)).first()
    if distinct_id_count != row_count or page_count > MAX_PAGES:
        return None
    # The page count is bounded, so a single partition is safe. The computed constant key avoids
    # Spark's warning about unpartitioned windows.
    page_window = Window.partitionBy(col("_page") % 1).orderBy("_page")
    pages = materialize(
        pages.withColumn("_start", F.sum(ids_per_page).over(page_window) - ids_per_page)
    )
    word_index = f"int(shiftright({id_col}, 6) & 63)"
    rank_in_word = f"bit_count(shiftleft(_bits[{word_index}], 63 - int({id_col} & 63)))"
    joined = df.join(broadcast(pages), page_id == col("_page"))
    rank = expr(f"_start + _before[{word_index}] + {rank_in_word}")
    return joined.withColumn(rank_col, rank).drop(*pages.columns)
