"""Reassemble CSV records that have line breaks inside quoted fields, for files of any size.

A task that starts in the middle of a file can't tell whether it is inside a quoted field, but each
line's effect on the quote state can be computed for both cases. Most lines leave the state
unchanged, some set it to open or closed regardless of its previous value, and a few toggle it. The
state at the start of a line therefore follows from the last line that set it and the number of
toggles since. Line-level windows are partitioned by split, and one summary row per split
propagates the state through the file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyloom.functions.csv_text import is_well_quoted, strip_carriage_return
from tallyloom.sources.scratch import materialize

_FILE = ["_file"]
_SPLIT = ["_file", "_split"]
_PLACE = ["_split", "_row"]


def merge_multiline_records(
    non_plain: DataFrame, plain: DataFrame, splits: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return `non_plain` with record fragments merged, and any `plain` lines the merge consumed.

    Input lines are materialized and split on line feeds. Each `non_plain` line flags whether it
    `opens` a quote from outside and whether it `closes` one from inside. Plain lines do neither, so
    they are read only if a record spans them; `splits` holds their `first_row` and `last_row`. A
    merged line keeps the `_file`, `_split` and `_row` of its first fragment.
    """
    columns = [*_FILE, *_PLACE, "line"]
    if non_plain.filter("opens").isEmpty():
        return non_plain.select(*columns), None
    lines = materialize(_with_quote_state(non_plain))
    is_fragment = col("starts_inside") | col("opens")
    records = materialize(_group_fragments_by_record(lines.filter(is_fragment)))
    consumed = None
    text = array_join("parts.line", "\n")
    has_gaps = expr("last_split != _split OR last_row - _row >= size(parts)")
    # A record opened by a stray quote is known to be malformed, so don't collect the lines after it.
    if not (
        records_with_gaps := records.filter(
            has_gaps & is_well_quoted(strip_carriage_return(text))
        )
    ).isEmpty():
        consumed = materialize(
            plain.join(materialize(_spanned_rows(records_with_gaps, splits)), "_row")
        )
        inner_fragments = consumed.groupBy(col("owner").alias("_row")).agg(
            _collect_sorted_fragments().alias("inner")
        )
        all_fragments = sort_array(concat("parts", coalesce("inner", array())))
        records = records.join(inner_fragments, "_row", "left").withColumn(
            "parts", all_fragments
        )
    merged = records.withColumn("line", text)
    return (
        lines.filter(~is_fragment).select(*columns).union(merged.select(*columns)),
        consumed,
    )


def _over_preceding_lines(aggregate: Column) -> Column:
    window = Window.partitionBy(*_SPLIT).orderBy("_row")
    return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))


def _over_preceding_splits(aggregate: Column) -> Column:
    window = Window.partitionBy(*_FILE).orderBy("_split")
    return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))


def _with_quote_state(lines: DataFrame) -> DataFrame:
    opens, closes = col("opens"), col("closes")
    toggle = (opens & closes).cast("int")
    # When a line sets the state, subtract earlier toggles so that adding all toggles recovers it.
    base_state = when(opens != closes, opens.cast("int") - col("flips"))
    lines = lines.withColumn("flips", zeroifnull(_over_preceding_lines(F.sum(toggle))))
    last_base_state = max_by(base_state, when(opens != closes, col("_row")))
    previous_state = _over_preceding_splits(
        F.last(expr("settled - flips"), ignorenulls=True)
    )
    initial_states = (
        lines.groupBy(*_SPLIT)
        .agg(F.sum(toggle).alias("own_flips"), last_base_state.alias("settled"))
        .withColumn("flips", zeroifnull(_over_preceding_splits(F.sum("own_flips"))))
        .select(*_SPLIT, (zeroifnull(previous_state) + col("flips")).alias("on_entry"))
    )
    starts_in_quotes = pmod(coalesce("settled", "on_entry") + col("flips"), 2) == 1
    return (
        lines.withColumn(
            "settled", _over_preceding_lines(F.last(base_state, ignorenulls=True))
        )
        .join(initial_states, _SPLIT)
        .select(
            *_FILE, *_PLACE, "line", "opens", starts_in_quotes.alias("starts_inside")
        )
    )


def _group_fragments_by_record(fragments: DataFrame) -> DataFrame:
    start_row = when(~col("starts_inside"), col("_row"))
    previous_start = _over_preceding_splits(F.last("start", ignorenulls=True)).alias(
        "carried"
    )
    starts_by_split = (
        fragments.groupBy(*_SPLIT)
        .agg(F.max(start_row).alias("start"))
        .select(*_SPLIT, previous_start)
    )
    first = element_at("parts", 1)
    last = element_at("parts", -1)
    return (
        fragments.withColumn(
            "start", coalesce(start_row, _over_preceding_lines(F.max(start_row)))
        )
        .join(starts_by_split, _SPLIT)
        .groupBy(*_FILE, coalesce("start", "carried").alias("start"))
        .agg(_collect_sorted_fragments().alias("parts"))
        .withColumns({name: first[name] for name in _PLACE})
        .withColumns({f"last{name}": last[name] for name in _PLACE})
    )


def _collect_sorted_fragments() -> Column:
    return sort_array(collect_list(struct(*_PLACE, "line")))


def _spanned_rows(records: DataFrame, splits: DataFrame) -> DataFrame:
    """Return each `_row` that a record spans, with the record's first row as `owner`.

    Relies on row ids being consecutive within a split.
    """
    single_split_spans = records.filter("last_split = _split").selectExpr(
        "_row AS owner", "_row", "last_row"
    )
    bound_exprs = [
        "if(split = _split, _row, low)",
        "if(split = last_split, last_row, high)",
    ]
    split_bounds = splits.selectExpr(
        "_file", "_split AS split", "first_row AS low", "last_row AS high"
    )
    cross_split_spans = (
        records.filter("last_split != _split")
        .join(split_bounds, "_file")
        .filter("split BETWEEN _split AND last_split")
        .selectExpr("_row", *bound_exprs)
    )
    spans = (
        single_split_spans.union(cross_split_spans)
        .toDF("owner", "low", "high")
        .filter("low <= high")
    )
    return spans.select("owner", explode(sequence("low", "high")).alias("_row"))
