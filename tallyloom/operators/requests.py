"""Batch evaluation of dashboard requests, each with its own account, date range and filters.

Joining requests directly to facts would fan out every request for a high-volume account, or for
all accounts, to one row per matching fact. Instead, the facts are aggregated or ranked once. Each
distinct query then looks up a number of rows bounded by the calendar, not by the fact count, and
its result is joined back to all requests that share that query.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dayofmonth,
    explode,
    inline,
    isnotnull,
    isnull,
    last_day,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tallyloom.functions.money import (
    credited,
    debited,
    is_credit,
    is_debit,
    sum_known_amounts,
    safe_divide,
)
from tallyloom.functions.months import month_key, month_label, month_start
from tallyloom.operators.categories import EXPENSE
from tallyloom.operators.filters import ALL, DIRECTIONS
from tallyloom.operators.skew import lookup_join
from tallyloom.sources.scratch import materialize

_SCOPE_KEYS = ["all_accounts", "account_id"]
_DATE_RANGE_KEYS = ["start_date", "end_date"]
_QUERY_KEYS = [*_SCOPE_KEYS, *_DATE_RANGE_KEYS]
# A listing is the set of facts that match one combination of filters, ordered newest first.
_LISTING_KEYS = [*_SCOPE_KEYS, "list_category", "direction"]
_CELL_KEYS = ["date_id", "category_id", "transaction_type"]
_DISPLAY_COLUMNS = [
    "transaction_id",
    "date_id",
    "description",
    "category_name",
    "amount",
    "transaction_type",
]


def request_kpis(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the KPIs for each request, with a status of ok, empty or invalid_range."""
    normalized = _normalize_requests(requests)
    kpis = _aggregate_cash_flow(normalized, _build_cash_flow_cells(facts))
    is_invalid = col("start_date") > col("end_date")
    status = (
        when(is_invalid, "invalid_range").when(isnull("txns"), "empty").otherwise("ok")
    )
    return _join_results_to_requests(normalized, kpis, _QUERY_KEYS, "left").select(
        "request_id",
        status.alias("status"),
        "income",
        "expenses",
        (col("income") - col("expenses")).alias("savings"),
        when(is_invalid, None).otherwise(coalesce("txns", lit(0))).alias("txns"),
    )


def request_hints(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Build a hint for each request whose date range has no transactions or no income.

    The hint gives the first and last dates with data for the request's account, and the day of the
    month with the highest total income, so that the user can choose a better range.
    """
    normalized = _normalize_requests(requests)
    cells = _build_cash_flow_cells(facts)
    hint = when(isnull("txns"), "no_transactions").when(col("income") == 0, "no_income")
    query_totals = _get_distinct_queries(normalized, _QUERY_KEYS).join(
        _aggregate_cash_flow(normalized, cells), _QUERY_KEYS, "left"
    )
    hints = materialize(query_totals.select(*_QUERY_KEYS, hint.alias("hint")).dropna())
    enriched_hints = lookup_join(
        hints,
        _compute_date_bounds_and_paydays(cells),
        _SCOPE_KEYS,
        "left",
        spread_by=_DATE_RANGE_KEYS,
    )
    request_hints = _join_results_to_requests(normalized, enriched_hints, _QUERY_KEYS)
    return request_hints.select(
        "request_id", "hint", "first_day", "last_day", "usual_payday"
    )


def compute_request_monthly_summary(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute each request's income and expenses for every month with matching facts."""
    normalized = _normalize_requests(requests)
    monthly_totals = _aggregate_cash_flow(
        normalized, _build_cash_flow_cells(facts), "month"
    )
    return _join_results_to_requests(normalized, monthly_totals, _QUERY_KEYS).select(
        "request_id",
        month_key("month").alias("ym"),
        month_label("month").alias("label"),
        "income",
        "expenses",
    )


def compute_request_spending(
    requests: DataFrame, facts: DataFrame, dim_category: DataFrame
) -> DataFrame:
    """Compute each request's spending per selected category, with its share of the total.

    A null `categories` list selects the expense categories, and an empty list applies no filter.
    """
    normalized = _normalize_requests(requests)
    debits = facts.filter(is_debit() & isnotnull("category_id"))
    cells = _join_covering_cells(
        normalized,
        _build_cube_cells(debits, ["category_id"], F.sum("amount").alias("spent")),
    )
    name_window = Window.partitionBy("category_name")
    is_default = bool_or(col("category_type") == EXPENSE).over(name_window)
    category_lookup = dim_category.withColumn("is_default", is_default)
    spending = (
        lookup_join(cells, category_lookup, ["category_id"], spread_by=_QUERY_KEYS)
        .groupBy(*_QUERY_KEYS, "category_name", "is_default")
        .agg(sum_known_amounts("spent").alias("total_spent"))
    )
    selection = col("categories")
    is_selected = (size(selection) == 0) | array_contains(
        selection, col("category_name")
    )
    request_total = F.sum("total_spent").over(Window.partitionBy("request_id"))
    return (
        _join_results_to_requests(normalized, spending, _QUERY_KEYS)
        .filter(when(selection.isNull(), col("is_default")).otherwise(is_selected))
        .select("request_id", "category_name", "total_spent")
        .withColumn("share", safe_divide("total_spent", request_total))
    )


def request_listing_page(
    requests: DataFrame, facts: DataFrame, dim_category: DataFrame, page_size: int = 20
) -> DataFrame:
    """Return the first page of each request's statement, with the total count of matching facts.

    Daily counts give the match count and the few days that the page spans. A page includes at most
    `page_size` facts per day, so the facts are ranked once and looked up only for those days.
    """
    direction = when(col("direction").isin(*DIRECTIONS), col("direction")).otherwise(
        ALL
    )
    normalized = _normalize_requests(requests).withColumn("direction", direction)
    normalized = normalized.fillna({"list_category": ALL})
    queries = materialize(
        _get_distinct_queries(normalized, [*_LISTING_KEYS, *_DATE_RANGE_KEYS])
    )
    scoped = facts.withColumn("all_accounts", explode(lit([False, True])))
    scoped = scoped.withColumns(_scope_columns(col("all_accounts"))).filter(
        isnotnull("category_id")
    )
    counts = materialize(
        scoped.groupBy(*_SCOPE_KEYS, *_CELL_KEYS).agg(count("*").alias("facts"))
    )
    category_lookup = dim_category.select("category_id", "category_name")
    cells = lookup_join(
        counts,
        category_lookup,
        ["category_id"],
        spread_by=["account_id", "date_id"],
        read_often=True,
    )
    page_days = materialize(_find_page_days(queries, cells, page_size))

    day_keys = [*_LISTING_KEYS, "date_id"]
    page_cells = (
        page_days.select(*day_keys)
        .distinct()
        .join(cells, [*_SCOPE_KEYS, "date_id"])
        .filter(_matches_listing_filters())
    )
    candidates = _top_n_by_id(scoped, [*_SCOPE_KEYS, *_CELL_KEYS], page_size).join(
        page_cells, [*_SCOPE_KEYS, *_CELL_KEYS]
    )
    entries = _top_n_by_id(
        candidates.select(*_LISTING_KEYS, *_DISPLAY_COLUMNS), day_keys, page_size
    )
    pages = (
        lookup_join(page_days, entries, day_keys, spread_by=_DATE_RANGE_KEYS)
        .withColumn("row_no", col("newer") + col("nth"))
        .filter(col("row_no") <= page_size)
    )
    results = _join_results_to_requests(
        normalized, pages, [*_LISTING_KEYS, *_DATE_RANGE_KEYS]
    )
    return results.select("request_id", "row_no", "match_count", *_DISPLAY_COLUMNS)


def _scope_columns(all_accounts: Column) -> dict[str, Column]:
    """Encode the account scope as two non-null join keys."""
    account_id = when(all_accounts, 0).otherwise(col("account_id"))
    return {"all_accounts": all_accounts, "account_id": account_id}


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Add the scope keys and replace null date bounds with the minimum and maximum dates."""
    return requests.withColumns(
        {
            **_scope_columns(isnull("account_id")),
            "start_date": coalesce("start_date", lit("0001-01-01").cast("date")),
            "end_date": coalesce("end_date", lit("9999-12-31").cast("date")),
        }
    )


def _get_distinct_queries(requests: DataFrame, query_keys: Sequence[str]) -> DataFrame:
    return (
        requests.filter(col("start_date") <= col("end_date"))
        .select(*query_keys)
        .distinct()
    )


def _join_results_to_requests(
    requests: DataFrame,
    results: DataFrame,
    query_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    return lookup_join(requests, results, query_keys, how, spread_by=["request_id"])


def _build_cube_cells(
    facts: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Materialize daily and monthly aggregates, both per account and across all accounts."""
    dated = facts.filter(isnotnull("date_id")).withColumn("month", month_start())
    grouping_sets = [
        [*account_cols, "month", *day_cols, *group_cols]
        for account_cols in (["account_id"], [])
        for day_cols in (["date_id"], [])
    ]
    return materialize(
        dated.groupingSets(grouping_sets, "account_id", "month", "date_id", *group_cols)
        .agg(*aggregates)
        .withColumns(
            {**_scope_columns(isnull("account_id")), "whole_month": isnull("date_id")}
        )
    )


def _build_cash_flow_cells(facts: DataFrame) -> DataFrame:
    income = F.sum(credited()).alias("income")
    expenses = F.sum(debited()).alias("expenses")
    return _build_cube_cells(facts, [], income, expenses, count("*").alias("txns"))


def _join_covering_cells(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each distinct query to the cube cells that cover exactly its facts.

    Months fully inside the date range use monthly cells; partial months use daily cells.
    """
    start = col("start_date")
    end = col("end_date")
    months = (
        cells.filter("all_accounts AND whole_month").agg(collect_set("month")).scalar()
    )
    overlapping_months = F.filter(
        "months", lambda month: month.between(month_start(start), end)
    )
    query_months = (
        _get_distinct_queries(requests, _QUERY_KEYS)
        .withColumn("months", months)
        .select(*_QUERY_KEYS, explode(overlapping_months).alias("month"))
        .withColumn("whole_month", (start <= col("month")) & (last_day("month") <= end))
    )
    joined = lookup_join(
        query_months,
        cells,
        [*_SCOPE_KEYS, "month", "whole_month"],
        spread_by=_DATE_RANGE_KEYS,
    )
    return joined.filter(col("whole_month") | col("date_id").between(start, end))


def _aggregate_cash_flow(
    requests: DataFrame, cells: DataFrame, *group_cols: str
) -> DataFrame:
    grouped = _join_covering_cells(requests, cells).groupBy(*_QUERY_KEYS, *group_cols)
    return grouped.agg(
        sum_known_amounts("income").alias("income"),
        sum_known_amounts("expenses").alias("expenses"),
        F.sum("txns").alias("txns"),
    )


def _compute_date_bounds_and_paydays(cells: DataFrame) -> DataFrame:
    day = col("day_of_month")
    income = col("income")
    top_income_day = min_by(day, when(income > 0, struct(-income, day)))
    return (
        cells.filter("NOT whole_month")
        .groupBy(*_SCOPE_KEYS, dayofmonth("date_id").alias("day_of_month"))
        .agg(
            F.min("date_id").alias("first_day"),
            F.max("date_id").alias("last_day"),
            F.sum("income").alias("income"),
        )
        .groupBy(*_SCOPE_KEYS)
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            top_income_day.alias("usual_payday"),
        )
    )


def _matches_listing_filters() -> Column:
    """Return a predicate for cells that match a listing's category and direction filters."""
    cell_direction = when(is_credit(), "Income").otherwise("Expenses")
    in_category = col("list_category").isin(ALL, col("category_name"))
    return in_category & col("direction").isin(ALL, cell_direction)


def _find_page_days(queries: DataFrame, cells: DataFrame, page_size: int) -> DataFrame:
    """Return the days on each query's page, with `match_count` and the count of `newer` facts.

    A listing's daily counts are collected into one array, whose size is bounded by the calendar.
    """
    listings = queries.groupBy(*_SCOPE_KEYS).agg(
        collect_set(struct("list_category", "direction")).alias("listings")
    )
    daily_counts = (
        lookup_join(cells, listings, _SCOPE_KEYS, spread_by=_CELL_KEYS)
        .select("*", inline("listings"))
        .filter(_matches_listing_filters())
        .groupBy(*_LISTING_KEYS, "date_id")
        .agg(F.sum("facts").alias("facts"))
        .groupBy(*_LISTING_KEYS)
        .agg(sort_array(collect_list(struct("date_id", "facts")), False).alias("days"))
    )

    def sum_fact_counts(days: Column) -> Column:
        return aggregate(
            days, lit(0).cast("bigint"), lambda acc, day: acc + day["facts"]
        )

    days_in_range = F.filter(
        "days", lambda day: day["date_id"].between(*map(col, _DATE_RANGE_KEYS))
    )
    return (
        lookup_join(queries, daily_counts, _LISTING_KEYS, spread_by=_DATE_RANGE_KEYS)
        .withColumn("days", explode(array(days_in_range)))
        .withColumn("match_count", sum_fact_counts(col("days")))
        .withColumn("days", F.slice("days", 1, page_size))
        .select("*", posexplode("days.date_id").alias("place", "date_id"))
        .withColumn("newer", sum_fact_counts(F.slice("days", 1, col("place"))))
        .filter(col("newer") < page_size)
        .select(
            *_LISTING_KEYS,
            *_DATE_RANGE_KEYS,
            "match_count",
            "date_id",
            col("newer").cast("int")
        )
    )


def _top_n_by_id(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Keep the first `n` rows per key by id. Spark limits before the shuffle, which reduces skew."""
    window = Window.partitionBy(*keys).orderBy("transaction_id")
    return df.withColumn("nth", row_number().over(window)).filter(col("nth") <= n)
