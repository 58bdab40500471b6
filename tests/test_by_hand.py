"""Small test cases with hand-calculated expected results."""

from datetime import date

import pytest

from tallyloom.models.seasons import fit_seasonal_factors
from tallyloom.operators.accounts import compute_pay_cycle_spending
from tallyloom.operators.breakdowns import rank_peer_spending
from tallyloom.operators.outliers import unusual_expenses
from tallyloom.operators.requests import request_hints
from tallyloom.schemas import REPORT_REQUESTS
from tests.support import categories, facts, make_df, collect_sorted_tuples


def make_debit(day, amount, **overrides):
    return {"date_id": f"2024-{day}", "amount": amount, **overrides}


def make_income_credit(day, amount, **overrides):
    return make_debit(
        day, amount, transaction_type="credit", **{"category_id": 2, **overrides}
    )


def test_hints_for_ranges_without_transactions_or_income(spark):
    facts_df = facts(
        spark,
        make_income_credit("01-25", 100),
        make_income_credit("02-03", 30),
        make_debit("03-10", 5),
        make_income_credit("04-07", 500, account_id=2),
    )
    request_filters = [
        (1, "2024-03-01", "2024-03-31"),
        (1, "2024-04-01", None),
        (None, None, "2023-12-31"),
        (9, None, None),
        (1, None, None),
        (1, "2024-05-01", "2024-04-01"),
    ]
    requests = [
        dict(zip(REPORT_REQUESTS.columns, (n, *row)))
        for n, row in enumerate(request_filters)
    ]
    first_date = date(2024, 1, 25)
    last_date = date(2024, 3, 10)
    assert collect_sorted_tuples(
        request_hints(make_df(spark, REPORT_REQUESTS, requests), facts_df)
    ) == [
        (0, "no_income", first_date, last_date, 25),
        (1, "no_transactions", first_date, last_date, 25),
        (2, "no_transactions", first_date, date(2024, 4, 7), 7),
        (3, "no_transactions", None, None, None),
    ]


def test_pay_is_exhausted_only_when_spending_exceeds_it(spark):
    facts_df = facts(
        spark,
        make_debit("01-01", 999),
        make_income_credit("01-05", 100),
        make_debit("01-05", 60),
        make_debit("01-10", 40),
        make_income_credit("01-11", 500, category_id=1),
        make_debit("01-20", 1),
        make_income_credit("02-05", 100),
        make_debit("02-05", None),
    )
    assert collect_sorted_tuples(
        compute_pay_cycle_spending(facts_df, categories(spark, "Food", "Income"))
    ) == [
        (1, date(2024, 1, 5), date(2024, 2, 5), 100, 3, 101, date(2024, 1, 20)),
        (1, date(2024, 2, 5), None, 100, 1, 0, None),
    ]


def test_accounts_with_equal_spending_have_same_rank(spark):
    debits = [
        make_debit("01-01", amount, account_id=n)
        for n, amount in enumerate([10, 10, 30, 70])
    ]
    ranked_df = rank_peer_spending(facts(spark, *debits), categories(spark, "Food"))
    assert collect_sorted_tuples(
        ranked_df, "spent", "peers", "peer_median", "share_below"
    ) == [
        (10, 4, 10, 0),
        (10, 4, 10, 0),
        (30, 4, 10, 2 / 3),
        (70, 4, 10, 1),
    ]


def test_single_month_account_does_not_bias_seasonal_factors(spark):
    # The only account active in both months spends three times as much in the second.
    new_account_debit = make_debit("01-09", 50, account_id=2)
    facts_df = facts(
        spark, make_debit("01-01", 100), make_debit("02-01", 300), new_account_debit
    )
    factors = dict(
        collect_sorted_tuples(fit_seasonal_factors(facts_df), "month_of_year", "factor")
    )
    assert factors == pytest.approx({1: 0.5, 2: 1.5}, abs=1e-4)


def test_outlier_medians_include_duplicate_amounts(spark):
    amounts = [*[10] * 4, *[12] * 4, 14, 32, 33]
    outliers_df = unusual_expenses(
        facts(spark, *[{"amount": amount} for amount in amounts])
    )
    assert collect_sorted_tuples(
        outliers_df, "amount", "median_amount", "median_deviation"
    ) == [(33, 12, 2)]
