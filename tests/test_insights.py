"""Tests for payee analysis, outliers and estimates. Misspelt names are synthetic test data."""

import random
import re
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from fractions import Fraction
from statistics import mean, pvariance

import pytest

from tallyloom.operators import estimates, outliers, payees, spellings
from tallyloom.queries import insights
from tallyloom.queries.catalog import inline_subqueries
from tests import brute_force
from tests.support import (
    large_scale_session,
    categories,
    connect_duckdb,
    facts,
    get_executed_plan,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def tables(data_root):
    return data_root / "sf0.1"


def run_duckdb_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(inline_subqueries(sql)).fetchall()


def test_payee_clusters_match_brute_force(spark):
    rng = random.Random(4)
    names = [
        "".join(rng.choices("ab\N{BALLOON}", (5, 5, 1), k=rng.randint(7, 10)))
        for _ in range(400)
    ]
    names += [
        "x" * length + suffix
        for length in (62, 63, 64, 65, 2000)
        for suffix in ("", "y")
    ]
    long_name = "".join(rng.choices("abcdef", k=20_000))
    for length, position in [
        (128, 0),
        (128, 63),
        (129, 64),
        (129, 128),
        (20_000, 141),
        (20_000, 19_999),
    ]:
        head = long_name[-length:][:position]
        tail = long_name[-length:][position:]
        names += [
            head + tail,
            head + "z" + tail,
            head + "y" + tail[1:],
            head + tail[1:],
        ]
    names += [None, "#1", "seven a", "seven b", "swap the", "swap hte", "Swap  The #2"]
    facts_df = facts(
        large_scale_session(spark), *[{"description": name} for name in names]
    )
    assert collect_sorted_tuples(
        spellings.cluster_payees(facts_df)
    ) == brute_force.payee_clusters(names)


def test_payee_clusters_match_brute_force_on_sample_data(spark, data_root):
    rows = run_duckdb_query(
        data_root / "sf0.01", "SELECT description FROM fact_transactions"
    )
    descriptions = [description for (description,) in rows]
    clusters_df = insights.payee_clusters(spark, str(data_root / "sf0.01"))
    assert collect_sorted_tuples(clusters_df) == brute_force.payee_clusters(
        descriptions
    )


def test_spending_is_aggregated_by_canonical_payee(spark, odd_dir):
    rows = run_duckdb_query(
        odd_dir, "SELECT description, transaction_type, amount FROM fact_transactions"
    )
    canonical_names = {
        row[0]: row[2] for row in brute_force.payee_clusters([row[0] for row in rows])
    }
    debits_by_payee = {}
    for description, transaction_type, amount in rows:
        if transaction_type == "debit" and (name := brute_force.payee(description)):
            debits_by_payee.setdefault(canonical_names[name], []).append(
                (name, amount or 0)
            )
    expected = sorted(
        (payee, len(dict(debits)), len(debits), sum(amount for _, amount in debits))
        for payee, debits in debits_by_payee.items()
    )
    assert max(row[1] for row in expected) > 1
    assert (
        collect_sorted_tuples(insights.merged_payee_spending(spark, str(odd_dir)))
        == expected
    )


def test_baseline_spend_matches_iterative_sigma_clipping(spark):
    rng = random.Random(6)
    groups = [
        [int(rng.paretovariate(0.7)) % 10**9 for _ in range(rng.randint(1, 120))]
        for _ in range(60)
    ]
    boundary_group = [0] * 9 + [9_999_999_999]
    groups += [
        boundary_group,
        [0, *boundary_group],
        [5] * 30,
        [1] * 20 + [4**n for n in range(16)],
    ]

    def sigma_clip(amounts):
        exact_amounts = [Fraction(amount) for amount in amounts]
        average = mean(exact_amounts)
        variance = pvariance(exact_amounts)
        inliers = [
            a for a in amounts if a <= average or (a - average) ** 2 <= 9 * variance
        ]
        return amounts if inliers == amounts else sigma_clip(inliers)

    rows = [
        {"account_id": account_id, "amount": a}
        for account_id, group in enumerate(groups)
        for a in group
    ]
    result_df = outliers.split_baseline_and_outlier_spend(
        facts(large_scale_session(spark), *rows)
    )
    assert collect_sorted_tuples(
        result_df, "account_id", "usual_debits", "one_off_total"
    ) == [
        (account_id, len(sigma_clip(group)), sum(group) - sum(sigma_clip(group)))
        for account_id, group in enumerate(groups)
    ]


def test_top_payees_applies_partial_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(insights.top_payees(spark, odd_dir)),
    )


def test_next_due_date_is_clamped_to_month_end(spark):
    days = ["2023-10-31", "2023-11-30", "2023-12-31", "2024-01-31"]
    recurring_df = payees.find_recurring_payments(
        facts(spark, *[{"date_id": day} for day in days])
    )
    assert collect_sorted_tuples(recurring_df, "payments", "next_due") == [
        (4, date(2024, 2, 29))
    ]


def test_refund_matches_within_30_days_regardless_of_id_order(spark):
    def make_credit(day):
        return {"transaction_type": "credit", "date_id": day}

    facts_df = facts(
        spark,
        make_credit("2024-01-15"),
        {},
        {},
        make_credit("2024-02-14"),
        make_credit("2024-02-15"),
        make_credit("2024-01-14"),
    )
    assert collect_sorted_tuples(
        payees.refund_matches(facts_df), "credit_id", "debit_id", "days_after"
    ) == [
        (1, 3, 0),
        (4, 3, 30),
    ]


def test_audit_sample_selects_debit_whose_running_total_reaches_sampling_point(spark):
    facts_df = facts(
        spark,
        *[
            {"amount": amount}
            for amount in ("49999.99", "0.01", "99999.99", "200000.01")
        ],
    )
    assert collect_sorted_tuples(
        estimates.draw_audit_sample(facts_df), "transaction_id", "hits"
    ) == [(2, 1), (4, 3)]


def test_approx_quantiles_are_within_rank_error(spark, tables):
    sql = "SELECT (category_name, year(date_id)), list(amount ORDER BY amount) FROM $named_debits"
    amounts_by_group = dict(
        run_duckdb_query(tables, f"{sql} WHERE amount IS NOT NULL GROUP BY ALL")
    )
    actual = collect_sorted_tuples(
        insights.approx_expense_quantiles(spark, str(tables))
    )
    assert {row[:2]: row[2] for row in actual} == {
        key: len(amounts) for key, amounts in amounts_by_group.items()
    }
    for category, year, n, *quantiles in actual:
        amounts = amounts_by_group[category, year]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (probability + 0.002) * n + 1
            assert bisect_right(amounts, estimate) >= (probability - 0.002) * n - 1


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    count_exprs = "count(*), count(DISTINCT account_id), count(DISTINCT payee)"
    periods_sql = "SELECT *, unnest([ym, ym[:4], 'all']) AS period FROM $facts"
    expected = run_duckdb_query(
        tables,
        f"SELECT period, {count_exprs} FROM ({periods_sql}) GROUP BY ALL ORDER BY ALL",
    )
    actual = collect_sorted_tuples(
        insights.approx_active_accounts(spark, str(tables)).drop("level")
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for estimated, exact in zip(actual, expected):
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_frequent_payees_are_within_error_bounds_on_sample_data(spark, tables):
    sql = (
        "SELECT payee, count(*) FROM $facts "
        "WHERE transaction_type = 'debit' AND payee > '' GROUP BY ALL"
    )
    counts = dict(run_duckdb_query(tables, sql))
    total = sum(counts.values())
    actual = collect_sorted_tuples(insights.approx_frequent_payees(spark, str(tables)))
    assert {name for name, n in counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for name, estimate, total_debits in actual:
        assert total_debits == total
        assert (
            counts[name] >= 0.004 * total
            and abs(estimate - counts[name]) <= 0.001 * total
        )


def test_frequent_payees_when_cardinality_far_exceeds_sketch_size(spark):
    payee_expr = "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 256 = 1 THEN 'less' ELSE string(id) END"
    debits_df = spark.range(400_000).selectExpr(
        f"{payee_expr} AS description", "'debit' AS transaction_type"
    )
    assert collect_sorted_tuples(estimates.approx_frequent_payees(debits_df)) == [
        ("often", pytest.approx(2000, abs=400), 400_000)
    ]


def test_refunds_and_purchases_are_matched_one_to_one(spark):
    scenarios = {
        "Two and two": "DDCC",
        "Two and one": "DDC",
        "One and two": "DCC",
        "Early": "CD",
    }
    rows = [
        {
            "account_id": scenario_id,
            "category_id": scenario_id,
            "date_id": f"2024-01-{day:02}",
            "transaction_type": "debit" if type_code == "D" else "credit",
        }
        for scenario_id, type_codes in enumerate(scenarios.values(), 1)
        for day, type_code in enumerate(type_codes, 1)
    ]
    net_spending_df = payees.net_spending_by_category(
        facts(spark, *rows), categories(spark, *scenarios)
    )
    assert collect_sorted_tuples(net_spending_df) == [
        ("Early", 10, 0, 0, 10),
        ("One and two", 10, 1, 10, 0),
        ("Two and one", 20, 1, 10, 10),
        ("Two and two", 20, 2, 20, 0),
    ]


def test_refunded_debits_are_matched_in_lifo_order(spark):
    rng = random.Random(3)
    day = date(2020, 1, 1)
    rows = []
    open_debits = []
    expected = []
    for transaction_id in range(1, 301):
        day += timedelta(days=rng.choice([1, 1, 2, 9, 25]))
        rows.append(
            {"date_id": day, "transaction_type": rng.choice(["debit", "credit"])}
        )
        if rows[-1]["transaction_type"] == "debit":
            open_debits.append((day, transaction_id))
        elif open_debits and (day - open_debits[-1][0]).days <= 30:
            expected.append((open_debits.pop()[1],))
    refunded_df = payees.find_refunded_debits(facts(large_scale_session(spark), *rows))
    assert collect_sorted_tuples(refunded_df, "transaction_id") == sorted(expected)


def test_amount_at_threshold_is_not_an_outlier_in_large_group(spark):
    # One in ten amounts is the maximum value, exactly three standard deviations above the mean.
    purchases_df = spark.range(30_000_010).selectExpr(
        "id AS transaction_id",
        "1 AS account_id",
        "1 AS category_id",
        "'debit' AS transaction_type",
        "CAST(if(id % 10 = 0, 9999999999.99, 0.02) AS DECIMAL(12, 2)) AS amount",
    )
    assert collect_sorted_tuples(
        outliers.split_baseline_and_outlier_spend(purchases_df), "one_off_debits"
    ) == [(0,)]
    above_threshold_df = outliers.split_baseline_and_outlier_spend(
        purchases_df.filter("transaction_id > 0")
    )
    assert collect_sorted_tuples(above_threshold_df, "one_off_debits") == [(3_000_000,)]
