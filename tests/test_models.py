"""Tests for model accuracy on held-out facts and for data leakage from the holdout set."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyloom.models import anomalies, classifier, deficit, forecast, segments
from tallyloom.queries import inputs, predictions
from tallyloom.queries.catalog import inline_subqueries
from tallyloom.queries.predictions import FIRST_FORECAST_MONTH, TRAINING_CUTOFF
from tests.support import (
    assert_same_rows,
    categories,
    connect_duckdb,
    facts,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def large(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def small(spark, data_root):
    return inputs.read_facts_and_categories(spark, str(data_root / "sf0.01"))


def triple_debits_from(facts_df, start_date):
    """Return the facts with debit amounts tripled on or after the start date."""
    should_scale = (col("date_id") >= start_date) & (col("transaction_type") == "debit")
    return facts_df.withColumn(
        "amount", when(should_scale, col("amount") * 3).otherwise(col("amount"))
    )


def test_segments_have_low_inertia_and_are_independent_of_partitioning(small):
    facts_df, dim_category = small
    result = segments.segment_accounts(facts_df, dim_category)
    members = result.accounts.join(
        segments.build_spending_profiles(*small), "account_id"
    ).collect()
    profiles = np.array([member.profile for member in members])
    labels = np.array([member.segment for member in members])
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(members)), labels]
    assert profiles.sum(axis=1) == pytest.approx(1)
    assert np.array(collect_sorted_tuples(result.centres))[:, 2:] == pytest.approx(
        centroids
    )
    assert [member.distance for member in members] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.55 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    repartitioned_df = segments.segment_accounts(
        facts_df.repartition(5), dim_category
    ).accounts
    assert collect_sorted_tuples(
        repartitioned_df, "account_id", "segment"
    ) == collect_sorted_tuples(result.accounts, "account_id", "segment")


def test_fewer_profiles_than_segments(spark):
    facts_df = facts(spark, {}, {"account_id": 2}, {"account_id": 3, "amount": 0})
    accounts_df = segments.segment_accounts(
        facts_df, categories(spark, "Food")
    ).accounts
    assert collect_sorted_tuples(accounts_df) == [(1, 10, 0, 0), (2, 10, 0, 0)]


def test_classifier_is_accurate_and_saved_model_scores_new_facts(
    spark, data_root, warehouse
):
    data_dir = data_root / "sf0.01"
    suggestions_df = predictions.category_classifier(
        spark, str(data_dir), warehouse.root
    )
    assert classifier.accuracy(suggestions_df) >= 0.9
    expected = connect_duckdb(data_dir).sql("""
        SELECT transaction_id, category_name
        FROM fact_transactions LEFT JOIN dim_category USING (category_id)
        WHERE category_name IS NULL OR date_id >= '2024-07-01'
    """)
    assert_same_rows(
        collect_sorted_tuples(suggestions_df, "transaction_id", "actual_category"),
        expected.fetchall(),
    )

    null_features = {"description": None, "amount": None}
    rules_df = warehouse.read(classifier.CATEGORY_RULES)
    first, second = collect_sorted_tuples(
        classifier.suggest_categories(
            facts(spark, null_features, null_features), rules_df
        )
    )
    assert first[1:] == second[1:] and first[1] is not None and 0 < first[2] < 1


def test_holdout_labels_do_not_leak_into_classifier(spark):
    holdout_row = {"date_id": TRAINING_CUTOFF, "category_id": 2}
    facts_df = facts(
        spark,
        {},
        holdout_row,
        holdout_row,
        {**holdout_row, "description": None, "transaction_type": "credit"},
    )
    labelled_df = classifier.with_labels(facts_df, categories(spark, "Food", "Rent"))
    train_df, holdout_df = classifier.split_by_date(labelled_df, TRAINING_CUTOFF)
    suggestions_df = classifier.suggest_categories(
        holdout_df, classifier.train_rules(train_df)
    )
    assert collect_sorted_tuples(
        suggestions_df, "transaction_id", "predicted_category"
    ) == [(n, "Food") for n in (2, 3, 4)]


def test_forecast_outperforms_historical_mean_baseline(spark, large):
    forecasts_df = predictions.expense_forecast(spark, str(large))
    errors = forecast.mean_absolute_errors(forecasts_df)
    assert errors.forecast <= 0.95 * errors.baseline
    sql = """
        WITH months AS (SELECT * FROM $account_months WHERE transactions > 0), history AS (
            SELECT account_id, unnest(['2024-10', '2024-11', '2024-12']) AS month,
                   avg(expenses) AS baseline
            FROM months WHERE months.month < '2024-10' GROUP BY account_id HAVING count(*) >= 6
        )
        SELECT account_id, month, expenses, baseline
        FROM history LEFT JOIN months USING (account_id, month)
    """
    assert_same_rows(
        collect_sorted_tuples(forecasts_df.drop("forecast")),
        connect_duckdb(large).sql(inline_subqueries(sql)).fetchall(),
    )


def test_future_facts_do_not_leak_into_forecast(small):
    original, perturbed = (
        collect_sorted_tuples(
            forecast.forecast_expenses(facts_df, FIRST_FORECAST_MONTH).drop("actual")
        )
        for facts_df in (small[0], triple_debits_from(small[0], FIRST_FORECAST_MONTH))
    )
    assert_same_rows(perturbed, original)


def test_forecast_is_zero_for_account_without_debits(spark):
    credit_rows = [
        {"date_id": date(2024, month, 1), "transaction_type": "credit"}
        for month in range(1, 7)
    ]
    forecasts_df = forecast.forecast_expenses(
        facts(spark, *credit_rows), FIRST_FORECAST_MONTH
    )
    assert collect_sorted_tuples(forecasts_df, "forecast") == [(0,)] * 3


def test_deficit_risk_meets_auc_threshold(spark, large):
    risks_df = predictions.deficit_risk(spark, str(large))
    assert deficit.area_under_roc(risks_df) >= 0.8
    assert risks_df.filter("risk IS NULL OR risk NOT BETWEEN 0 AND 1").isEmpty()
    sql = """
        SELECT account_id, month, expenses > income FROM $account_months WHERE transactions > 0
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY month) > 3
            AND month >= '2024-07'
    """
    assert_same_rows(
        collect_sorted_tuples(risks_df.drop("risk")),
        connect_duckdb(large).sql(inline_subqueries(sql)).fetchall(),
    )


def test_target_month_facts_do_not_leak_into_deficit_risk(small):
    original, perturbed = (
        collect_sorted_tuples(
            deficit.deficit_risk(facts_df, TRAINING_CUTOFF)
            .filter("month <= '2024-09'")
            .drop("is_deficit")
        )
        for facts_df in (small[0], triple_debits_from(small[0], date(2024, 9, 1)))
    )
    assert perturbed == original


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    months = [date(year, month, 1) for year in (2022, 2023) for month in range(1, 13)]
    rent = {"description": "Flat Lettings", "category_id": 2, "amount": 9000}
    subscription = {"description": "Tunes Monthly", "category_id": 3, "amount": 199}
    normal_rows = [{**rent, "date_id": day} for day in months] + [
        {**subscription, "date_id": d.replace(day=9)} for d in months
    ]
    normal_rows += [
        {"date_id": months[0] + timedelta(days=5 * n), "amount": 700 + n * 37 % 600}
        for n in range(140)
    ]
    anomalous_rows = [
        {**subscription, "date_id": "2023-05-09", "amount": 1000},
        {**rent, "date_id": "2023-05-16"},
        {"description": "Never Seen Before", "date_id": "2023-05-20", "amount": 1000},
    ]
    scores_df = anomalies.score_anomalies(
        facts(spark, *anomalous_rows, *normal_rows),
        categories(spark, "Food", "Rent", "Fun"),
    )
    top_anomalies_df = scores_df.filter("place <= 3")
    assert collect_sorted_tuples(top_anomalies_df, "transaction_id", "main_reason") == [
        (1, "amount"),
        (2, "timing"),
        (3, "payee"),
    ]


def test_overcharges_injected_into_sample_data_rank_in_account_top_ten(spark, large):
    facts_df, dim_category = inputs.read_facts_and_categories(spark, str(large))
    amount = col("amount")
    is_injected = (col("transaction_id") % 700 == 0) & (amount > 0)
    inflated_df = facts_df.withColumn(
        "amount", when(is_injected, amount * 30).otherwise(amount)
    )
    ranks = collect_sorted_tuples(
        anomalies.score_anomalies(inflated_df, dim_category).filter(is_injected),
        "place",
    )
    assert (np.array(ranks) <= 10).mean() >= 0.8


def test_every_edge_case_fact_has_finite_anomaly_score(spark, odd_dir):
    scores = [
        row.score
        for row in predictions.expense_anomaly_scores(spark, str(odd_dir)).collect()
    ]
    assert len(scores) == inputs.facts(spark, str(odd_dir)).count()
    assert np.isfinite(scores).all() and min(scores) >= 0
