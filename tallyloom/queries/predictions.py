"""Queries that fit a model to the stored facts.

Predictive queries write their evaluation metrics to the `model_scores` table in `output`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.models import anomalies, classifier, deficit, forecast, seasons, segments
from tallyloom.plans.staging import import_tables
from tallyloom.queries import inputs
from tallyloom.sources.scratch import materialize

# Default train/test split dates: models train on earlier data and are evaluated on the rest.
TRAINING_CUTOFF = date(2024, 7, 1)
FIRST_FORECAST_MONTH = date(2024, 10, 1)


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seasonal spending factors for each category."""
    return seasons.fit_seasonal_factors(inputs.facts(spark, data_dir))


def account_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster accounts into five segments by spending mix and export the centroids."""
    segmentation = segments.segment_accounts(
        *inputs.read_facts_and_categories(spark, data_dir)
    )
    inputs.export_report(segmentation.centres, output, "segment_centres")
    return segmentation.accounts


def category_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict categories for recent and uncategorised facts, and save the model as a table."""
    labelled = classifier.with_labels(
        *inputs.read_facts_and_categories(spark, data_dir)
    )
    train_df, scoring_df = classifier.split_by_date(labelled, cutoff)
    model = {classifier.CATEGORY_RULES: classifier.train_rules(train_df)}
    warehouse = inputs.get_output_warehouse(spark, output)
    rules = import_tables(warehouse, model).read(classifier.CATEGORY_RULES)
    predictions = materialize(
        classifier.suggest_categories(scoring_df, rules, "actual_category")
    )
    inputs.save_model_scores(
        warehouse, "category_classifier", accuracy=classifier.accuracy(predictions)
    )
    return predictions


def expense_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_FORECAST_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Return a three-month expense forecast for each account, alongside the actuals."""
    forecasts = materialize(
        forecast.forecast_expenses(inputs.facts(spark, data_dir), first_month)
    )
    errors = forecast.mean_absolute_errors(forecasts)
    inputs.save_model_scores(
        inputs.get_output_warehouse(spark, output),
        "expense_forecast",
        mean_absolute_error=errors.forecast,
        baseline_mean_absolute_error=errors.baseline,
    )
    return forecasts


def deficit_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Return the predicted deficit probability and actual outcome per account and month."""
    predictions = deficit.deficit_risk(inputs.facts(spark, data_dir), cutoff)
    auc = deficit.area_under_roc(predictions)
    inputs.save_model_scores(
        inputs.get_output_warehouse(spark, output), "deficit_risk", area_under_roc=auc
    )
    return predictions


def expense_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions by anomaly score within each account."""
    return anomalies.score_anomalies(*inputs.read_facts_and_categories(spark, data_dir))
