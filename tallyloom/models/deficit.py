"""Predict, at the start of a month, the risk that an account's expenses will exceed its income.

The model is a logistic regression on account history and month of year. Every feature window ends
at the previous month to prevent target leakage.
"""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    log,
    stddev_pop,
    tanh,
    try_divide,
)

from tallyloom.functions.months import month_key
from tallyloom.operators.accounts import aggregate_account_months
from tallyloom.sources.scratch import materialize

_RECENT_MONTHS = 6
_REGULARISATION = 0.002
# Floating-point sums depend on row order. Rounding the weights keeps predictions deterministic.
_WEIGHT_DIGITS = 6


def deficit_risk(facts: DataFrame, cutoff: date, min_months: int = 3) -> DataFrame:
    """Train on the months before `cutoff` and predict `risk` for each remaining active month."""
    account_months = materialize(
        _with_features(aggregate_account_months(facts), min_months)
    )
    is_train = col("month") < cutoff.replace(day=1)
    risk = _fit(account_months.filter(is_train))
    return account_months.filter(~is_train).select(
        "account_id",
        month_key("month").alias("month"),
        "is_deficit",
        risk.alias("risk"),
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of the predicted risks, or None unless both classes are present."""
    if not _has_both_classes(predictions):
        return None
    scored = predictions.select("risk", col("is_deficit").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        scored
    )


def _with_features(account_months: DataFrame, min_months: int) -> DataFrame:
    account_window = Window.partitionBy("account_id").orderBy("month")
    history_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = account_window.rowsBetween(-_RECENT_MONTHS, -1)
    income = col("income").cast("double")
    expenses = col("expenses").cast("double")
    # Ranges from -1 (no expenses) to 1 (no income), independent of account size.
    net_spend_ratio = coalesce(
        try_divide(expenses - income, expenses + income), lit(0.0)
    )
    deficit_rate = (count_if("is_deficit").over(history_window) + 0.5) / (
        count("*").over(history_window) + 1
    )
    mean_net_spend_ratio = avg("strain").over(history_window)
    features = array(
        log(deficit_rate / (1 - deficit_rate)),
        avg(col("is_deficit").cast("double")).over(recent_window),
        mean_net_spend_ratio,
        avg("strain").over(recent_window),
        tanh(
            mean_net_spend_ratio
            / (stddev_pop("strain").over(history_window) + 0.05)
            / 2
        ),
        *[expr(f"double(month(month) = {month})") for month in range(1, 13)],
    )
    return (
        account_months.withColumns(
            {"is_deficit": col("expenses") > col("income"), "strain": net_spend_ratio}
        )
        .withColumns(
            {
                "earlier": count("*").over(history_window),
                "own_rate": deficit_rate,
                "features": features,
            }
        )
        .filter(col("earlier") >= min_months)
        .select("account_id", "month", "is_deficit", "own_rate", "features")
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return the predicted risk as a column expression.

    Falls back to the account's historical deficit rate unless both classes are present.
    """
    if not _has_both_classes(train_df):
        return col("own_rate")
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARISATION, tol=1e-4
    )
    label = col("is_deficit").cast("double").alias("label")
    model = regression.fit(
        train_df.select(array_to_vector("features").alias("features"), label)
    )
    weights = model.coefficients.toArray().round(_WEIGHT_DIGITS)
    terms = " + ".join(f"features[{i}] * {weight}D" for i, weight in enumerate(weights))
    return 1 / (1 + exp(-(expr(terms) + round(model.intercept, _WEIGHT_DIGITS))))


def _has_both_classes(df: DataFrame) -> bool:
    return bool(df.agg(F.min("is_deficit") != F.max("is_deficit")).first()[0])
