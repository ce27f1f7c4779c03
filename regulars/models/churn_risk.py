"""Churn probability for each brand's recent customers, using logistic regression."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.models.snapshots import (
    WEIGHT_SCALE,
    ForecastWindow,
    decay_weight,
    in_last_days,
    in_horizon,
    build_snapshots,
)
from regulars.operators.joins import join_totals
from regulars.operators.orders import PAIR_KEYS
from regulars.sources.scratch import materialize


def predict_churn_risk(orders: DataFrame, window: ForecastWindow) -> DataFrame:
    """Return `churn_probability` and the actual `churned` label per recent customer-brand pair."""
    examples = materialize(_build_features(orders, window))
    probability = _fit_probability_expr(examples.filter("is_training"))
    return examples.filter(~F.col("is_training")).select(
        *PAIR_KEYS, "churned", probability.alias("churn_probability")
    )


def _build_features(orders: DataFrame, window: ForecastWindow) -> DataFrame:
    """Build recency and frequency features per customer-brand pair and per customer overall."""
    count_exprs = {
        "latest_orders": F.count_if(in_last_days(window.recent_days // 2)),
        "recent_orders": F.count_if(in_last_days(window.recent_days)),
        "all_orders": F.sum(decay_weight(window.recent_days)) / WEIGHT_SCALE,
    }
    pair_features = materialize(
        build_snapshots(orders, window)
        .groupBy("is_training", *PAIR_KEYS)
        .agg(
            (F.count_if(in_horizon()) == 0).alias("churned"),
            F.min(F.when(~in_horizon(), F.col("age"))).alias("recency"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
        .filter(F.col("all_orders") > 0)
    )
    customer_features = pair_features.groupBy("is_training", "customer_id").agg(
        F.min("recency").alias("customer_recency"),
        F.count_if(F.col("recent_orders") > 0).alias("customer_brands"),
        *[F.sum(name).alias(f"customer_{name}") for name in count_exprs],
    )
    recent_pairs = pair_features.filter(F.col("recent_orders") > 0)
    return join_totals(recent_pairs, customer_features, ["is_training", "customer_id"])


def _fit_probability_expr(training: DataFrame) -> Column:
    """Fit the model and return the churn probability as a column expression.

    Falls back to the smoothed base rate if either class is missing from the training data.
    """
    total, churned = training.agg(F.count("*"), F.count_if("churned")).first()
    if churned in (0, total):
        return F.lit((churned + 1) / (total + 2))

    features = [
        F.log1p(c) for c in training.drop("is_training", *PAIR_KEYS, "churned").columns
    ]
    # A standard normal prior on each weight keeps the fit finite on very small training sets.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=1 / total, tol=1e-4
    ).fit(
        training.select(
            F.col("churned").cast("double").alias("label"),
            array_to_vector(F.array(*features)).alias("features"),
        )
    )
    # Round away floating-point noise from task summation order, so that reruns match exactly.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(f * w for f, w in zip(features, weights, strict=True))
    return 1 / (1 + F.exp(-log_odds))
