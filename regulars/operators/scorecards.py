"""Scorecards: labelled customer-segment pairs pivoted to one wide row per segment and week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.money import sum_or_zero
from regulars.functions.weeks import Weeks
from regulars.operators.labels import (
    BUYER_LABELS,
    LAPSE_LABELS,
    LOOKBACK_MEASURES,
    label_buyers,
    label_non_null_pairs,
    label_lapsed,
)
from regulars.operators.orders import MEASURES
from regulars.settings import DEFAULT_RULES, Rules


def build_label_scorecard(
    labelled_pairs: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Aggregate by `keys` into non-null `customers`, `<label>_customers` and `<label>_<measure>`.

    `labelled_pairs` must be unique by customer and `keys`, so no distinct count is needed.
    Rows with a different label contribute 0, so a sum is null only if every row in the group
    has that label and a null measure.
    """
    has_label = {label: F.col("label") == label for label in labels}
    return labelled_pairs.groupBy(*keys).agg(
        F.count("customer_id").alias("customers"),
        *[F.count_if(has_label[label]).alias(f"{label}_customers") for label in labels],
        *[
            F.sum(F.when(has_label[label], F.col(measure)).otherwise(0)).alias(
                f"{label}_{measure}"
            )
            for measure in measures
            for label in labels
        ],
    )


def build_lifecycle_scorecard(
    activity: DataFrame,
    markers: DataFrame,
    weeks: Weeks,
    segment: str = "brand",
    rules: Rules = DEFAULT_RULES,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate new, active, resurrected and unseen buyers and their orders by segment and week."""
    buyers = label_buyers(activity, markers, weeks, segment, rules, extra_keys)
    return build_label_scorecard(buyers, [*extra_keys, segment, "week"], BUYER_LABELS)


def build_lapse_scorecard(
    activity: DataFrame,
    weeks: Weeks,
    segment: str = "brand",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate pending and churned customers and their lookback orders by segment and week."""
    lapsed = label_lapsed(activity, weeks, segment, rules)
    lapsed_with_measures = lapsed.withColumnsRenamed(
        dict(zip(LOOKBACK_MEASURES, MEASURES, strict=True))
    )
    return build_label_scorecard(lapsed_with_measures, [segment, "week"], LAPSE_LABELS)


def build_combined_scorecard(
    activity: DataFrame,
    markers: DataFrame,
    weeks: Weeks,
    segment: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one scorecard of customer and order counts for both the lifecycle and lapse labels."""
    labelled_pairs = label_non_null_pairs(activity, markers, weeks, segment, rules)
    labels = BUYER_LABELS + LAPSE_LABELS
    return build_label_scorecard(
        labelled_pairs, [segment, "week"], labels, ["orders"]
    ).drop("customers")


def control_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Compute weekly row counts and measure totals of a fact or scorecard, summed across labels."""
    measure_totals = [
        sum(sum_or_zero(column) for column in df.columns if column.endswith(m)).alias(m)
        for m in MEASURES
    ]
    return df.groupBy(F.lit(table_name).alias("table_name"), "week").agg(
        F.count("*").alias("row_count"), *measure_totals
    )
