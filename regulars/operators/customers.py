"""Customer metrics: RFM scores, rolling active customers and share of wallet."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.money import to_cents, sum_or_zero
from regulars.functions.series import explode_range
from regulars.functions.weeks import Weeks
from regulars.operators.joins import join_totals
from regulars.operators.ordering import with_prefix_sum
from regulars.operators.orders import PAIR_KEYS, filter_known_customers
from regulars.operators.timelines import build_daily_timeline
from regulars.sources.scratch import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 28, 56)
NUM_QUANTILES = 5


def compute_rfm(orders: DataFrame, week: date, lookback_weeks: int) -> DataFrame:
    """Score each customer on recency, frequency and value over the lookback before `week`."""
    customers = materialize(
        filter_known_customers(orders)
        .filter(Weeks.before(week, lookback_weeks).hold("booked_on"))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(week), F.max("booked_on")).alias("recency_days"),
            F.count("*").alias("orders"),
            F.sum(to_cents("gmv_usd")).alias("value_cents"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "value_score": F.col("value_cents"),
    }
    return customers.withColumns(_quantile_scores(customers, metrics))


def _quantile_scores(rows: DataFrame, metrics: dict[str, Column]) -> dict[str, Column]:
    """Score each metric as 1 plus the number of full quintiles of `rows` with strictly lower values.

    Exact without a global sort: only the lower bound of each score is collected to the driver.
    """
    histogram = (
        rows.select([metric.alias(name) for name, metric in metrics.items()])
        .unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .agg(F.count("*").alias("rows"))
    )
    quantile_index = F.expr(f"{NUM_QUANTILES} * before DIV {max(rows.count(), 1)}")
    lower_bounds = (
        with_prefix_sum(histogram, "merit", ["value"], "rows")
        .groupBy("merit", (quantile_index + 1).alias("grade"))
        .agg(F.min("value").alias("floor"))
        .collect()
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, lower_bound in sorted(lower_bounds):
        scores[name] = F.when(metrics[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return scores


def count_rolling_active_customers(
    orders: DataFrame, weeks: Weeks, window_days: Sequence[int] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Count exact distinct customers per city and trailing window, for every day of `weeks`.

    Only a customer's latest order counts, so plain sums give distinct counts. Orders are reduced to
    a histogram by date and days until the next order (`stay`) before being exploded into days.
    """
    customer_keys = ["city_id", "customer_id"]
    capped_gap_days = F.least(
        F.datediff("next_day", "booked_on"), F.lit(max(window_days))
    )
    histogram = materialize(
        build_daily_timeline(orders.dropna(subset=customer_keys), keys=customer_keys)
        .groupBy("city_id", "booked_on", capped_gap_days.alias("stay"))
        .agg(F.count("*").alias("customers"))
    )
    exploded = histogram.withColumn(
        "age", explode_range(0, F.col("stay") - 1)
    ).withColumn("report_day", F.date_add("booked_on", "age"))
    report_days = F.explode(F.sequence(F.lit(weeks.first), F.lit(weeks.last_day)))
    date_spine = (
        histogram.select("city_id").distinct().withColumn("report_day", report_days)
    )
    active_counts = [
        sum_or_zero(F.when(F.col("age") < days, F.col("customers"))).alias(
            f"active_{days}d"
        )
        for days in window_days
    ]
    return (
        exploded.filter(weeks.hold("report_day"))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("city_id", "report_day")
        .agg(*active_counts)
    )


def compute_share_of_wallet(orders: DataFrame) -> DataFrame:
    """Compute each brand's share of its customers' orders and spend across all brands."""
    pair_totals = materialize(
        orders.groupBy(*PAIR_KEYS).agg(
            F.count("*").alias("orders"), F.sum("gmv_usd").alias("gmv_usd")
        )
    )
    customer_totals = pair_totals.groupBy("customer_id").agg(
        F.sum("orders").alias("all_orders"),
        F.max("orders").alias("most_orders"),
        F.sum("gmv_usd").alias("wallet_usd"),
    )
    return (
        join_totals(pair_totals, customer_totals, ["customer_id"])
        .groupBy("brand")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("orders") == F.col("all_orders")).alias("sole_customers"),
            F.count_if(F.col("orders") == F.col("most_orders")).alias(
                "favourite_customers"
            ),
            (F.sum("orders") / F.sum("all_orders")).alias("order_share"),
            sum_or_zero("gmv_usd").alias("gmv_usd"),
            sum_or_zero("wallet_usd").alias("wallet_usd"),
        )
    )
