"""Project each brand's weekly customer counts with a Markov chain over four lifecycle labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.money import sum_or_zero
from regulars.functions.series import explode_range
from regulars.functions.weeks import Weeks, weeks_between
from regulars.operators.timelines import build_weekly_timeline
from regulars.settings import Rules

LABELS = ("ordering", "pending", "churned", "gone")
ORDERING, PENDING, CHURNED, GONE = STATES = range(len(LABELS))


def project_labels(
    orders: DataFrame, weeks: Weeks, weeks_ahead: int, rules: Rules
) -> DataFrame:
    """Project customers per brand, label and week ahead, using the transition rates in `weeks`."""

    def apply_transition(acc: Column, _: Column) -> Column:
        current = F.element_at(acc, -1)
        matrix = F.col("chances")
        return F.array_append(
            acc,
            F.array(*[sum(current[i] * matrix[i][j] for i in STATES) for j in STATES]),
        )

    trajectory = F.aggregate(
        F.array_repeat(F.lit(0), weeks_ahead), F.array("customers"), apply_transition
    )
    return (
        _build_markov_chains(_count_transitions(orders, weeks, rules))
        .select("brand", F.posexplode(trajectory).alias("weeks_ahead", "customers"))
        .filter(F.col("weeks_ahead") > 0)
        .select("*", F.posexplode("customers").alias("state", "expected_customers"))
        .withColumn("label", F.lit(list(LABELS))[F.col("state")])
        .select("brand", "weeks_ahead", "label", "expected_customers")
    )


def _count_transitions(orders: DataFrame, weeks: Weeks, rules: Rules) -> DataFrame:
    """Count weekly transitions from `state` to `next_state`, which is null after the last week."""

    def to_state(inactive_weeks: Column) -> Column:
        return (
            F.when(inactive_weeks == 0, ORDERING)
            .when(inactive_weeks * 7 <= rules.active_days, PENDING)
            .when(inactive_weeks <= rules.lookback_weeks, CHURNED)
            .otherwise(GONE)
        )

    gap_weeks = (
        weeks_between("week", F.coalesce("next_week", F.lit(weeks.next_monday))) - 1
    )
    step = F.col("step")
    next_state = F.when(step < F.col("silence"), to_state(step + 1)).when(
        F.col("returns"), ORDERING
    )
    return (
        build_weekly_timeline(orders.filter(weeks.hold("booked_on")))
        .groupBy(
            "brand",
            gap_weeks.alias("silence"),
            F.isnotnull("next_week").alias("returns"),
        )
        .count()
        .withColumn("step", explode_range(0, F.col("silence")))
        .select(
            "brand",
            "count",
            to_state(step).alias("state"),
            next_state.alias("next_state"),
        )
    )


def _build_markov_chains(transitions: DataFrame) -> DataFrame:
    """Return each brand's final state counts (`customers`) and transition matrix (`chances`)."""

    def count_from(state: int, condition: Column) -> Column:
        return sum_or_zero(
            F.when((F.col("state") == state) & condition, F.col("count"))
        )

    def transition_probability(i: int, j: int) -> Column:
        rate = F.try_divide(
            count_from(i, F.col("next_state") == j),
            count_from(i, F.isnotnull("next_state")),
        )
        return F.coalesce(rate, F.lit(float(i == j)))

    return transitions.groupBy("brand").agg(
        F.array(*[count_from(i, F.isnull("next_state")) * 1.0 for i in STATES]).alias(
            "customers"
        ),
        F.array(
            *[F.array(*[transition_probability(i, j) for j in STATES]) for i in STATES]
        ).alias("chances"),
    )
