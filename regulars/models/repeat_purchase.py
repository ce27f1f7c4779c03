"""The BG/NBD repeat-purchase model of Fader, Hardie and Lee (2005).

Each customer orders at a constant rate, distributed gamma(r, alpha) across customers, and churns
after each repeat order with a probability distributed beta(a, b). Time is measured in weeks.
"""

import itertools
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.weeks import Weeks
from regulars.sources.scratch import materialize

PARAMETER_NAMES = ("r", "alpha", "a", "b")
# The optimiser starts from the best point on this grid of the four parameters.
INITIAL_VALUE_GRID = ((0.2, 1, 5), (0.3, 3, 30), (0.05, 0.5, 5), (0.3, 3, 30))
# Parameters are optimised in log space.
MAX_LOG_PARAMETER = 16.0
FINITE_DIFFERENCE_STEP = 1e-3
CONVERGENCE_TOLERANCE = 1e-6


def estimate_alive_probabilities(orders: DataFrame, weeks: Weeks) -> DataFrame:
    """Return each customer active in `weeks` with the fitted parameters and `alive_probability`."""
    customers = materialize(
        orders.filter(weeks.hold("booked_on"))
        .groupBy("customer_id")
        .agg(
            (F.count_distinct("booked_on") - 1).alias("repeat_days"),
            (F.datediff(F.max("booked_on"), F.min("booked_on")) / 7).alias(
                "span_weeks"
            ),
            (F.datediff(F.lit(weeks.next_monday), F.min("booked_on")) / 7).alias(
                "age_weeks"
            ),
        )
    )
    fitted = customers.withColumns(
        {name: F.lit(value) for name, value in fit(customers).items()}
    )
    alive_probability = F.coalesce(1 / (1 + F.exp(_log_odds_churned())), F.lit(1.0))
    return fitted.withColumn("alive_probability", alive_probability)


def fit(customers: DataFrame) -> dict[str, float]:
    """Fit the parameters by maximum likelihood, grouping identical histories into weighted rows."""
    histories = materialize(
        customers.groupBy("repeat_days", "span_weeks", "age_weeks").count()
    )
    # Safe to collect: at most one row per day of the period.
    repeat_histogram = dict(histories.groupBy("repeat_days").sum("count").collect())
    if not repeat_histogram:
        return dict.fromkeys(PARAMETER_NAMES, 1.0)

    def mean_log_likelihood(log_params: np.ndarray) -> np.ndarray:
        param_sets = np.exp(log_params)
        total = _timing_terms(histories, param_sets) + _frequency_terms(
            repeat_histogram, param_sets
        )
        return total / sum(repeat_histogram.values())

    optimum = _maximise(
        mean_log_likelihood, np.log(list(itertools.product(*INITIAL_VALUE_GRID)))
    )
    return dict(zip(PARAMETER_NAMES, np.exp(optimum).tolist(), strict=True))


def _log_odds_churned() -> Column:
    """Return the log odds of churn after the customer's last order; null without a repeat order."""
    r, alpha, a, b = map(F.col, PARAMETER_NAMES)
    repeats, span, age = map(F.col, ("repeat_days", "span_weeks", "age_weeks"))
    inactivity_term = (r + repeats) * F.log1p((age - span) / (alpha + span))
    return F.when(repeats > 0, F.log(a / (b + (repeats - 1))) + inactivity_term)


def _timing_terms(histories: DataFrame, param_sets: np.ndarray) -> np.ndarray:
    """Compute the time-dependent log-likelihood terms for all `param_sets` in one pass."""
    r, alpha, age, log_odds = map(F.col, ("r", "alpha", "age_weeks", "odds"))
    alive_term = -r * F.log1p(age / alpha) - F.col("repeat_days") * F.log(alpha + age)
    churn_term = F.zeroifnull(
        F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    )
    params_array = F.from_json(F.lit(str(param_sets.tolist())), "array<array<double>>")
    totals = (
        histories.select("*", F.posexplode(params_array).alias("point", "values"))
        .withColumns(
            {name: F.col("values")[index] for index, name in enumerate(PARAMETER_NAMES)}
        )
        .withColumn("odds", _log_odds_churned())
        .groupBy("point")
        .agg(F.sum(F.col("count") * (alive_term + churn_term)))
        .collect()
    )
    return np.array([total for _, total in sorted(totals)])


def _frequency_terms(
    repeat_histogram: dict[int, int], param_sets: np.ndarray
) -> np.ndarray:
    """Compute the gamma and beta function terms as a sum of logarithms, one per repeat order."""
    customer_counts = np.bincount(
        list(repeat_histogram), list(repeat_histogram.values())
    )
    tail_counts = customer_counts.sum() - customer_counts.cumsum()
    k = np.arange(len(tail_counts))
    r, _, a, b = param_sets.T[:, :, None]
    return (np.log(r + k) - np.log1p(a / (b + k))) @ tail_counts


def _maximise(
    objective: Callable[[np.ndarray], np.ndarray], initial_points: np.ndarray
) -> np.ndarray:
    """Maximise `objective` by Newton's method from the best initial point, batching evaluations."""
    point = None
    best_value = -np.inf
    candidates = initial_points
    while True:
        values = objective(candidates)
        if not values.max() > best_value + CONVERGENCE_TOLERANCE:
            return point
        point = candidates[values.argmax()]
        best_value = values.max()
        candidates = np.clip(
            point + _newton_steps(objective, point),
            -MAX_LOG_PARAMETER,
            MAX_LOG_PARAMETER,
        )


def _newton_steps(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> np.ndarray:
    """Return ascent steps for several step sizes and damping factors, using central differences."""
    num_params = len(point)
    basis = FINITE_DIFFERENCE_STEP * np.eye(num_params)
    rows, columns = np.triu_indices(num_params)
    offsets = (basis[rows] + basis[columns]) / 2
    centre, *perturbed = objective(
        point + np.vstack([np.zeros(num_params), offsets, -offsets])
    )
    forward, backward = np.reshape(perturbed, (2, -1))
    gradient = (forward - backward)[rows == columns] / (2 * FINITE_DIFFERENCE_STEP)
    curvature = np.zeros((num_params, num_params))
    curvature[rows, columns] = curvature[columns, rows] = (
        forward + backward - 2 * centre
    ) / FINITE_DIFFERENCE_STEP**2
    eigvals, eigvecs = np.linalg.eigh(
        2 * curvature - np.add.outer(curvature.diagonal(), curvature.diagonal()) / 2
    )
    return np.array(
        [
            step_size * eigvecs @ (eigvecs.T @ gradient / (np.abs(eigvals) + damping))
            for damping in (1e-8, 1e-4, 1e-3, 1e-2, 1e-1, 1, 10)
            for step_size in (0.5, 1, 2)
        ]
    )
