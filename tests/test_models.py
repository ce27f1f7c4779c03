"""Validate models against held-out outcomes, brute-force references and simulated effects."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from regulars import Weeks
from regulars.models.projection import LABELS
from regulars.models.recommendations import PRIOR_LINKS, recommend_brands
from regulars.models.repeat_purchase import fit
from regulars.plans import forecasts
from regulars.settings import FORECAST_WEEK, SEASON
from tests.compare import assert_same_rows, run_query, run_query_with_shared_sql
from tests.samples import WEEK, generate_edge_case_tables, booking, write_tables

AGE_SQL = "(DATE '2024-06-03' - booked_on)"
IN_SEASON_SQL = (
    "customer_id IS NOT NULL AND booked_on BETWEEN '2024-01-01' AND '2024-06-30'"
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_churn_risk(spark, folder, sample_dir):
    result_df = forecasts.churn_risk_scores(spark, folder)
    sql = f"""
        SELECT customer_id, brand, NOT bool_or({AGE_SQL} BETWEEN -27 AND 0) FROM paired
        GROUP BY customer_id, brand HAVING bool_or({AGE_SQL} BETWEEN 1 AND 56)"""
    assert_same_rows(
        result_df.drop("churn_probability"), run_query_with_shared_sql(folder, sql)
    )
    pdf = to_pandas(result_df)
    probability = pdf.churn_probability
    churned = pdf.churned
    assert probability.between(0, 1).all()
    if folder == sample_dir:
        auc = (probability.rank()[churned].mean() - (churned.sum() + 1) / 2) / (
            ~churned
        ).sum()
        assert auc >= 0.72
        assert ((probability - churned) ** 2).mean() <= 0.88 * churned.var(ddof=0)


def test_customer_value(spark, folder, sample_dir):
    result_df = forecasts.customer_value_forecast(spark, folder)
    sql = f"""
        SELECT customer_id, sum(if(isfinite(gmv) AND {AGE_SQL} BETWEEN 1 AND 56, gmv, 0)),
               sum(if(isfinite(gmv) AND {AGE_SQL} BETWEEN -27 AND 0, gmv, 0))
        FROM completed WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING bool_or({AGE_SQL} BETWEEN 1 AND 56)"""
    assert_same_rows(
        result_df.drop("predicted_gmv_usd"), run_query_with_shared_sql(folder, sql)
    )
    _, past, actual, predicted = to_pandas(result_df).to_numpy().T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    if folder == sample_dir:
        assert np.abs(predicted - actual).mean() < np.abs(past / 2 - actual).mean()
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_brand_demand(spark, folder, sample_dir):
    sql = "SELECT brand, week, count(*) FROM completed WHERE brand IS NOT NULL GROUP BY ALL"
    counts = Counter(
        {(brand, week): n for brand, week, n in run_query_with_shared_sql(folder, sql)}
    )
    brands = {brand for brand, week in counts if 0 < (FORECAST_WEEK - week).days <= 56}
    weeks = [FORECAST_WEEK + timedelta(weeks=n) for n in range(4)]
    result_df = forecasts.brand_demand_forecast(spark, folder)
    expected = [(*key, counts[key]) for key in itertools.product(brands, weeks)]
    assert_same_rows(result_df.drop("predicted_orders"), expected)
    pdf = to_pandas(result_df)
    assert pdf.predicted_orders.between(0, 1e9).all()
    if folder == sample_dir:
        naive_forecast = [
            counts[brand, FORECAST_WEEK - timedelta(7)] for brand in pdf.brand
        ]
        error = (pdf.actual_orders - pdf.predicted_orders).abs().sum()
        assert error <= 0.92 * (pdf.actual_orders - naive_forecast).abs().sum()


def test_recommendations(spark, folder, sample_dir):
    past_brands = defaultdict(set)
    future_brands = defaultdict(set)
    recommended = defaultdict(dict)
    for customer, brand, age in run_query_with_shared_sql(
        folder, f"SELECT customer_id, brand, {AGE_SQL} FROM paired"
    ):
        (past_brands if age > 0 else future_brands)[customer].add(brand)
    for customer, rank, brand in forecasts.brand_recommendations(
        spark, folder
    ).collect():
        recommended[customer][rank] = brand
    buyer_counts = Counter(brand for brands in past_brands.values() for brand in brands)
    by_popularity = sorted(
        buyer_counts, key=lambda brand: (-buyer_counts[brand], brand)
    )
    assert recommended.keys() <= past_brands.keys()
    hits = baseline_hits = 0
    for customer, brands in past_brands.items():
        candidates = [b for b in by_popularity if b not in brands]
        ranking = recommended[customer]
        assert sorted(ranking) == list(range(1, len(candidates[:5]) + 1))
        assert len(set(ranking.values()) & set(candidates)) == len(ranking)
        hits += not future_brands[customer].isdisjoint(ranking.values())
        baseline_hits += not future_brands[customer].isdisjoint(candidates[:5])
    if folder == sample_dir:
        assert hits >= 1.1 * baseline_hits


@pytest.mark.parametrize(
    "job, outcome",
    [
        (forecasts.churn_risk_scores, "churned"),
        (forecasts.customer_value_forecast, "actual_gmv_usd"),
        (forecasts.brand_demand_forecast, "actual_orders"),
        (forecasts.brand_recommendations, ""),
    ],
)
def test_future_bookings_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, outcome
):
    tables = generate_edge_case_tables()
    history = [
        row for row in tables["bookings"] if (row["booked_on"] or WEEK) < FORECAST_WEEK
    ]
    tables["bookings"] = history[::-1] + [
        booking(f"new{n}", n, 1, "06-03") for n in range(99)
    ]
    modified_dir = write_tables(tmp_path, **tables)
    assert_same_rows(
        job(spark, modified_dir).drop(outcome), job(spark, awkward_dir).drop(outcome)
    )


def test_recommendations_match_brute_force_similarity_ranking(spark, monkeypatch):
    monkeypatch.setattr("regulars.models.recommendations.DEEPENING", 2)
    rng = random.Random(1)
    histories = {
        n: rng.sample(range(30), rng.choice([1, 3, 8, 26, 29])) for n in range(60)
    }
    buyer_counts = Counter(brand for brands in histories.values() for brand in brands)
    pairs = [
        pair for brands in histories.values() for pair in itertools.pairwise(brands)
    ]
    links = Counter(pairs + [pair[::-1] for pair in pairs])
    totals = Counter(brand for pair in pairs for brand in pair)

    def sort_key(purchased, brand):
        similarity = max(
            math.ceil(1e6 * links[a, brand] / (totals[a] + PRIOR_LINKS))
            for a in purchased
        )
        return -similarity, -buyer_counts[brand], brand

    def rank_candidates(purchased):
        return sorted(
            buyer_counts.keys() - purchased,
            key=lambda brand: sort_key(purchased, brand),
        )

    expected = [
        (customer, rank, brand)
        for customer, purchased in histories.items()
        for rank, brand in enumerate(rank_candidates(purchased)[:2], start=1)
    ]
    orders = [
        (n, brand, WEEK + timedelta(i))
        for n in histories
        for i, brand in enumerate(histories[n])
    ]
    orders = spark.createDataFrame(orders, ["customer_id", "brand", "booked_on"])
    assert_same_rows(recommend_brands(orders, 2), expected)


@pytest.mark.parametrize(
    "job",
    [
        forecasts.churn_risk_scores,
        forecasts.customer_value_forecast,
        forecasts.brand_demand_forecast,
    ],
)
def test_models_fit_small_dataset_and_use_oldest_order(spark, tmp_path, job):
    histories = [["04-10"], ["04-20", "05-20"], ["04-01", "05-01", "05-30"], ["04-10"]]
    bookings = [
        booking("x", n, n, day) for n, days in enumerate(histories) for day in days
    ]
    bookings.append(
        booking("long ago", 3, 3, "01-01", 90, booked_on=WEEK - timedelta(weeks=30))
    )
    merchants = [(n, str(n), None) for n in range(4)]
    rows = job(
        spark, write_tables(tmp_path, bookings=bookings, merchants=merchants)
    ).collect()
    assert len({row[-1] for row in rows}) == 4


def log_likelihood(
    histories: np.ndarray, r: float, alpha: float, a: float, b: float
) -> float:
    """Return the mean BG/NBD log-likelihood, using the published formula."""
    x, t, age = histories.T
    lgamma = np.vectorize(math.lgamma)
    log_common = lgamma(r + x) - lgamma(r) + r * math.log(alpha)
    log_common += lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    log_dropout = np.log(a / (b + np.maximum(x, 1) - 1)) - (r + x) * np.log(alpha + t)
    log_mixture = np.logaddexp(
        -(r + x) * np.log(alpha + age), np.where(x > 0, log_dropout, -np.inf)
    )
    return np.mean(log_common + log_mixture)


def best_by_random_search(histories: np.ndarray) -> float:
    rng = np.random.default_rng(0)
    log_params = np.zeros(4)
    best = -np.inf
    for step in np.geomspace(1.5, 0.01, 2000):
        candidate = np.clip(
            log_params + step * rng.normal(size=4) * rng.integers(2, size=4), -9, 9
        )
        if (score := log_likelihood(histories, *np.exp(candidate))) > best:
            log_params, best = candidate, score
    return best


def test_alive_probability(spark, folder):
    result_df = forecasts.customer_alive_probability(spark, folder)
    sql = f"""
        SELECT customer_id, count(DISTINCT booked_on) - 1, (max(booked_on) - min(booked_on)) / 7,
               (DATE '2024-07-01' - min(booked_on)) / 7
        FROM completed WHERE {IN_SEASON_SQL} GROUP BY customer_id"""
    assert_same_rows(
        result_df.select(result_df.columns[:4]), run_query_with_shared_sql(folder, sql)
    )
    pdf = to_pandas(result_df)
    histories = pdf[["repeat_days", "span_weeks", "age_weeks"]].to_numpy()
    [(r, alpha, a, b)] = pdf[["r", "alpha", "a", "b"]].drop_duplicates().to_numpy()
    assert (
        log_likelihood(histories, r, alpha, a, b)
        >= best_by_random_search(histories) - 1e-4
    )
    x, t, age = histories.T
    odds = a / (b + x - 1) * ((alpha + age) / (alpha + t)) ** (r + x)
    assert np.allclose(
        pdf.alive_probability, np.where(x > 0, 1 / (1 + odds), 1), 0, 1e-9
    )


@pytest.mark.parametrize("leaving", [0.0, 0.1, 1.0])
def test_fit_handles_homogeneous_customers_with_unbounded_optimum(spark, leaving):
    rng, histories = random.Random(2), []
    for _ in range(300):
        age = rng.uniform(1, 26)
        repeats = 0
        last_purchase = 0.0
        while (next_purchase := last_purchase + rng.expovariate(0.7)) < age:
            repeats = repeats + 1
            last_purchase = next_purchase
            if rng.random() < leaving:
                break
        histories.append((repeats, last_purchase, age))
    params = fit(
        spark.createDataFrame(histories, ["repeat_days", "span_weeks", "age_weeks"])
    )
    histories = np.array(histories)
    assert (
        log_likelihood(histories, **params) >= best_by_random_search(histories) - 1e-4
    )


def test_clusters(spark, folder, sample_dir):
    result_df = forecasts.customer_clusters(spark, folder)
    sql = f"""
        SELECT customer_id, DATE '2024-07-01' - max(booked_on), count(*),
               avg(if(isfinite(promo_value) AND promo_value > 0, 1, 0))
        FROM completed WHERE {IN_SEASON_SQL} GROUP BY customer_id"""
    assert_same_rows(
        result_df.drop("cluster_id"), run_query_with_shared_sql(folder, sql)
    )
    pdf = to_pandas(result_df)
    features = np.column_stack(
        [np.log(pdf.recency_days), np.log(pdf.orders), pdf.promo_share]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(pdf.cluster_id) == set(range(6))
    centroids = np.array([features[pdf.cluster_id == n].mean(0) for n in range(6)])
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == pdf.cluster_id
        )
        >= 0.95
    )
    if folder == sample_dir:
        assert ((features - centroids[pdf.cluster_id]) ** 2).sum() <= 0.3 * (
            features**2
        ).sum()


def test_tag_suggestions(spark, folder, sample_dir):
    merchant_tags = defaultdict(set)
    for merchant, tag in run_query_with_shared_sql(folder, "FROM cuisines"):
        merchant_tags[merchant].add(tag)
    tag_counts = Counter(tag for tags in merchant_tags.values() for tag in tags)
    rows = forecasts.merchant_tag_suggestions(spark, folder).collect()
    assert_same_rows(
        [row[:1] for row in rows],
        run_query(folder, "SELECT merchant_id FROM merchants"),
    )
    for merchant, is_tagged, suggested_tag, is_correct in rows:
        assert suggested_tag in tag_counts and is_tagged == bool(
            merchant_tags[merchant]
        )
        assert is_correct == (
            suggested_tag in merchant_tags[merchant] if is_tagged else None
        )
    if folder == sample_dir:
        assert sum(bool(row.correct) for row in rows) >= 2 * max(tag_counts.values())


@pytest.mark.parametrize("own", [None, "Aloo", "Soup", "Aloo,Bao,Soup", "Wok,Zest"])
def test_merchant_tags_do_not_leak_into_own_suggestion(spark, tmp_path, own):
    others = [
        (2, "Red Pot", "Soup,Wok"),
        (3, "red pot", "Wok,Soup,Aloo"),
        (4, "Blue", "Bao"),
    ]
    folder = write_tables(tmp_path, merchants=[(1, "Red Pot", own), *others])
    assert (
        min(forecasts.merchant_tag_suggestions(spark, folder).collect()).suggested_tag
        == "Soup"
    )


def test_sole_tagged_merchant_gets_no_suggestion(spark, tmp_path):
    folder = write_tables(tmp_path, merchants=[(1, "Red", "Soup"), (2, None, " ,")])
    suggestions_df = forecasts.merchant_tag_suggestions(spark, folder)
    assert_same_rows(suggestions_df, [(1, True, None, False), (2, False, "Soup", None)])


def test_projection(spark, folder):
    transitions = defaultdict(lambda: np.zeros((4, 4)))
    final_counts = defaultdict(lambda: np.zeros(4))
    sql = f"SELECT brand, list(week) FROM paired WHERE {IN_SEASON_SQL} GROUP BY customer_id, brand"
    for brand, order_weeks in run_query_with_shared_sql(folder, sql):
        states = []
        for week in (week for week in SEASON if week >= min(order_weeks)):
            inactive_weeks = (week - max(w for w in order_weeks if w <= week)).days // 7
            states.append(
                (inactive_weeks > 0) + (inactive_weeks > 4) + (inactive_weeks > 8)
            )
        for transition in itertools.pairwise(states):
            transitions[brand][transition] += 1
        final_counts[brand][states[-1]] += 1
    expected = []
    for brand, customers in final_counts.items():
        counts = transitions[brand] + np.diag(transitions[brand].sum(1) == 0)
        for horizon in range(1, 13):
            customers = customers @ (counts / counts.sum(1, keepdims=True))
            expected += [
                (brand, horizon, *entry) for entry in zip(LABELS, customers.tolist())
            ]
    assert_same_rows(forecasts.lifecycle_projection(spark, folder), expected)


def test_uplift_recovers_true_effects_despite_confounding(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    effects = {"Works": 1.0, "Half": 0.5, "Wasted": 0.0}
    for customer in range(9000):
        merchant = customer % 3
        # Frequency is a confounder: frequent buyers get most promotions and order more regardless.
        is_frequent = rng.random() < 0.5
        is_promoted = rng.random() < (0.8 if is_frequent else 0.2)
        has_extra_order = (
            is_promoted and rng.random() < list(effects.values())[merchant]
        )
        future_orders = 2 * is_frequent + rng.randrange(3) + has_extra_order
        rows += [booking("past", customer, merchant, "02-20")] * (
            5 if is_frequent else 1
        )
        rows += [booking("now", customer, merchant, "03-05", promo=4.0 * is_promoted)]
        rows += [booking("later", customer, merchant, "03-20")] * future_orders
    merchants = [(n, brand, None) for n, brand in enumerate(effects)]
    folder = write_tables(tmp_path, bookings=rows, merchants=merchants)
    estimates = forecasts.promo_uplift(spark, folder, weeks=Weeks.only(WEEK)).collect()
    assert {(row.brand, row.label) for row in estimates} == {
        (brand, "active") for brand in effects
    }
    for row in estimates:
        assert abs(row.uplift - effects[row.brand]) < 3 * row.standard_error < 0.3
        assert row.raw_difference > effects[row.brand] + 1
        assert row.extra_orders_per_usd == pytest.approx(row.uplift / 2)


def test_uplift_covers_every_promoted_buyer(spark, folder):
    sql = """
        SELECT brand, count(*) FROM (
            SELECT brand FROM paired WHERE week BETWEEN '2024-02-26' AND '2024-05-27'
            GROUP BY customer_id, brand, week HAVING isfinite(sum(promo)) AND sum(promo) > 0)
        GROUP BY brand"""
    pdf = to_pandas(forecasts.promo_uplift(spark, folder))
    assert dict(pdf.groupby("brand").promoted_buyers.sum()) == dict(
        run_query_with_shared_sql(folder, sql)
    )
    assert np.isfinite(pdf.uplift[pdf.matched_buyers > 0]).all()
