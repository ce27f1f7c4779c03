"""Test that sketch estimates stay within their documented error bounds of the exact results."""

import numpy as np
import pytest

from regulars.plans import estimates
from tests.compare import run_query_with_shared_sql


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir):
    """Return an input directory. Sketches are exact on small sets, so large tables are included."""
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def index_by_key(rows) -> dict:
    rows_by_key = {tuple(row[:2]): row[2:] for row in rows}
    assert rows_by_key and len(rows_by_key) == len(rows)
    return rows_by_key


def assert_close_counts(errors_and_sizes: list[tuple]) -> None:
    errors, sizes = np.abs(errors_and_sizes).T
    assert np.mean(errors <= 1 + 0.05 * sizes) >= 0.95
    assert np.all(errors <= 2 + 0.15 * sizes)


def test_brand_reach(spark, folder):
    sql = """
        SELECT brand, week + 7 * ahead::INTEGER, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(range(1, 9)) AS ahead FROM paired)
        WHERE week + 7 * ahead::INTEGER BETWEEN '2024-02-26' AND '2024-07-01' GROUP BY ALL"""
    exact = index_by_key(run_query_with_shared_sql(folder, sql))
    approx = index_by_key(estimates.approx_brand_reach(spark, folder).collect())
    assert {key: row[0] for key, row in approx.items()} == {
        k: row[0] for k, row in exact.items()
    }
    assert min(row[1] for row in approx.values()) >= 1
    assert_close_counts(
        [(approx[key][1] - count, count) for key, (_, count) in exact.items()]
    )


def test_tag_lapse(spark, folder):
    sql = """
        SELECT tag, monday, count_if(earlier) AS recent, count_if(NOT now), count(*)
        FROM (
            SELECT tag, monday, bool_or(week < monday) AS earlier, bool_or(week = monday) AS now
            FROM completed JOIN cuisines USING (merchant_id)
            JOIN report_mondays ON week BETWEEN monday - 56 AND monday
            WHERE customer_id IS NOT NULL GROUP BY tag, monday, customer_id)
        GROUP BY tag, monday HAVING recent > 0"""
    exact = index_by_key(run_query_with_shared_sql(folder, sql))
    approx = index_by_key(estimates.approx_tag_lapse(spark, folder).collect())
    assert approx.keys() == exact.keys()
    assert all(0 <= lapsed <= recent for recent, lapsed in approx.values())
    for i in (0, 1):
        assert_close_counts(
            [(approx[key][i] - row[i], row[2]) for key, row in exact.items()]
        )


def test_order_value_quantiles(spark, folder):
    sql = "SELECT city_id, week, list(gmv) FROM completed WHERE isfinite(gmv) GROUP BY ALL"
    exact = index_by_key(run_query_with_shared_sql(folder, sql))
    approx = index_by_key(
        estimates.approx_order_value_quantiles(spark, folder).collect()
    )
    assert approx.keys() == exact.keys()
    for key, (order_count, *quantiles) in approx.items():
        values = np.array(exact[key][0])
        assert order_count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert np.sum(values < estimate) <= (probability + 0.005) * order_count + 1
            assert np.sum(values <= estimate) >= (probability - 0.005) * order_count - 1


@pytest.mark.parametrize("share", [0.005, 0.05])
def test_heavy_hitter_brands(spark, folder, share):
    sql = """
        SELECT week, brand, sum(count(*)) OVER (PARTITION BY week), count(*)
        FROM completed WHERE brand IS NOT NULL GROUP BY week, brand"""
    exact = index_by_key(run_query_with_shared_sql(folder, sql))
    approx = index_by_key(
        estimates.approx_heavy_brands(spark, folder, min_share=share).collect()
    )
    assert {
        key for key, (total, n) in exact.items() if n >= share * total
    } <= approx.keys()
    for key, (total, estimate) in approx.items():
        assert total == exact[key][0]
        assert abs(estimate - exact[key][1]) <= share / 2 * total <= exact[key][1]
