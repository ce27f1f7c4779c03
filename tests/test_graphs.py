"""Test brand overlap, connected components and PageRank against brute-force results."""

import itertools
import random

import numpy as np
import pytest

from regulars.definitions import build_job_sql
from regulars.operators import overlap
from regulars.operators.graphs import connected_components, page_rank
from regulars.operators.overlap import find_similar_brands
from regulars.plans import market
from tests.compare import assert_same_rows, run_query, run_query_with_shared_sql


def stationary_distribution(nodes: list, edges: list[tuple]) -> dict:
    index = {node: n for n, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[index[source], index[target]] += weight
    weights[weights.sum(1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - transitions.T, np.full(len(nodes), 0.15 / len(nodes))
    )
    return dict(zip(nodes, scores))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_brand_flow_rank(spark, request, tables):
    folder = request.getfixturevalue(tables)
    switches = run_query(folder, build_job_sql(market.brand_switching))
    edges = [switch[:3] for switch in switches if switch[0] != switch[1]]
    brands = [
        brand
        for (brand,) in run_query_with_shared_sql(
            folder, "SELECT DISTINCT brand FROM paired"
        )
    ]
    rows = market.brand_flow_rank(spark, folder).collect()
    assert {r.brand: r.score for r in rows} == pytest.approx(
        stationary_distribution(brands, edges), rel=5e-4
    )
    assert sum(row.score for row in rows) == pytest.approx(1, abs=1e-12)
    for row in rows:
        assert row.switches_out == sum(
            n for source, _, n in edges if source == row.brand
        )
        assert row.switches_in == sum(
            n for _, target, n in edges if target == row.brand
        )


def test_page_rank_with_rank_sink_dangling_node_and_isolated_node(spark, as_if_large):
    edges = [
        (0, 1, 1),
        (1, 0, 1),
        (2, 0, 5),
        (2, 3, 1),
        *((n + 1, n, 1) for n in range(3, 12)),
    ]
    nodes_df = spark.range(14).toDF("node")
    scores_df = page_rank(
        nodes_df, spark.createDataFrame(edges, ["source", "target", "weight"]), 0.85
    )
    assert dict(scores_df.collect()) == pytest.approx(
        stationary_distribution(list(range(14)), edges), rel=5e-4
    )


def test_connected_components_on_long_paths_and_star_graph(spark):
    nodes = random.Random(3).sample(range(10_000), 900)
    groups = [nodes[:500], sorted(nodes[500:700]), nodes[700:]]
    edges = [*itertools.pairwise(groups[0]), *itertools.pairwise(groups[1])]
    edges += [(node, groups[2][0]) for node in groups[2]] + [
        (b, a) for a, b in edges[:9]
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, ["a", "b"])),
        [
            (node, min(group))
            for group in groups
            for node in group
            if node != min(group)
        ],
    )


@pytest.mark.parametrize(
    "percent, min_shared, min_customers, most_narrow",
    [(10, 5, 1, 24), (15, 1, 20, 9), (50, 1, 1, 24), (10, 5, 1, 0)],
)
def test_similar_brands_are_exact_with_high_degree_customers(
    spark, monkeypatch, percent, min_shared, min_customers, most_narrow
):
    monkeypatch.setattr("regulars.operators.overlap.MOST_NARROW_BRANDS", most_narrow)
    monkeypatch.setattr("regulars.operators.overlap.BRANDS_PER_BLOCK", 7)
    rng = random.Random(percent)
    customers_by_brand = {
        f"brand {n}": {*rng.sample(range(400), rng.choice([1, 4, 12, 25, 60, 200]))}
        | {-hot_customer for hot_customer in range(1, 7) if rng.random() < 0.8}
        for n in range(70)
    }
    expected = [
        (a, b, len(x), len(y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(
            sorted(customers_by_brand.items()), 2
        )
        if 100 * len(x & y) >= percent * len(x | y)
        and len(x & y) >= min_shared
        and min(len(x), len(y)) >= min_customers
    ]
    orders_df = spark.createDataFrame(
        [
            (customer, brand)
            for brand, ids in customers_by_brand.items()
            for customer in ids
        ]
        * 2,
        ["customer_id", "brand"],
    )
    assert expected
    assert_same_rows(
        find_similar_brands(orders_df, percent / 100, min_shared, min_customers),
        expected,
    )


@pytest.mark.parametrize(
    "offices, match", [(9, (0.1, 5)), (20, (0.1, 5)), (20, (0.15, 1, 20))]
)
def test_high_degree_customers_do_not_cause_quadratic_join(
    spark, monkeypatch, offices, match
):
    join_row_counts = {}
    original_join = overlap._meetings

    def counting_join(*args):
        joined_df = original_join(*args)
        join_row_counts[num_brands] = (
            join_row_counts.get(num_brands, 0) + joined_df.count()
        )
        return joined_df

    monkeypatch.setattr(overlap, "_meetings", counting_join)
    for num_brands in (500, 1000):
        # `offices` is the number of customers who order from every brand. Each brand also has
        # 99 exclusive customers and shares one with an adjacent brand.
        orders_df = spark.range(num_brands).selectExpr(
            "id", f"explode(sequence(-{offices}, 99)) AS n"
        )
        customer_expr = "CASE WHEN n < 0 THEN n WHEN n = 0 THEN id div 2 * 100 ELSE id * 100 + n END"
        orders_df = orders_df.selectExpr(
            f"{customer_expr} AS customer_id", "string(id) AS brand"
        )
        assert find_similar_brands(orders_df, *match).isEmpty()
    assert join_row_counts == {500: 250, 1000: 500}
