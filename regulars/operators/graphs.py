"""Iterative graph algorithms. Each pass is materialized, so executor loss recomputes only one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.operators.joins import join_totals, lookup
from regulars.sources.scratch import materialize

# Number of power iterations between convergence checks.
ITERATIONS_PER_PASS = 6


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 4e-4
) -> DataFrame:
    """Compute each `node`'s PageRank `score`, its stationary probability under a random walk.

    `edges` have a `source`, a different `target` and a positive `weight`. The walk follows an edge
    with probability `damping`. Otherwise, or at a dangling node, it teleports to a random node.

    At convergence, each score equals its inflow along edges plus a common teleport term. Once the
    teleport terms implied by the scores agree within `tolerance`, every score is within that
    relative error of its limit, because the limit grows linearly with each of these terms.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("leaving")
    )
    nodes = materialize(
        nodes.join(out_weights, "node", "left").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    transitions = _build_transition_matrix(nodes, edges, damping)

    ranks = nodes.select("id", F.lit(1.0).alias("rank"))
    teleport = 1 - damping
    while True:
        for _ in range(ITERATIONS_PER_PASS):
            ranks = _run_power_iteration(transitions, ranks, teleport)
        ranks = materialize(ranks)
        implied_teleport = F.col("before") - F.col("rank") + teleport
        min_teleport, max_teleport, teleport, total_rank = ranks.agg(
            F.min(implied_teleport),
            F.max(implied_teleport),
            F.avg(implied_teleport),
            F.sum("before"),
        ).first()
        if total_rank is None or max_teleport <= min_teleport * (1 + tolerance):
            return nodes.join(ranks, "id").select(
                "node", (F.col("before") / total_rank).alias("score")
            )


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Build transition probabilities by node id. Zero-probability self-loops retain every node."""
    sources = nodes.select(F.col("node").alias("source"), "id", "leaving")
    targets = nodes.select(F.col("node").alias("target"), F.col("id").alias("to"))
    transitions = lookup(
        lookup(edges, sources, ["source"]), targets, ["target"]
    ).select("id", "to", (damping * F.col("weight") / F.col("leaving")).alias("chance"))
    self_loops = nodes.select("id", F.col("id").alias("to"), F.lit(0.0).alias("chance"))
    return materialize(transitions.unionByName(self_loops))


def _run_power_iteration(
    transitions: DataFrame, ranks: DataFrame, teleport: float
) -> DataFrame:
    return (
        join_totals(transitions, ranks.select("id", "rank"), ["id"])
        .groupBy("to")
        .agg(
            (F.sum(F.col("rank") * F.col("chance")) + teleport).alias("rank"),
            F.max(F.when(F.col("id") == F.col("to"), F.col("rank"))).alias("before"),
        )
        .withColumnRenamed("to", "id")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to `root`, its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so that the number of
    passes is logarithmic, rather than linear, in the length of a chain.
    """
    endpoint_columns = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    edges = edges.filter(F.col("node") != F.col("root"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return (
        edges.groupBy("node").agg(F.min("root").alias("smallest")).toDF(key, "smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's smallest neighbour."""
    joined = join_totals(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    relinked_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_totals(edges, _min_neighbours(edges, "node"), ["node"])
    return joined.select(
        relinked_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that points to a root has no other edge."""
    by_endpoint = edges.unpivot([], ["node", "root"], "side", "end").groupBy("end")
    has_extra_edges = (F.count_if(F.col("side") == "node") > 0) & (F.count("*") > 1)
    return by_endpoint.agg(has_extra_edges.alias("tangled")).filter("tangled").isEmpty()
