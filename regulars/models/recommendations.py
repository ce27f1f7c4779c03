"""Item-based brand recommendations, from the order in which customers first purchase brands."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.series import explode_range
from regulars.operators.joins import build_hot_key_predicate, join_totals, lookup
from regulars.operators.ordering import with_global_rank, with_previous, with_prefix_sum
from regulars.operators.orders import PAIR_KEYS
from regulars.operators.spreading import spread, get_num_tasks
from regulars.sources.scratch import materialize

# Pseudo-count added to each brand's link total, so that a few chance links carry little weight.
PRIOR_LINKS = 10
# Factor by which the search depth in the neighbour lists grows per pass. Does not affect results.
DEEPENING = 4


def recommend_brands(orders: DataFrame, top_k: int) -> DataFrame:
    """Return each customer's `top_k` unpurchased brands, or all of them if there are fewer.

    A candidate is scored by its closest link to any brand the customer has purchased. Popularity
    ranks unlinked brands and breaks ties; the popularity `rank` is also the brand's surrogate key.

    The result is exact, but avoids joining every customer of a hub brand to all of its links. Links
    are read closest first, and only while they can still beat the customer's k-th candidate.
    Customers whose top k is final are excluded from later passes.
    """
    pairs = materialize(
        orders.groupBy(*PAIR_KEYS).agg(F.min("booked_on").alias("found_on"))
    )
    popularity = pairs.groupBy("brand").agg((-F.count("*")).alias("rarity"))
    brand_ranks = materialize(
        with_global_rank(popularity, ["rarity", "brand"]).drop("rarity")
    )
    purchased = materialize(
        lookup(pairs, brand_ranks, ["brand"], "inner").drop("brand")
    )
    links = _build_brand_links(purchased)

    # Seed with enough popular brands to leave `top_k` after excluding those already purchased.
    fallback_ranks = explode_range(1, F.col("count") + top_k).alias("rank")
    best = pairs.groupBy("customer_id").count().select("customer_id", fallback_ranks)
    best = best.withColumn("distance", F.lit(0))
    is_hot_key = build_hot_key_predicate(purchased, ["customer_id"])
    frontier = purchased.drop("found_on")
    frontier_size = purchased.count()
    depth = 0
    finalised = []
    while True:
        start_depth = depth + 1
        depth = max(DEEPENING * depth, top_k, 1)
        link_batch = links.filter(F.col("depth").between(start_depth, depth))
        expanded = lookup(frontier, link_batch, ["rank"], "inner")
        candidates = expanded.select(
            "customer_id", F.col("neighbour").alias("rank"), "distance"
        )
        size = frontier_size * (depth - start_depth + 1) + 2 * purchased.count()
        best = materialize(
            _best(
                candidates.unionByName(best.drop("place")),
                purchased,
                top_k,
                is_hot_key,
                size,
            )
        )
        next_links = links.filter(F.col("depth") == depth + 1)
        frontier = materialize(
            _find_brands_to_expand(frontier, next_links, best, top_k)
        )
        if not (frontier_size := frontier.count()):
            break
        pending_customers = frontier.select("customer_id").distinct()
        finalised.append(
            materialize(best.join(pending_customers, "customer_id", "left_anti"))
        )
        best = best.join(pending_customers, "customer_id", "left_semi")
        purchased = materialize(
            lookup(purchased, pending_customers, ["customer_id"], "left_semi")
        )
    best = reduce(DataFrame.unionByName, finalised, best)
    return lookup(best, brand_ranks, ["rank"], "inner").select(
        "customer_id", "place", "brand"
    )


def _best(
    candidates: DataFrame,
    purchased: DataFrame,
    top_k: int,
    is_hot_key: Column,
    size: int,
) -> DataFrame:
    """Select each customer's `top_k` unpurchased candidates.

    About `size` rows are shuffled once by customer, with hot keys salted to mitigate skew.
    """
    salted_keys = ["customer_id", "part"]
    num_salts = get_num_tasks(candidates.sparkSession, size)
    salted_window = Window.partitionBy(*salted_keys).orderBy("distance", "rank")
    customer_window = Window.partitionBy("customer_id").orderBy("distance", "rank")
    return (
        candidates.unionByName(purchased, allowMissingColumns=True)
        .withColumn("part", F.when(is_hot_key, F.col("rank") % num_salts).otherwise(0))
        .transform(spread, salted_keys, size)
        .groupBy(*salted_keys, "rank")
        .agg(F.min("distance").alias("distance"), F.min("found_on").alias("found_on"))
        .filter(F.col("found_on").isNull())
        .withColumn("place", F.row_number().over(salted_window))
        .filter(F.col("place") <= top_k)
        .select(
            "customer_id",
            "rank",
            "distance",
            F.row_number().over(customer_window).alias("place"),
        )
        .filter(F.col("place") <= top_k)
    )


def _find_brands_to_expand(
    frontier: DataFrame, next_links: DataFrame, best: DataFrame, top_k: int
) -> DataFrame:
    """Return the purchased brands whose next link beats the customer's k-th candidate."""
    kth_candidates = best.filter(F.col("place") == top_k).select(
        "customer_id",
        F.struct("distance", F.col("rank").alias("neighbour")).alias("last_place"),
    )
    return (
        lookup(frontier, next_links, ["rank"], "inner")
        .join(kth_candidates, "customer_id")
        .filter(F.struct("distance", "neighbour") < F.col("last_place"))
        .select("customer_id", "rank")
    )


def _build_brand_links(purchased: DataFrame) -> DataFrame:
    """Link each brand to those first purchased just before or after it, closest at `depth` 1.

    Linking only consecutive first purchases is linear in a customer's brands, whereas linking all
    pairs is quadratic. `distance` is the link's negated share of the brand's links, in millionths.
    """
    endpoints = (F.col("rank"), F.col("previous.rank"))
    edges = [
        F.struct(a.alias("rank"), b.alias("neighbour"))
        for a, b in (endpoints, endpoints[::-1])
    ]
    links = materialize(
        with_previous(purchased, "customer_id", ["found_on", "rank"])
        .filter(F.col("previous").isNotNull())
        .select(F.inline(F.array(*edges)))
        .groupBy("rank", "neighbour")
        .count()
    )
    totals = links.groupBy("rank").agg(F.sum("count").alias("links"))
    distance = -F.ceil(1e6 * F.col("count") / (F.col("links") + PRIOR_LINKS))
    scored_links = join_totals(links, totals, ["rank"])
    scored_links = scored_links.withColumns({"distance": distance, "one": F.lit(1)})
    ranked_links = with_prefix_sum(
        scored_links, "rank", ["distance", "neighbour"], "one"
    )
    depth = (F.col("before") + 1).alias("depth")
    return materialize(ranked_links.select("rank", "neighbour", "distance", depth))
