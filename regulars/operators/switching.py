"""Brand switching: transitions between consecutive orders, and PageRank over those transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.money import sum_or_zero
from regulars.operators.graphs import page_rank
from regulars.operators.joins import join_totals
from regulars.operators.ordering import with_previous
from regulars.sources.scratch import materialize


def build_brand_transitions(orders: DataFrame) -> DataFrame:
    """Return one transition per distinct order, from the customer's previous brand, if any."""
    sort_cols = ["booked_on", "booking_code", "brand"]
    customer_orders = materialize(orders.select("customer_id", *sort_cols))
    return with_previous(customer_orders, "customer_id", sort_cols).select(
        "customer_id",
        F.col("previous.brand").alias("from_brand"),
        F.col("brand").alias("to_brand"),
        F.datediff("booked_on", "previous.booked_on").alias("gap_days"),
    )


def build_switching_matrix(orders: DataFrame) -> DataFrame:
    """Build the brand transition matrix, including self-transitions.

    `share` is the fraction of the source brand's outgoing transitions.
    """
    transition_counts = materialize(
        build_brand_transitions(orders)
        .filter(F.col("from_brand").isNotNull())
        .groupBy("from_brand", "to_brand")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg("gap_days").alias("mean_gap_days"),
        )
    )
    outgoing_totals = transition_counts.groupBy("from_brand").agg(
        F.sum("moves").alias("leaving")
    )
    share = (F.col("moves") / F.col("leaving")).alias("share")
    return join_totals(transition_counts, outgoing_totals, ["from_brand"]).select(
        *transition_counts.columns, share
    )


def compute_brand_page_rank(orders: DataFrame, damping: float) -> DataFrame:
    """Compute each brand's incoming and outgoing switches and its PageRank `score` over them."""
    # Keep first orders (null source) and self-transitions so that every brand appears as a target.
    transition_counts = materialize(
        build_brand_transitions(orders).groupBy("from_brand", "to_brand").count()
    )
    switch_count = F.when(F.col("from_brand") != F.col("to_brand"), F.col("count"))
    edges = transition_counts.select(
        F.col("from_brand").alias("source"),
        F.col("to_brand").alias("target"),
        switch_count.alias("weight"),
    )
    incoming = edges.select(
        F.col("target").alias("node"), F.col("weight").alias("arriving")
    )
    outgoing = edges.dropna().select(
        F.col("source").alias("node"), F.col("weight").alias("leaving")
    )
    brands = materialize(
        incoming.unionByName(outgoing, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            sum_or_zero("arriving").alias("switches_in"),
            sum_or_zero("leaving").alias("switches_out"),
        )
    )
    scores = page_rank(brands.select("node"), edges.dropna(), damping)
    return brands.join(scores, "node").withColumnRenamed("node", "brand")
