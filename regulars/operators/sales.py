"""Weekly sales aggregations by geography, brand and cuisine."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.money import sum_or_zero
from regulars.functions.tags import distinct_tags
from regulars.functions.weeks import Weeks, add_weeks
from regulars.operators.activity import explode_tags
from regulars.operators.joins import join_totals, lookup
from regulars.operators.orders import (
    MEASURES,
    order_measure_aggs,
    sum_columns,
    with_merchant_attributes,
)
from regulars.operators.spreading import spread
from regulars.operators.timelines import carry_forward
from regulars.sources.scratch import materialize

GRAINS = {
    "brand": ("country", "city_id", "brand"),
    "city": ("country", "city_id"),
    "country": ("country",),
    "total": (),
}


def roll_up_by_geography(
    orders: DataFrame, merchants: DataFrame, cities: DataFrame
) -> DataFrame:
    """Aggregate weekly measures and exact distinct customer counts at each of the four GRAINS."""
    dimensions = GRAINS["brand"]
    countries = cities.select("city_id", "country")
    enriched_orders = lookup(
        with_merchant_attributes(orders, merchants), countries, ["city_id"]
    )
    rollup_level = sum(F.grouping(dimension) for dimension in dimensions)
    return (
        enriched_orders.groupingSets(
            [("week", *grain) for grain in GRAINS.values()], "week", *dimensions
        )
        .agg(
            F.get(F.lit(list(GRAINS)), rollup_level).alias("grain"),
            F.count_distinct("customer_id").alias("customers"),
            *order_measure_aggs(),
        )
        .select("grain", "week", *dimensions, "customers", *MEASURES)
    )


def allocate_to_tags(orders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Aggregate weekly measures per cuisine, splitting each order evenly across its tags.

    Untagged orders get a null tag. Orders are pre-aggregated by merchant and week so that
    high-volume merchants do not skew the join.
    """
    num_shares = F.greatest(F.array_size("cuisines"), F.lit(1))
    return (
        orders.groupBy("merchant_id", "week")
        .agg(*order_measure_aggs())
        .join(
            merchants.select("merchant_id", distinct_tags().alias("cuisines")),
            "merchant_id",
            "left",
        )
        .select(
            "week",
            *MEASURES,
            num_shares.alias("shares"),
            F.explode_outer("cuisines").alias("tag"),
        )
        .groupBy("tag", "week")
        .agg(
            *sum_columns("orders"),
            *[
                sum_or_zero(F.col(m) / F.col("shares")).alias(f"allocated_{m}")
                for m in MEASURES
            ],
        )
    )


def compute_weekly_trend(
    orders: DataFrame, weeks: Weeks, baseline_weeks: int
) -> DataFrame:
    """Compare each brand's weekly orders with a trailing baseline, counting empty weeks as 0."""
    order_count = F.col("count")
    baseline_count = F.when(F.col("ahead") > 0, order_count.cast("decimal(14,0)"))
    weekly_stats = (
        orders.filter(weeks.extended(before=baseline_weeks).hold("booked_on"))
        .groupBy("brand", "week")
        .count()
        .transform(carry_forward, 0, baseline_weeks, weeks)
        .groupBy("brand", "week")
        .agg(
            sum_or_zero(F.when(F.col("ahead") == 0, order_count)).alias("orders"),
            sum_or_zero(F.when(F.col("ahead") == 1, order_count)).alias(
                "previous_orders"
            ),
            sum_or_zero(baseline_count).cast("decimal(16,0)").alias("total"),
            sum_or_zero(baseline_count * baseline_count).alias("squares"),
        )
    )
    # Integer arithmetic keeps the numerator exact, so a constant baseline has a stddev of exactly 0.
    variance_numerator = (
        baseline_weeks * F.col("squares") - F.col("total") * F.col("total")
    ).cast("double")
    stddev = F.sqrt(
        F.try_divide(variance_numerator, F.lit(baseline_weeks * (baseline_weeks - 1)))
    )
    mean = F.col("total").cast("double") / baseline_weeks
    return weekly_stats.select(
        "brand",
        "week",
        "orders",
        "previous_orders",
        F.try_divide(
            F.col("orders") - F.col("previous_orders"), "previous_orders"
        ).alias("growth"),
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        F.try_divide(F.col("orders") - mean, stddev).alias("z_score"),
    )


def rank_top_brands(tagged_orders: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` brands by customers per cuisine and week, with their previous week's rank.

    Avoids a full sort of each cuisine's brands: each task keeps only its local top N, and the
    previous rank is computed by counting the brands that ranked at or above the brand that week.
    """
    group_keys = ["tag", "week"]
    orders = materialize(tagged_orders.select(*group_keys, "brand", "customer_id"))
    row_count = orders.count()
    buyers = spread(orders, orders.columns, row_count).distinct()
    customer_counts = materialize(
        buyers.groupBy(*group_keys, "brand").agg(F.count("*").alias("customers"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("customers"), "brand")
    previous_counts = customer_counts.select(
        "tag",
        add_weeks("week", 1).alias("week"),
        "brand",
        F.col("customers").alias("before"),
    )
    top_brands = materialize(
        customer_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(previous_counts, [*group_keys, "brand"], "left")
    )
    previous_sort_key = F.struct((-F.col("before")).alias("behind"), "brand")
    returning_brands = top_brands.dropna(subset=["before"]).select(
        *group_keys, "place", previous_sort_key.alias("own")
    )
    previous_ranks = (
        lookup(previous_counts, returning_brands, group_keys, "inner")
        .filter(previous_sort_key <= F.col("own"))
        .groupBy(*group_keys, "place")
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    audience_sizes = (
        spread(orders, [*group_keys, "customer_id"], row_count)
        .groupBy(*group_keys)
        .agg(F.count_distinct("customer_id").alias("audience"))
    )
    reach = (F.col("customers") / F.col("audience")).alias("reach")
    return (
        top_brands.join(previous_ranks, [*group_keys, "place"], "left")
        .transform(join_totals, audience_sizes, group_keys)
        .select(*group_keys, "place", "brand", "customers", reach, "previous_place")
    )


def aggregate_trailing_tag_sales(
    orders: DataFrame, merchants: DataFrame, window_weeks: int
) -> DataFrame:
    """Sum each cuisine's measures over the `window_weeks` weeks before each `report_week`.

    Report weeks with no orders in their trailing window are omitted.
    """
    tag_list_totals = (
        with_merchant_attributes(orders, merchants)
        .groupBy("tags", "week")
        .agg(*order_measure_aggs())
    )
    weekly_totals = (
        explode_tags(tag_list_totals)
        .groupBy("tag", "week")
        .agg(*sum_columns(*MEASURES))
    )
    return (
        carry_forward(weekly_totals, 1, window_weeks)
        .groupBy("tag", F.col("week").alias("report_week"))
        .agg(*sum_columns(*MEASURES))
    )
