"""Property-based tests of lifecycle label invariants for arbitrary bookings and rules."""

from collections import Counter
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from regulars import Rules, Weeks
from regulars.operators.acquisition import build_first_order_markers
from regulars.operators.activity import compute_trailing_history, build_weekly_fact
from regulars.operators.labels import label_buyers, label_lapsed
from regulars.operators.orders import select_orders
from regulars.operators.scorecards import build_lifecycle_scorecard
from regulars.sources.inputs import Inputs
from regulars.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.samples import WEEK, booking, write_tables

WEEKS = Weeks.only(WEEK).extended(before=1, after=1)
MERCHANT_ROWS = [(1, "A", "A"), (2, "A", " A"), (3, "B", "B"), (4, None, None)]

rules_strategy = st.builds(Rules, st.integers(5, 9), st.integers(1, 35))
orders_strategy = st.lists(
    st.tuples(
        st.none() | st.integers(1, 5),
        st.integers(1, 5),
        st.integers(-63, 13),
        st.booleans(),
    ),
    min_size=30,
    max_size=80,
)
fast_settings = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def build_fact_and_markers(spark, folder, orders):
    rows = [
        booking(
            f"b{n}", customer, merchant, f"{WEEK + timedelta(offset):%m-%d}", gross=n
        )
        for n, (customer, merchant, offset, _) in enumerate(orders)
    ]
    first_orders = [
        (order[0], f"b{n}")
        for n, order in enumerate(orders[:12])
        if order[0] and order[3]
    ]
    write_tables(
        folder, bookings=rows, merchants=MERCHANT_ROWS, first_orders=first_orders
    )
    inputs = Inputs(spark, folder)

    def build_markers(segment="brand"):
        return build_first_order_markers(
            inputs.bookings, inputs.first_orders, inputs.merchants, segment=segment
        )

    return (
        materialize(
            build_weekly_fact(select_orders(inputs.bookings), inputs.merchants)
        ),
        build_markers,
    )


@fast_settings
@given(orders_strategy, rules_strategy)
def test_backfill_matches_single_week_runs(spark, tmp_path_factory, orders, rules):
    fact_df, build_markers = build_fact_and_markers(
        spark, tmp_path_factory.mktemp("random"), orders
    )
    for label_fn in (
        lambda weeks: label_buyers(fact_df, build_markers(), weeks, rules=rules),
        lambda weeks: label_lapsed(fact_df, weeks, rules=rules),
    ):
        single_week_rows = [
            row for week in WEEKS for row in label_fn(Weeks.only(week)).collect()
        ]
        assert_same_rows(label_fn(WEEKS), single_week_rows)


@fast_settings
@given(orders_strategy, rules_strategy)
def test_each_order_and_customer_brand_pair_is_counted_once(
    spark, tmp_path_factory, orders, rules
):
    fact_df, build_markers = build_fact_and_markers(
        spark, tmp_path_factory.mktemp("random"), orders
    )
    buyers = label_buyers(
        fact_df, build_markers(), Weeks.only(WEEK), rules=rules
    ).collect()
    lapsed = label_lapsed(fact_df, Weeks.only(WEEK), rules=rules).collect()
    assert sum(row.orders for row in buyers) == sum(
        0 <= order[2] < 7 for order in orders
    )
    label_counts = Counter((row.customer_id, row.brand) for row in buyers + lapsed)
    for pair in compute_trailing_history(fact_df, WEEK, rules=rules).dropna().collect():
        assert label_counts[pair.customer_id, pair.brand] == 1


@fast_settings
@given(orders_strategy)
def test_tag_and_brand_scorecards_match_when_tags_equal_brands(
    spark, tmp_path_factory, orders
):
    fact_df, build_markers = build_fact_and_markers(
        spark, tmp_path_factory.mktemp("random"), orders
    )
    assert_same_rows(
        build_lifecycle_scorecard(fact_df, build_markers("tag"), WEEKS, "tag"),
        build_lifecycle_scorecard(fact_df, build_markers(), WEEKS).filter(
            "brand IS NOT NULL"
        ),
    )
