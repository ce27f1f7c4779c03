"""Test the weekly fact table and the three scorecards on a worked example and variations of it."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from regulars import Rules, Scope, Weeks
from regulars.operators.labels import BUYER_LABELS, LAPSE_LABELS
from regulars.operators.scorecards import build_lapse_scorecard
from regulars.plans import details, reports
from tests.compare import assert_same_rows
from tests.samples import WEEK, booking, parse_day, make_worked_example, write_tables

# segment -> (non-guest customers, {label: (pairs, orders, GMV, promo)}), omitting unused labels.
BRANDS = {
    "Alpha": (
        3,
        {"new": (1, 1, 10, 2), "active": (1, 3, 27, 4), "resurrected": (1, 1, 25, 5)},
    ),
    "Beta": (2, {"unseen": (2, 2, 50, 0)}),
    "Gamma": (1, {"unseen": (1, 1, 9, None)}),
    None: (1, {"unseen": (1, 1, 6, 0)}),
}
EXPECTED_TAGS = {
    "Thai": BRANDS["Alpha"],
    "Noodles": (
        3,
        {"new": (1, 1, 10, 2), "active": (1, 2, 17, 3), "unseen": (1, 1, 25, 5)},
    ),
    "Pizza": BRANDS["Beta"],
}
EXPECTED_LAPSED = {
    "Alpha": (2, {"pending": (1, 2, 12, 2), "churned": (1, 1, 12, 2)}),
    "Beta": (1, {"churned": (1, 1, 7, 1)}),
    None: (1, {"pending": (1, 1, 3, 0)}),
}


def scorecard_to_dict(scorecard_df) -> dict:
    labels = [
        x for x in BUYER_LABELS + LAPSE_LABELS if f"{x}_orders" in scorecard_df.columns
    ]
    by_segment = {}
    for row in scorecard_df.collect():
        metrics = {
            label: tuple(
                row[f"{label}_{m}"]
                for m in "customers orders gmv_usd promo_usd".split()
            )
            for label in labels
        }
        by_segment[row[0]] = (
            row.customers,
            {k: v for k, v in metrics.items() if v != (0, 0, 0, 0)},
        )
    return by_segment


@pytest.fixture
def tables():
    return make_worked_example()


@pytest.fixture
def run(spark, tables, tmp_path):
    return lambda job, **settings: job(
        spark, write_tables(tmp_path, **tables), **settings
    )


def test_weekly_fact(run):
    fact_df = run(
        reports.weekly_activity, start=parse_day("03-06"), end=parse_day("03-10")
    )
    expected = [
        (1, "Alpha", "Thai, Noodles", "03-04", 1, 10.0, 2.0, "03-05", "03-05"),
        (1, "Beta", "Pizza", "03-04", 1, 20.0, 0.0, "03-06", "03-06"),
        (2, "Alpha", "Thai, Noodles", "03-04", 2, 17.0, 3.0, "03-04", "03-06"),
        (2, "Alpha", "Thai", "03-04", 1, 10.0, 1.0, "03-10", "03-10"),
        (3, "Alpha", "Thai, Noodles", "03-04", 1, 25.0, 5.0, "03-07", "03-07"),
        (4, "Beta", "Pizza", "03-04", 1, 30.0, None, "03-08", "03-08"),
        (8, None, None, "03-04", 1, 6.0, 0.0, "03-05", "03-05"),
        (9, "Gamma", None, "03-04", 1, 9.0, None, "03-06", "03-06"),
        (5, "Alpha", "Thai, Noodles", "03-11", 1, 50.0, 0.0, "03-11", "03-11"),
    ]
    assert_same_rows(
        fact_df,
        [
            (
                customer,
                "CITY_10",
                brand,
                tags,
                parse_day(week),
                *sums,
                parse_day(first),
                parse_day(last),
                parse_day(week),
            )
            for customer, brand, tags, week, *sums, first, last in expected
        ],
    )


def test_next_monday_can_be_excluded(run):
    fact_df = run(
        reports.weekly_activity, start=WEEK, end=WEEK, include_next_monday=False
    )
    assert {row.week for row in fact_df.collect()} == {WEEK}


def test_scope_filters_by_city_and_state(run):
    for scope, customer in [(Scope(20), 7), (Scope(10, "CANCELLED"), 6)]:
        fact_df = run(reports.weekly_activity, scope=scope)
        assert [row.customer_id for row in fact_df.collect()] == [customer]


@pytest.mark.parametrize(
    "job, expected",
    [
        (reports.brand_lifecycle, BRANDS),
        (reports.tag_lifecycle, EXPECTED_TAGS),
        (reports.brand_lapse, EXPECTED_LAPSED),
    ],
)
def test_scorecards(run, job, expected):
    assert scorecard_to_dict(run(job)) == expected


def test_custom_rules_change_label_thresholds(run):
    actual = scorecard_to_dict(
        run(reports.brand_lifecycle, rules=Rules(lookback_weeks=9, active_days=29))
    )
    assert actual["Alpha"] == (3, {"new": (1, 1, 10, 2), "active": (2, 4, 52, 9)})
    assert actual["Beta"] == (
        2,
        {"resurrected": (1, 1, 30, 0), "unseen": (1, 1, 20, 0)},
    )


def test_cancelled_first_booking_in_another_city_labels_customer_new(run, tables):
    tables["bookings"].append(
        booking("b21", 9, 4, "03-04", city_id=20, state="CANCELLED")
    )
    tables["first_orders"].append((9, "b21"))
    assert scorecard_to_dict(run(reports.brand_lifecycle))["Gamma"] == (
        1,
        {"new": (1, 1, 9, None)},
    )


def test_guest_is_labelled_but_excluded_from_customer_count(run, tables):
    tables["bookings"][17]["customer_id"] = None
    assert scorecard_to_dict(run(reports.brand_lifecycle))["Gamma"] == (
        0,
        {"unseen": (1, 1, 9, None)},
    )


def test_duplicate_first_order_does_not_inflate_metrics(run, tables):
    tables["first_orders"].append((1, "b01"))
    assert scorecard_to_dict(run(reports.brand_lifecycle)) == BRANDS


def test_past_metrics_are_not_double_counted_across_merchants(run):
    row = run(details.customer_lifecycle).filter("customer_id = 2").first()
    assert (row.orders, row.past_orders, row.past_gmv_usd) == (3, 1, 5)


def test_duplicate_and_empty_tags_are_counted(run, tables):
    tables["merchants"][2] = (3, "Beta", "Pizza,Pizza,")
    actual = scorecard_to_dict(run(reports.tag_lifecycle))
    assert actual["Pizza"] == (2, {"unseen": (2, 4, 100, 0)})
    assert actual[""] == BRANDS["Beta"]


def test_tabs_and_newlines_around_tags_are_trimmed(run, tables):
    tables["merchants"][0] = (1, "Alpha", "Thai\r\n,\tNoodles")
    assert scorecard_to_dict(run(reports.tag_lifecycle)) == EXPECTED_TAGS


def test_duplicate_merchant_row_doubles_its_orders(run, tables):
    tables["merchants"].append(tables["merchants"][2])
    assert scorecard_to_dict(run(reports.brand_lifecycle))["Beta"] == (
        2,
        {"unseen": (2, 4, 100, 0)},
    )


@pytest.mark.parametrize(
    "fault, expected",
    [({"promo_value": None}, (2, 2, 50, None)), ({"fx_per_usd": 0}, (2, 2, 30, None))],
)
def test_invalid_amount_is_skipped_but_order_is_counted(run, tables, fault, expected):
    tables["bookings"][1].update(fault)
    assert scorecard_to_dict(run(reports.brand_lifecycle))["Beta"] == (
        2,
        {"unseen": expected},
    )


def test_history_with_null_last_seen_gets_no_label(run):
    last_seen = F.when(F.col("customer_id") != 7, F.col("last_seen"))
    fact_df = run(reports.weekly_activity).withColumn("last_seen", last_seen)
    assert scorecard_to_dict(build_lapse_scorecard(fact_df, Weeks.only(WEEK)))[
        "Beta"
    ] == (1, {})


@pytest.mark.parametrize(
    "job",
    [
        reports.brand_lifecycle,
        reports.tag_lifecycle,
        reports.brand_lapse,
        reports.brand_lifecycle_by_city,
        reports.weekly_report_run,
    ],
)
def test_report_week_must_start_on_monday(run, job, tmp_path):
    with pytest.raises(ValueError, match="Tuesday"):
        run(job, out_dir=tmp_path / "out", week=WEEK + timedelta(1))
    assert not (tmp_path / "out").exists()


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="reversed"):
        Weeks(WEEK, WEEK - timedelta(7))
    with pytest.raises(ValueError, match="Sunday"):
        Weeks(WEEK, WEEK + timedelta(6))
    with pytest.raises(ValueError, match="within the lookback"):
        Rules(lookback_weeks=2)
