"""Test each job against hand-computed results for boundary values, ties and nulls."""

import math
from datetime import datetime

import pytest

from regulars.plans import details, extracts, quality, retention, upkeep
from tests.compare import assert_same_rows
from tests.samples import WEEK, booking, parse_day, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_rfm_scores_handle_ties_and_use_56_day_window(run):
    bookings = [
        booking("a", 1, 1, "06-30", 10),
        booking("a", 1, 1, "06-30", 10),
        booking("b", 2, 1, "06-30", 20),
        booking("c", 3, 1, "05-06", 0.01),
        booking("too early", 3, 1, "05-05", 900),
        booking("d", 4, 1, "06-01", math.nan),
        booking("e", 5, 1, "06-02", 10, rate=0),
        booking("too late", 6, 1, "07-01"),
        booking("guest", None, 1, "06-30"),
    ]
    assert_same_rows(
        run(retention.rfm_scores, bookings=bookings),
        [
            (1, 1, 2, 1000, 4, 5, 4),
            (2, 1, 1, 1000, 4, 1, 4),
            (3, 56, 1, 1, 1, 1, 3),
            (4, 30, 1, 0, 2, 1, 1),
            (5, 29, 1, 0, 3, 1, 1),
        ],
    )


def test_cohorts_start_at_first_order_in_any_state_and_include_inactive_weeks(run):
    bookings = [
        booking("a", 1, 1, "06-16", state="CANCELLED"),
        booking("b", 1, 1, "06-30", 30, 4),
        booking("c", 2, 1, "06-10", 10, None),
        booking("d", 2, 1, "07-01", 99),
        booking("e", 3, 1, "06-24", None),
        booking("unlisted", 4, 1, "06-24"),
    ]
    first_orders = [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "e"), (4, None)]
    assert_same_rows(
        run(retention.cohort_retention, bookings=bookings, first_orders=first_orders),
        [
            (parse_day("06-10"), 0, 2, 1, 0.5, 5.0, 0.0),
            (parse_day("06-10"), 1, 2, 0, 0.0, 5.0, 0.0),
            (parse_day("06-10"), 2, 2, 1, 0.5, 20.0, 2.0),
            (parse_day("06-24"), 0, 1, 1, 1.0, 0.0, 0.0),
        ],
    )


def test_transitions_at_gaps_of_28_29_56_and_57_days(run):
    days = ["02-05", "02-04", "01-08", "01-07", "03-10", "03-03"]
    bookings = [booking(f"b{n}", n, 1, month_day) for n, month_day in enumerate(days)]
    bookings += [booking("again", 5, 1, "03-04"), booking("guest", None, 1, "03-04")]
    tables = {"merchants": [(1, "Alpha", None)], "first_orders": [(4, "b4")]}
    transitions = run(
        retention.lifecycle_transitions, bookings=bookings, **tables
    ).collect()
    assert_same_rows(
        [row[2:] for row in transitions if row.week == WEEK],
        [
            ("pending", "pending", 1, 0.5),
            ("pending", "churned", 1, 0.5),
            ("churned", "churned", 1, 0.5),
            ("churned", "absent", 1, 0.5),
            ("absent", "new", 1, 1.0),
            ("unseen", "active", 1, 1.0),
        ],
    )


def test_merchant_history_skips_noop_edits_and_orders_backdated_edits(run):
    edits = [
        (1, 1, parse_day("03-01"), "Overruled", None),
        (2, 1, parse_day("03-01"), "Alpha", None),
        (3, 1, parse_day("02-01"), "Alpha", "Thai"),
        (4, 1, parse_day("04-01"), "Alpha", None),
        (5, 2, parse_day("05-01"), None, None),
    ]
    assert_same_rows(
        run(
            upkeep.merchant_history,
            merchants=[(1, "Alpha", None)],
            merchant_edits=edits,
        ),
        [
            (1, 1, "Alpha", None, None, parse_day("02-01"), False),
            (1, 2, "Alpha", "Thai", parse_day("02-01"), parse_day("03-01"), False),
            (1, 3, "Alpha", None, parse_day("03-01"), None, True),
            (2, 1, None, None, parse_day("05-01"), None, True),
        ],
    )


def test_fx_rate_repair_uses_latest_valid_rate_within_seven_days(run):
    early = datetime(2024, 3, 1)
    late = datetime(2024, 3, 2)
    rates = [(9.0, early), (4.0, late), (5.0, late)]
    repaired_df = run(
        upkeep.fx_rate_repair,
        bookings=[
            booking("seventh day", 1, 1, "03-08", 20, None, rate=0),
            booking("eighth day", 1, 1, "03-09", rate=None),
            booking("no city", 1, 1, "03-01", rate=None, city_id=99),
            booking("has a rate", 1, 1, "03-01"),
        ],
        cities=[(10, "Ten", "North", "AAA")],
        fx_rates=[("AAA", parse_day("03-01"), *rate) for rate in rates]
        + [
            ("AAA", parse_day("03-07"), invalid_rate, late)
            for invalid_rate in (0.0, math.nan, None)
        ],
    )
    assert_same_rows(
        repaired_df,
        [
            (
                "seventh day",
                parse_day("03-08"),
                "AAA",
                parse_day("03-01"),
                5.0,
                4.0,
                None,
            ),
            ("eighth day", parse_day("03-09"), "AAA", None, None, None, None),
            ("no city", parse_day("03-01"), None, None, None, None, None),
        ],
    )


def test_first_orders_audit_reports_first_matching_finding(run):
    bookings = [booking(f"b{n}", n, 1, "03-04") for n in (1, 7, 8)]
    bookings += [
        booking("b6", 6, 1, "03-04", booked_on=None),
        booking("x", None, 1, "03-04"),
    ]
    bookings += [
        booking("day before", 7, 1, "03-03"),
        booking("same day", 8, 1, "03-04"),
    ]
    first_orders = [
        (2, None),
        (3, "b1"),
        (3, "b7"),
        (4, "B1"),
        (5, "b1"),
        (6, "b6"),
        (7, "b7"),
    ]
    first_orders += [(8, "b8"), (8, "b8"), (8, None)]
    assert_same_rows(
        run(quality.first_orders_audit, bookings=bookings, first_orders=first_orders),
        [
            (1, 0, 0, "not_listed"),
            (2, 1, 0, "no_code"),
            (3, 2, 2, "conflicting"),
            (4, 1, 1, "code_not_found"),
            (5, 1, 1, "other_customer"),
            (6, 1, 1, "undated"),
            (7, 1, 1, "not_earliest"),
            (8, 3, 1, "ok"),
        ],
    )


def test_counts_duplicate_first_orders_and_keeps_duplicate_bookings(run):
    tables = {
        "bookings": [booking("a", 1, 1, "03-04")] * 2,
        "first_orders": [(1, "a")] * 3,
    }
    expected_row = (1, "a", WEEK, 10, "COMPLETED", 3)
    assert_same_rows(
        run(extracts.first_order_matches, **tables), [expected_row, expected_row]
    )


def test_promotion_requires_finite_positive_cost(run):
    costs = [0.01, 0, -1, None, math.nan, math.inf]
    bookings = [booking("a", 1, 1, "03-04", promo=cost) for cost in costs]
    promotions_df = run(extracts.booking_promotions, bookings=bookings)
    assert [row.promotion for row in promotions_df.collect()] == ["promoted"] + [
        None
    ] * 5


CUISINE_TABLES = {
    "merchants": [
        (1, "Alpha", "Thai,\tThai ,"),
        (2, "Beta", "Thai"),
        (3, "Gamma", None),
    ],
    "first_orders": [(1, "a"), (1, "a"), (4, "h")],
    "bookings": [
        booking("a", 1, 1, "03-04", 20),
        booking("b", 2, 2, "03-10", 10),
        booking("gap of 28", 2, 1, "02-05", 4),
        booking("gap of 56", 2, 2, "01-08", 2),
        booking("gap of 57", 2, 2, "01-07", 99),
        booking("guest", None, 2, "03-05", 6),
        booking("earlier guest", None, 2, "03-03", None),
        booking("h", 4, 3, "03-05", 8),
        booking("next week", 1, 2, "03-11"),
    ],
}


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (
            details.first_order_markers_by_tag,
            "tag week",
            [(1, "Thai", WEEK), (1, "", WEEK)],
        ),
        (
            details.current_week_by_tag,
            "tag tag_position gmv_usd",
            [(1, "Thai", 1, 10.0), (1, "Thai", 2, 10.0), (1, "", 3, 10.0)]
            + [(2, "Thai", 1, 5.0), (None, "Thai", 1, 3.0)],
        ),
        (
            details.first_order_flag,
            "brand first_order_flag",
            [(1, "Alpha", "first order"), (4, "Gamma", "first order")]
            + [(2, "Beta", None), (None, "Beta", None)],
        ),
        (
            details.trailing_history_by_tag,
            "tag first_seen last_seen orders gmv_usd",
            [
                (2, "Thai", parse_day("01-08"), parse_day("02-05"), 3, 5.0),
                (2, "", parse_day("02-05"), parse_day("02-05"), 1, 2.0),
                (None, "Thai", parse_day("03-03"), parse_day("03-03"), 1, None),
            ],
        ),
        (
            details.customer_lifecycle_by_tag,
            "tag label orders gmv_usd past_orders",
            [
                (1, "Thai", "new", 2, 20.0, None),
                (1, "", "new", 1, 10.0, None),
                (2, "Thai", "active", 1, 5.0, 3),
                (None, "Thai", "unseen", 1, 3.0, None),
            ],
        ),
    ],
)
def test_details_with_duplicate_empty_and_null_cuisines(run, job, columns, expected):
    assert_same_rows(
        run(job, **CUISINE_TABLES).select("customer_id", *columns.split()), expected
    )
