"""Weekly retention report jobs: the fact table, the scorecards, and their backfills and refreshes.

A scorecard job first refreshes the fact table partitions that it reads. Pass `reuse_fact` when
another job has already refreshed them, so that only missing or incomplete weeks are built.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.weeks import Weeks
from regulars.operators import acquisition, scorecards
from regulars.operators.activity import orders_to_fact_rows
from regulars.operators.corrections import find_stale_weeks
from regulars.operators.orders import select_orders, with_merchant_attributes
from regulars.plans.warehouse import FACT_TABLE, Warehouse
from regulars.settings import (
    ALL_CITIES,
    HOME_CITY,
    REPORT_WEEK,
    REPORT_WEEKS,
    DEFAULT_RULES,
    SEASON,
    Rules,
    Scope,
)
from regulars.sources.inputs import Inputs
from regulars.sources.progress import iter_pending_steps
from regulars.sources.stored import resolve_output_dir, overwrite_by_week

log = logging.getLogger(__name__)

WEEKLY_SCORECARDS = ("brand_lifecycle", "tag_lifecycle", "brand_lapse")
WEEKLY_TABLES = (FACT_TABLE, *WEEKLY_SCORECARDS)
ROLLUP_WEEKS = SEASON.extended(after=-1)
CORRECTED_WEEKS = Weeks(date(2023, 12, 25), REPORT_WEEK)


def weekly_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = ROLLUP_WEEKS.first,
    end: date = ROLLUP_WEEKS.last,
    scope: Scope = HOME_CITY,
    include_next_monday: bool = True,
) -> DataFrame:
    """Aggregate orders into the weekly fact table by customer, brand and tag list, in USD.

    `start` and `end` may be any dates in the first and last week. The following Monday is included
    as a partial preview of the next week, unless that week is already stored in full.
    """
    weeks = Weeks.covering(start, end)
    warehouse = Warehouse(spark, data_dir, out_dir, scope)
    warehouse.check_inputs(first_orders=False)
    if include_next_monday and _is_week_complete(warehouse, weeks.next_monday):
        log.warning(
            "leaving out Monday %s, whose whole week is stored", weeks.next_monday
        )
        include_next_monday = False
    warehouse.refresh_fact(weeks, weeks.next_monday if include_next_monday else None)
    return warehouse.fact.read(weeks.extended(after=int(include_next_monday)))


def brand_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
    reuse_fact: bool = False,
) -> DataFrame:
    """Report each brand's new, active, resurrected and unseen buyers in a week, with their spend."""
    warehouse = Warehouse(spark, data_dir, out_dir, scope, rules)
    return warehouse.report("brand_lifecycle", Weeks.only(week), reuse_fact)


def tag_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
    reuse_fact: bool = False,
) -> DataFrame:
    """Build the lifecycle scorecard per cuisine; an order counts in full for each of its tags."""
    warehouse = Warehouse(spark, data_dir, out_dir, scope, rules)
    return warehouse.report("tag_lifecycle", Weeks.only(week), reuse_fact).drop(
        "partition_date"
    )


def brand_lapse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
    reuse_fact: bool = False,
) -> DataFrame:
    """Report each brand's recent buyers inactive in `week` as pending or churned, with past spend."""
    warehouse = Warehouse(spark, data_dir, out_dir, scope, rules)
    return warehouse.report("brand_lapse", Weeks.only(week), reuse_fact)


def tag_lapse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
    reuse_fact: bool = False,
) -> DataFrame:
    """Report each cuisine's recent buyers inactive in `week` as pending or churned, with past spend."""
    warehouse = Warehouse(spark, data_dir, out_dir, scope, rules)
    return warehouse.report("tag_lapse", Weeks.only(week), reuse_fact)


def brand_lifecycle_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weeks: Weeks = REPORT_WEEKS,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
    reuse_fact: bool = False,
) -> DataFrame:
    """Backfill the brand lifecycle scorecard for `weeks` in one pass over the fact table."""
    warehouse = Warehouse(spark, data_dir, out_dir, scope, rules)
    return warehouse.report("brand_lifecycle", weeks, reuse_fact)


def tag_lifecycle_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weeks: Weeks = REPORT_WEEKS,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
    reuse_fact: bool = False,
) -> DataFrame:
    """Backfill the cuisine lifecycle scorecard for `weeks` in one pass over the fact table."""
    warehouse = Warehouse(spark, data_dir, out_dir, scope, rules)
    return warehouse.report("tag_lifecycle", weeks, reuse_fact).drop("partition_date")


def brand_lapse_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weeks: Weeks = REPORT_WEEKS,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
    reuse_fact: bool = False,
) -> DataFrame:
    """Backfill the brand lapse scorecard for `weeks` in one pass over the fact table."""
    warehouse = Warehouse(spark, data_dir, out_dir, scope, rules)
    return warehouse.report("brand_lapse", weeks, reuse_fact)


def tag_lapse_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weeks: Weeks = REPORT_WEEKS,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
    reuse_fact: bool = False,
) -> DataFrame:
    """Backfill the cuisine lapse scorecard for `weeks` in one pass over the fact table."""
    warehouse = Warehouse(spark, data_dir, out_dir, scope, rules)
    return warehouse.report("tag_lapse", weeks, reuse_fact)


def weekly_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
    late_weeks: int | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Write the fact table for a week, publish three scorecards from it and return control totals.

    An interrupted run resumes with the remaining tables. Rerunning after a completed run recomputes
    all tables, which picks up late-arriving rows. When scheduled weekly, the job need not rebuild
    the full lookback window: `late_weeks` sets how many earlier weeks can still receive late rows.
    With `corrected`, `booking_changes` are applied to the bookings, both in this run and in all
    later jobs that use the same output directory.
    """
    report_week = Weeks.only(week)
    warehouse = Warehouse(spark, data_dir, out_dir, scope, rules, corrected)
    warehouse.check_inputs()
    warehouse.claim_rules(*WEEKLY_SCORECARDS)

    settings = f"{data_dir} {scope} {rules} {late_weeks=} {warehouse.corrected=}"
    for table_name in iter_pending_steps(
        spark, f"{warehouse.folder}/_runs/{week}", WEEKLY_TABLES, settings
    ):
        if table_name == FACT_TABLE:
            warehouse.prepare_fact(report_week, late_weeks)
        else:
            warehouse.publish(table_name, report_week)
    return warehouse.control_totals(WEEKLY_TABLES, report_week)


def refresh_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weeks: Weeks = CORRECTED_WEEKS,
    scope: Scope = HOME_CITY,
) -> DataFrame:
    """Recompute the fact partitions for `weeks` from corrected bookings and return the full table.

    Other partitions are left unchanged. If the fact table does not exist yet, it is first seeded
    from the uncorrected bookings.
    """
    warehouse = Warehouse(spark, data_dir, out_dir, scope, corrected=True)
    warehouse.check_inputs(first_orders=False)
    warehouse.seed_fact()
    warehouse.refresh_fact(weeks)
    return warehouse.fact.read()


def restate_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    changed_since: date = SEASON.next_monday,
    weeks: Weeks = REPORT_WEEKS,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Republish, from corrected bookings, the reports in `weeks` that recent changes made stale.

    A changed booking affects its own week and every week whose lookback window includes it. Only
    those weeks and the fact partitions they read are recomputed. Returns their control totals.
    """
    warehouse = Warehouse(spark, data_dir, out_dir, scope, rules, corrected=True)
    warehouse.check_inputs()
    inputs = warehouse.inputs
    recent_changes = inputs.booking_changes.filter(
        F.col("changed_at").cast("date") >= changed_since
    )
    # Include all versions: a recent change may move a booking out of a week set by an earlier change.
    booking_versions = inputs.bookings.unionByName(
        inputs.booking_changes.select(inputs.bookings.columns)
    )
    stale_weeks_df = find_stale_weeks(booking_versions, recent_changes, rules).filter(
        weeks.hold("report_week")
    )
    stale_weeks = [
        week for (week,) in stale_weeks_df.select("report_week").distinct().collect()
    ]
    if stale_weeks:
        warehouse.claim_rules(*WEEKLY_SCORECARDS)
        warehouse.prepare_fact(stale_weeks)
    for week_range in Weeks.runs(stale_weeks):
        for table_name in WEEKLY_SCORECARDS:
            warehouse.publish(table_name, week_range)
    return warehouse.control_totals(WEEKLY_TABLES, stale_weeks)


def brand_lifecycle_by_city(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    week: date = REPORT_WEEK,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the brand lifecycle scorecard for all cities, tracking customer history per city."""
    weeks = Weeks.only(week)
    inputs = Inputs(spark, data_dir)
    orders = with_merchant_attributes(
        _load_orders_with_city(inputs, weeks, rules), inputs.merchants
    )
    activity = orders_to_fact_rows(orders)
    markers = acquisition.build_first_order_markers(
        inputs.bookings, inputs.first_orders, inputs.merchants, weeks
    )
    scorecard = scorecards.build_lifecycle_scorecard(
        activity, markers, weeks, "brand", rules, ["city_id"]
    )
    path = f"{resolve_output_dir(spark, out_dir)}/brand_lifecycle_by_city"
    return overwrite_by_week(scorecard, path, weeks=weeks)


def city_label_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = REPORT_WEEKS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report customers per city and week for all six labels, regardless of brand."""
    inputs = Inputs(spark, data_dir)
    orders = _load_orders_with_city(inputs, weeks, rules)
    activity = orders_to_fact_rows(orders)
    first_order_bookings = acquisition.get_first_order_bookings(
        inputs.bookings, inputs.first_orders, weeks
    )
    markers = acquisition.build_markers(first_order_bookings, "city_id")
    return scorecards.build_combined_scorecard(
        activity, markers, weeks, "city_id", rules
    )


def _load_orders_with_city(inputs: Inputs, weeks: Weeks, rules: Rules) -> DataFrame:
    orders = select_orders(
        inputs.bookings, ALL_CITIES, weeks.extended(before=rules.lookback_weeks)
    )
    return orders.filter(F.col("city_id").isNotNull())


def _is_week_complete(warehouse: Warehouse, week_start: date) -> bool:
    """Return whether the week is marked complete or has fact rows dated after its Monday."""
    if week_start in warehouse.whole_weeks():
        return True
    if str(week_start) not in warehouse.fact.partitions():
        return False
    return (
        not warehouse.fact.read([week_start])
        .filter(F.col("last_seen") > week_start)
        .isEmpty()
    )
