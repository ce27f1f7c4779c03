"""The weekly fact table and the scorecards published from it."""

import logging
import operator
from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from regulars.functions.weeks import Weeks
from regulars.operators.acquisition import get_first_order_bookings, build_markers
from regulars.operators.activity import build_weekly_fact
from regulars.operators.corrections import apply_corrections
from regulars.operators.labels import BUYER_LABELS, LAPSE_LABELS
from regulars.operators.orders import select_orders, with_merchant_attributes
from regulars.operators.scorecards import (
    control_totals,
    build_lapse_scorecard,
    build_lifecycle_scorecard,
)
from regulars.operators.spreading import profile_key_skew
from regulars.settings import DEFAULT_RULES, Rules, Scope
from regulars.sources import files, schemas
from regulars.sources.inputs import Inputs
from regulars.sources.progress import pin_settings
from regulars.sources.scratch import materialize
from regulars.sources.stored import StoredTable, resolve_output_dir, with_week_partition

log = logging.getLogger(__name__)

FACT_TABLE = "weekly_activity"

# Maps each scorecard name to its segment column and labels.
SCORECARDS = {
    "brand_lifecycle": ("brand", BUYER_LABELS),
    "tag_lifecycle": ("tag", BUYER_LABELS),
    "brand_lapse": ("brand", LAPSE_LABELS),
    "tag_lapse": ("tag", LAPSE_LABELS),
}

_MONETARY_COLUMNS = ("gross_value", "promo_value", "fx_per_usd")


class Warehouse:
    """Manages the week-partitioned tables for one scope in one output directory.

    If `corrected` is set, tables are computed from bookings with `booking_changes` applied. The
    flag is persisted as a marker file, so later jobs cannot revert a correction. Metadata also
    records which fact weeks are complete (including empty ones) and the rules for each scorecard.

    USD amounts are exact decimals if all booking amounts and rates are decimals, otherwise doubles.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        scope: Scope,
        rules: Rules = DEFAULT_RULES,
        corrected: bool = False,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir, keep_decimals=True)
        self.folder = resolve_output_dir(spark, out_dir)
        self.scope = scope
        self.rules = rules
        self._corrected_note = f"{self.folder}/{FACT_TABLE}/_corrected"
        self.corrected = corrected or files.exists(spark, self._corrected_note)
        self._listed: dict[Weeks, DataFrame] = {}

    def check_inputs(self, first_orders: bool = True) -> None:
        """Validate the input schemas, raising on a mismatch before anything is written."""
        self.inputs.require("bookings", "merchants")
        if first_orders:
            self.inputs.require("first_orders")
        if self.corrected:
            self.inputs.require("booking_changes")

    def table(self, name: str) -> StoredTable:
        """Return the fact table or one of the SCORECARDS tables by name."""
        schema = (
            schemas.WEEKLY_ACTIVITY
            if name == FACT_TABLE
            else schemas.build_scorecard_schema(*SCORECARDS[name])
        )
        if all(
            isinstance(self.inputs.bookings.schema[c].dataType, DecimalType)
            for c in _MONETARY_COLUMNS
        ):
            schema = schemas.with_amount_type(schema, schemas.DECIMAL_AMOUNT)
        return StoredTable(self.spark, f"{self.folder}/{name}", schema)

    @cached_property
    def fact(self) -> StoredTable:
        """The weekly fact table. Raises ValueError if it was built for a different scope."""
        fact_table = self.table(FACT_TABLE)
        decimal_settings = (
            ["decimal dollars"]
            if fact_table.schema["gmv_usd"].dataType != schemas.AMOUNT
            else []
        )
        pin_settings(self.spark, fact_table.path, self.scope, *decimal_settings)
        return fact_table

    def whole_weeks(self) -> set[date]:
        """Return the complete fact weeks, meaning those computed from all seven days."""
        marker_names = files.list_directory(self.spark, f"{self.fact.path}/_whole")
        return {
            week
            for marker in marker_names
            for week in Weeks(*map(date.fromisoformat, marker.split("_")))
        }

    def seed_fact(self) -> None:
        """Initialize the fact table from all uncorrected bookings if it does not exist yet."""

        def build_initial_fact() -> DataFrame:
            orders_df = select_orders(self.inputs.bookings, self.scope)
            skew_profile = profile_key_skew(orders_df, "customer_id")
            return build_weekly_fact(
                orders_df, self.inputs.merchants, census=skew_profile
            )

        if not self.whole_weeks() and self.fact.seed(build_initial_fact):
            self._note_whole(list(map(date.fromisoformat, self.fact.partitions())))

    def refresh_fact(
        self, weeks: Collection[date], next_monday: date | None = None
    ) -> None:
        """Recompute the fact for `weeks` in full, and for `next_monday` from that day only."""
        date_filter = reduce(
            operator.or_,
            (week_range.hold("booked_on") for week_range in Weeks.runs(weeks)),
        )
        if next_monday:
            date_filter |= F.col("booked_on") == next_monday
        fact_table = self.fact
        predicate = self.scope.admits() & date_filter
        orders_df = select_orders(self._bookings(predicate), self.scope)
        scan_df = self.inputs.bookings.filter(predicate)
        customer_ids_df = scan_df.select("customer_id")
        if self.corrected:
            customer_ids_df = customer_ids_df.union(
                self.inputs.booking_changes.filter(predicate).select("customer_id")
            )
        fact_df = build_weekly_fact(
            orders_df,
            self.inputs.merchants,
            scan_df,
            profile_key_skew(customer_ids_df, "customer_id"),
        )
        if self.corrected and not files.exists(self.spark, self._corrected_note):
            files.write_metadata(self.spark, self._corrected_note, {})
        fact_table.replace(fact_df, [*weeks, next_monday] if next_monday else weeks)
        self._note_whole(weeks)

    def prepare_fact(
        self, report_weeks: Collection[date], late_weeks: int | None = None
    ) -> None:
        """Refresh the fact table for `report_weeks` and their full lookback window.

        If `late_weeks` is set, complete weeks further back than that are treated as final.
        """
        weeks_to_refresh = self._weeks_of(FACT_TABLE, report_weeks)
        if late_weeks is not None:
            weeks_to_refresh -= self.whole_weeks() - _include_preceding_weeks(
                report_weeks, late_weeks
            )
        self.refresh_fact(weeks_to_refresh)

    def complete_fact(self, report_weeks: Weeks) -> None:
        """Backfill any missing or incomplete fact weeks that the reports depend on."""
        if (
            missing_weeks := self._weeks_of(FACT_TABLE, report_weeks)
            - self.whole_weeks()
        ):
            log.info(
                "building the fact for %s", ", ".join(map(str, sorted(missing_weeks)))
            )
            self.refresh_fact(missing_weeks)

    def claim_rules(self, *names: str) -> None:
        """Pin the rules for these scorecards. Raises ValueError if any has different rules."""
        for name in names:
            pin_settings(self.spark, f"{self.folder}/{name}", self.rules)

    def publish(self, name: str, weeks: Weeks) -> None:
        """Recompute and overwrite `weeks` of a scorecard from the stored fact table."""
        segment, labels = SCORECARDS[name]
        activity_df = self.fact.read(self._weeks_of(FACT_TABLE, weeks))
        if labels == LAPSE_LABELS:
            scorecard_df = build_lapse_scorecard(
                activity_df, weeks, segment, self.rules
            )
        else:
            markers_df = build_markers(self._first_orders(weeks), segment)
            scorecard_df = build_lifecycle_scorecard(
                activity_df, markers_df, weeks, segment, self.rules
            )
        self.table(name).replace(with_week_partition(scorecard_df), weeks)

    def report(self, name: str, weeks: Weeks, reuse_fact: bool) -> DataFrame:
        """Publish a scorecard and read it back, refreshing the fact unless `reuse_fact` is set."""
        self.check_inputs(first_orders=SCORECARDS[name][1] == BUYER_LABELS)
        if reuse_fact and not (self.fact.partitions() or self.whole_weeks()):
            raise FileNotFoundError(
                f"there is no stored weekly fact to reuse in {self.folder}"
            )
        self.claim_rules(name)
        if reuse_fact:
            self.complete_fact(weeks)
        else:
            self.prepare_fact(weeks)
        self.publish(name, weeks)
        return self.table(name).read(weeks)

    def control_totals(
        self, names: Sequence[str], report_weeks: Collection[date]
    ) -> DataFrame:
        """Return row counts and measure totals per table and week, for reconciling a run."""
        totals_dfs = [
            control_totals(
                self.table(name).read(self._weeks_of(name, report_weeks)), name
            )
            for name in names
        ]
        return reduce(DataFrame.unionByName, totals_dfs)

    def _weeks_of(self, name: str, report_weeks: Collection[date]) -> set[date]:
        return _include_preceding_weeks(
            report_weeks, self.rules.lookback_weeks if name == FACT_TABLE else 0
        )

    def _note_whole(self, weeks: Collection[date]) -> None:
        for week_range in Weeks.runs(set(weeks) - self.whole_weeks()):
            files.write_metadata(
                self.spark,
                f"{self.fact.path}/_whole/{week_range.first}_{week_range.last}",
                {},
            )

    def _first_orders(self, weeks: Weeks) -> DataFrame:
        """Return first orders in `weeks` with merchant attributes, cached across scorecards."""
        if weeks not in self._listed:
            bookings_df = self._bookings(weeks.hold("booked_on"))
            first_orders_df = get_first_order_bookings(
                bookings_df, self.inputs.first_orders
            )
            first_orders_df = first_orders_df.select(
                "customer_id", "merchant_id", "booked_on"
            )
            self._listed[weeks] = with_merchant_attributes(
                materialize(first_orders_df), self.inputs.merchants
            )
        return self._listed[weeks]

    def _bookings(self, predicate: Column) -> DataFrame:
        if self.corrected:
            return apply_corrections(
                self.inputs.bookings, self.inputs.booking_changes, predicate
            )
        return self.inputs.bookings.filter(predicate)


def _include_preceding_weeks(weeks: Collection[date], num_weeks: int) -> set[date]:
    return {
        week
        for week_range in Weeks.runs(weeks)
        for week in week_range.extended(before=num_weeks)
    }
