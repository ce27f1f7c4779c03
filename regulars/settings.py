"""Business rules that jobs take as parameters, and their defaults."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from regulars.functions.weeks import Weeks

# Booking states as written by the ordering system; any other spelling is invalid.
COMPLETED = "COMPLETED"
BOOKING_STATES = (COMPLETED, "CANCELLED", "UNALLOCATED", "FAILED", "REFUNDED")


@dataclass(frozen=True)
class Scope:
    """Filter that defines which bookings count as orders.

    An order has a non-null booking date and matches `state` and `city_id` (None means all cities).
    """

    city_id: int | None = None
    state: str = COMPLETED

    def admits(self) -> Column:
        """Return a predicate that is true for bookings that count as orders."""
        predicate = F.col("booked_on").isNotNull() & (F.col("state") == self.state)
        if self.city_id is not None:
            predicate &= F.col("city_id") == self.city_id
        return predicate


@dataclass(frozen=True)
class Rules:
    """The report lookback window and the days of inactivity after which a customer has churned."""

    lookback_weeks: int = 8
    active_days: int = 28

    def __post_init__(self) -> None:
        if not 0 < self.active_days <= self.lookback_days:
            raise ValueError(
                f"active_days must be positive and within the lookback, got {self}"
            )

    @property
    def lookback_days(self) -> int:
        return 7 * self.lookback_weeks


DEFAULT_RULES = Rules()
ALL_CITIES = Scope()
# Default city for the weekly reports.
HOME_CITY = Scope(city_id=10)

# Default dates for job parameters.
SEASON = Weeks(date(2024, 1, 1), date(2024, 6, 24))
REPORT_WEEK = date(2024, 3, 4)
REPORT_WEEKS = Weeks(date(2024, 2, 26), date(2024, 6, 24))
FORECAST_WEEK = date(2024, 6, 3)
