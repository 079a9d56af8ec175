"""Catalog of the standard reports, with the builder, input grain and sort order of each."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.reports import definitions
from farehouse.reports.measures import AMOUNT_MEASURES, COUNT_MEASURES
from farehouse.sources.warehouse import TableSpec

# Grouping columns of the shared summaries. The overview's row count does not grow with trip volume.
_OVERVIEW_GRAIN = (
    "trip_date",
    "hour_of_day",
    "pickup_city",
    "trip_status",
    "payment_method",
)
_RIDER_GRAIN = ("rider_id", "rider_name", "payment_method")
_DRIVER_GRAIN = ("driver_id", "driver_name", "payment_method")
# The measures that the reports read from each summary.
SUMMARY_MEASURES = {
    _OVERVIEW_GRAIN: (*COUNT_MEASURES, *AMOUNT_MEASURES),
    _RIDER_GRAIN: ("trips",),
    _DRIVER_GRAIN: ("trips", "fare"),
}


def report_table(builder: Callable) -> TableSpec:
    return TableSpec("gold", f"report_{builder.__name__}")


@dataclass(frozen=True)
class Report:
    """A report's builder, input grain and sort order.

    `grain` is None for a trip-level report. `listing` holds the sort keys; a "-" prefix means descending.
    """

    build: Callable[[DataFrame], DataFrame]
    grain: tuple[str, ...] | None
    listing: tuple[str, ...] = ()

    @property
    def table(self) -> TableSpec:
        return report_table(self.build)

    def in_listing_order(self, df: DataFrame) -> DataFrame:
        sort_order = [
            F.desc(key[1:]) if key.startswith("-") else F.asc(key)
            for key in self.listing
        ]
        return df.orderBy(*sort_order) if sort_order else df


REPORTS = (
    Report(definitions.daily_revenue, _OVERVIEW_GRAIN, ("trip_date",)),
    Report(definitions.status_distribution, _OVERVIEW_GRAIN),
    Report(definitions.driver_performance, _DRIVER_GRAIN, ("-total_earnings",)),
    Report(definitions.city_demand, _OVERVIEW_GRAIN, ("-trip_count",)),
    Report(definitions.trip_insights, _OVERVIEW_GRAIN),
    Report(definitions.dod_revenue, _OVERVIEW_GRAIN, ("trip_date",)),
    Report(definitions.trip_growth, _OVERVIEW_GRAIN, ("trip_date",)),
    Report(definitions.cancellation_rate, _OVERVIEW_GRAIN, ("trip_date",)),
    Report(definitions.late_data, None, ("-days_late",)),
    Report(definitions.payment_distribution, _OVERVIEW_GRAIN, ("-trip_count",)),
    Report(
        definitions.daily_payment_trend,
        _OVERVIEW_GRAIN,
        ("trip_date", "payment_method"),
    ),
    Report(definitions.rider_payment_preference, _RIDER_GRAIN, ("rider_id",)),
    Report(
        definitions.driver_earnings_by_payment,
        _DRIVER_GRAIN,
        ("driver_id", "payment_method"),
    ),
    Report(
        definitions.city_payment_preference,
        _OVERVIEW_GRAIN,
        ("pickup_city", "-trip_count"),
    ),
    Report(
        definitions.cancellation_by_payment,
        _OVERVIEW_GRAIN,
        ("-cancellation_rate_pct",),
    ),
    Report(definitions.avg_fare_by_payment, _OVERVIEW_GRAIN, ("-avg_fare",)),
    Report(
        definitions.repeat_payment_behavior, _RIDER_GRAIN, ("rider_id", "payment_rank")
    ),
    Report(
        definitions.peak_hour_payment, _OVERVIEW_GRAIN, ("hour_of_day", "-trip_count")
    ),
)
