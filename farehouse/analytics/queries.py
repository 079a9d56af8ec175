"""Named analytics queries that run against a warehouse or an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import cities, dashboard, drivers, riders
from farehouse.plans.inputs import open_inputs
from farehouse.schemas import DRIVER, RIDER


def rider_payment_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment method switching statistics per rider."""
    return riders.compute_payment_switching(open_inputs(spark, data_dir).trips())


def rider_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and revenue by signup month."""
    inputs = open_inputs(spark, data_dir)
    return riders.compute_cohort_retention(inputs.trips(), inputs.people(RIDER))


def rider_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all riders by spend."""
    inputs = open_inputs(spark, data_dir)
    return riders.rank_riders_by_spend(inputs.trips(), inputs.people(RIDER))


def cancellation_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled trips that were rebooked shortly afterwards, per city and day."""
    return riders.compute_rebooking_stats(open_inputs(spark, data_dir).trips())


def top_drivers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-earning drivers per city and day."""
    inputs = open_inputs(spark, data_dir)
    return drivers.rank_top_earners(inputs.trips(), inputs.people(DRIVER))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's trips into shifts."""
    return drivers.sessionize_shifts(open_inputs(spark, data_dir).trips())


def driver_adjusted_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's completion rate, adjusted for rider effects."""
    return drivers.compute_adjusted_completion_rates(
        open_inputs(spark, data_dir).trips()
    )


def repeat_pair_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of repeat rider-driver pairs."""
    return drivers.find_repeat_pair_groups(open_inputs(spark, data_dir).trips())


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip volume, revenue and median duration per city pair."""
    return cities.build_route_matrix(open_inputs(spark, data_dir).trips())


def city_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per city and day."""
    return cities.compute_peak_concurrency(open_inputs(spark, data_dir).trips())


def rolling_city_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand per city with rolling 24-hour metrics."""
    return cities.compute_rolling_demand(open_inputs(spark, data_dir).trips())


def pickup_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request-to-pickup wait times per city and hour of day."""
    return cities.compute_pickup_wait_times(open_inputs(spark, data_dir).versions())


def city_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cities by PageRank over inter-city trips."""
    return cities.compute_city_pagerank(open_inputs(spark, data_dir).trips())


def trip_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard KPIs by day, city and payment method, with all subtotals."""
    return dashboard.build_kpi_cube(open_inputs(spark, data_dir).trips())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders and drivers by writing HLL sketches and rolling them up."""
    inputs = open_inputs(spark, data_dir)
    return dashboard.estimate_active_users(inputs.warehouse, inputs.trips())


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 fares per city and payment method."""
    return dashboard.estimate_fare_quantiles(open_inputs(spark, data_dir).trips())


def approx_heavy_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter riders in each daily file."""
    return dashboard.find_heavy_hitter_riders(open_inputs(spark, data_dir).feed())
