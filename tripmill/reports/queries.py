"""Entry points that run each report on the valid trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.rules import BOTH_ENDS
from tripmill.reports import demand, estimates, fleet, revenue
from tripmill.sources.tables import read_table, read_valid_gps_trips, read_valid_trips
from tripmill.storage.folder import TableFolder


def demand_by_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, passengers, fares and typical trip length for each hour of the week."""
    return demand.by_time_slot(read_valid_trips(spark, data_dir))


def payment_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment types and tips by hour, for weekdays and weekends."""
    return demand.payment_mix(read_valid_trips(spark, data_dir))


def star_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dashboard cube of measures by weekday, hour and payment type, including all subtotals."""
    summary = demand.cube(read_valid_trips(spark, data_dir))
    return TableFolder.scratch(spark, "cube").replace("trip_cube", summary).frame


def speed_percentiles_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles for each hour of the week as a measure of congestion."""
    return demand.speed_percentiles(read_valid_trips(spark, data_dir))


def fare_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare per mile by distance band and passenger count."""
    return revenue.revenue_by_distance_band(read_valid_trips(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fare totals and trends for each pickup zone."""
    return revenue.daily_trend(read_valid_trips(spark, data_dir))


def top_routes_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each pickup district."""
    return revenue.top_routes(
        read_valid_trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones")
    )


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net arrivals per zone to show vehicle surpluses and shortages."""
    return fleet.hourly_balance(read_valid_trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's peak number of concurrent trips, which is the fleet size required that day."""
    return fleet.daily_peaks(read_valid_trips(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of duration, speed and fare per mile in a single scan."""
    return estimates.feature_quantiles(read_valid_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily route sketches and use them to estimate distinct routes per day, per month and overall."""
    sketches = estimates.daily_route_sketches(read_valid_trips(spark, data_dir))
    return estimates.distinct_routes(
        TableFolder.scratch(spark, "routes").replace("daily_routes", sketches).frame
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which grid cell pairs account for at least 0.1% of GPS trips."""
    return estimates.frequent_routes(read_valid_gps_trips(spark, data_dir, *BOTH_ENDS))
