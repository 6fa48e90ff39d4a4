"""Jobs over the metered trip table ``taxi_trips``: views, row-level changes, layouts and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import safe_ratio, utc_date, utc_hour
from ledgerlake.history import ChangeTable
from ledgerlake.layout import Layout, compact_files as compact, file_stats as per_file
from ledgerlake.layout.partitioning import read_window, write_layout
from ledgerlake.operators import merge, ordering, regression, stats
from ledgerlake.session import pin_utc, table_path, work_dir
from ledgerlake.sources.tables import define_view

# Comment stored on the renamed distance column.
DISTANCE_COMMENT = "The elapsed trip distance in miles reported by the taximeter."
# Target size of compacted files: 50 MiB.
COMPACT_TARGET_BYTES = 52_428_800
# Money and distance columns described by the moments job.
MOMENT_COLUMNS = ["fare_amount", "tip_amount", "trip_distance", "total_amount"]
# Pickup window read back through the daily layout.
WINDOW_START, WINDOW_END = "2026-02-10 00:00:00", "2026-02-12 00:00:00"

LONG_DISTANCE_VIEW = "long_distance_trips"
NEGATIVE_AMOUNTS_VIEW = "negative_amount_trips"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.parquet(table_path(data_dir, "taxi_trips"))


def long_distance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored view of trips over 35 miles, renamed and reordered, numbered by total then distance."""
    pin_utc(spark)
    src = table_path(data_dir, "taxi_trips")
    view = define_view(
        spark,
        LONG_DISTANCE_VIEW,
        f"SELECT trip_distance, total_amount, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime "
        f"FROM parquet.`{src}` WHERE trip_distance > 35 ORDER BY total_amount, trip_distance",
        ["distance", "total", "vendor", "pickup", "dropoff"],
    )
    order = [F.col(c).asc() for c in ("total", "distance", "pickup", "dropoff", "vendor")]
    return ordering.number_rows(view, order).select("position", "distance", "total", "vendor", "pickup", "dropoff")


def negative_amounts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored view of trips with a negative total, numbered by total."""
    pin_utc(spark)
    src = table_path(data_dir, "taxi_trips")
    view = define_view(
        spark,
        NEGATIVE_AMOUNTS_VIEW,
        f"SELECT total_amount, trip_distance, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime "
        f"FROM parquet.`{src}` WHERE total_amount < 0 ORDER BY total_amount",
        ["total", "distance", "vendor", "pickup", "dropoff"],
    )
    order = [F.col(c).asc() for c in ("total", "distance", "pickup", "dropoff", "vendor")]
    return ordering.number_rows(view, order).select("position", "total", "distance", "vendor", "pickup", "dropoff")


def evolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename fare and distance, move distance after fare and comment it, in a table that already holds its rows."""
    table = ChangeTable(spark, work_dir(spark, "evolved_trips"))
    table.append(trips(spark, data_dir))
    table.change_columns(
        rename={"fare_amount": "fare", "trip_distance": "distance"}, after={"distance": "fare"}, comments={"distance": DISTANCE_COMMENT}
    )
    return table.read()


def trips_partitioned_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips written by pickup day, then a two-day window read through the layout."""
    layout = Layout("tpep_pickup_datetime", "day", "pickup_day")
    out = work_dir(spark, "trips_by_day")
    write_layout(trips(spark, data_dir), out, layout, table="trips_by_day")
    window = read_window(spark, out, layout, WINDOW_START, WINDOW_END, table="trips_by_day")
    return window.select("pickup_day", "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount")


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data file of the trip table: rows, NULL passenger counts, pickup and fare bounds."""
    out = per_file(trips(spark, data_dir), null_counts=["passenger_count"], bounds=["tpep_pickup_datetime", "fare_amount"])
    return out.select(
        "file_name",
        "bytes",
        "rows",
        "null_passenger_count",
        F.col("min_tpep_pickup_datetime").alias("min_pickup"),
        F.col("max_tpep_pickup_datetime").alias("max_pickup"),
        F.col("min_fare_amount").alias("min_fare"),
        F.col("max_fare_amount").alias("max_fare"),
    )


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table rewritten toward 50 MiB files; same rows."""
    pin_utc(spark)
    out = compact(spark, table_path(data_dir, "taxi_trips"), work_dir(spark, "compacted_trips"), COMPACT_TARGET_BYTES)
    return out.select("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount", "total_amount")


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per UTC pickup hour."""
    t = trips(spark, data_dir)
    return t.groupBy(utc_hour("tpep_pickup_datetime").alias("pickup_hour")).agg(F.count(F.lit(1)).alias("trips")).select(
        "pickup_hour", utc_date("pickup_hour").alias("pickup_day"), "trips"
    )


FARE_FILTER_COLUMNS = ["vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type"]


def fare_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.zscore_filter(trips(spark, data_dir), "fare_amount", 3.0, positive=True)


def fare_zscore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips within three population standard deviations of the mean fare, then positive fares."""
    return fare_filtered(spark, data_dir).select(*FARE_FILTER_COLUMNS)


def tip_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.sigma_band_filter(fare_filtered(spark, data_dir), "tip_amount", 3.0)


def tip_sigma_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips of fare-filtered trips that are positive and under three standard deviations."""
    return tip_band(spark, data_dir).select("tip_amount")


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin fare histograms before and after outlier removal."""
    t, fare = trips(spark, data_dir), F.col("fare_amount")
    filtered = F.when(stats.zscore_condition(t, "fare_amount"), fare)
    return stats.histograms(t, {"raw": (fare, 10), "filtered": (filtered, 10)}).withColumnsRenamed({"series": "stage", "count": "trips"})


def tip_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip histograms: 22 bins over fare-filtered trips, 50 bins over the tip band."""
    t, tip = fare_filtered(spark, data_dir), F.col("tip_amount")
    band = F.when(stats.sigma_band_condition(t, "tip_amount"), tip)
    return stats.histograms(t, {"all_tips": (tip, 22), "band": (band, 50)}).withColumnRenamed("count", "trips")


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population deviation of fare, tip, distance and total."""
    return stats.column_moments(trips(spark, data_dir), MOMENT_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, and type and non-NULL count per column."""
    return stats.column_profile(trips(spark, data_dir))


def fare_per_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with fare per mile as a float; zero or missing distance gives NULL."""
    t = trips(spark, data_dir)
    return t.select(
        "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount", "trip_distance",
        safe_ratio("fare_amount", "trip_distance", "float").alias("fare_per_distance_unit"),
    )


def short_trip_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete trips over 4 per mile or over 2 miles, then those with no ratio; written and read back."""
    t = fare_per_distance(spark, data_dir)
    r = F.col("fare_per_distance_unit")
    kept = merge.delete_where(merge.delete_where(t, (r > 4.0) | (F.col("trip_distance") > 2.0)), r.isNull())
    out = work_dir(spark, "short_trips")
    kept.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete trips with a negative total or an airport fee over 1; NULL predicates keep the row."""
    t = trips(spark, data_dir)
    kept = merge.delete_where(t, (F.col("total_amount") < 0) | (F.col("airport_fee") > 1))
    out = work_dir(spark, "trips_after_delete")
    kept.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "pulocationid", "total_amount", "airport_fee"
    )


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Void negative fares and take them out of the total, both from the old row."""
    t = trips(spark, data_dir)
    updated = merge.update_where(
        t, {"fare_amount": F.lit(0.0), "total_amount": F.col("total_amount") - F.col("fare_amount")}, F.col("fare_amount") < 0
    )
    return updated.select("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount", "total_amount")


TIP_NUMBERS = ["passenger_count", "trip_distance", "fare_amount", "extra", "tolls_amount", "congestion_surcharge", "airport_fee"]


def tip_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature of a trip adds to a linear model of its tip per mile."""
    t = trips(spark, data_dir).withColumn("pickup_hour", F.hour("tpep_pickup_datetime"))
    return regression.feature_contributions(t, safe_ratio("tip_amount", "trip_distance"), TIP_NUMBERS, ["payment_type", "pickup_hour"])
