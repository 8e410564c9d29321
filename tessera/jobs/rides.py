"""Ride-report jobs: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import storage
from ..plans import rides
from ..sources.sinks import overwrite_and_read
from ..sources.tables import Tables


def _trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)["trip"]


def trip_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the full ride extract and the report subset; return the subset as stored."""
    trip = _trip(spark, tables_dir)
    overwrite_and_read(trip, storage.table_path(spark, tables_dir, "trip_extract"))
    return overwrite_and_read(rides.staged_trips(trip), storage.table_path(spark, tables_dir, "trip_report"))


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.route_counts(_trip(spark, tables_dir))


def repeated_request_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = rides.repeated_request_times(_trip(spark, tables_dir))
    return overwrite_and_read(rows, storage.table_path(spark, tables_dir, "repeated_request_times"))


def trip_time_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.trip_time_of_day_profile(_trip(spark, tables_dir))


def trip_spend_by_group_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.trip_spend_by_group_month(_trip(spark, tables_dir))


def trip_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.trip_duplicate_ids(_trip(spark, tables_dir))


def top_riders_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.top_riders_by_spend(_trip(spark, tables_dir))


def trip_overlap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.trip_overlap_audit(_trip(spark, tables_dir))
