"""Tests for the daily warehouse refresh and data quality checks."""

import datetime

import pytest
from geodispatch.plans.warehouse.feed_lag import feed_lag_percentiles
from geodispatch.plans.warehouse.positions import (
    COORDINATE_COLUMNS,
    Bounds,
    validate_positions,
)
from geodispatch.sources.tables import read_table
from tests.comparison import assert_same_rows

MONDAY = datetime.date(2025, 3, 3)
TUESDAY = datetime.date(2025, 3, 4)


def test_validate_positions_partitions_by_bounds_and_preserves_rows(
    spark, awkward, tmp_path
):
    validate_positions(
        spark,
        awkward,
        str(tmp_path),
        Bounds(min_lat=40, max_lat=42, min_lon=-74, max_lon=0),
    )
    for table in COORDINATE_COLUMNS:
        output_df = spark.read.parquet(f"{tmp_path}/{table}").drop("verdict")
        raw_df = read_table(spark, awkward, table)
        assert output_df.exceptAll(raw_df).union(raw_df.exceptAll(output_df)).isEmpty()
    in_bounds_df = read_table(spark, awkward, "hospitals").where(
        "y BETWEEN 40 AND 42 AND x BETWEEN -74 AND 0"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/hospitals/verdict=valid").toArrow(),
        in_bounds_df.toArrow(),
    )


def test_lag_percentile_rank_error_is_within_one_percent(tables):
    events = [
        ("incident_messages", row["start_time"], row["broker_ts"])
        for row in tables.stated("parse_incidents")
    ]
    events += [
        ("ambulance_gps", row["ts"], row["received_at"])
        for row in tables.raw("ambulance_gps")
    ]
    lags_by_topic_hour = {}
    for topic, event_time, received_at in events:
        if event_time is not None:
            hour = received_at.replace(minute=0, second=0, microsecond=0)
            lags_by_topic_hour.setdefault((topic, hour), []).append(
                (received_at - event_time).total_seconds()
            )
    for row in tables.run(feed_lag_percentiles):
        lags = lags_by_topic_hour.pop((row["topic"], row["hour_start"]))
        assert (row["n_rows"], row["max_sec"]) == (len(lags), max(lags))
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}_sec"]
            assert value in lags
            assert 100 * sum(lag <= value for lag in lags) >= (percentile - 1) * len(
                lags
            )
            assert 100 * sum(lag < value for lag in lags) <= (percentile + 1) * len(
                lags
            )
    assert not lags_by_topic_hour
