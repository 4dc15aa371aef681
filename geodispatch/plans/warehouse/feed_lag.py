"""Measure the lag between event time and broker arrival for the live feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.times import hour_start, seconds_between
from geodispatch.plans.incidents.parsing import load_live_incidents
from geodispatch.sources.tables import read_table

PERCENTILES = (50, 95, 99)

# Bounds the relative rank error at 1 / accuracy, using a few kilobytes per group regardless of group size.
_PERCENTILE_ACCURACY = 1000


def compute_hourly_lags(
    df: DataFrame, topic: str, sent_col: str, received_col: str
) -> DataFrame:
    """Compute the count, maximum and percentiles of ``received_col`` minus ``sent_col``, by hour of receipt."""
    quantiles = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    return (
        df.selectExpr(
            f"{hour_start(received_col)} AS hour_start",
            f"{seconds_between(sent_col, received_col)} AS lag",
        )
        .where("lag IS NOT NULL")
        .groupBy("hour_start")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("max(lag) AS max_sec"),
            F.expr(
                f"percentile_approx(lag, array({quantiles}), {_PERCENTILE_ACCURACY}) AS marks"
            ),
        )
        .selectExpr(
            f"'{topic}' AS topic",
            "* EXCEPT (marks)",
            *(
                f"marks[{i}] AS p{percentile}_sec"
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def feed_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the arrival lag of incident messages and GPS fixes.

    One row per topic and UTC hour of receipt. Counts and maxima are exact; percentiles are approximate, with a rank
    error of at most 0.1%.
    """
    incident_lags = compute_hourly_lags(
        load_live_incidents(spark, data_dir),
        "incident_messages",
        "start_time",
        "broker_ts",
    )
    gps_lags = compute_hourly_lags(
        read_table(spark, data_dir, "ambulance_gps"),
        "ambulance_gps",
        "ts",
        "received_at",
    )
    return incident_lags.union(gps_lags)
