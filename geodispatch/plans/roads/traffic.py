"""Adjust travel times for current traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.scalars import is_finite_positive
from geodispatch.functions.times import utc_hour
from geodispatch.operators.ranking import first_per_key
from geodispatch.plans.roads.extract import filter_drivable_ways
from geodispatch.plans.roads.network import EDGE_KEY, load_road_edges
from geodispatch.sources.tables import read_table


def apply_traffic(edges: DataFrame, readings: DataFrame) -> DataFrame:
    """Multiply each edge's duration by its road's latest valid ``factor``, breaking ties by the highest factor."""
    latest_readings = first_per_key(
        readings.where(is_finite_positive("factor")),
        ["way_id"],
        "observed_at DESC, factor DESC",
    )
    edges_with_factor = edges.join(latest_readings, "way_id", "left").fillna(
        1.0, ["factor"]
    )
    return edges_with_factor.withColumn("duration_sec", F.expr("duration_sec * factor"))


def compute_daily_profiles(readings: DataFrame, roads: DataFrame) -> DataFrame:
    """Aggregate valid factors by road class and hour of day, weighting roads equally regardless of reading count."""
    grouped_readings = readings.where(is_finite_positive("factor")).groupBy(
        "way_id", "observed_at"
    )
    return (
        grouped_readings.agg(F.expr("max(factor) AS factor"))
        .groupBy("way_id", F.expr(f"{utc_hour('observed_at')} AS hour_of_day"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(factor) AS mean"),
            F.expr("max(factor) AS worst"),
        )
        .join(roads.selectExpr("way_id", "tags['highway'] AS highway"), "way_id")
        .groupBy("highway", "hour_of_day")
        .agg(
            F.expr("count(*) AS n_roads"),
            F.expr("sum(n) AS n_readings"),
            F.expr("avg(mean) AS mean_factor"),
            F.expr("max(worst) AS worst_factor"),
        )
    )


def load_traffic_adjusted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the road edges in ``data_dir`` with the latest traffic readings applied."""
    return apply_traffic(
        load_road_edges(spark, data_dir),
        read_table(spark, data_dir, "traffic_readings"),
    )


def traffic_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge of the road graph with its current traffic factor and travel time.

    A road's latest finite, positive reading applies to both directions. The factor defaults to 1 if there is none.
    """
    return load_traffic_adjusted_edges(spark, data_dir).select(
        *EDGE_KEY, "src", "dst", "factor", "observed_at", "duration_sec"
    )


def traffic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical traffic slowdown per road class and UTC hour of day.

    Most roads have no readings and are assumed to be free-flowing. These averages estimate the resulting error by hour.
    """
    roads = filter_drivable_ways(read_table(spark, data_dir, "osm_ways"))
    return compute_daily_profiles(
        read_table(spark, data_dir, "traffic_readings"), roads
    )
