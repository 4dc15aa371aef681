"""Approximate distinct ambulance counts per area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.geo import tile_index
from geodispatch.functions.times import hour_start, utc_date, utc_hour
from geodispatch.plans.fleet.fixes import usable_fixes
from geodispatch.sources.tables import read_table

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def estimate_presence(gps: DataFrame) -> DataFrame:
    """Count fixes and estimate distinct ambulances per one-degree tile, by hour, by day and overall (``all``).

    The fixes are scanned once to build hourly HyperLogLog sketches, which are merged for the longer periods.
    """
    day_expr = f"string({utc_date('hour')})"
    labels_expr = f"array(concat({day_expr}, format_string(' %02d', {utc_hour('hour')})), {day_expr}, 'all')"
    cell_exprs = [f"{tile_index(axis, 1)} AS cell_{axis}" for axis in ("lat", "lon")]
    return (
        usable_fixes(gps)
        .selectExpr(*cell_exprs, f"{hour_start('ts')} AS hour", "ambulance_id")
        .groupBy("cell_lat", "cell_lon", "hour")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"hll_sketch_agg(ambulance_id, {_HLL_PRECISION_BITS}) AS sketch"),
        )
        .selectExpr("*", f"explode({labels_expr}) AS period_label")
        .groupBy("cell_lat", "cell_lon", "period_label")
        .agg(
            F.expr("sum(n) AS n_fixes"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_ambulances"),
        )
    )


def fleet_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ambulances in each area by hour, by day and overall.

    An area is a one-degree tile. Fix counts are exact; ambulance counts are accurate to about one percent.
    """
    return estimate_presence(read_table(spark, data_dir, "ambulance_gps"))
