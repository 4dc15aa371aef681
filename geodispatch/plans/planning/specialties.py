"""Measure whether a required specialty is available in range, and whether dispatch sends patients to it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.operators.spatial import radius_join
from geodispatch.plans.dispatch.rule import SEARCH_RADIUS_M, build_zone_dispatcher
from geodispatch.plans.hospitals.providers import normal_specialty
from geodispatch.plans.hospitals.registry import described_hospitals
from geodispatch.plans.incidents.parsing import load_live_incidents
from geodispatch.workspace import materialize_all


def summarize_specialty_coverage(
    decisions: DataFrame, hospitals: DataFrame, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Count dispatch decisions by required specialty, matching them against each hospital's ``specialties``."""
    requests = decisions.selectExpr(
        f"{normal_specialty('needed_specialty')} AS specialty",
        "lat",
        "lon",
        "facility_id",
    )
    demand, supply = materialize_all(
        requests.where("specialty != ''")
        .groupBy(*requests.columns)
        .agg(F.expr("count(*) AS n")),
        hospitals.selectExpr(
            "facility_id",
            "lat AS site_lat",
            "lon AS site_lon",
            "explode(specialties) AS specialty",
        ),
    )
    measure_dfs = {
        "n_messages": demand,
        "n_in_range": radius_join(
            demand,
            supply.drop("facility_id"),
            radius_m,
            on=["specialty"],
            how="left_semi",
        ),
        "n_sent_there": demand.join(supply, ["facility_id", "specialty"], "left_semi"),
    }
    tagged_dfs = (
        df.selectExpr("specialty", "n", f"'{name}' AS measure")
        for name, df in measure_dfs.items()
    )
    totals = (
        F.expr(f"sum(if(measure = '{name}', n, 0)) AS {name}") for name in measure_dfs
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy("specialty").agg(*totals)


def specialty_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each specialty, count the messages that require it, have it within 10 km, and were dispatched to it.

    The gap between the first two counts shows where new departments are needed. The gap between the last two is what
    the standard rule loses by ignoring specialties, and so an upper bound on the gain from weighted dispatch.
    """
    decisions = build_zone_dispatcher(spark, data_dir).decide(
        load_live_incidents(spark, data_dir)
    )
    return summarize_specialty_coverage(decisions, described_hospitals(spark, data_dir))
