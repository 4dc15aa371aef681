"""Impute driving times that are missing from the routing service.

Duration is modelled as a power of the straight-line distance, times a per-hospital accessibility factor.
In log space this is a linear regression with a shared slope and one intercept per hospital, which can be
solved from a few aggregates per hospital.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions import geo
from geodispatch.functions.scalars import double, is_finite_positive
from geodispatch.plans.dispatch.travel import ZONE_EXPRS, ZONES_PER_DEGREE
from geodispatch.sources.tables import read_table
from geodispatch.workspace import materialize

IS_HOLDOUT = "pmod(bigint(zone_lat) + zone_lon, 5) = 0"

# Approximate overhead of leaving the zone and reaching the hospital entrance, expressed as extra distance.
_ACCESS_DISTANCE_M = 1000
# Each hospital's factor is shrunk toward the global one, with a prior equivalent to this many average trips.
_PRIOR_TRIPS = 1
# Fallback pace when there is no training data.
_DEFAULT_SEC_PER_M = 0.1


def with_log_distance(travel_times: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Keep rows whose hospital has a valid position and add ``reach``, the log distance including access overhead."""
    sites = hospitals.where(geo.is_valid_position("y", "x")).selectExpr(
        "facility_id", f"{geo.ecef_point('y', 'x')} AS site"
    )
    zone_centre = geo.ecef_point(
        geo.tile_centre("zone_lat", ZONES_PER_DEGREE),
        geo.tile_centre("zone_lon", ZONES_PER_DEGREE),
    )
    log_distance = f"ln(sqrt({geo.squared_chord(zone_centre, 'site')}) + {_ACCESS_DISTANCE_M}) AS reach"
    return travel_times.join(sites, "facility_id").selectExpr(
        "facility_id", *ZONE_EXPRS, "duration_sec", log_distance
    )


def predict_durations(train_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Fit on the finite, positive durations in ``train_df`` and add ``predicted_sec`` to ``target_df``."""
    hospital_stats = materialize(
        train_df.where(is_finite_positive("duration_sec"))
        .groupBy("facility_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(reach) AS x"),
            F.expr("avg(ln(duration_sec)) AS y"),
            F.expr("regr_sxx(ln(duration_sec), reach) AS xx"),
            F.expr("regr_sxy(ln(duration_sec), reach) AS xy"),
        )
    )
    sxx, sxy, mean_x, mean_y = hospital_stats.selectExpr(
        "sum(xx)", "sum(xy)", "avg(x)", "avg(y)"
    ).first()
    slope = min(max(sxy / sxx, 0.0), 2.0) if sxx else 1.0
    intercept = (
        math.log(_DEFAULT_SEC_PER_M) if mean_y is None else mean_y - slope * mean_x
    )

    def baseline_expr(log_distance: str) -> str:
        return f"({double(intercept)} + {double(slope)} * {log_distance})"

    hospital_effect = (
        f"coalesce((y - {baseline_expr('x')}) * n / (n + {_PRIOR_TRIPS}), 0)"
    )
    return target_df.join(hospital_stats, "facility_id", "left").selectExpr(
        *target_df.columns,
        f"exp({baseline_expr('reach')} + {hospital_effect}) AS predicted_sec",
    )


def travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict driving times for zone-hospital pairs that lack one, and for a 20% holdout of the zones.

    A null duration ranks a hospital first in the standard ordering, so imputing it improves dispatch decisions.
    """
    trips = with_log_distance(
        read_table(spark, data_dir, "travel_times"),
        read_table(spark, data_dir, "hospitals"),
    )
    target_df = trips.where(f"{IS_HOLDOUT} OR duration_sec IS NULL")
    return predict_durations(trips.where(f"NOT {IS_HOLDOUT}"), target_df).drop("reach")
