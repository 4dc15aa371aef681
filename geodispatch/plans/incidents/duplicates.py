"""Detect likely duplicate calls that report the same crash under different incident ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.geo import short_distance_m, is_valid_position
from geodispatch.functions.times import MICROS_PER_SECOND, period_index
from geodispatch.operators.lookup import find_hot_keys
from geodispatch.operators.spatial import radius_join
from geodispatch.operators.timeline import Timeline, running_max, running_sum
from geodispatch.plans.incidents.parsing import (
    get_first_occurrences,
    load_live_incidents,
)
from geodispatch.workspace import materialize

SAME_CRASH_RADIUS_M = 200
SAME_CRASH_WINDOW_SEC = 600

# A bucket holds all calls at the same position within one window-length period.
_BUCKET_KEY = ["site_lat", "site_lon", "site_period"]
_EXPLODE_PERIODS_EXPR = "explode(array(site_period, site_period + 1)) AS period"


def find_preceding_incidents(
    incidents: DataFrame,
    radius_m: float = SAME_CRASH_RADIUS_M,
    window_sec: int = SAME_CRASH_WINDOW_SEC,
) -> DataFrame:
    """For each incident, count the nearby incidents in the preceding time window and identify the earliest.

    Calls get a time-ordered sequence number (``turn``), so matches are aggregated map-side to a count and a minimum,
    and pairs are never shuffled. Hot buckets are matched as a whole instead of pairwise.
    """
    sorted_incidents = incidents.where(
        f"start_time IS NOT NULL AND {is_valid_position()}"
    ).orderBy("start_time", "msg_id")
    calls = sorted_incidents.selectExpr(
        "monotonically_increasing_id() AS turn",
        "incident_id",
        "lat",
        "lon",
        "unix_micros(start_time) AS began",
        f"{period_index('start_time', window_sec)} AS period",
    )
    calls = materialize(calls)
    candidates = calls.toDF(*(f"site_{name}" for name in calls.columns))

    if (hot_keys := find_hot_keys(candidates, _BUCKET_KEY)).isEmpty():
        partial_counts = _match_pairwise(calls, candidates, radius_m, window_sec)
    else:
        hot_keys = materialize(hot_keys)
        cold_candidates, hot_candidates = (
            candidates.join(hot_keys, _BUCKET_KEY, how)
            for how in ("left_anti", "left_semi")
        )
        partial_counts = _match_pairwise(
            calls, cold_candidates, radius_m, window_sec
        ).union(_match_by_bucket(calls, hot_candidates, radius_m, window_sec))
    return (
        partial_counts.groupBy("turn")
        .agg(F.expr("sum(n) AS n_forerunners"), F.expr("min(first_turn) AS site_turn"))
        .join(calls, "turn")
        .join(candidates, "site_turn")
        .selectExpr(
            "incident_id",
            "n_forerunners",
            "site_incident_id AS first_incident_id",
            f"(began - site_began) / {MICROS_PER_SECOND}D AS gap_sec",
            f"{short_distance_m('lat', 'lon', 'site_lat', 'site_lon')} AS distance_m",
        )
    )


def _match_pairwise(
    calls: DataFrame, candidates: DataFrame, radius_m: float, window_sec: int
) -> DataFrame:
    """Return one ``turn, n, first_turn`` row per call and matching earlier call in ``candidates``."""
    is_in_lookback_window = (
        f"site_turn < turn AND site_began >= began - {window_sec * MICROS_PER_SECOND}L"
    )
    exploded_candidates = candidates.selectExpr("*", _EXPLODE_PERIODS_EXPR)
    pairs = radius_join(
        calls,
        exploded_candidates,
        radius_m,
        on=["period"],
        condition=is_in_lookback_window,
        salt=True,
    )
    return pairs.selectExpr("turn", "1L AS n", "site_turn AS first_turn")


def _match_by_bucket(
    calls: DataFrame, candidates: DataFrame, radius_m: float, window_sec: int
) -> DataFrame:
    """Return one ``turn, n, first_turn`` row per call and bucket that contains matching earlier calls.

    The matches are a prefix (head) of a bucket in the call's own period, or a suffix (tail) of one in the previous
    period. Each bucket is scanned in reverse time order, with a probe row where a prefix ends or a suffix begins. The
    running count at the probe determines the number of matches.
    """
    buckets = candidates.groupBy(*_BUCKET_KEY).agg(
        F.expr("count(*) AS n_calls"), F.expr("min(site_turn) AS opener")
    )
    exploded_buckets = buckets.selectExpr("*", _EXPLODE_PERIODS_EXPR)
    pairs = radius_join(
        calls,
        exploded_buckets,
        radius_m,
        on=["period"],
        condition="opener < turn",
        salt=True,
        crowd=0,
    )
    probes = pairs.selectExpr(
        *buckets.columns,
        "turn",
        "period = site_period AS is_head",
        f"if(period = site_period, 0, {window_sec * MICROS_PER_SECOND}L) - began AS rewind",
        "if(period = site_period, -turn, 1) AS tiebreak",
        "1 AS is_probe",
    )
    call_events = candidates.selectExpr(
        *_BUCKET_KEY, "-site_began AS rewind", "-site_turn AS tiebreak", "0 AS is_probe"
    )
    return (
        Timeline.of(
            call_events.unionByName(probes, allowMissingColumns=True),
            _BUCKET_KEY,
            ["rewind", "tiebreak", "is_probe"],
        )
        .scan(
            n_tail=running_sum("1 - is_probe"),
            passed=running_max("if(is_probe = 0, tiebreak, NULL)"),
        )
        .rows.where("is_probe = 1")
        .selectExpr(
            "turn",
            "if(is_head, n_calls - n_tail, n_tail) AS n",
            "if(is_head, opener, -passed) AS first_turn",
        )
        .where("n > 0")
    )


def duplicate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents that started within ten minutes and 200 m of an earlier one, along with the earliest match.

    Several callers often report the same crash. Returns one row per matched incident; matching is not transitive.
    """
    return find_preceding_incidents(
        get_first_occurrences(load_live_incidents(spark, data_dir))
    )
