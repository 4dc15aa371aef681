"""What-if analyses of dispatch decisions: policy comparison, parameter sweep and hospital closure impact."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.beds import required_beds
from geodispatch.functions.scalars import pushdown_barrier, let
from geodispatch.operators.nearest_index import NearestIndex
from geodispatch.operators.spatial import radius_join
from geodispatch.plans.dispatch.rule import (
    REACHABLE_FIRST_RULE,
    STANDARD_RULE,
    Dispatcher,
    DispatchRule,
)
from geodispatch.plans.dispatch.scoring import (
    best_scored,
    current_profiles,
    score_terms,
)
from geodispatch.plans.dispatch.travel import nullify_distances
from geodispatch.plans.hospitals.estimate import (
    get_max_beds_by_position,
    load_hospital_sites,
)
from geodispatch.plans.incidents.parsing import load_live_incidents
from geodispatch.plans.incidents.silver import normalize_archived_incidents
from geodispatch.sources.tables import read_table

SWEEP_RADII_M = (5000, 10000, 20000)
SWEEP_CANDIDATE_LIMITS = (1, 3, 5, 10)


def compare_policies(candidates: DataFrame, weighted_choices: DataFrame) -> DataFrame:
    """Compute one row of metrics per policy from each message's candidates and the weighted policy's choice."""
    target_by_policy = {
        "nearest": "get(candidates, 0)",
        "standard": STANDARD_RULE.choice(),
        "reachable_first": REACHABLE_FIRST_RULE.choice(),
    }
    # Select targets before the join to avoid shuffling the candidate arrays.
    target_projection = (
        "struct(target.facility_id, target.icu_beds, target.duration_sec)"
    )
    choice_exprs = (
        f"{let('target', target, target_projection)} AS {policy}"
        for policy, target in target_by_policy.items()
    )
    metric_exprs = (
        f"""struct('{policy}' AS policy,
                   count({policy}.facility_id) AS n_matched,
                   count_if({policy}.icu_beds >= required_beds) AS n_adequate,
                   count_if({policy}.facility_id != nearest.facility_id) AS n_not_nearest,
                   count_if({policy}.duration_sec >= 0) AS n_routed,
                   avg({policy}.duration_sec) FILTER (WHERE {policy}.duration_sec >= 0) AS avg_duration_sec)"""
        for policy in (*target_by_policy, "weighted")
    )
    return (
        candidates.selectExpr("msg_id", "required_beds", *choice_exprs)
        .join(
            weighted_choices.selectExpr(
                "msg_id", "struct(facility_id, icu_beds, duration_sec) AS weighted"
            ),
            "msg_id",
        )
        .selectExpr(f"array({', '.join(metric_exprs)}) AS policies")
        .selectExpr("inline(policies)")
    )


def sweep_settings(
    incidents: DataFrame,
    hospitals: DataFrame,
    radii_m: Sequence[int],
    candidate_limits: Sequence[int],
) -> DataFrame:
    """Count the outcomes for every radius and candidate limit, searching only at the largest setting.

    Three values per incident determine its outcome under all settings: the smallest radius containing any hospital,
    the smallest containing one with enough beds, and that hospital's distance rank. Coordinates are kept only for
    the few incidents whose candidates all lack enough beds, in order to search beyond the candidate limit.
    """

    def radius_bucket_expr(distance_m: str) -> str:
        return f"CASE {' '.join(f'WHEN {distance_m} <= {radius} THEN {radius}' for radius in sorted(radii_m))} END"

    index = NearestIndex.build(
        hospitals.select("facility_id", "lat", "lon", "icu_beds"),
        max(candidate_limits),
        max(radii_m),
    )
    bed_requirements = incidents.selectExpr("lat", "lon", f"{required_beds()} AS need")
    ranked = index.attach(bed_requirements, "nearest").selectExpr(
        "*",
        "int(array_position(transform(nearest, h -> h.site.icu_beds >= need), true)) AS adequate_rank",
    )
    needs_extended_search = (
        f"adequate_rank = 0 AND size(nearest) = {max(candidate_limits)}"
    )
    incident_groups = ranked.groupBy(
        "need",
        "adequate_rank",
        F.expr(f"{radius_bucket_expr('get(nearest, 0).distance_m')} AS nearest_m"),
        F.expr(
            f"{radius_bucket_expr('get(nearest, adequate_rank - 1).distance_m')} AS listed_m"
        ),
        *(
            F.expr(f"if({needs_extended_search}, {axis}, NULL) AS {axis}")
            for axis in ("lat", "lon")
        ),
    ).agg(F.expr("count(*) AS n"))
    group_distances = (
        radius_join(
            incident_groups,
            get_max_beds_by_position(hospitals),
            max(radii_m),
            condition="beds >= need",
            how="left",
        )
        .groupBy(*incident_groups.columns)
        .agg(F.expr("coalesce(listed_m, min(distance_m)) AS adequate_m"))
    )
    outcome_exprs = ", ".join(
        _outcome_counts_expr(radius_m, limit)
        for radius_m in radii_m
        for limit in candidate_limits
    )
    return group_distances.selectExpr(f"array({outcome_exprs}) AS settings").selectExpr(
        "inline(settings)"
    )


def _outcome_counts_expr(radius_m: int, limit: int) -> str:
    def count_where(condition: str) -> str:
        return f"coalesce(sum(if({condition}, n, 0)), 0)"

    n_matched = count_where(f"nearest_m <= {radius_m}")
    n_adequate_in_radius = count_where(f"adequate_m <= {radius_m}")
    n_qualified = count_where(
        f"adequate_m <= {radius_m} AND adequate_rank >= 1 AND adequate_rank <= {limit}"
    )
    return f"""struct({radius_m} AS radius_m,
                      {limit} AS max_candidates,
                      {count_where("true")} - {n_matched} AS n_none,
                      {n_qualified} AS n_qualified,
                      {n_matched} - {n_qualified} AS n_fallback,
                      {n_adequate_in_radius} - {n_qualified} AS n_cut_off)"""


def compute_closure_impact(
    incidents: DataFrame,
    hospitals: DataFrame,
    travel_times: DataFrame,
    rule: DispatchRule = REACHABLE_FIRST_RULE,
) -> DataFrame:
    """Compute the leave-one-out impact of closing each target hospital on the incidents assigned to it.

    A single search for ``max_candidates + 1`` candidates covers all hospitals at once.
    """
    extended_dispatcher = Dispatcher.of(
        hospitals, replace(rule, max_candidates=rule.max_candidates + 1), travel_times
    )
    target_before = rule.choice(f"slice(candidates, 1, {rule.max_candidates})")
    target_after = rule.choice(
        "filter(candidates, other -> other.facility_id != before.facility_id)"
    )
    both_routed = "before.duration_sec >= 0 AND after.duration_sec >= 0"
    return (
        extended_dispatcher.candidates(incidents)
        .selectExpr("*", f"{pushdown_barrier(target_before)} AS before")
        .where("before IS NOT NULL")
        .selectExpr("required_beds", "before", f"{target_after} AS after")
        .groupBy("before.facility_id")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("count_if(after IS NULL) AS n_stranded"),
            F.expr(
                "count_if(before.icu_beds >= required_beds AND after.icu_beds < required_beds) AS n_downgraded"
            ),
            F.expr(f"count_if({both_routed}) AS n_compared"),
            F.expr(
                f"avg(before.duration_sec) FILTER (WHERE {both_routed}) AS avg_before_sec"
            ),
            F.expr(
                f"avg(after.duration_sec) FILTER (WHERE {both_routed}) AS avg_after_sec"
            ),
        )
    )


def dispatch_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the standard, reachable-first and weighted policies do against taking the closest hospital.

    One row per policy: how many messages get a target, an adequate one, and another than the nearest, and the mean of
    the known travel times.
    """
    incidents = load_live_incidents(spark, data_dir)
    # No policy uses names or road distances. Nulling them keeps rows narrow and lets all policies reuse one
    # shuffle of the travel times.
    hospitals = load_hospital_sites(spark, data_dir).withColumn(
        "name", F.lit(None).cast("string")
    )
    travel_times = nullify_distances(read_table(spark, data_dir, "travel_times"))
    score_components = score_terms(
        incidents, current_profiles(spark, data_dir), travel_times
    )
    return compare_policies(
        Dispatcher.of(hospitals, STANDARD_RULE, travel_times).candidates(incidents),
        best_scored(score_components),
    )


def dispatch_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how search radius and candidate limit affect dispatch outcomes for historical accidents.

    One row per combination of three radii and four limits. ``n_cut_off`` counts accidents where a hospital with enough
    beds was within the radius but excluded by the candidate limit.
    """
    accidents = normalize_archived_incidents(
        read_table(spark, data_dir, "accidents", spread_by=())
    )
    return sweep_settings(
        accidents,
        load_hospital_sites(spark, data_dir),
        SWEEP_RADII_M,
        SWEEP_CANDIDATE_LIMITS,
    )


def hospital_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how closing each hospital would leave its patients unassigned, downgraded or delayed.

    Its messages are reassigned with the reachable-first rule, excluding only that hospital. The two mean durations
    cover messages that have a route both before and after the closure.
    """
    travel_times = read_table(spark, data_dir, "travel_times")
    return compute_closure_impact(
        load_live_incidents(spark, data_dir),
        load_hospital_sites(spark, data_dir),
        travel_times,
    )
