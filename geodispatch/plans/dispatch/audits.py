"""Audits of dispatch decisions: missing travel times and crew adherence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.plans.dispatch.messages import (
    select_decision_columns,
    get_latest_decisions,
)
from geodispatch.plans.dispatch.rule import (
    REACHABLE_FIRST_RULE,
    STANDARD_RULE,
    build_zone_dispatcher,
)
from geodispatch.plans.incidents.closures import get_latest_destinations
from geodispatch.plans.incidents.parsing import load_live_incidents
from geodispatch.sources.tables import read_table


def audit_routing_gaps(candidates: DataFrame) -> DataFrame:
    """Count how often each hospital was a candidate with no travel time, and how often it was selected as a result.

    The standard rule ranks unrouted candidates first, so a hospital missing from the routing service is preferred over
    those with a known route. ``n_won_by_gap`` counts the cases where the reachable-first rule selects another hospital.
    """
    targets_expr = f"struct({STANDARD_RULE.choice()}.facility_id AS chosen, {REACHABLE_FIRST_RULE.choice()}.facility_id AS fastest)"
    is_unrouted = "duration_sec < 0"
    return (
        candidates.selectExpr("candidates", f"inline(array({targets_expr}))")
        .selectExpr("chosen", "fastest", "inline(candidates)")
        .groupBy("facility_id")
        .agg(
            F.expr("count(*) AS n_candidacies"),
            F.expr(f"count_if({is_unrouted}) AS n_unrouted"),
            F.expr("count_if(facility_id = chosen) AS n_chosen"),
            F.expr(
                f"count_if({is_unrouted} AND facility_id = chosen AND facility_id != fastest) AS n_won_by_gap"
            ),
        )
    )


def audit_adherence(latest_decisions: DataFrame, closures: DataFrame) -> DataFrame:
    """Count each hospital's recommendations, those with a patient transport, and those the crew followed."""
    return (
        latest_decisions.where("facility_id IS NOT NULL")
        .join(get_latest_destinations(closures), "incident_id", "left")
        .groupBy("facility_id")
        .agg(
            F.expr("count(*) AS n_recommended"),
            F.expr("count(taken_to) AS n_transported"),
            F.expr("count_if(taken_to = facility_id) AS n_followed"),
        )
        .selectExpr("*", "try_divide(n_followed, n_transported) AS followed_share")
    )


def routing_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing travel times per hospital, and the patients it receives only because of them.

    One row per hospital that was ever a candidate. Use it to prioritize gaps in the routing service's matrix.
    """
    return audit_routing_gaps(
        build_zone_dispatcher(spark, data_dir).candidates(
            load_live_incidents(spark, data_dir)
        )
    )


def recommendation_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per hospital, how often crews transported the patient to the recommended hospital.

    Compares each incident's latest decision with its latest crew report that names a hospital. A low adherence rate
    suggests that crews have information the rule does not account for.
    """
    decisions = select_decision_columns(
        build_zone_dispatcher(spark, data_dir).decide(
            load_live_incidents(spark, data_dir)
        )
    )
    return audit_adherence(
        get_latest_decisions(decisions),
        read_table(spark, data_dir, "incident_closures"),
    )
