"""Daily job counts and busy time per ambulance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.times import seconds_between, utc_date
from geodispatch.operators.lookup import lookup_join
from geodispatch.operators.timeline import Timeline, lag_scan, running_max
from geodispatch.plans.incidents.parsing import (
    get_first_occurrences,
    load_live_incidents,
)
from geodispatch.sources.tables import read_table


def compute_daily_workload(incidents: DataFrame, closures: DataFrame) -> DataFrame:
    """Aggregate job counts and busy time by ambulance and UTC job start date.

    A job runs from the incident's start to the ambulance's latest closure report for it. Overlapping time is
    counted once, and ``n_overlapping`` counts the jobs that started while another was still in progress.
    """
    latest_closures = closures.groupBy("incident_id", "ambulance_id").agg(
        F.expr("max(closed_at) AS closed_at")
    )
    jobs = lookup_join(
        latest_closures,
        incidents.select("incident_id", "msg_id", "start_time"),
        ["incident_id"],
        "inner",
    )
    jobs = jobs.where("ambulance_id IS NOT NULL AND closed_at >= start_time").drop(
        "incident_id"
    )
    return (
        Timeline.of(jobs, ["ambulance_id"], ["start_time", "msg_id"])
        .scan(busy_until=running_max("closed_at"))
        .scan(free_from=lag_scan("busy_until"))
        .rows.groupBy(
            "ambulance_id", F.expr(f"{utc_date('start_time')} AS service_date")
        )
        .agg(
            F.expr("count(*) AS n_jobs"),
            F.expr("count_if(start_time < free_from) AS n_overlapping"),
            F.expr(
                f"sum({seconds_between('greatest(start_time, free_from)', 'busy_until')}) AS busy_sec"
            ),
        )
    )


def ambulance_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ambulance's daily job count, busy time and number of double bookings.

    A job runs from the incident's start to the crew's latest closure report. Overlapping time is counted once.
    """
    incidents = get_first_occurrences(load_live_incidents(spark, data_dir))
    return compute_daily_workload(
        incidents, read_table(spark, data_dir, "incident_closures")
    )
