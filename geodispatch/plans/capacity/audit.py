"""Data quality checks for the ICU change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.operators.timeline import Timeline, lag_scan
from geodispatch.sources.tables import read_table


def audit_changes(changes: DataFrame) -> DataFrame:
    """Count events, distinct changes, breaks in row image continuity and timestamp regressions per hospital.

    A change whose before image differs from the previous change's after image indicates a lost event.
    """
    distinct_changes = changes.groupBy(
        "facility_id", "lsn", "changed_at", "before_row", "after_row"
    ).count()
    is_break = "last IS NOT NULL AND before_row IS DISTINCT FROM last.after_row"
    return (
        Timeline.of(distinct_changes, ["facility_id"], ["lsn"], like=changes)
        .scan(last=lag_scan("struct(after_row, changed_at)"))
        .rows.groupBy("facility_id")
        .agg(
            F.expr("sum(count) AS n_events"),
            F.expr("count(*) AS n_changes"),
            F.expr(f"count_if({is_break}) AS n_breaks"),
            F.expr(f"min(lsn) FILTER (WHERE {is_break}) AS first_break_lsn"),
            F.expr("count_if(changed_at < last.changed_at) AS n_backwards"),
        )
    )


def capacity_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost, redelivered and out-of-order events in each hospital's ICU change feed.

    Returns one row per hospital. Events in excess of ``n_changes`` are redeliveries, each break indicates a lost
    event, and ``n_backwards`` counts commit timestamps that decrease in LSN order. Check this report before relying
    on the live bed counts.
    """
    return audit_changes(read_table(spark, data_dir, "icu_changes"))
