"""Maintain live incident tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geodispatch.plans.incidents.parsing import (
    HAS_ID,
    OCCURRENCE_COLUMNS,
    OCCURRENCE_SCHEMA,
)
from geodispatch.sources.stores import AppendOnlyTable, ChangeLogTable
from geodispatch.sources.tables import table_path
from geodispatch.sources.topics import stream_records
from geodispatch.streaming.dedup import publish_first_occurrences
from geodispatch.streaming.dispatch import incident_stream
from geodispatch.streaming.runs import StreamRun
from geodispatch.workspace import new_work_dir

_STATUS_SCHEMA = "incident_id string, msg_id bigint, severity int, start_time timestamp, lat double, lon double, closed boolean"


def start_incident_dedup(
    spark: SparkSession, source: str, sink: str, run: StreamRun
) -> StreamingQuery:
    """Publish the first occurrence of each incident ID to ``sink`` (topic or directory)."""
    occurrences = (
        incident_stream(spark, source, run).where(HAS_ID).select(*OCCURRENCE_COLUMNS)
    )
    return publish_first_occurrences(occurrences, ["incident_id"], "msg_id", sink, run)


def _status_table(path: str) -> ChangeLogTable:
    """Return the incident status table. A closure writes a tombstone, so later calls cannot reopen the incident."""
    return ChangeLogTable(
        path, _STATUS_SCHEMA, ("incident_id",), "closed DESC, msg_id DESC"
    )


def read_open_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Return the currently open incidents, each with the values from its latest message."""
    return _status_table(path).read(spark).where("NOT closed").drop("closed")


def start_active_incidents(
    spark: SparkSession, messages: str, closures: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the table of open incidents from calls and closures, regardless of arrival order."""
    crew_reports = stream_records(spark, closures, "incident_closures", run.batch_limit)
    return maintain_open_incidents(
        incident_stream(spark, messages, run), crew_reports, output, run
    )


def maintain_open_incidents(
    incidents: DataFrame, crew_reports: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Merge streams of decoded incident messages and crew reports into the incident status table."""
    calls = incidents.selectExpr(
        "incident_id",
        "msg_id",
        "severity",
        "start_time",
        "lat",
        "lon",
        "false AS closed",
    )
    closures = crew_reports.where("closed_at IS NOT NULL").selectExpr(
        "incident_id", "true AS closed"
    )
    events = calls.unionByName(closures, allowMissingColumns=True).where(HAS_ID)
    table = _status_table(output)
    table.create(events.sparkSession)
    return run.for_each_batch(events, lambda batch_df, _: table.merge(batch_df))


def incident_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the incident stream, keeping the first message for each incident.

    Deduplication state never expires and survives restarts. Messages without an ID are dropped.
    """
    source = table_path(data_dir, "incident_messages")
    work_dir = new_work_dir(spark, "incident-dedup")
    start_incident_dedup(
        spark, source, f"{work_dir}/incidents", StreamRun(f"{work_dir}/progress")
    ).awaitTermination()
    return (
        AppendOnlyTable(f"{work_dir}/incidents", OCCURRENCE_SCHEMA)
        .read(spark)
        .drop("batch_id")
    )


def active_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available calls and closures and return the incidents that are still open.

    Each incident has the values from its latest message. A closure is final, even if it arrives before the call.
    """
    sources = (
        table_path(data_dir, name)
        for name in ("incident_messages", "incident_closures")
    )
    work_dir = new_work_dir(spark, "active-incidents")
    start_active_incidents(
        spark, *sources, f"{work_dir}/incidents", StreamRun(f"{work_dir}/progress")
    ).awaitTermination()
    return read_open_incidents(spark, f"{work_dir}/incidents")
