"""Compute response times by matching the incident stream against the GPS stream.

A stream-stream join would need a watermark and drop late rows. Instead, both streams are upserted into
tables, and each micro-batch recomputes matches only for the incidents that its rows can affect.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geodispatch.functions.scalars import is_in
from geodispatch.functions.times import period_index, period_start
from geodispatch.plans.fleet.fixes import usable_fixes
from geodispatch.plans.fleet.response import MAX_RESPONSE_SEC, first_arrivals
from geodispatch.plans.incidents.parsing import (
    HAS_ID,
    OCCURRENCE_COLUMNS,
    OCCURRENCE_SCHEMA,
)
from geodispatch.session import run_concurrently
from geodispatch.sources.stores import ChangeLogTable
from geodispatch.sources.tables import table_path
from geodispatch.streaming.dispatch import incident_stream
from geodispatch.streaming.fleet import FIX_PARTITION_SEC, fix_table, read_gps_stream
from geodispatch.streaming.runs import StreamRun
from geodispatch.workspace import materialize, new_work_dir

_MATCH_SCHEMA = (
    "incident_id string, start_time timestamp, ambulance_id bigint, arrived_at timestamp, response_sec double,"
    " batch_id bigint"
)
_RESPONSE_INTERVAL = f"INTERVAL {MAX_RESPONSE_SEC} SECONDS"


def _match_table(output: str) -> ChangeLogTable:
    return ChangeLogTable(
        f"{output}/matches",
        _MATCH_SCHEMA,
        ("incident_id",),
        "batch_id DESC, start_time NULLS LAST",
    )


def read_response_times(spark: SparkSession, output: str) -> DataFrame:
    """Return each incident that has a start time and location, with its earliest ambulance arrival so far."""
    return (
        _match_table(output)
        .read(spark)
        .where("start_time IS NOT NULL")
        .drop("batch_id")
    )


def start_response_times(
    spark: SparkSession, messages: str, gps: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain each incident's GPS-based response time, updating it when late rows arrive on either stream."""
    incident_table = ChangeLogTable(
        f"{output}/incidents", OCCURRENCE_SCHEMA, ("incident_id",), "msg_id"
    )
    _match_table(output).create(spark)

    def update_matches(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        calls, fixes = (
            batch_df.where(f"{column} IS NOT NULL").select(f"{column}.*")
            for column in ("call", "fix")
        )
        calls = materialize(calls)
        *_, fix_buckets = run_concurrently(
            session,
            partial(incident_table.merge, calls),
            partial(fix_table(output).merge, fixes, mostly_new_keys=True),
            partial(_collect_time_buckets, fixes, MAX_RESPONSE_SEC, "ts"),
        )
        affected = materialize(
            _find_affected_incidents(incident_table, calls, fix_buckets)
        )
        partitions = _collect_time_buckets(
            affected,
            FIX_PARTITION_SEC,
            "start_time",
            f"start_time + {_RESPONSE_INTERVAL}",
        )
        matches = first_arrivals(affected, fix_table(output).read(session, partitions))
        # ID-only rows are tombstones: they retract a match if an earlier message turns out to lack a time or location.
        updates = matches.unionByName(
            affected.select("incident_id"), allowMissingColumns=True
        )
        _match_table(output).merge(updates.selectExpr("*", f"{batch_id}L AS batch_id"))

    calls = (
        incident_stream(spark, messages, run)
        .where(HAS_ID)
        .select(F.struct(*OCCURRENCE_COLUMNS).alias("call"))
    )
    fixes = usable_fixes(read_gps_stream(spark, gps, run)).selectExpr(
        "struct(*) AS fix"
    )
    return run.for_each_batch(
        calls.unionByName(fixes, allowMissingColumns=True),
        update_matches,
        owning=output,
    )


def _find_affected_incidents(
    incident_table: ChangeLogTable, calls: DataFrame, fix_buckets: list[int]
) -> DataFrame:
    """Return the incidents that appear in ``calls`` or started shortly before one of the new GPS fixes.

    Both lookups use predicate pushdown, on ID and time range respectively, so a micro-batch does not scan the
    full incident history.
    """
    buckets = sorted({*fix_buckets, *(bucket - 1 for bucket in fix_buckets)})
    min_bucket = min(buckets, default=0)
    max_bucket = max(buckets, default=0)
    time_filter = (
        f"start_time >= {period_start(f'{min_bucket}L', MAX_RESPONSE_SEC)}"
        f" AND start_time < {period_start(f'{max_bucket + 1}L', MAX_RESPONSE_SEC)}"
        f" AND {is_in(period_index('start_time', MAX_RESPONSE_SEC), buckets)}"
    )
    candidates = incident_table.logged(calls.sparkSession).where(time_filter)
    return incident_table.read_matching(
        calls.select("incident_id").union(candidates.select("incident_id"))
    )


def _collect_time_buckets(rows: DataFrame, seconds: int, *times: str) -> list[int]:
    """Collect the distinct bucket indexes of the ``times`` expressions, using a bucket width of ``seconds``."""
    bucket_exprs = ", ".join(period_index(time_expr, seconds) for time_expr in times)
    return [
        bucket
        for [bucket] in rows.selectExpr(f"explode(array({bucket_exprs}))")
        .dropna()
        .distinct()
        .collect()
    ]


def gps_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each incident's start until GPS first shows an ambulance within 150 m of it.

    Returns one row per incident with a start time and location. The response time is null if no ambulance arrives
    within an hour. Used to cross-check the arrival times that crews log manually.
    """
    sources = (
        table_path(data_dir, name) for name in ("incident_messages", "ambulance_gps")
    )
    work_dir = new_work_dir(spark, "response-times")
    start_response_times(
        spark, *sources, work_dir, StreamRun(f"{work_dir}/progress")
    ).awaitTermination()
    return read_response_times(spark, work_dir)
