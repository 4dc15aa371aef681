"""Maintain live fleet tables from the GPS stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geodispatch.functions.times import SECONDS_PER_HOUR, period_index, seconds_between
from geodispatch.plans.fleet.fixes import (
    FIRST_RECEIVED_ORDER,
    FIX_KEY,
    FIX_SCHEMA,
    LATEST_FIX_ORDER,
    rejected_fixes,
    usable_fixes,
)
from geodispatch.session import run_concurrently
from geodispatch.sources.stores import AppendOnlyTable, KeyedTable
from geodispatch.sources.tables import SCHEMAS, table_path
from geodispatch.sources.topics import stream_records
from geodispatch.streaming.runs import StreamRun
from geodispatch.workspace import new_work_dir

SILENCE_THRESHOLD_SEC = 600
FIX_PARTITION_SEC = 6 * SECONDS_PER_HOUR

_LAST_SEEN_SCHEMA = "ambulance_id bigint, last timestamp"
_SILENCE_SCHEMA = "ambulance_id bigint, silent_from timestamp, silent_until timestamp, silent_sec double"


def read_gps_stream(spark: SparkSession, source: str, run: StreamRun) -> DataFrame:
    """Stream raw GPS fixes from a topic or directory."""
    return stream_records(spark, source, "ambulance_gps", run.batch_limit)


def fix_table(output: str) -> KeyedTable:
    """Return the table of valid fixes, one per ambulance and timestamp.

    It is partitioned by time so that a micro-batch only has to merge with recent fixes.
    """
    return KeyedTable(
        f"{output}/fixes",
        FIX_SCHEMA,
        FIX_KEY,
        FIRST_RECEIVED_ORDER,
        period_index("ts", FIX_PARTITION_SEC),
    )


def rejected_table(output: str) -> AppendOnlyTable:
    """Return the quarantine table of invalid GPS rows and their rejection reasons."""
    return AppendOnlyTable(
        f"{output}/rejected", f"{SCHEMAS['ambulance_gps']}, reason string"
    )


def start_silver_gps(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain a table of valid fixes, deduplicated across batches, and quarantine invalid rows."""
    fixes = fix_table(output)
    quarantine = rejected_table(output)
    fixes.create(spark)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            partial(fixes.merge, usable_fixes(batch_df), mostly_new_keys=True),
            partial(quarantine.append, rejected_fixes(batch_df), batch_id),
        )

    return run.for_each_batch(
        read_gps_stream(spark, source, run), write_batch, owning=output
    )


def location_table(path: str) -> KeyedTable:
    """Return the table that holds each ambulance's latest fix."""
    return KeyedTable(path, FIX_SCHEMA, ("ambulance_id",), LATEST_FIX_ORDER)


def start_live_locations(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the location table for the live map. A late-arriving fix never overwrites a newer one."""
    return maintain_location_table(
        usable_fixes(read_gps_stream(spark, source, run)), output, run
    )


def maintain_location_table(
    fixes: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Upsert a stream of valid fixes into the location table."""
    table = location_table(output)
    table.create(fixes.sparkSession)
    return run.for_each_batch(fixes, lambda batch_df, _: table.merge(batch_df))


def _silence_tables(output: str) -> tuple[AppendOnlyTable, KeyedTable]:
    last_seen_table = KeyedTable(
        f"{output}/last_heard", _LAST_SEEN_SCHEMA, ("ambulance_id",), "last DESC"
    )
    return AppendOnlyTable(f"{output}/ended", _SILENCE_SCHEMA), last_seen_table


def start_silence_watch(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Record each tracker's closed reporting gaps and last-seen time. Batches must arrive in order.

    A gap longer than the threshold cannot fit in a time bucket of that width, so only the first and last heartbeat
    in each bucket matter. This reduces each ambulance to a few rows per hour, however many fixes it sends.
    """
    gap_table, last_seen_table = _silence_tables(output)
    gap_table.create(spark)
    last_seen_table.create(spark)

    def detect_gaps(batch_df: DataFrame, batch_id: int) -> None:
        buckets = batch_df.groupBy(
            "ambulance_id", F.expr(period_index("received_at", SILENCE_THRESHOLD_SEC))
        ).agg(F.expr("min(received_at) AS first"), F.expr("max(received_at) AS last"))
        last_seen = last_seen_table.read(batch_df.sparkSession).selectExpr(
            "ambulance_id", "last AS first", "last"
        )
        gaps = last_seen.union(buckets.select(*last_seen.columns)).selectExpr(
            "ambulance_id",
            "lag(last) OVER (PARTITION BY ambulance_id ORDER BY first, last) AS silent_from",
            "first AS silent_until",
        )
        gap_durations = gaps.selectExpr(
            "*", f"{seconds_between('silent_from', 'silent_until')} AS silent_sec"
        )
        gap_table.append(
            gap_durations.where(f"silent_sec > {SILENCE_THRESHOLD_SEC}"), batch_id
        )
        last_seen_table.merge(
            batch_df.groupBy("ambulance_id").agg(F.expr("max(received_at) AS last"))
        )

    # Rows without an ID are tracked under a null key because they also advance the feed's latest timestamp.
    heartbeats = read_gps_stream(spark, source, run).select(
        "ambulance_id", "received_at"
    )
    return run.for_each_batch(heartbeats, detect_gaps, owning=output)


def read_silences(spark: SparkSession, output: str) -> DataFrame:
    """Return closed reporting gaps and those still open as of the feed's latest timestamp."""
    closed_gaps, last_seen = (table.read(spark) for table in _silence_tables(output))
    open_gaps = last_seen.withColumn(
        "now", last_seen.selectExpr("max(last)").scalar()
    ).selectExpr(
        "ambulance_id", "last", "timestamp(NULL)", seconds_between("last", "now")
    )
    return (
        closed_gaps.drop("batch_id")
        .union(open_gaps)
        .where(f"ambulance_id IS NOT NULL AND silent_sec > {SILENCE_THRESHOLD_SEC}")
    )


def silver_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available GPS data and return the validated, deduplicated fixes.

    Keeps the first row received for each ambulance and timestamp. Late fixes are never dropped, and invalid rows are
    quarantined with a rejection reason.
    """
    source = table_path(data_dir, "ambulance_gps")
    work_dir = new_work_dir(spark, "silver-gps")
    start_silver_gps(
        spark, source, work_dir, StreamRun(f"{work_dir}/progress")
    ).awaitTermination()
    return fix_table(work_dir).read(spark)


def ambulance_live_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available GPS data and return each ambulance's latest position.

    Fixes are ordered by event time rather than arrival order, so a late upload never overwrites a newer position.
    """
    source = table_path(data_dir, "ambulance_gps")
    work_dir = new_work_dir(spark, "live-locations")
    start_live_locations(
        spark, source, f"{work_dir}/locations", StreamRun(f"{work_dir}/progress")
    ).awaitTermination()
    return location_table(f"{work_dir}/locations").read(spark)


def tracker_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every GPS reporting gap longer than ten minutes, including gaps that are still open.

    Any row counts as a heartbeat. The live map uses open gaps to mark positions as stale.
    """
    source = table_path(data_dir, "ambulance_gps")
    work_dir = new_work_dir(spark, "silences")
    start_silence_watch(
        spark, source, work_dir, StreamRun(f"{work_dir}/progress")
    ).awaitTermination()
    return read_silences(spark, work_dir)
