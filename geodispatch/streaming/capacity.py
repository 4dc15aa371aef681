"""Maintain the live ICU capacity table from change data capture (CDC) events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geodispatch.plans.capacity.current import (
    LATEST_CHANGE_ORDER,
    STATE_SCHEMA,
    changes_to_states,
    drop_tombstones,
)
from geodispatch.sources.stores import KeyedTable
from geodispatch.sources.tables import table_path
from geodispatch.sources.topics import stream_records
from geodispatch.streaming.runs import StreamRun
from geodispatch.workspace import new_work_dir


def _state_table(path: str) -> KeyedTable:
    return KeyedTable(path, STATE_SCHEMA, ("facility_id",), LATEST_CHANGE_ORDER)


def read_capacity(spark: SparkSession, path: str) -> DataFrame:
    """Return the current ICU capacity of each reporting hospital."""
    return drop_tombstones(_state_table(path).read(spark))


def start_live_capacity(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Apply inserts, updates and deletes to the capacity table, ordered by log sequence number, not arrival."""
    return maintain_capacity_table(
        stream_records(spark, source, "icu_changes", run.batch_limit), output, run
    )


def maintain_capacity_table(
    changes: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Merge a stream of CDC events into the capacity table."""
    table = _state_table(output)
    table.create(changes.sparkSession)
    return run.for_each_batch(
        changes_to_states(changes), lambda batch_df, _: table.merge(batch_df)
    )


def live_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available CDC events and return each hospital's ICU capacity.

    The change with the highest log sequence number takes precedence, so a late or duplicate event cannot overwrite
    a newer one or restore a deleted row.
    """
    source = table_path(data_dir, "icu_changes")
    work_dir = new_work_dir(spark, "live-capacity")
    start_live_capacity(
        spark, source, f"{work_dir}/capacity", StreamRun(f"{work_dir}/progress")
    ).awaitTermination()
    return read_capacity(spark, f"{work_dir}/capacity")
