"""Tests that streaming jobs produce the same results regardless of micro-batch boundaries, restarts and replays."""

import os
import random
import shutil
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from geodispatch.plans.fleet.fixes import usable_fixes
from geodispatch.sources.tables import read_table, table_path
from geodispatch.streaming.arrivals import read_response_times, start_response_times
from geodispatch.streaming.capacity import start_live_capacity, read_capacity
from geodispatch.streaming.fleet import (
    fix_table,
    read_silences,
    location_table,
    rejected_table,
    start_live_locations,
    start_silence_watch,
    start_silver_gps,
)
from geodispatch.streaming.incidents import (
    read_open_incidents,
    start_active_incidents,
    start_incident_dedup,
)
from geodispatch.streaming.landing import TOPIC_TIME_COLUMNS, start_landing
from geodispatch.streaming.runs import CheckpointMismatchError, StreamRun
from geodispatch.streaming.warehouse import (
    FeedSources,
    keep_warehouse,
    rebuild_warehouse,
    read_refined_tables,
)
from tests.building import timestamp_at
from tests.comparison import assert_matches_reference


@dataclass(frozen=True)
class StreamRestartHarness:
    """Run a job over three micro-batches, restarting after the first with its commit log deleted to force a replay."""

    spark: SparkSession
    data_dir: str
    folder: Path

    @property
    def output(self) -> str:
        return f"{self.folder}/output"

    def run(
        self,
        start_job,
        sources: dict[str, str],
        order_by: str | None = None,
        **job_kwargs,
    ) -> None:
        """Run the job. ``sources`` maps its parameters to input tables, shuffled unless ``order_by`` is set."""
        stream_run = StreamRun(f"{self.folder}/progress", batch_limit=1)
        source_paths = {
            parameter: f"{self.folder}/{table}" for parameter, table in sources.items()
        }
        for batch_indices in ([0], [1, 2]):
            for table in sources.values():
                self._deliver(table, batch_indices, order_by)
            for commit_file in [
                *self.folder.glob("progress/**/commits/*"),
                *self.folder.glob("progress/**/commits/.*"),
            ]:
                commit_file.unlink(missing_ok=True)
            start_job(
                self.spark, **source_paths, run=stream_run, **job_kwargs
            ).awaitTermination()

    def appended(self):
        return self.spark.read.parquet(self.output).drop("batch_id")

    def _deliver(
        self, table: str, batch_indices: list[int], order_by: str | None
    ) -> None:
        rows = pq.read_table(table_path(self.data_dir, table))
        shuffled_rows = rows.take(random.Random(10).sample(range(len(rows)), len(rows)))
        rows = shuffled_rows.sort_by(order_by) if order_by else shuffled_rows
        (self.folder / table).mkdir(exist_ok=True)
        for batch_index in batch_indices:
            file = self.folder / table / f"{batch_index}.parquet"
            pq.write_table(
                rows.take(np.array_split(np.arange(len(rows)), 3)[batch_index]), file
            )
            os.utime(file, (batch_index + 1, batch_index + 1))


MESSAGES = {"source": "incident_messages"}
GPS = {"source": "ambulance_gps"}


def incident_dedup_stream(harness):
    harness.run(start_incident_dedup, MESSAGES, "msg_id", sink=harness.output)
    return harness.appended()


def active_incidents(harness):
    sources = {"messages": "incident_messages", "closures": "incident_closures"}
    harness.run(start_active_incidents, sources, output=harness.output)
    return read_open_incidents(harness.spark, harness.output)


def live_capacity(harness):
    harness.run(start_live_capacity, {"source": "icu_changes"}, output=harness.output)
    return read_capacity(harness.spark, harness.output)


def silver_gps(harness):
    harness.run(start_silver_gps, GPS, output=harness.output)
    raw_df = read_table(harness.spark, harness.data_dir, "ambulance_gps")
    quarantine_table = rejected_table(harness.output)
    counts_by_reason = dict(
        quarantine_table.read(harness.spark).groupBy("reason").count().collect()
    )
    assert counts_by_reason.keys() == {
        "missing_ambulance_id",
        "missing_time",
        "invalid_position",
    }
    assert (
        sum(counts_by_reason.values()) == raw_df.count() - usable_fixes(raw_df).count()
    )
    return fix_table(harness.output).read(harness.spark)


def ambulance_live_location(harness):
    harness.run(start_live_locations, GPS, output=harness.output)
    return location_table(harness.output).read(harness.spark)


def tracker_silences(harness):
    harness.run(start_silence_watch, GPS, "received_at", output=harness.output)
    return read_silences(harness.spark, harness.output)


def gps_response_times(harness):
    harness.run(
        start_response_times,
        {"messages": "incident_messages", "gps": "ambulance_gps"},
        output=harness.output,
    )
    return read_response_times(harness.spark, harness.output)


@pytest.mark.parametrize("topic", TOPIC_TIME_COLUMNS)
def test_landing_ingests_every_row_exactly_once(spark, awkward, tmp_path, topic):
    harness = StreamRestartHarness(spark, awkward, tmp_path)
    harness.run(start_landing, {"source": topic}, topic=topic, output=harness.output)
    bronze_df = spark.read.parquet(f"{harness.output}/{topic}").drop("landed_on")
    raw_df = read_table(spark, awkward, topic)
    assert bronze_df.exceptAll(raw_df).union(raw_df.exceptAll(bronze_df)).isEmpty()


def test_silver_table_can_be_rebuilt_from_bronze(spark, awkward, tmp_path):
    source = table_path(awkward, "ambulance_gps")
    stream_run = StreamRun(f"{tmp_path}/progress")
    start_landing(
        spark, "ambulance_gps", source, f"{tmp_path}/bronze", stream_run
    ).awaitTermination()
    bronze_path = f"{tmp_path}/bronze/ambulance_gps"
    start_silver_gps(
        spark, bronze_path, f"{tmp_path}/silver", stream_run.for_topic("rebuild")
    ).awaitTermination()
    assert_matches_reference(
        fix_table(f"{tmp_path}/silver").read(spark), awkward, "silver_gps"
    )


def test_new_checkpoint_with_existing_sink_raises_mismatch_error(
    spark, awkward, tmp_path
):
    source = table_path(awkward, "incident_messages")
    sink = f"{tmp_path}/sink"
    start_incident_dedup(
        spark, source, sink, StreamRun(f"{tmp_path}/progress")
    ).awaitTermination()
    with pytest.raises(CheckpointMismatchError):
        start_incident_dedup(spark, source, sink, StreamRun(f"{tmp_path}/other"))


def test_streaming_warehouse_recovers_from_restarts_and_rebuilds_from_bronze(
    spark, awkward, tmp_path
):
    def start_job(spark, run, **source_paths):
        keep_warehouse(spark, awkward, harness.output, run, FeedSources(**source_paths))
        return SimpleNamespace(awaitTermination=lambda: None)

    harness = StreamRestartHarness(spark, awkward, tmp_path)
    rebuilt_dir = f"{tmp_path}/rebuilt"
    tables = ("incident_messages", "ambulance_gps", "icu_changes", "incident_closures")
    harness.run(
        start_job, dict(zip(("messages", "gps", "changes", "closures"), tables))
    )
    rebuild_warehouse(
        spark,
        awkward,
        harness.output,
        rebuilt_dir,
        StreamRun(f"{rebuilt_dir}/progress"),
    )
    for warehouse_dir in (harness.output, rebuilt_dir):
        for (layer, name), df in read_refined_tables(spark, warehouse_dir).items():
            if layer == "gold" or name in ("parse_incidents", "silver_gps"):
                assert_matches_reference(df, awkward, name)
    assert (
        spark.read.parquet(f"{rebuilt_dir}/rejected/incident_closures").first().reason
        == "missing_id"
    )
