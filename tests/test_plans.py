"""Tests for physical plan properties that matter at scale."""

import re
from types import SimpleNamespace

import pytest

from geodispatch.plans.dispatch.rule import Dispatcher, build_zone_dispatcher
from geodispatch.plans.dispatch.steps import dispatch_reachable_first
from geodispatch.plans.fleet.trips import ambulance_trips
from geodispatch.session import run_concurrently
from geodispatch.sources import files
from geodispatch.workspace import materialize, scratch_scope, get_shared_dir


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled and a 1 KB skewed-partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return session


def test_dispatch_uses_two_equi_joins_and_no_python_udfs_and_parses_json_once(
    spark, awkward
):
    plan = get_final_plan(
        dispatch_reachable_first(spark, awkward).where(
            "incident_id != '' AND facility_id IS NOT NULL"
        )
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"\wJoin ", plan)) == 2
    assert (
        len(
            re.findall(
                r"(?:JsonToStructs|from_json)(?!\(StructField\(ID,VariantType)", plan
            )
        )
        == 1
    )


def test_both_dispatch_joins_split_skewed_partitions(shuffling_spark, awkward):
    skewed_df = shuffling_spark.range(0, 20_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS msg_id",
        "2 AS severity",
        "if(id % 2 = 0, 41.2D, id % 80) AS lat",
        "-74D AS lon",
    )
    plan = get_final_plan(
        build_zone_dispatcher(shuffling_spark, awkward).decide(skewed_df)
    )
    assert plan.count("skew=true") == 2
    assert "Broadcast" not in plan


def test_small_batch_prunes_partitions_to_nearby_tiles(shuffling_spark):
    facilities_df = shuffling_spark.range(2000).selectExpr(
        "id AS facility_id", "10.1D AS lat", "id div 100 * 8 + 1.1D AS lon"
    )
    zone_exprs = ("int(lat * 50) AS zone_lat", "int(lon * 50) AS zone_lon")
    travel_times_df = facilities_df.selectExpr(
        "facility_id",
        *zone_exprs,
        "9000D - facility_id AS duration_sec",
        "1D AS distance_meters",
    )
    full_dispatcher = Dispatcher.of(
        facilities_df.selectExpr("*", "'H' AS name", "9 AS icu_beds"),
        travel_times=travel_times_df,
    )
    batch_df = facilities_df.where("facility_id < 100").selectExpr(
        "1 AS severity", "lat", "lon"
    )
    pruned_dispatcher = full_dispatcher.staged(shuffling_spark).near(batch_df)
    lookup_tables = (
        (dispatcher.travel.table, dispatcher.hospitals.levels[0][1])
        for dispatcher in (pruned_dispatcher, full_dispatcher)
    )
    for pruned_df, full_df in zip(*lookup_tables):
        assert 0 < pruned_df.count() <= full_df.count() / 15
        assert re.search(
            r"PartitionFilters: \[[^\]]*tile_folder.*PushedFilters: \[[^\]]*tile",
            get_final_plan(pruned_df),
        )
    assert (
        pruned_dispatcher.decide(batch_df).collect()
        == full_dispatcher.decide(batch_df).collect()
    )


def test_ambulance_trips_shuffles_and_sorts_once_and_pushes_down_filters(
    spark, awkward
):
    plan = get_final_plan(ambulance_trips(spark, awkward))
    assert plan.count("Exchange hashpartitioning") == plan.count(" Sort [") == 1
    assert "PushedFilters: [IsNotNull(" in plan


def test_materialize_writes_to_shared_dir(spark):
    [file, *_] = materialize(spark.range(3)).inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    def get_data_dir(df):
        return df.inputFiles()[0].rpartition("/")[0]

    unscoped_dir = get_data_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_dir = run_concurrently(
            spark, lambda: get_data_dir(materialize(spark.range(3)))
        )[0]
        assert files.exists(spark, scoped_dir)
    assert (files.exists(spark, unscoped_dir), files.exists(spark, scoped_dir)) == (
        True,
        False,
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
