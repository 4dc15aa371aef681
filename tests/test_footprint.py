"""Tests for the shuffle volume and intermediate storage of jobs. All road networks and rows are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from geodispatch.operators.density import density_clusters
from geodispatch.operators.fuzzy import edit_distance_join
from geodispatch.operators.regions import EDGE_ENDPOINT_COLUMNS
from geodispatch.plans.dispatch.studies import dispatch_policy_comparison
from geodispatch.sources import files
from geodispatch.workspace import persist_on_executors, materialize, scratch_scope
from tests.building import timestamp_at


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


def collect_shuffle_stats(*dfs):
    """Execute the DataFrames and return the column names and row count of each shuffle in their plans."""
    stats, plans = [], []
    for df in dfs:
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan())
    while plans:
        plan = plans.pop()
        node_type, children = plan.getClass().getSimpleName(), plan.children()
        plans += [children.apply(i) for i in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif node_type == "ShuffleExchangeExec":
            stats.append(
                (
                    set(plan.schema().fieldNames()),
                    plan.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
    return stats


def node(id_expr):
    return f"bigint({id_expr})", "1D", f"({id_expr}) / 1000D"


@pytest.fixture(scope="module")
def street(strained_spark):
    """Build a one-way street from node 0 to node 200, with one-second edges and ten edges per way."""
    edges = strained_spark.range(200).selectExpr(
        "id div 10", *node("id"), *node("id + 1"), "1D", "111D"
    )
    return materialize(
        edges.toDF("way_id", *EDGE_ENDPOINT_COLUMNS, "duration_sec", "length_m")
    )


def test_scratch_scope_unpersists_dataframes_on_exit(spark):
    with scratch_scope(spark):
        persisted_df = persist_on_executors(spark.range(17).repartition(2, "id"))
        assert persisted_df.storageLevel.useDisk
    assert not persisted_df.storageLevel.useDisk


def test_materialized_ids_take_under_two_bytes_per_row(spark):
    [path] = materialize(spark.range(100_000, numPartitions=1)).inputFiles()
    assert sum(files.iter_file_sizes(spark, path.rpartition("/")[0])) < 200_000


def test_edit_distance_join_shuffles_name_segments_instead_of_broadcasting(spark):
    left_df, right_df = (
        spark.range(50).selectExpr(f"md5(string(id)) AS {name}")
        for name in ("given", "listed")
    )
    pairs = edit_distance_join(left_df, "given", right_df, "listed", 4)
    assert pairs.count() == 50
    assert sum("_part" in columns for columns, _ in collect_shuffle_stats(pairs)) == 2


def test_density_clustering_replicates_isolated_points_to_few_cells(
    strained_spark, written
):
    points = strained_spark.range(300).selectExpr(
        "id", "40 + id / 77D AS lat", "id / 91D AS lon"
    )
    assert (
        density_clusters(points, "id", 150, 10).where("cluster IS NULL").count() == 300
    )
    assert max(n_rows for _, n_rows in collect_shuffle_stats(*written)) < 5 * 300


def test_policy_comparison_does_not_shuffle_incident_hospital_pairs(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_stats = collect_shuffle_stats(dispatch_policy_comparison(session, awkward))
    assert not any(
        {"msg_id", "facility_id", "zone_lat"} <= columns for columns, _ in shuffle_stats
    )


def test_policy_comparison_shuffles_travel_times_once_and_no_candidate_lists(
    spark, awkward
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_columns = [
        columns
        for columns, _ in collect_shuffle_stats(
            dispatch_policy_comparison(session, awkward)
        )
    ]
    assert (
        sum(
            {"zone_lat", "facility_id", "duration_sec"} <= columns
            for columns in shuffled_columns
        )
        == 1
    )
    assert not any(
        {"candidates", "distance_meters"} & columns for columns in shuffled_columns
    )
