"""Tests for merging and appending batches to tables, including recovery from partial failures."""

import random

import pyarrow.parquet as pq
import pytest

from geodispatch.session import TABLE_BUCKETS
from geodispatch.sources import files
from geodispatch.sources.jdbc import DatabaseTable
from geodispatch.sources.stores import AppendOnlyTable, ChangeLogTable, KeyedTable
from geodispatch.sources.tables import replace_table
from tests.building import make_dataframe
from tests.comparison import collect_sorted_tuples

SCHEMA = "key bigint, version int"


def make_keyed_table(table_dir):
    return KeyedTable(
        str(table_dir), SCHEMA, ("key",), "version DESC", partition="key div 10"
    )


def list_data_files(table_dir):
    return set(table_dir.glob("rows/*/*.parquet"))


@pytest.mark.parametrize("mostly_new_keys", [False, True])
def test_merge_keeps_latest_version_per_key(spark, tmp_path, mostly_new_keys):
    rng = random.Random(9)
    table = make_keyed_table(tmp_path)
    latest_versions = {}
    batches = [
        [(rng.randrange(-15, 40), rng.randrange(5)) for _ in range(size)]
        for size in (0, 30, 0, 30, 3)
    ]
    for batch in [*batches, batches[1]]:
        table.merge(make_dataframe(spark, SCHEMA, batch), mostly_new_keys)
        latest_versions = dict(sorted([*latest_versions.items(), *batch]))
        assert collect_sorted_tuples(table.read(spark)) == list(latest_versions.items())


def test_merge_appends_new_keys_and_rewrites_only_updated_partitions(spark, tmp_path):
    table = make_keyed_table(tmp_path)
    table.merge(make_dataframe(spark, SCHEMA, [(1, 1), (11, 1), (21, 1)]))
    files_before = list_data_files(tmp_path)
    table.merge(
        make_dataframe(spark, SCHEMA, [(11, 0), (12, 1), (21, 2)]), mostly_new_keys=True
    )
    assert {file.parent.name for file in files_before - list_data_files(tmp_path)} == {
        "part=2"
    }
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/rows").drop("part")
    ) == [(1, 1), (11, 1), (12, 1), (21, 2)]


def test_merge_key_comparison_is_null_safe(spark, tmp_path):
    table = KeyedTable(str(tmp_path), SCHEMA, ("key",), "version DESC")
    for version in (1, 1, 2):
        table.merge(
            make_dataframe(spark, SCHEMA, [(None, version)]), mostly_new_keys=True
        )
        assert collect_sorted_tuples(table.read(spark)) == [(None, version)]


def test_merge_compacts_partition_with_many_small_files(spark, tmp_path):
    table = KeyedTable(str(tmp_path), SCHEMA, ("key",), "version DESC", partition="0L")
    make_dataframe(spark, SCHEMA, [(key, 1) for key in range(40)]).write.option(
        "maxRecordsPerFile", 1
    ).parquet(f"{tmp_path}/rows/part=0")
    table.merge(make_dataframe(spark, SCHEMA, [(40, 1)]), mostly_new_keys=True)
    assert len(list_data_files(tmp_path)) == 1
    assert collect_sorted_tuples(table.read(spark)) == [(key, 1) for key in range(41)]


def test_merge_retry_restores_partition_lost_in_crash(spark, tmp_path, monkeypatch):
    def delete_partition_and_crash(*_):
        for file in list_data_files(tmp_path):
            file.unlink()
        raise OSError("lost power")

    table = make_keyed_table(tmp_path)
    update_df = make_dataframe(spark, SCHEMA, [(2, 2)])
    table.merge(make_dataframe(spark, SCHEMA, [(1, 1), (2, 1)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "_write", delete_partition_and_crash)
        table.merge(update_df)
    table.merge(update_df)
    assert collect_sorted_tuples(table.read(spark)) == [(1, 1), (2, 2)]


def test_table_keeps_bucket_count_when_config_changes(spark, tmp_path):
    table = KeyedTable(str(tmp_path), SCHEMA, ("key",), "version DESC")
    other_session = spark.newSession()
    other_session.conf.set(TABLE_BUCKETS, "7")
    table.merge(make_dataframe(spark, SCHEMA, [(key, 1) for key in range(20)]))
    table.merge(make_dataframe(other_session, SCHEMA, [(5, 2)]))
    assert collect_sorted_tuples(table.read(spark)) == [
        (key, 1 + (key == 5)) for key in range(20)
    ]


def test_append_skips_committed_batch_and_rewrites_uncommitted_batch(spark, tmp_path):
    table = AppendOnlyTable(str(tmp_path), SCHEMA)
    for batch_id in (0, 1):
        table.append(make_dataframe(spark, SCHEMA, [(batch_id, 1)]), batch_id)
    (tmp_path / "batch_id=1/_SUCCESS").unlink()
    assert table.batches(spark) == ["0"]
    for batch_id in (0, 1):
        table.append(make_dataframe(spark, SCHEMA, [(batch_id, 2)]), batch_id)
    assert collect_sorted_tuples(table.read(spark).drop("batch_id")) == [(0, 1), (1, 2)]


def test_stream_started_on_empty_table_reads_later_batches(spark, tmp_path):
    table = AppendOnlyTable(f"{tmp_path}/table", SCHEMA)
    table.create(spark)
    query = table.stream(spark).writeStream.start(
        f"{tmp_path}/copy", checkpointLocation=f"{tmp_path}/progress"
    )
    try:
        for batch_id in (0, 1):
            table.append(make_dataframe(spark, SCHEMA, [(batch_id, 1)]), batch_id)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/copy")) == [
        (0, 1),
        (1, 1),
    ]


def test_replace_table_overwrites_only_previous_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            replace_table(spark.range(2), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert [
        replace_table(spark.range(n), f"{tmp_path}/table").count() for n in (2, 1)
    ] == [2, 1]


def test_replace_table_raises_on_one_unrelated_file_among_many_part_files(
    spark, tmp_path
):
    for i in range(2000):
        (tmp_path / (f"part-{i:05d}" if i != 1000 else "part of my notes")).touch()
    with pytest.raises(FileExistsError):
        replace_table(spark.range(2), str(tmp_path))


def test_small_merge_appends_to_large_change_log_without_rewriting(spark, tmp_path):
    table = ChangeLogTable(str(tmp_path), SCHEMA, ("key",), "version DESC")
    table.merge(spark.range(200_000).selectExpr("id AS key", "1 AS version"))
    files_before = list_data_files(tmp_path)
    table.merge(spark.range(199_950, 200_050).selectExpr("id AS key", "2 AS version"))
    assert files_before < list_data_files(tmp_path)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path) - files_before
        )
        == 100
    )
    assert collect_sorted_tuples(table.read(spark).groupBy("version").count()) == [
        (1, 199_950),
        (2, 100),
    ]
    assert collect_sorted_tuples(
        table.read_matching(make_dataframe(spark, "key bigint", [(7,), (199_999,)]))
    ) == [(7, 1), (199_999, 2)]
    assert table.read_matching(spark.range(-10, 5000).toDF("key")).count() == 5000


def test_compaction_keeps_latest_versions_limits_file_count_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("lost power")

    monkeypatch.setattr(files, "_SPARE_FILES", 3)
    rng = random.Random(3)
    table = ChangeLogTable(str(tmp_path), SCHEMA, ("key",), "version DESC")
    latest_versions = {}
    for batch_index in range(11):
        rows = [(rng.randrange(20), rng.randrange(9)) for _ in range(5)]
        batch_df = make_dataframe(spark, SCHEMA, rows)
        latest_versions = dict(sorted([*latest_versions.items(), *rows]))
        if batch_index == 2:
            with monkeypatch.context() as patch, pytest.raises(OSError):
                patch.setattr(spark, "createDataFrame", crash)
                table.merge(batch_df)
        table.merge(batch_df)
    assert collect_sorted_tuples(table.read(spark)) == list(latest_versions.items())
    assert (tmp_path / "rows/tier=2").exists() and len(list_data_files(tmp_path)) <= 6


def test_jdbc_upsert_supports_long_keys(spark):
    table = DatabaseTable("jdbc:derby:memory:long_keys;create=true", "latest")
    keys = ["k" * 999 + suffix for suffix in "ab"]
    for rows in ([(key, 1) for key in keys], [(keys[1], 2)]):
        table.upsert(
            make_dataframe(spark, "name string, version int", rows), key="name"
        )
    assert collect_sorted_tuples(table.read(spark)) == [(keys[0], 1), (keys[1], 2)]
