"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from geodispatch import cli
from geodispatch.catalog import QUERIES
from geodispatch.sources.csv_files import ACCIDENTS_LAYOUT
from tests.building import (
    timestamp_at,
    make_dataframe,
    make_incident_payload,
    write_tables,
)
from tests.comparison import assert_matches_reference


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command_line: cli.main(command_line.split())


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--" in capsys.readouterr().out.partition("--help")[2]


def test_every_query_is_documented_with_a_link_to_its_module():
    docs = (Path(__file__).parent.parent / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    links = (
        f"[{name}](../{query.__module__.replace('.', '/')}.py)"
        for name, query in QUERIES.items()
    )
    assert [link for link in links if link not in docs] == []


def test_dispatch_reads_settings_from_cli_options(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path,
        incident_messages=[
            (
                1,
                timestamp_at(0),
                make_incident_payload("A-1", 4, timestamp_at(0), 0.0, 0.0),
            )
        ],
    )
    (tmp_path / "raw.csv").write_text(
        "NAME,X,Y,STATE,STATUS,BEDS\nSmall,0.01,0,NY,OPEN,20\nFar,0.15,0,NY,OPEN,600\n"
    )
    run(f"estimate-icu --source {tmp_path}/raw.csv --output {tmp_path}/prepared")
    run(f"load-hospitals --source {tmp_path}/prepared --location {tmp_path}/table")
    for radius_m, expected in ((10_000, "Small"), (20_000, "Far")):
        run(
            f"dispatch --source {data_dir}/incident_messages.parquet --sink {tmp_path}/{radius_m} --radius-m {radius_m}"
            f" --data-dir {data_dir} --hospital-table {tmp_path}/table --without-travel-times"
            f" --checkpoint {tmp_path}/progress-{radius_m}"
        )
        assert (
            spark.read.parquet(f"{tmp_path}/{radius_m}").first().target_hospital_name
            == expected
        )


def test_dispatches_csv_archive_against_existing_jdbc_table_without_ids(
    spark, run, tmp_path
):
    url = "jdbc:derby:memory:existing;create=true"
    schema = "NAME string, LATITUDE double, LONGITUDE double"
    hospitals = [
        ("Unknown beds", 0.0, 0.01, None),
        ("Almost", 0.0, 0.02, 2.9),
        ("Enough", 0.0, 0.03, 3.0),
    ]
    make_dataframe(spark, f"{schema}, ICU_BEDS double", hospitals).write.jdbc(
        url, "hospitals"
    )
    (tmp_path / "archive.csv").write_text(
        f"{','.join(ACCIDENTS_LAYOUT)}\nA-1,2,2016-02-08 05:46:00.000000000,0,0,\n"
    )
    run(f"publish-csv --source {tmp_path}/archive.csv --sink {tmp_path}/topic")
    run(
        f"dispatch --source {tmp_path}/topic --sink {tmp_path}/decisions --checkpoint {tmp_path}/progress"
        f" --data-dir {tmp_path} --hospital-table {url} --without-travel-times"
    )
    [decision] = spark.read.parquet(f"{tmp_path}/decisions").collect()
    assert (
        decision.message_key,
        decision.target_hospital_name,
        decision.available_icu_beds,
    ) == ("A-1", "Enough", 3)


def test_lists_describes_and_writes_query(spark, run, awkward, tmp_path, capsys):
    run("queries")
    assert "capacity_heatmap: Current free ICU beds" in capsys.readouterr().out
    run("queries capacity_heatmap")
    assert "One row per tile" in capsys.readouterr().out
    run(f"query --name capacity_heatmap --data-dir {awkward} --output {tmp_path}")
    assert_matches_reference(
        spark.read.parquet(str(tmp_path)), awkward, "capacity_heatmap"
    )
