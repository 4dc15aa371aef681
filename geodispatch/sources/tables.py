"""Schemas and I/O for the raw tables, each a Parquet file or directory ``<name>.parquet`` in one data directory."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from geodispatch.session import get_total_cores
from geodispatch.sources import files

_SPLIT_BYTES = 128 << 20

_TAGS_FIELD = "tags map<string, string>"
_RELATIONS_SCHEMA = f"relation_id bigint, members array<struct<type: string, ref: bigint, role: string>>, {_TAGS_FIELD}"
_BED_COUNTS_SCHEMA = "struct<icu_beds: int, staffed_beds: int>"

SCHEMAS = {
    "incident_messages": "msg_id bigint, broker_ts timestamp, payload binary",
    "icu_change_messages": "msg_id bigint, broker_ts timestamp, msg_key binary, payload binary",
    "accidents": (
        "id string, severity int, start_time string, start_lat double, start_lng double, description string"
    ),
    "incident_closures": (
        "incident_id string, closed_at timestamp, on_scene_at timestamp, ambulance_id bigint,"
        " facility_id bigint"
    ),
    "hospitals": (
        "facility_id bigint, name string, x double, y double, state string, status string, beds double"
    ),
    "providers": (
        "record_id bigint, facility_id bigint, provider_name string, state string, specialty string,"
        " er_wait_min string, updated_at timestamp, delivered_on date"
    ),
    "travel_times": (
        "facility_id bigint, zone_lat int, zone_lon int, duration_sec double, distance_meters double"
    ),
    "icu_changes": (
        "lsn bigint, op string, facility_id bigint, changed_at timestamp,"
        f" before_row {_BED_COUNTS_SCHEMA}, after_row {_BED_COUNTS_SCHEMA}"
    ),
    "ambulance_gps": (
        "ambulance_id bigint, seq bigint, ts timestamp, lat double, lon double, received_at timestamp"
    ),
    "osm_nodes": f"node_id bigint, lat double, lon double, {_TAGS_FIELD}",
    "osm_ways": f"way_id bigint, node_ids array<bigint>, {_TAGS_FIELD}",
    "osm_relations": _RELATIONS_SCHEMA,
    "osm_via_relations": _RELATIONS_SCHEMA,
    "traffic_readings": "way_id bigint, observed_at timestamp, factor double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Read a raw table with its declared schema, optionally applying :func:`repartition_if_needed`. Fail if missing."""
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return df if spread_by is None else repartition_if_needed(df, path, *spread_by)


def repartition_if_needed(
    rows: DataFrame, path: str, *keys: str, splittable: bool = True
) -> DataFrame:
    """Repartition a DataFrame with too few input splits so that expensive per-row work uses all cores.

    Rows are hash-partitioned by ``keys``, or round-robin if there are none. The DataFrame is returned unchanged if
    Spark already creates enough tasks: the table has many files, or is large and in a ``splittable`` format.
    """
    spark = rows.sparkSession
    n_cores = get_total_cores(spark)
    file_sizes = list(islice(files.iter_file_sizes(spark, path), n_cores))
    n_splits = sum(file_sizes) // _SPLIT_BYTES
    if len(file_sizes) == n_cores or (splittable and n_splits >= n_cores):
        return rows
    return rows.repartition(max(n_cores, n_splits), *keys)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or the files that arrive in a directory, as a stream.

    If another stream writes to the directory, only its committed files are read.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not files.is_file(spark, path):
        return reader.parquet(path)
    # The file source rejects a single-file path but accepts a glob pattern that matches it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that fully overwrites previous output at ``path``. Fail if the path contains anything else."""
    files.validate_overwrite_path(rows.sparkSession, path)
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with ``rows`` and read it back."""
    create_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
