"""Helpers for building small test tables."""

import datetime
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geodispatch.sources.tables import SCHEMAS, table_path

BASE_TIME = datetime.datetime(2025, 3, 3, 22)


def timestamp_at(seconds: float) -> datetime.datetime:
    """Return the UTC timestamp ``seconds`` after ``BASE_TIME``, which is two hours before midnight."""
    return BASE_TIME + datetime.timedelta(seconds=seconds)


def make_incident_payload(
    incident_id, severity, start_time, lat, lon, description="Two cars.", **extra_fields
) -> bytes:
    fields = {
        "ID": incident_id,
        "Severity": severity,
        "Start_Time": str(start_time),
        "Start_Lat": lat,
        "Start_Lng": lon,
        "Description": description,
    }
    return json.dumps(fields | extra_fields, ensure_ascii=False).encode()


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a raw table name or a DDL string. Naive timestamps are treated as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write raw tables to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), table_path(data_dir, name))
    return str(data_dir)


def make_turn_restriction(
    relation_id: int, restriction: str, from_way: int, via_node: int, to_way: int
) -> tuple:
    members = [
        ("way", to_way, "to"),
        ("node", via_node, "via"),
        ("way", from_way, "from"),
    ]
    return relation_id, members, {"type": "restriction", "restriction": restriction}
