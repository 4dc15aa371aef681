"""Validate the coordinates of each geolocated source and split its rows into valid and rejected sets."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.scalars import double
from geodispatch.plans.incidents.parsing import decode_incidents
from geodispatch.session import run_concurrently
from geodispatch.sources.tables import read_table, create_overwrite_writer
from geodispatch.workspace import new_work_dir

# Latitude and longitude columns per source. For incident messages, these exist only after decoding.
COORDINATE_COLUMNS = {
    "incident_messages": ("lat", "lon"),
    "accidents": ("start_lat", "start_lng"),
    "ambulance_gps": ("lat", "lon"),
    "hospitals": ("y", "x"),
}


@dataclass(frozen=True)
class Bounds:
    """Inclusive bounding box of valid positions."""

    min_lat: float = -90.0
    max_lat: float = 90.0
    min_lon: float = -180.0
    max_lon: float = 180.0

    def verdict(self, lat: str, lon: str) -> str:
        return f"""
            CASE WHEN {lat} IS NULL OR {lon} IS NULL OR isnan({lat}) OR isnan({lon}) THEN 'missing'
                 WHEN {lat} < {double(self.min_lat)} OR {lat} > {double(self.max_lat)} THEN 'bad_latitude'
                 WHEN {lon} < {double(self.min_lon)} OR {lon} > {double(self.max_lon)} THEN 'bad_longitude'
                 ELSE 'valid' END"""


def _split_source_by_validity(
    spark: SparkSession, data_dir: str, name: str, output: str, bounds: Bounds
) -> DataFrame:
    raw = read_table(spark, data_dir, name)
    decoded = (
        decode_incidents(raw, kept=raw.columns) if name == "incident_messages" else raw
    )
    validated = decoded.selectExpr(
        *raw.columns, f"{bounds.verdict(*COORDINATE_COLUMNS[name])} AS verdict"
    )
    create_overwrite_writer(validated, f"{output}/{name}").partitionBy(
        "verdict"
    ).parquet(f"{output}/{name}")
    stored = spark.read.schema(validated.schema).parquet(f"{output}/{name}")
    return stored.selectExpr(f"'{name}' AS table_name", "verdict")


def validate_positions(
    spark: SparkSession, data_dir: str, output: str, bounds: Bounds = Bounds()
) -> DataFrame:
    """Write each source's rows, unchanged, to ``<output>/<source>/verdict=<verdict>``, and return the row counts.

    The ``verdict=valid`` partition is the cleaned source; the other partitions hold rejected rows by reason.
    """
    verdict_dfs = run_concurrently(
        spark,
        *(
            partial(_split_source_by_validity, spark, data_dir, n, output, bounds)
            for n in COORDINATE_COLUMNS
        ),
    )
    return (
        reduce(DataFrame.union, verdict_dfs)
        .groupBy("table_name", "verdict")
        .agg(F.expr("count(*) AS n_rows"))
    )


def position_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid rows of each geolocated source, and the rejected rows by reason.

    The rows themselves are written partitioned by verdict: missing, bad_latitude, bad_longitude or valid.
    """
    return validate_positions(spark, data_dir, new_work_dir(spark, "positions"))
