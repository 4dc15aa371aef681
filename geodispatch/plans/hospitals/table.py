"""The hospital table that dispatch reads, stored in a database or as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from geodispatch.functions.geo import to_ewkt_point, is_valid_position
from geodispatch.plans.hospitals.estimate import prepared_hospitals
from geodispatch.sources.csv_files import HOSPITALS_WITH_ICU_LAYOUT, read_csv
from geodispatch.sources.jdbc import DatabaseTable, is_jdbc_url
from geodispatch.sources.tables import replace_table
from geodispatch.workspace import new_work_dir

TABLE_NAME = "hospitals"
SCHEMA = (
    "facility_id bigint, name string, latitude double, longitude double, state string, status string,"
    " beds double, icu_beds double, located boolean, geom string"
)


def locate(hospitals: DataFrame) -> DataFrame:
    """Convert prepared hospitals to the table schema. The registry puts longitude first; the table, latitude."""
    return hospitals.selectExpr(
        "facility_id",
        "name",
        "y AS latitude",
        "x AS longitude",
        "state",
        "status",
        "beds",
        "double(icu_beds) AS icu_beds",
        f"{is_valid_position('y', 'x')} AS located",
        f"{to_ewkt_point('y', 'x')} AS geom",
    )


def overwrite_hospital_table(hospitals: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at a path or JDBC URL with the prepared ``hospitals``, creating it if needed."""
    if is_jdbc_url(location):
        DatabaseTable(location, TABLE_NAME).replace(
            locate(hospitals), key="facility_id"
        )
    else:
        replace_table(locate(hospitals), location)
    return read_hospitals(hospitals.sparkSession, location)


def load_hospital_csv(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Load a CSV registry that has ICU beds into the hospital table at a path or JDBC URL."""
    return overwrite_hospital_table(
        read_csv(spark, source, HOSPITALS_WITH_ICU_LAYOUT), location
    )


def read_hospitals(spark: SparkSession, location: str) -> DataFrame:
    """Read the full hospital table. An unreachable table raises an error instead of returning an empty result.

    If an externally loaded database table has no ``facility_id``, a surrogate key is hashed from name and position.
    """
    if not is_jdbc_url(location):
        return spark.read.schema(SCHEMA).parquet(location)
    table = DatabaseTable(location, TABLE_NAME)
    hospitals = table.read(spark)
    if key_column := next(
        (name for name in hospitals.columns if name.lower() == "facility_id"), None
    ):
        return table.read(spark, split_by=key_column)
    return hospitals.selectExpr(
        "xxhash64(name, latitude, longitude) AS facility_id", "*"
    )


def to_hospital_sites(table: DataFrame) -> DataFrame:
    """Convert table rows to the dispatch schema. Unknown ICU bed counts default to 0 and fractions are truncated."""
    icu_beds_expr = "coalesce(try_cast(icu_beds AS int), 0) AS icu_beds"
    return table.selectExpr(
        "facility_id", "name", "latitude AS lat", "longitude AS lon", icu_beds_expr
    )


def hospital_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prepared hospitals and their point geometries into the hospital table, and return it.

    This is the snapshot that dispatch reads. Hospitals without a valid position are kept with ``located`` set to false.
    """
    return overwrite_hospital_table(
        prepared_hospitals(spark, data_dir), new_work_dir(spark, "hospital-table")
    )
