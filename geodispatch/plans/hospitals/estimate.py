"""Estimate ICU beds, which dispatch needs, from the total bed counts in the raw registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.beds import estimated_icu_beds, has_valid_bed_count
from geodispatch.sources.csv_files import (
    HOSPITALS_LAYOUT,
    HOSPITALS_WITH_ICU_LAYOUT,
    read_csv,
    write_csv,
)
from geodispatch.sources.tables import read_table


def with_icu_estimate(hospitals: DataFrame) -> DataFrame:
    """Filter to hospitals with a valid bed count, add ``icu_beds`` and convert empty strings to null."""
    return hospitals.where(has_valid_bed_count()).selectExpr(
        "facility_id",
        "nullif(name, '') AS name",
        "x",
        "y",
        "nullif(state, '') AS state",
        "nullif(status, '') AS status",
        "beds",
        f"{estimated_icu_beds()} AS icu_beds",
    )


def estimate_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Add ``ICU_Beds`` to a CSV registry, dropping hospitals without a bed count, and return the written rows."""
    write_csv(
        with_icu_estimate(read_csv(spark, source, HOSPITALS_LAYOUT)),
        output,
        HOSPITALS_WITH_ICU_LAYOUT,
    )
    return read_csv(spark, output, HOSPITALS_WITH_ICU_LAYOUT)


def prepared_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hospitals from ``data_dir`` and add the ICU estimate."""
    return with_icu_estimate(read_table(spark, data_dir, "hospitals"))


def load_hospital_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prepared hospitals in the dispatch schema: ``facility_id, name, lat, lon, icu_beds``."""
    return prepared_hospitals(spark, data_dir).selectExpr(
        "facility_id", "name", "y AS lat", "x AS lon", "icu_beds"
    )


def get_max_beds_by_position(sites: DataFrame) -> DataFrame:
    """Return the maximum ICU bed count as ``beds`` for each distinct hospital position (``site_lat, site_lon``)."""
    return sites.groupBy(F.expr("lat AS site_lat"), F.expr("lon AS site_lon")).agg(
        F.expr("max(icu_beds) AS beds")
    )
