"""The hospital registry: positions and ICU estimates enriched with provider feed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.geo import to_ewkt_point, is_valid_position
from geodispatch.plans.hospitals.estimate import prepared_hospitals
from geodispatch.sources.tables import read_table, replace_table
from geodispatch.workspace import new_work_dir


def enrich_hospitals(hospitals: DataFrame, specialties: DataFrame) -> DataFrame:
    """Add a sorted ``specialties`` array and the latest reported ER wait time to each prepared hospital."""
    provider_summary = specialties.groupBy("facility_id").agg(
        F.expr("sort_array(collect_set(specialty)) AS specialties"),
        F.expr(
            "max_by(er_wait_min, struct(updated_at, record_id)) FILTER (WHERE er_wait_min IS NOT NULL) AS wait"
        ),
    )
    return hospitals.join(provider_summary, "facility_id", "left").selectExpr(
        "facility_id",
        "name",
        "state",
        "status",
        f"if({is_valid_position('y', 'x')}, y, NULL) AS lat",
        f"if({is_valid_position('y', 'x')}, x, NULL) AS lon",
        "icu_beds",
        "coalesce(specialties, array()) AS specialties",
        "wait AS er_wait_min",
    )


def write_registry(enriched_hospitals: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/hospital_registry``, and ``<output>/hospital_points`` for hospitals with a position."""
    flattened = enriched_hospitals.selectExpr(
        "* EXCEPT (specialties, er_wait_min)",
        "array_join(specialties, ',') AS specialties",
        "size(specialties) AS n_specialties",
        "er_wait_min",
        "specialties AS specialty_list",
    )
    registry = replace_table(flattened, f"{output}/hospital_registry").drop(
        "specialty_list"
    )
    points = registry.where("lat IS NOT NULL").selectExpr(
        "facility_id", "lat", "lon", f"{to_ewkt_point()} AS geom"
    )
    replace_table(points, f"{output}/hospital_points")
    return registry


def read_registry(spark: SparkSession, output: str) -> DataFrame:
    """Read the registry written by :func:`write_registry`, restoring ``specialties`` as an array."""
    registry = spark.read.parquet(f"{output}/hospital_registry")
    return registry.drop("specialties", "n_specialties").withColumnRenamed(
        "specialty_list", "specialties"
    )
