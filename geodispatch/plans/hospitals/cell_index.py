"""A lookup table from map tiles to hospitals, for services that query by key instead of by geometry."""

import math

from pyspark.sql import DataFrame, SparkSession

from geodispatch.functions import geo
from geodispatch.operators.grid import MAX_METRES_PER_DEGREE, explode_to_tiles
from geodispatch.plans.dispatch.rule import SEARCH_RADIUS_M
from geodispatch.plans.hospitals.estimate import load_hospital_sites
from geodispatch.sources.tables import replace_table
from geodispatch.workspace import new_work_dir

TILES_PER_DEGREE = 20


def index_hospitals_by_tile(
    hospitals: DataFrame, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Index each hospital under every tile within ``radius_m`` of it. Tiles just outside may also be included."""
    half_diagonal_m = MAX_METRES_PER_DEGREE / TILES_PER_DEGREE / math.sqrt(2)
    centre_expr = geo.ecef_point(
        geo.tile_centre("cell_lat", TILES_PER_DEGREE),
        geo.tile_centre("cell_lon", TILES_PER_DEGREE),
    )
    return (
        explode_to_tiles(
            hospitals.selectExpr("*", f"{geo.ecef_point()} AS point"),
            radius_m,
            TILES_PER_DEGREE,
        )
        .where(geo.is_within_radius("point", centre_expr, radius_m + half_diagonal_m))
        .select("cell_lat", "cell_lon", "facility_id", "icu_beds")
    )


def build_cell_index(
    spark: SparkSession, data_dir: str, output: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Build the tile-to-hospital lookup table and overwrite ``output`` with it."""
    return replace_table(
        index_hospitals_by_tile(load_hospital_sites(spark, data_dir), radius_m), output
    )


def hospital_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the index of candidate hospitals within 10 km of each 0.05-degree tile.

    The index includes every hospital in range of any point in a tile, plus a few false positives just out of range,
    so consumers must still check the distance.
    """
    return build_cell_index(spark, data_dir, new_work_dir(spark, "hospital-cell-index"))
