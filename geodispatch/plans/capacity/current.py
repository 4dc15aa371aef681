"""Current ICU bed capacity per hospital."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.geo import tile_index, is_valid_position
from geodispatch.operators.ranking import first_per_key
from geodispatch.sources.tables import read_table

HEATMAP_TILES_PER_DEGREE = 10
STATE_SCHEMA = "facility_id bigint, icu_beds int, staffed_beds int, lsn bigint, changed_at timestamp, deleted boolean"
LATEST_CHANGE_ORDER = "lsn DESC"


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each change event to the resulting hospital state. Deletes become tombstones."""
    return changes.selectExpr(
        "facility_id",
        *(
            f"if(op = 'd', NULL, after_row.{column}) AS {column}"
            for column in ("icu_beds", "staffed_beds")
        ),
        "lsn",
        "changed_at",
        "op = 'd' AS deleted",
    )


def drop_tombstones(states: DataFrame) -> DataFrame:
    """Filter out tombstones, which are kept in the state so that a late, older change cannot restore a deleted row."""
    return states.where("NOT deleted").drop("deleted")


def get_current_capacity(changes: DataFrame) -> DataFrame:
    """Return each hospital's bed counts from its latest change by LSN, excluding deleted hospitals."""
    return drop_tombstones(
        first_per_key(changes_to_states(changes), ["facility_id"], LATEST_CHANGE_ORDER)
    )


def reported_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bed counts from the ICU changes in ``data_dir``."""
    return get_current_capacity(read_table(spark, data_dir, "icu_changes"))


def build_heatmap(
    capacity: DataFrame,
    hospitals: DataFrame,
    tiles_per_degree: int = HEATMAP_TILES_PER_DEGREE,
) -> DataFrame:
    """Aggregate free beds by map tile, and count the hospitals that are full or report no valid bed count."""
    hospital_tiles = hospitals.where(is_valid_position("y", "x")).selectExpr(
        "facility_id",
        f"{tile_index('y', tiles_per_degree)} AS cell_lat",
        f"{tile_index('x', tiles_per_degree)} AS cell_lon",
    )
    return (
        capacity.join(hospital_tiles, "facility_id")
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.expr("count(*) AS n_hospitals"),
            F.expr("sum(greatest(icu_beds, 0)) AS free_beds"),
            F.expr("count_if(icu_beds = 0) AS n_full"),
            F.expr("count_if(icu_beds IS NULL OR icu_beds < 0) AS n_unknown"),
        )
    )


def capacity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current free ICU beds by tenth-of-a-degree tile.

    One row per tile with a located hospital that reports. Null and negative counts add no beds and are counted as
    unknown, so that the map can tell a full area from a silent one.
    """
    return build_heatmap(
        reported_capacity(spark, data_dir), read_table(spark, data_dir, "hospitals")
    )
