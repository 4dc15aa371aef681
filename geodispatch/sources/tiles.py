"""Lookup tables partitioned by map tile, so that a micro-batch reads only the tiles it needs."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from geodispatch.functions.geo import tile_index
from geodispatch.operators.grid import explode_to_tiles
from geodispatch.sources import files
from geodispatch.workspace import new_work_dir

TILES_PER_DEGREE = 4

# Each partition covers a square of this many tiles per side. Sorting its rows lets Parquet skip unneeded tiles.
_TILES_PER_PARTITION_SIDE = 16
# A batch that touches more tiles than this is large enough to justify a full scan.
_MAX_LISTED_TILES = 4096
_TILE_ID_EXPRS = (
    f"int(floor(cell_lat / {_TILES_PER_PARTITION_SIDE}) * 1000 + floor(cell_lon / {_TILES_PER_PARTITION_SIDE})) AS tile_folder",
    "int(cell_lat * 10000 + cell_lon) AS tile",
)


def fits_broadcast(table_df: DataFrame) -> bool:
    """Return whether a file-backed table's size on disk is within Spark's auto-broadcast threshold."""
    spark = table_df.sparkSession
    input_dirs = {file.rpartition("/")[0] for file in table_df.inputFiles()}
    total_bytes = sum(
        sum(files.iter_file_sizes(spark, unquote(input_dir)))
        for input_dir in input_dirs
    )
    return total_bytes <= spark._jconf.autoBroadcastJoinThreshold()


def partition_by_tile(table_df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Partition a file-backed table by the tile of each row's position, for use with :func:`near`.

    A table small enough to broadcast is cheap to read in every batch and is returned unchanged.
    """
    return (
        table_df
        if fits_broadcast(table_df)
        else write_by_tile(table_df, lat, lon, regroup=True)
    )


def write_by_tile(
    df: DataFrame, lat: str, lon: str, regroup: bool = False
) -> DataFrame:
    """Write rows by tile for :func:`near`. Set ``regroup`` to shuffle first, unless each task covers a small area."""
    spark = df.sparkSession
    clamped_coords = {
        "lat": f"least(greatest({lat}, -90), 90)",
        "lon": f"least(greatest({lon}, -180), 180)",
    }
    cell_exprs = (
        f"{tile_index(degrees, TILES_PER_DEGREE)} AS cell_{axis}"
        for axis, degrees in clamped_coords.items()
    )
    tiled_df = df.selectExpr("*", *cell_exprs).selectExpr(
        *df.columns, *reversed(_TILE_ID_EXPRS)
    )
    path = new_work_dir(spark, "tiles")
    output_df = tiled_df.hint("rebalance", "tile_folder") if regroup else tiled_df
    writer = output_df.sortWithinPartitions("tile_folder", "tile").write.partitionBy(
        "tile_folder"
    )
    writer.option("parquet.enable.dictionary", "false").parquet(
        path, compression="zstd"
    )
    return spark.read.schema(tiled_df.schema).parquet(path)


def near(table_df: DataFrame, points_df: DataFrame, margin_m: float) -> DataFrame:
    """Prune a :func:`partition_by_tile` table to a superset of the rows within ``margin_m`` of any ``lat, lon`` point."""
    if "tile_folder" not in table_df.columns:
        return table_df
    tile_ids_df = explode_to_tiles(
        points_df.select("lat", "lon"), margin_m, TILES_PER_DEGREE
    ).selectExpr(*_TILE_ID_EXPRS)
    tiles = tile_ids_df.distinct().limit(_MAX_LISTED_TILES + 1).collect()
    if len(tiles) <= _MAX_LISTED_TILES:
        for column in tile_ids_df.columns:
            table_df = table_df.where(
                f"{column} IN ({', '.join({str(row[column]) for row in tiles}) or 'NULL'})"
            )
    return table_df.drop(*tile_ids_df.columns)
