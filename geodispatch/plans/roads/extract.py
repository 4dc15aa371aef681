"""Filter a raw OSM extract to the elements needed for car routing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.road_tags import DRIVABLE_CLASSES
from geodispatch.functions.scalars import is_in
from geodispatch.sources.osm import MapExtract
from geodispatch.sources.tables import read_table
from geodispatch.workspace import new_work_dir


def filter_drivable_ways(ways: DataFrame) -> DataFrame:
    """Return the ways whose ``highway`` tag exactly matches a drivable road class."""
    return ways.where(is_in("tags['highway']", DRIVABLE_CLASSES))


def filter_turn_restrictions(relations: DataFrame) -> DataFrame:
    """Return the relations whose ``type`` tag is exactly ``restriction``."""
    return relations.where("tags['type'] = 'restriction'")


def count_node_usage(ways: DataFrame) -> DataFrame:
    """Count the ways that reference each node ID, and the total number of references to it."""
    node_refs = ways.selectExpr(
        "node_ids", "explode(array(true, false)) AS once_per_way"
    ).selectExpr(
        "once_per_way",
        "explode(if(once_per_way, array_distinct(node_ids), node_ids)) AS node_id",
    )
    return node_refs.groupBy("node_id").agg(
        F.expr("int(count_if(once_per_way)) AS n_ways"),
        F.expr("int(count_if(NOT once_per_way)) AS n_uses"),
    )


def filter_road_extract(
    extract: MapExtract, used_nodes_only: bool = False
) -> MapExtract:
    """Filter an extract to drivable ways and turn restrictions, optionally dropping nodes those ways do not use."""
    ways = filter_drivable_ways(extract.ways)
    nodes = (
        extract.nodes.join(count_node_usage(ways), "node_id", "left_semi")
        if used_nodes_only
        else extract.nodes
    )
    return MapExtract(nodes, ways, filter_turn_restrictions(extract.relations))


def extract_roads(
    spark: SparkSession, data_dir: str, output: str, used_nodes_only: bool = False
) -> MapExtract:
    """Overwrite the three map tables in ``output`` with the drivable subset of those in ``data_dir``."""
    return filter_road_extract(MapExtract.read(spark, data_dir), used_nodes_only).write(
        output
    )


def road_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the road extract and return its inventory: each element with its part and tag counts.

    Drivable roads, turn restrictions and all nodes are kept unchanged. Paths, buildings and rivers are dropped.
    """
    return extract_roads(
        spark, data_dir, new_work_dir(spark, "road-extract")
    ).inventory()


def road_nodes_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes referenced by drivable roads, with their road and reference counts.

    Most map nodes belong to no road, so a pruned extract keeps only these.
    """
    node_usage = count_node_usage(
        filter_drivable_ways(read_table(spark, data_dir, "osm_ways"))
    )
    return (
        read_table(spark, data_dir, "osm_nodes")
        .drop("tags")
        .join(node_usage, "node_id")
    )
