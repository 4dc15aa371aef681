"""Detect connectivity problems that break routing: disconnected components and one-way dead ends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.operators.components import (
    connected_components,
    strongly_connected_components,
)
from geodispatch.operators.lookup import lookup_join
from geodispatch.operators.regions import EDGE_ENDPOINT_COLUMNS
from geodispatch.plans.roads.network import load_road_edges
from geodispatch.workspace import materialize


def _materialize_edge_list(edges: DataFrame) -> DataFrame:
    return materialize(edges.select(*EDGE_ENDPOINT_COLUMNS))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its connected component, identified by the smallest node ID, and the component's size."""
    labels = materialize(connected_components(_materialize_edge_list(edges)))
    sizes = labels.groupBy("component").agg(F.expr("count(*) AS n_nodes"))
    return lookup_join(labels, sizes, ["component"]).selectExpr(
        "node AS node_id", "component AS island_id", "n_nodes"
    )


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its strongly connected component, its size, and flags for outgoing and incoming edges."""
    edge_list = _materialize_edge_list(edges)
    labels = materialize(strongly_connected_components(edge_list))
    boundary_crossings = (
        edge_list.join(labels.toDF("src", "left_behind"), "src")
        .join(labels.toDF("dst", "entered"), "dst")
        .where("left_behind != entered")
        .selectExpr(
            "stack(2, left_behind, 'exit', entered, 'entry') AS (component, fact)"
        )
    )
    component_stats = (
        labels.selectExpr("component", "'node' AS fact")
        .unionByName(boundary_crossings)
        .groupBy("component")
        .agg(
            F.expr("count_if(fact = 'node') AS n_nodes"),
            F.expr("any(fact = 'exit') AS has_exit"),
            F.expr("any(fact = 'entry') AS has_entry"),
        )
    )
    return lookup_join(labels, component_stats, ["component"]).selectExpr(
        "node AS node_id",
        "component AS component_id",
        "n_nodes",
        "has_exit",
        "has_entry",
    )


def road_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (islands) of the road network, to detect disconnected roads.

    One row per road node. Edge direction is ignored, and each island is identified by its smallest node ID.
    """
    return find_connected_components(load_road_edges(spark, data_dir))


def road_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the parts of the road network that a vehicle can enter but not leave, or leave but not enter.

    One row per road node, with its strongly connected component. A component with an entry and no exit, or vice
    versa, usually indicates an incorrect one-way tag.
    """
    return find_strongly_connected_components(load_road_edges(spark, data_dir))
