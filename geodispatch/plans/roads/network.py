"""Build the routable road graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.geo import geodesic_m
from geodispatch.functions.road_tags import allowed_directions, speed_kmh
from geodispatch.operators.lookup import lookup_join
from geodispatch.plans.roads.geometry import load_roads
from geodispatch.sources.tables import replace_table
from geodispatch.workspace import materialize, new_work_dir

EDGE_KEY = ("way_id", "segment_no", "along")
ROUTING_TAGS = ("highway", "maxspeed", "oneway")


def build_road_segments(roads: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive, distinct road nodes ``a`` and ``b``, with length and duration."""
    node_pairs = roads.selectExpr(
        "way_id",
        "highway",
        "oneway",
        f"{speed_kmh()} AS speed_kmh",
        "points AS a",
        "slice(points, 2, size(points)) AS b",
    ).selectExpr("* EXCEPT (a, b)", "inline(arrays_zip(a, b))")
    return (
        node_pairs.where("a.node_id != b.node_id")
        .selectExpr(
            "* EXCEPT (a, b)",
            "a.place AS segment_no",
            *(f"{end}.node_id AS {end}_id" for end in "ab"),
            *(
                f"{end}.{axis} AS {end}_{axis}"
                for end in "ab"
                for axis in ("lat", "lon")
            ),
            f"{geodesic_m('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS length_m",
        )
        .selectExpr(
            "* EXCEPT (speed_kmh)", "length_m / (speed_kmh / 3.6D) AS duration_sec"
        )
    )


def build_directed_edges(segments: DataFrame) -> DataFrame:
    """Return one ``src`` to ``dst`` edge per segment and allowed driving direction."""
    return segments.selectExpr(
        "*", f"explode({allowed_directions()}) AS along"
    ).selectExpr(
        *EDGE_KEY,
        "if(along, a_id, b_id) AS src",
        "if(along, b_id, a_id) AS dst",
        "highway",
        "length_m",
        "duration_sec",
        *(f"if(along, a_{axis}, b_{axis}) AS src_{axis}" for axis in ("lat", "lon")),
        *(f"if(along, b_{axis}, a_{axis}) AS dst_{axis}" for axis in ("lat", "lon")),
    )


def get_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return ``node_id, lat, lon`` for both endpoints of each edge."""
    endpoint_exprs = ", ".join(
        f"struct({e} AS node_id, {e}_lat AS lat, {e}_lon AS lon)"
        for e in ("src", "dst")
    )
    return edges.selectExpr(f"inline(array({endpoint_exprs}))")


def get_road_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node_id, lat, lon``."""
    return get_edge_endpoints(edges).distinct()


def build_junction_links(segments: DataFrame) -> DataFrame:
    """Merge each road's segments into junction-to-junction links, one per allowed direction.

    An interior node is a junction if more than two segments touch it.
    """
    junctions = (
        segments.selectExpr("explode(array(a_id, b_id)) AS a_id")
        .groupBy("a_id")
        .agg(F.expr("count(*) > 2 AS at_junction"))
        .where("at_junction")
    )
    way_window = "OVER (PARTITION BY way_id ORDER BY segment_no)"
    links = (
        lookup_join(segments, junctions, ["a_id"])
        .selectExpr(
            "*",
            f"int(count(at_junction) {way_window} - nvl2(first(at_junction) {way_window}, 1, 0)) AS link_no",
        )
        .groupBy("way_id", "link_no", "oneway")
        .agg(
            F.expr("min_by(a_id, segment_no) AS a_id"),
            F.expr("max_by(b_id, segment_no) AS b_id"),
            F.expr("int(count(*)) AS n_edges"),
            F.expr("sum(length_m) AS length_m"),
            F.expr("sum(duration_sec) AS duration_sec"),
        )
    )
    return links.selectExpr(
        "*", f"explode({allowed_directions()}) AS along"
    ).selectExpr(
        "way_id",
        "link_no",
        "along",
        "if(along, a_id, b_id) AS src",
        "if(along, b_id, a_id) AS dst",
        "n_edges",
        "length_m",
        "duration_sec",
    )


def load_road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the road segments of the map in ``data_dir``."""
    return build_road_segments(load_roads(spark, data_dir, ROUTING_TAGS))


def load_road_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the free-flow edges of the map in ``data_dir``, with endpoint coordinates."""
    return build_directed_edges(load_road_segments(spark, data_dir))


def build_network(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Overwrite the road network table with the directed edges of the map in ``data_dir``."""
    return replace_table(
        load_road_edges(spark, data_dir).drop(
            "src_lat", "src_lon", "dst_lat", "dst_lon"
        ),
        output,
    )


def road_network_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the road graph: directed edges with length and free-flow travel time.

    One row per pair of consecutive nodes and allowed direction. The speed is the tagged limit, falling back to the
    default for the road class.
    """
    return build_network(spark, data_dir, new_work_dir(spark, "road-network"))


def road_junction_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract the road graph into junction-to-junction links.

    One row per link and allowed direction, with the total length and duration of its edges. Intermediate shape nodes
    are removed, which makes the graph much smaller.
    """
    segments = load_road_segments(spark, data_dir).drop(
        "highway", "a_lat", "a_lon", "b_lat", "b_lon"
    )
    return build_junction_links(materialize(segments))
