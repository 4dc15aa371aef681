"""An OpenStreetMap extract represented as node, way and relation tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from geodispatch.session import run_concurrently
from geodispatch.sources.tables import read_table, replace_table, table_path

TABLES = ("osm_nodes", "osm_ways", "osm_relations")
# Combined schema for all three element types, as produced by the file readers.
ELEMENT_SCHEMA = (
    "kind string, id bigint, lat double, lon double, node_ids array<bigint>,"
    " members array<struct<type: string, ref: bigint, role: string>>, tags map<string, string>"
)


class MapExtract(NamedTuple):
    """The node, way and relation DataFrames of an OSM extract."""

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "MapExtract":
        return cls(*(read_table(spark, data_dir, name) for name in TABLES))

    @classmethod
    def of_elements(cls, elements_df: DataFrame) -> "MapExtract":
        """Split a materialized DataFrame with :data:`ELEMENT_SCHEMA` by element type."""
        return cls(
            elements_df.where("kind = 'node'").selectExpr(
                "id AS node_id", "lat", "lon", "tags"
            ),
            elements_df.where("kind = 'way'").selectExpr(
                "id AS way_id", "node_ids", "tags"
            ),
            elements_df.where("kind = 'relation'").selectExpr(
                "id AS relation_id", "members", "tags"
            ),
        )

    def write(self, data_dir: str) -> "MapExtract":
        """Overwrite the three OSM tables in ``data_dir`` and read them back."""
        write_tasks = (
            partial(replace_table, df, table_path(data_dir, name))
            for df, name in zip(self, TABLES)
        )
        return MapExtract(*run_concurrently(self.nodes.sparkSession, *write_tasks))

    def inventory(self) -> DataFrame:
        """Return each element's reference count (nodes or members) and tag count."""
        return self._elements().selectExpr(
            "element_type", "element_id", "size(refs) AS n_refs", "size(tags) AS n_tags"
        )

    def listing(self) -> DataFrame:
        """Flatten each element's references and sorted tags to strings so that extracts are easy to compare."""
        tag_pairs_expr = "transform(sort_array(map_keys(tags)), key -> concat(key, '=', coalesce(tags[key], '')))"
        return self._elements().selectExpr(
            "* EXCEPT (refs, tags)",
            "array_join(refs, ',') AS refs",
            f"array_join({tag_pairs_expr}, '|') AS tag_text",
        )

    def _elements(self) -> DataFrame:
        members_expr = "transform(members, m -> concat_ws(':', m.type, m.ref, coalesce(m.role, '')))"
        return (
            self.nodes.selectExpr(
                "'node'",
                "node_id",
                "lat",
                "lon",
                "CAST(array() AS array<string>)",
                "tags",
            )
            .union(
                self.ways.selectExpr(
                    "'way'",
                    "way_id",
                    "NULL",
                    "NULL",
                    "CAST(node_ids AS array<string>)",
                    "tags",
                )
            )
            .union(
                self.relations.selectExpr(
                    "'relation'", "relation_id", "NULL", "NULL", members_expr, "tags"
                )
            )
            .toDF("element_type", "element_id", "lat", "lon", "refs", "tags")
        )
