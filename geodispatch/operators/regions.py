"""Spatial partitioning of a graph into compact, balanced regions that each fit in one task.

Graph jobs do as much as possible within each region using vectorized operations, and shuffle only the data that
crosses a region boundary. They then need one iteration per boundary crossed rather than per edge, as in the
block-centric model of Yan et al., "Blogel" (2014).

A node is described by three columns: ``<name>``, ``<name>_lat`` and ``<name>_lon``. An edge has ``src`` and ``dst``.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodispatch.functions.scalars import double
from geodispatch.session import REGION_EDGES, get_total_cores, get_setting
from geodispatch.workspace import persist_on_executors, materialize

EDGE_ENDPOINT_COLUMNS = ("src", "src_lat", "src_lon", "dst", "dst_lat", "dst_lon")

# The k-d tree is built this many levels at a time, so that no process holds samples for more than 256 regions.
TIER_LEVELS = 8

_SAMPLES_PER_REGION = 200
# A split may move this many samples away from the median to pass through a sparse area, where it cuts few edges.
_SPLIT_TOLERANCE = 150

# A table's in-memory form within a task: one NumPy array per column, or an Arrow array for array-typed columns.
ColumnArrays = SimpleNamespace


def compute_region_count(edges: DataFrame, n_edges: int) -> int:
    """Return the minimum number of regions that keeps each near ``spark.geodispatch.regionEdges`` edges."""
    return max(1, math.ceil(n_edges / get_setting(edges.sparkSession, REGION_EDGES)))


@dataclass(frozen=True)
class _TreeTier:
    """Consecutive levels of the k-d tree. Two arrays hold each split's axis and threshold, in level order.

    The top tier's arrays are SQL literals. Lower tiers store them in ``table``, with one row per parent region.
    """

    levels: int
    by_lat: str = "_by_lat"
    degrees: str = "_degrees"
    table: DataFrame | None = None

    def descend(self, df: DataFrame, node: str, column: str) -> DataFrame:
        """Update ``column`` from a node's region in the parent tier to its region in this tier."""
        if self.table is not None:
            df = df.join(self.table.withColumnRenamed("region", column), column, "left")
        coordinate = f"if({self.by_lat}[_branch], {node}_lat, {_jittered_lon(node)})"
        child = (
            f"2 * _branch + if({coordinate} < {self.degrees}[_branch], 1, 2) AS _branch"
        )
        df = df.selectExpr("*", "0 AS _branch")
        for _ in range(self.levels):
            df = df.selectExpr("* EXCEPT (_branch)", child)
        leaf = (
            f"{column} * {2**self.levels} + _branch - {2**self.levels - 1} AS {column}"
        )
        return df.selectExpr(f"* EXCEPT ({column})", leaf).drop(
            "_branch", "_by_lat", "_degrees"
        )


@dataclass(frozen=True)
class Regions:
    """The leaves of a k-d tree. Dense areas get many small regions and sparse areas a few large ones."""

    _tiers: tuple[_TreeTier, ...] = ()

    @classmethod
    def balanced(
        cls,
        edges: DataFrame,
        n_edges: int,
        count: int | None = None,
        tier_levels: int = TIER_LEVELS,
    ) -> "Regions":
        """Build at least ``count`` regions from sampled edges; by default, enough to fit in tasks and use all cores."""
        if count is None:
            count = max(
                compute_region_count(edges, n_edges),
                get_total_cores(edges.sparkSession),
            )
        regions = cls()
        depth = (min(count, n_edges or 1) - 1).bit_length()
        for start_level in range(0, depth, tier_levels):
            levels = min(tier_levels, depth - start_level)
            sample = edges.sample(
                min(1.0, _SAMPLES_PER_REGION * 2 ** (start_level + levels) / n_edges),
                seed=start_level,
            )
            regions = replace(
                regions, _tiers=(*regions._tiers, regions._next_tier(sample, levels))
            )
        return regions

    @property
    def count(self) -> int:
        """The number of regions, which is a power of two."""
        return 2 ** sum(tier.levels for tier in self._tiers)

    def locate(self, df: DataFrame, node: str, column: str = "region") -> DataFrame:
        """Add ``column`` with the id of the region that contains ``node``."""
        df = df.selectExpr("*", f"0 AS {column}")
        for tier in self._tiers:
            df = tier.descend(df, node, column)
        return df

    def assign(self, edges: DataFrame) -> DataFrame:
        """Add ``region`` to each edge. An edge whose ``src_region`` and ``dst_region`` differ is replicated to both."""
        located_edges = self.locate(
            self.locate(edges, "src", "src_region"), "dst", "dst_region"
        )
        edge_regions = "if(src_region = dst_region, array(src_region), array(src_region, dst_region))"
        return located_edges.selectExpr("*", f"explode({edge_regions}) AS region")

    def _next_tier(self, sample: DataFrame, levels: int) -> _TreeTier:
        points = self.locate(sample, "src").selectExpr(
            "region", "src_lat AS lat", f"{_jittered_lon('src')} AS lon"
        )
        if not self._tiers:
            by_lat, thresholds = _compute_splits(
                _to_column_arrays(points.toArrow()), levels
            )
            return _TreeTier(
                levels,
                f"array({', '.join(map(str, by_lat))})",
                f"array({', '.join(map(double, thresholds))})",
            )

        def split_region(region: int, points: ColumnArrays) -> Iterator[dict]:
            by_lat, thresholds = _compute_splits(points, levels)
            yield {
                "region": np.array([region], np.int32),
                "_by_lat": [by_lat],
                "_degrees": [thresholds],
            }

        schema = "region int, _by_lat array<boolean>, _degrees array<double>"
        return _TreeTier(
            levels,
            table=materialize(
                apply_cogrouped(
                    "region", self.count, split_region, schema, points=points
                )
            ),
        )


def apply_cogrouped(
    key: str,
    n_keys: int,
    func: Callable[..., Iterator[Mapping[str, np.ndarray]]],
    schema: str,
    **tables: DataFrame,
) -> DataFrame:
    """Cogroup ``tables`` by the int column ``key`` and call ``func(value, **tables)`` once per key value.

    The caller must ensure that each group fits in one task. Each table's rows are passed as :data:`ColumnArrays`,
    and ``func`` yields its output in chunks, each a mapping from the columns of ``schema`` to arrays.
    """
    # Keys are assigned round-robin. An odd partition count also separates keys that differ by a power of two.
    return _apply_to_groups(
        _union_tagged_tables(tables).repartitionById(n_keys | 1, key),
        key,
        func,
        schema,
        tables,
    )


@dataclass(frozen=True)
class Resident:
    """A persisted table with one large row per ``key`` below ``n_keys``. Other tables are shuffled to its partitions."""

    key: str
    n_keys: int
    _rows: DataFrame

    @classmethod
    def of(cls, materialized_df: DataFrame, key: str, n_keys: int) -> "Resident":
        """Partition a materialized table by ``key`` and persist it. This is the only time it is shuffled."""
        return cls(
            key,
            n_keys,
            persist_on_executors(materialized_df.repartitionById(n_keys, key)),
        )

    def apply(
        self,
        name: str,
        keys_df: DataFrame,
        func: Callable[..., Iterator[Mapping]],
        schema: str,
        **tables: DataFrame,
    ) -> DataFrame:
        """Like :func:`apply_cogrouped`, with this table as ``name``. ``keys_df`` must list each key in ``tables`` once."""
        tagged_df = _union_tagged_tables({name: keys_df, **tables}).repartitionById(
            self.n_keys, self.key
        )
        resident_df = self._rows.withColumnRenamed(self.key, "_host").hint("merge")
        joined_df = tagged_df.join(
            resident_df, F.expr(f"{self.key} = _host AND _table = 0"), "left"
        ).drop("_host")
        return _apply_to_groups(
            joined_df, self.key, func, schema, {name: self._rows, **tables}
        )


def _union_tagged_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged = (
        table.withColumn("_table", F.lit(table_id))
        for table_id, table in enumerate(tables.values())
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def _apply_to_groups(
    tagged_df: DataFrame,
    key: str,
    func: Callable[..., Iterator[Mapping]],
    schema: str,
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    table_columns = {
        name: [column for column in table.columns if column != key]
        for name, table in tables.items()
    }

    def process_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        inputs = _split_tagged_batches(batches, table_columns)
        # Otherwise Arrow's memory pool retains the batches' memory, where NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        for chunk in func(group_key[0].as_py(), **inputs):
            yield pa.record_batch(dict(chunk))

    return tagged_df.groupBy(key).applyInArrow(process_group, schema)


def _split_tagged_batches(
    batches: Iterator[pa.RecordBatch], table_columns: Mapping[str, list[str]]
) -> dict[str, ColumnArrays]:
    """Split rows by source table one batch at a time, so that a task holds one copy and Arrow never buffers them all."""
    chunks = {
        name: {column: [] for column in columns}
        for name, columns in table_columns.items()
    }
    for batch in batches:
        table_ids = batch["_table"].to_numpy()
        for table_id, (name, columns) in enumerate(table_columns.items()):
            arrays = _to_column_arrays(
                pa.table(batch).select(columns).filter(table_ids == table_id)
            )
            for column, values in vars(arrays).items():
                chunks[name][column].append(
                    values.copy() if isinstance(values, np.ndarray) else values
                )
    return {
        name: ColumnArrays(
            **{column: _concat_arrays(chunks[name].pop(column)) for column in columns}
        )
        for name, columns in table_columns.items()
    }


def _concat_arrays(chunks: list[np.ndarray] | list[pa.Array]) -> np.ndarray | pa.Array:
    return (
        np.concatenate(chunks)
        if isinstance(chunks[0], np.ndarray)
        else pa.concat_arrays(chunks)
    )


def _to_column_arrays(table: pa.Table) -> ColumnArrays:
    arrays = (
        column.combine_chunks() if pa.types.is_list(column.type) else column.to_numpy()
        for column in table.columns
    )
    return ColumnArrays(**dict(zip(table.column_names, arrays)))


def _jittered_lon(node: str) -> str:
    """Return SQL for a node's longitude with up to 1 mm of id-based jitter, so that splits can separate coincident nodes."""
    return f"({node}_lon + hash({node}) * 4e-18)"


def _compute_splits(
    sample: ColumnArrays, levels: int
) -> tuple[list[bool], list[float]]:
    """Bisect the sample to a depth of ``levels``. Return whether each split is by latitude, and its threshold."""
    subsets = [np.column_stack([sample.lat, sample.lon])]
    by_lat = []
    thresholds = []
    for index in range(2**levels - 1):
        points = subsets[index]
        _, axis, threshold = max(
            _find_best_split(points[:, axis], axis) for axis in (0, 1)
        )
        by_lat.append(axis == 0)
        thresholds.append(threshold)
        subsets += [
            points[points[:, axis] < threshold],
            points[points[:, axis] >= threshold],
        ]
    return by_lat, thresholds


def _find_best_split(values: np.ndarray, axis: int) -> tuple[float, int, float]:
    """Return ``(score, axis, threshold)`` for the best split on one axis, favouring wide gaps and penalizing imbalance."""
    tolerance = min(_SPLIT_TOLERANCE, len(values) // 3) + 1
    candidates = np.sort(values)[
        max(len(values) // 2 - tolerance, 0) : len(values) // 2 + tolerance
    ]
    if len(candidates) < 2:
        return 0.0, axis, 0.0
    scores = np.diff(candidates) * np.bartlett(len(candidates) + 1)[1:-1] ** 2
    best = scores.argmax()
    return scores[best], axis, float(candidates[best : best + 2].mean())
