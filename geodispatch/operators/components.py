"""Connected and strongly connected components of a graph whose nodes have geographic coordinates."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodispatch.operators.lookup import lookup_join
from geodispatch.operators.regions import (
    EDGE_ENDPOINT_COLUMNS,
    ColumnArrays,
    Regions,
    apply_cogrouped,
    compute_region_count,
)
from geodispatch.workspace import materialize, materialize_with_aggregates

_Labeller = Callable[[int, np.ndarray, np.ndarray], np.ndarray]
_LOCAL_LABEL_SCHEMA = (
    "node bigint, component bigint, lat double, lon double, open boolean"
)
_COLOUR_SCHEMA = "region int, node bigint, from_above bigint, from_below bigint, own boolean, changed boolean"
# Contraction has stalled if more than this fraction of the edges remains.
_STALL_RATIO = 0.75
# Multiplying by this odd constant permutes node ids, so that the order in which roads were mapped does not matter.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every endpoint in ``edges``, treating the graph as undirected.

    The component id is its smallest node id. ``edges`` is scanned several times, so pass a materialized table.
    """
    return _components_by_contraction(edges, edges.count(), weak_labels)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, but nodes share a component only if they are mutually reachable."""
    return _components_by_contraction(edges, edges.count(), _label_strong_components)


def _components_by_contraction(
    edges: DataFrame, n_edges: int, labeller: _Labeller, n_regions: int | None = None
) -> DataFrame:
    """Contract each region's local components, then solve the much smaller graph of those that may span regions."""
    regions = Regions.balanced(edges, n_edges, n_regions)
    partitioned_edges = regions.assign(edges.select(*EDGE_ENDPOINT_COLUMNS))
    local_labels = apply_cogrouped(
        "region",
        regions.count,
        partial(_label_region, labeller),
        _LOCAL_LABEL_SCHEMA,
        edges=partitioned_edges,
    )
    if regions.count == 1:
        return local_labels.select("node", "component")
    local_labels, any_open = materialize_with_aggregates(local_labels, "max(open)")
    if not any_open:
        return local_labels.select("node", "component")

    remaining = edges.select("src", "dst")
    for endpoint in ("src", "dst"):
        open_labels = (
            local_labels.where("open")
            .drop("open")
            .toDF(endpoint, "component", f"{endpoint}_lat", f"{endpoint}_lon")
        )
        remaining = (
            remaining.join(open_labels, endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    remaining, n_remaining = materialize_with_aggregates(
        remaining.where("src != dst").distinct(), "count(*)"
    )
    next_n_regions = compute_region_count(remaining, n_remaining)
    if next_n_regions <= regions.count // 2 or n_remaining <= _STALL_RATIO * n_edges:
        global_labels = _components_by_contraction(
            remaining, n_remaining, labeller, next_n_regions
        )
    else:
        global_labels = _components_by_colouring(
            remaining,
            Regions.balanced(remaining, n_remaining, next_n_regions),
            labeller,
        )
    merged = lookup_join(
        local_labels,
        global_labels.selectExpr("component AS merged", "node AS component"),
        ["component"],
    )
    return merged.selectExpr("node", "coalesce(merged, component) AS component")


def _components_by_colouring(
    edges: DataFrame, regions: Regions, labeller: _Labeller
) -> DataFrame:
    """Find the components of a graph that does not contract, such as a long directed cycle, without enlarging regions.

    Each node gets the minimum colour that reaches it and the minimum colour it reaches. If they match, it is in the
    component of that colour's node. No component spans nodes that differ in either, which partitions the remaining graph.
    """
    partitioned_edges = materialize(
        regions.assign(edges).select("region", "src", "dst", "src_region", "dst_region")
    )
    colours = edges.sparkSession.createDataFrame([], _COLOUR_SCHEMA)
    changed = True
    while changed:
        propagate = partial(_propagate_colours, labeller is weak_labels)
        next_colours = apply_cogrouped(
            "region",
            regions.count,
            propagate,
            _COLOUR_SCHEMA,
            edges=partitioned_edges,
            known=colours,
        )
        colours, changed = materialize_with_aggregates(next_colours, "any(changed)")
    resolved = colours.where("own AND from_above = from_below")
    component_ids = resolved.groupBy("from_above").agg(F.expr("min(node) AS component"))
    resolved_labels = lookup_join(resolved, component_ids, ["from_above"]).select(
        "node", "component"
    )

    unresolved = colours.where("own AND from_above != from_below")
    colour_cols = ["from_above", "from_below"]
    same_colour_edges = edges.join(
        unresolved.selectExpr("node AS src", *colour_cols), "src"
    )
    same_colour_edges = same_colour_edges.join(
        unresolved.selectExpr("node AS dst", *colour_cols), ["dst", *colour_cols]
    )
    same_colour_edges, n_edges = materialize_with_aggregates(
        same_colour_edges.select(*EDGE_ENDPOINT_COLUMNS), "count(*)"
    )
    remaining_labels = unresolved.join(
        _components_by_contraction(
            same_colour_edges,
            n_edges,
            labeller,
            compute_region_count(same_colour_edges, n_edges),
        ),
        "node",
        "left",
    )
    return resolved_labels.union(
        remaining_labels.selectExpr("node", "coalesce(component, node)")
    )


def _propagate_colours(
    both_ways: bool, region: int, edges: ColumnArrays, known: ColumnArrays
) -> Iterator[dict]:
    """Propagate minimum colours forward and backward within a region, and emit each node's colours to its owning region."""
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([edges.src, edges.dst]), return_index=True, return_inverse=True
    )
    node_regions = np.concatenate([edges.src_region, edges.dst_region])[first_indices]
    src, dst = (
        (endpoints, np.roll(endpoints, len(edges.src)))
        if both_ways
        else np.split(endpoints, 2)
    )
    known_indices = np.searchsorted(nodes, known.node)
    was_local = known.own.astype(bool)
    propagated = {}
    unchanged = np.isin(nodes, known.node[was_local])
    for column, arcs in (("from_above", (src, dst)), ("from_below", (dst, src))):
        colours = propagated[column] = nodes * _HASH_MULTIPLIER
        np.minimum.at(colours, known_indices, getattr(known, column))
        for tree in _iter_dfs_trees(len(nodes), *arcs, np.argsort(colours).tolist()):
            colours[tree] = colours[tree[-1]]
        unchanged[known_indices[was_local]] &= (
            colours[known_indices[was_local]] == getattr(known, column)[was_local]
        )
    yield {
        "region": node_regions,
        "node": nodes,
        **propagated,
        "own": node_regions == region,
        "changed": (node_regions == region) & ~unchanged,
    }


def _label_region(
    labeller: _Labeller, region: int, edges: ColumnArrays
) -> Iterator[dict]:
    """Label a region's nodes. A component is ``open`` if edges in other regions could still extend it."""
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([edges.src, edges.dst]), return_index=True, return_inverse=True
    )
    is_local = (
        np.concatenate([edges.src_region, edges.dst_region])[first_indices] == region
    )
    src, dst = np.split(endpoints, 2)
    is_internal = is_local[src] & is_local[dst]
    labels = labeller(len(nodes), src[is_internal], dst[is_internal])

    # Contract everything outside the region into one supernode. The components that merge with it are open.
    supernode = len(nodes)
    contracted = np.where(is_local, labels, supernode)
    crosses_components = contracted[src] != contracted[dst]
    contracted_labels = labeller(
        supernode + 1,
        contracted[src[crosses_components]],
        contracted[dst[crosses_components]],
    )
    labels = labels[is_local]
    yield {
        "node": nodes[is_local],
        "component": nodes[labels],
        "lat": np.concatenate([edges.src_lat, edges.dst_lat])[first_indices[labels]],
        "lon": np.concatenate([edges.src_lon, edges.dst_lon])[first_indices[labels]],
        "open": contracted_labels[labels] == contracted_labels[supernode],
    }


def weak_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its weakly connected component, using hooking and pointer jumping."""
    labels = np.arange(n_nodes)
    while src.size:
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def _label_strong_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its strongly connected component, using Kosaraju's algorithm."""
    postorder = [
        node
        for tree in _iter_dfs_trees(n_nodes, src, dst, src.tolist())
        for node in tree
    ]
    labels = np.arange(n_nodes)
    for tree in _iter_dfs_trees(n_nodes, dst, src, postorder[::-1]):
        labels[tree] = min(tree)
    return labels


def _iter_dfs_trees(
    n_nodes: int, src: np.ndarray, dst: np.ndarray, roots: list[int]
) -> Iterator[list[int]]:
    """Run a depth-first search from each unvisited root and yield the newly visited nodes in postorder."""
    order = np.argsort(src)
    targets = dst[order].tolist()
    offsets = np.searchsorted(src[order], np.arange(n_nodes + 1)).tolist()
    cursors, visited = offsets[:-1], [False] * n_nodes
    for root in roots:
        if visited[root]:
            continue
        visited[root], stack, tree = True, [root], []
        while stack:
            node = stack[-1]
            if cursors[node] == offsets[node + 1]:
                tree.append(stack.pop())
                continue
            target = targets[cursors[node]]
            cursors[node] += 1
            if not visited[target]:
                visited[target] = True
                stack.append(target)
        yield tree
