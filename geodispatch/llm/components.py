"""Connected components of a document graph."""

from pyspark.sql import DataFrame

from geodispatch.operators.lookup import lookup_join
from geodispatch.workspace import materialize, materialize_with_aggregates


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edges`` must be materialized and have ``low`` < ``high``. Each node is attached to its smallest neighbour, the
    resulting trees are contracted, and the remaining edges are processed recursively. Every two rounds at least
    halve the number of nodes.
    """
    roots = _compress_paths(
        materialize(edges.groupBy("high").min("low").toDF("node", "root"))
    )
    contracted = _replace_with_roots(
        _replace_with_roots(edges, "low", roots), "high", roots
    ).where("low != high")
    canonical_edges = contracted.selectExpr(
        "least(low, high) AS low", "greatest(low, high) AS high"
    )
    remaining_edges, n_edges = materialize_with_aggregates(
        canonical_edges.distinct(), "count(*)"
    )
    if not n_edges:
        return roots
    contracted_roots = connected_components(remaining_edges)
    return materialize(
        _replace_with_roots(roots, "root", contracted_roots).unionByName(
            contracted_roots
        )
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Map every node of a forest to its root by pointer jumping, which halves all path lengths in each iteration."""
    while True:
        grandparents = _replace_with_roots(
            parents.selectExpr("*", "root AS parent"), "root", parents
        )
        materialized, n_changed = materialize_with_aggregates(
            grandparents, "count_if(root != parent)"
        )
        parents = materialized.select("node", "root")
        if not n_changed:
            return parents


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df, roots.selectExpr(f"node AS {column}", "root AS renamed"), [column]
    )
    return joined.selectExpr(
        *(f"coalesce(renamed, {c}) AS {c}" if c == column else c for c in df.columns)
    )
