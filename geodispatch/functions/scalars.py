"""SQL literals and general-purpose expression helpers."""

import math
from collections.abc import Mapping, Sequence


def double(value: float) -> str:
    """Format a double literal. Without the ``D`` suffix, Spark SQL would parse ``0.05`` as a decimal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def literal(value: str | int | float) -> str:
    """Format a string, bigint or double literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value}L" if isinstance(value, int) else double(value)


def is_in(value: str, options: Sequence[str | int]) -> str:
    """Check whether ``value`` equals any of ``options``."""
    return f"{value} IN ({', '.join(map(literal, options))})" if options else "false"


def translate(
    value: str, mapping: Mapping[str | int, int | float], default: int | float
) -> str:
    """Look up ``value`` in a small static mapping using a CASE expression."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {when_clauses} ELSE {literal(default)} END"


def nan_as_null(value: str) -> str:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return f"nanvl({value}, NULL)"


def is_finite_positive(value: str) -> str:
    """Check whether ``value`` is positive and neither infinite nor NaN."""
    return f"({value} > 0 AND {value} < {double(math.inf)})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def pushdown_barrier(value: str) -> str:
    """Wrap ``value`` so that predicate pushdown does not inline its expression into downstream filters.

    Inlining repeats the computation and can make a generated method too large for the JVM to compile.
    """
    return f"explode(array({value}))"


def bucket_index(column: str, boundaries: Sequence[str]) -> str:
    """Count the ``boundaries`` (ascending SQL literals) that are at or below ``column``, using binary search."""
    if not boundaries:
        return "0"
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    reaches_boundary = (
        f"get(array({', '.join(boundaries)}), below + step - 1) <= {column}"
    )
    return f"aggregate(array({steps}), 0, (below, step) -> below + if({reaches_boundary}, step, 0))"
