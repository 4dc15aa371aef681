"""An exact edit-distance join that avoids comparing all pairs, using Pass-Join (Li et al., 2011).

If a string is split into ``max_edits + 1`` segments, at least one is left unchanged by the edits and shifts only
slightly. Each right-side string is therefore indexed by its segments, and each left-side string probes the index
with the few substrings that could match one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geodispatch.functions.scalars import pushdown_barrier
from geodispatch.operators.lookup import salt_hot_keys
from geodispatch.session import get_parallelism


def edit_distance_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    max_edits: int,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct row pairs with equal ``on`` keys and strings within ``max_edits``, adding ``edit_distance``."""
    # Strings are small but expensive to match, so set the partition count explicitly rather than by data size.
    n_partitions = get_parallelism(left.sparkSession)
    probes, segment_index, join_keys = salt_hot_keys(
        _generate_probes(left.repartition(n_partitions), left_col, max_edits),
        _build_segment_index(right.repartition(n_partitions), right_col, max_edits),
        [*on, "_length", "_piece", "_part"],
    )
    distance = pushdown_barrier(f"levenshtein({left_col}, {right_col}, {max_edits})")
    return (
        # Force a sort-merge join: Spark's size estimates ignore the exploded segments, so it would broadcast a whole side.
        probes.join(segment_index.hint("merge"), join_keys)
        # Strings that share consecutive segments, such as a common word, are compared only at the first one.
        .where("(_probed_before = _filed_before) IS NOT TRUE")
        .selectExpr(
            *dict.fromkeys([*left.columns, *right.columns]),
            f"{distance} AS edit_distance",
        )
        .where("edit_distance >= 0")
        .distinct()
    )


def _with_segments(df: DataFrame, max_edits: int) -> DataFrame:
    """Explode ``_length`` into segments: index ``_piece``, offsets ``_start`` and ``_end``, and the previous start ``_back``."""
    boundary_indices = {"_back": "_piece - 1", "_start": "_piece", "_end": "_piece + 1"}
    offset_exprs = (
        f"int(({index}) * _length div {max_edits + 1}) AS {name}"
        for name, index in boundary_indices.items()
    )
    return df.selectExpr(
        "*", f"explode(sequence(0, {max_edits})) AS _piece"
    ).selectExpr("*", *offset_exprs)


def _build_segment_index(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Return one row per segment of each string, along with the preceding segment."""
    return _with_segments(
        df.selectExpr("*", f"length({text_col}) AS _length"), max_edits
    ).selectExpr(
        "* EXCEPT (_back, _start, _end)",
        f"substring({text_col}, _start + 1, _end - _start) AS _part",
        f"substring({text_col}, _back + 1, _start - _back) AS _filed_before",
    )


def _generate_probes(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Return each substring that could be a segment of a matching string, with the preceding one if that is also probed."""
    with_lengths = df.selectExpr(
        "*", f"explode(sequence(-{max_edits}, {max_edits})) AS _excess"
    )
    with_lengths = with_lengths.selectExpr(
        "*", f"length({text_col}) - _excess AS _length"
    ).where("_length >= 0")
    # For some unchanged segment i, at most i edits occur before it and at most max_edits - i after it.
    is_valid_shift = f"abs(_excess - _shift) <= {max_edits} - _piece"
    previous_segment = f"substring({text_col}, _back + _shift + 1, _start - _back)"
    return (
        _with_segments(with_lengths, max_edits)
        .selectExpr("*", "explode(sequence(-_piece, _piece)) AS _shift")
        .where(
            f"{is_valid_shift} AND _start + _shift >= 0 AND _end + _shift <= _length + _excess"
        )
        .selectExpr(
            "*",
            f"substring({text_col}, _start + _shift + 1, _end - _start) AS _part",
            f"if(abs(_shift) < _piece AND _back + _shift >= 0, {previous_segment}, NULL) AS _probed_before",
        )
    )
