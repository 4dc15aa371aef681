"""Skew-tolerant window functions: lag, lead and running aggregates per key.

A plain window sends all rows of a key to one task. This module samples the data to find hot keys that exceed
one task's share of rows, and splits each into slices at quantiles of its sort order. Windows are evaluated per
slice, and one summary row per slice then carries values across slice boundaries. The results match those of
a plain window. If there are no hot keys, the plan is a plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodispatch.functions.scalars import literal, is_in, bucket_index
from geodispatch.operators.lookup import lookup_join
from geodispatch.operators.ranking import first_per_key
from geodispatch.session import MIN_SLICE_ROWS, get_parallelism, get_setting
from geodispatch.workspace import materialize, materialize_with_aggregates

_SAMPLES_PER_TASK = 100
# Slices are sized for at most this many tasks, which bounds the sample size regardless of cluster size.
_MAX_TASKS = 4096
_INCLUSIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_EXCLUSIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowScan:
    """A window function over ``value``, defined by SQL templates for the four steps that compute it in slices."""

    value: str
    within_slice: str
    slice_summary: str
    across_slices: str
    combined: str


def lag_scan(value: str) -> WindowScan:
    """Return a scan for ``value`` on the key's previous row. ``value`` must not be null."""
    window = "lag({value}) OVER ({window})"
    return WindowScan(
        value,
        window,
        "max_by({value}, {order})",
        window,
        "coalesce({local}, {carried})",
    )


def lead_scan(value: str) -> WindowScan:
    """Return a scan for ``value`` on the key's next row. ``value`` must not be null."""
    window = "lead({value}) OVER ({window})"
    return WindowScan(
        value,
        window,
        "min_by({value}, {order})",
        window,
        "coalesce({local}, {carried})",
    )


def running_sum(value: str) -> WindowScan:
    """Return a scan for the sum of ``value`` up to and including the current row. ``value`` must not be null."""
    return _running_aggregate("sum", value, "{local} + coalesce({carried}, 0)")


def running_max(value: str) -> WindowScan:
    """Return a scan for the maximum non-null ``value`` up to and including the current row."""
    return _running_aggregate("max", value, "greatest({local}, {carried})")


def _running_aggregate(function: str, value: str, combined: str) -> WindowScan:
    aggregate = function + "({value})"
    within, across = (
        f"{aggregate} OVER ({{window}} {frame})"
        for frame in (_INCLUSIVE_FRAME, _EXCLUSIVE_FRAME)
    )
    return WindowScan(value, within, aggregate, across, combined)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Successive scans share one shuffle and one sort."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _hot_keys: tuple[int, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> "Timeline":
        """Create a timeline of ``df`` sorted by the ``order`` columns, which must be non-null numbers or timestamps.

        ``like`` is a table that is cheap to scan and has a similar distribution of keys and order values, such as
        the raw source of ``df``. It is sampled instead of ``df``, which avoids materializing ``df`` up front.
        """
        if like is None:
            df, n_rows = materialize_with_aggregates(df, "count(*)")
            return cls._sliced(
                df, keys, order, _compute_hot_key_boundaries(df, n_rows, keys, order)
            )
        return cls._sliced(
            df,
            keys,
            order,
            _compute_hot_key_boundaries(like, like.count(), keys, order),
        )

    @classmethod
    def of_instants(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_column: str,
        tiebreaker: str,
        values: Sequence[str],
        like: DataFrame,
    ) -> "Timeline":
        """Create a timeline deduplicated by key and time, keeping the first ``values`` by the SQL ordering ``tiebreaker``.

        Without hot keys, deduplication reuses the sort that the scans already need. With hot keys, duplicates are
        reduced before the shuffle, since rows with the same timestamp cannot be split into slices.
        """
        if boundaries := _compute_hot_key_boundaries(
            like, like.count(), keys, [time_column]
        ):
            deduplicated_df = first_per_key(df, [*keys, time_column], tiebreaker)
        else:
            previous_time = f"lag({time_column}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {time_column}, {tiebreaker})"
            deduplicated_df = df.selectExpr("*", f"{previous_time} AS _before").where(
                f"_before IS DISTINCT FROM {time_column}"
            )
        return cls._sliced(
            deduplicated_df.select(*keys, time_column, *values),
            keys,
            [time_column],
            boundaries,
        )

    @classmethod
    def _sliced(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        boundaries: list[tuple],
    ) -> "Timeline":
        hot_keys = tuple(sorted({boundary[0] for boundary in boundaries}))
        if hot_keys:
            boundary_structs = [
                _to_struct([literal(field) for field in boundary])
                for boundary in boundaries
            ]
            slice_id = bucket_index(
                _to_struct(_numeric_sort_key(df, keys, order)), boundary_structs
            )
            df = materialize(
                df.selectExpr(
                    "*",
                    f"if({is_in(_key_hash(keys), hot_keys)}, {slice_id}, 0) AS _slice",
                )
            )
        return cls(df, tuple(keys), tuple(order), hot_keys)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including all columns added so far."""
        return self._rows.drop("_slice")

    def where(self, condition: str) -> "Timeline":
        """Filter rows by ``condition``. Later scans see only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def derive(self, **columns: str) -> "Timeline":
        """Add or replace columns using row-level SQL expressions."""
        return replace(
            self,
            _rows=self._rows.withColumns({k: F.expr(v) for k, v in columns.items()}),
        )

    def scan(self, **scans: WindowScan) -> "Timeline":
        """Add one column per window scan."""
        partition_keys = (*self.keys, "_slice") if self._hot_keys else self.keys
        window = (
            f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(self.order)}"
        )
        local = self.derive(
            **{
                name: s.within_slice.format(value=s.value, window=window)
                for name, s in scans.items()
            }
        )
        if not self._hot_keys:
            return local

        # Safe to broadcast: one row per hot-key slice, so at most about 3 * _MAX_TASKS rows regardless of table size.
        carried = F.broadcast(self._carried_over_cuts(scans))
        same_slice = " AND ".join(
            f"{column} <=> _carried_{column}" for column in partition_keys
        )
        combined = {
            name: F.expr(s.combined.format(local=name, carried=f"_carried_{name}"))
            for name, s in scans.items()
        }
        df = (
            local._rows.join(carried, F.expr(same_slice), "left")
            .withColumns(combined)
            .drop(*carried.columns)
        )
        return replace(self, _rows=df)

    def _carried_over_cuts(self, scans: dict[str, WindowScan]) -> DataFrame:
        order = f"struct({', '.join(self.order)})"
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY _slice"
        summaries = (
            F.expr(s.slice_summary.format(value=s.value, order=order)).alias(n)
            for n, s in scans.items()
        )
        return (
            self._rows.where(is_in(_key_hash(self.keys), self._hot_keys))
            .groupBy(*self.keys, "_slice")
            .agg(*summaries)
            .selectExpr(
                *(
                    f"{column} AS _carried_{column}"
                    for column in (*self.keys, "_slice")
                ),
                *(
                    f"{s.across_slices.format(value=n, window=window)} AS _carried_{n}"
                    for n, s in scans.items()
                ),
            )
        )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _to_struct(fields: Sequence[str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'p{index}', {field}" for index, field in enumerate(fields))
        + ")"
    )


def _numeric_sort_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[str]:
    """Return SQL for the key hash and order columns as numbers, which round-trip through Python losslessly."""
    dtypes = dict(df.dtypes)
    return [
        _key_hash(keys),
        *(
            f"unix_micros({name})" if dtypes[name] == "timestamp" else name
            for name in order
        ),
    ]


def _compute_hot_key_boundaries(
    df: DataFrame, n_rows: int, keys: Sequence[str], order: Sequence[str]
) -> list[tuple]:
    """Return sorted boundaries that split hot keys into slices of half a task's rows, sampling 100 rows per task."""
    min_slice_rows = get_setting(df.sparkSession, MIN_SLICE_ROWS)
    if n_rows <= min_slice_rows:
        return []
    sort_keys = df.selectExpr(*_numeric_sort_key(df, keys, order))
    rows_per_task = max(
        n_rows / min(get_parallelism(df.sparkSession), _MAX_TASKS), min_slice_rows
    )
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample = sorted(
        tuple(row) for row in sort_keys.sample(fraction, seed=0).dropna().collect()
    )
    samples_per_task = rows_per_task * fraction
    step = max(1, int(samples_per_task / 2))
    key_groups = (list(group) for _, group in groupby(sample, key=itemgetter(0)))
    return sorted(
        {
            boundary
            for group in key_groups
            if len(group) > samples_per_task
            for boundary in group[step::step]
        }
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value: str,
    probe_id: str,
) -> DataFrame:
    """Add to each probe the maximum ``value`` among events with the same key at or before its ``time_column``.

    If ``value`` is a struct whose first field is a version, this is the state as of the probe's time. The numeric
    column ``probe_id`` allows probes with the same key and timestamp to be spread across tasks.
    """
    combined_df = events.selectExpr(
        *keys, time_column, value, "0 AS _is_probe", f"0L AS {probe_id}"
    ).unionByName(probes.selectExpr("*", "1 AS _is_probe"), allowMissingColumns=True)
    timeline = Timeline.of(combined_df, keys, [time_column, "_is_probe", probe_id])
    return (
        timeline.scan(**{value: running_max(value)})
        .rows.where("_is_probe = 1")
        .drop("_is_probe")
    )


def compute_value_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one row per key and distinct non-null ``value``, for exact percentiles over groups of any size.

    Each value occupies ranks ``first_rank`` to ``last_rank`` among the key's ``n_values``, in ascending order.
    """
    counts = materialize(
        df.where(f"{value} IS NOT NULL")
        .groupBy(*keys, value)
        .agg(F.expr("count(*) AS n"))
    )
    ranked = (
        Timeline.of(counts, keys, [value], like=counts)
        .scan(last_rank=running_sum("n"))
        .rows
    )
    totals = counts.groupBy(*keys).agg(F.expr("sum(n) AS n_values"))
    return lookup_join(ranked, totals, keys).selectExpr(
        *keys, value, "last_rank - n + 1 AS first_rank", "last_rank", "n_values"
    )
