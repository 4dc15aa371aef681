"""ICU bed availability history, derived from the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    period_index,
    period_start,
)
from geodispatch.operators.timeline import Timeline, as_of_join, lead_scan, lag_scan
from geodispatch.plans.capacity.current import (
    LATEST_CHANGE_ORDER,
    changes_to_states,
    drop_tombstones,
)
from geodispatch.plans.dispatch.rule import build_zone_dispatcher
from geodispatch.plans.incidents.parsing import load_live_incidents
from geodispatch.sources.tables import read_table
from geodispatch.workspace import materialize


def _build_validity_periods(states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merge each hospital's consecutive states with equal ``columns`` into validity periods.

    If several changes share a timestamp, only the last one is used.
    """
    state_expr = f"struct({', '.join(columns)})"
    return (
        Timeline.of_instants(
            states,
            ["facility_id"],
            "changed_at",
            LATEST_CHANGE_ORDER,
            columns,
            like=states,
        )
        .scan(before=lag_scan(state_expr))
        .where(f"before IS DISTINCT FROM {state_expr}")
        .scan(valid_to=lead_scan("changed_at"))
        .rows.selectExpr(
            "facility_id", "changed_at AS valid_from", "valid_to", *columns
        )
    )


def build_bed_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of bed counts over ``[valid_from, valid_to)``. Open periods have a null end."""
    return drop_tombstones(
        _build_validity_periods(
            changes_to_states(changes), ["icu_beds", "staffed_beds", "deleted"]
        )
    )


def compute_hourly_availability(changes: DataFrame) -> DataFrame:
    """Compute each hospital's time-weighted free beds for every hour with a valid bed count."""
    feed_end = changes.selectExpr("max(changed_at)").scalar()
    hour_micros = SECONDS_PER_HOUR * MICROS_PER_SECOND
    hour_indices = f"sequence({period_index('valid_from', SECONDS_PER_HOUR)}, {period_index('valid_to', SECONDS_PER_HOUR)})"
    overlap_micros = f"least(unix_micros(valid_to), (hour + 1) * {hour_micros}L) - greatest(unix_micros(valid_from), hour * {hour_micros}L)"
    return (
        build_bed_history(changes)
        .where("icu_beds >= 0")
        .withColumn("valid_to", F.coalesce("valid_to", feed_end))
        .selectExpr("*", f"explode({hour_indices}) AS hour")
        .selectExpr(
            "*",
            f"{period_start('hour', SECONDS_PER_HOUR)} AS hour_start",
            f"{overlap_micros} AS micros",
        )
        .where("micros > 0")
        .groupBy("facility_id", "hour_start")
        .agg(
            F.expr(f"sum(micros) / {MICROS_PER_SECOND}D AS known_sec"),
            F.expr("sum(double(icu_beds) * micros) / sum(micros) AS avg_free_beds"),
            F.expr("min(icu_beds) AS min_free_beds"),
            F.expr("max(icu_beds) AS max_free_beds"),
        )
    )


def find_full_capacity_episodes(changes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Find each hospital's contiguous periods with no free beds, and count the dispatches to it during each."""
    states = changes_to_states(changes).selectExpr("*", "icu_beds <=> 0 AS is_full")
    episodes = _build_validity_periods(states, ["is_full"]).where("is_full")
    episodes = materialize(
        episodes.selectExpr(
            "facility_id", "valid_from AS full_from", "valid_to AS full_until"
        )
    )

    dispatches = decisions.where("facility_id IS NOT NULL").select(
        "facility_id", "broker_ts", "msg_id"
    )
    episode_starts = episodes.selectExpr(
        "facility_id",
        "full_from AS broker_ts",
        "struct(full_from, full_until) AS episode",
    )
    dispatches_while_full = as_of_join(
        dispatches,
        episode_starts,
        ["facility_id"],
        "broker_ts",
        "episode",
        probe_id="msg_id",
    ).where(
        "episode IS NOT NULL AND (episode.full_until IS NULL OR broker_ts < episode.full_until)"
    )
    return (
        episodes.withColumn("n", F.lit(0))
        .unionByName(
            dispatches_while_full.selectExpr("facility_id", "episode.*", "1 AS n")
        )
        .groupBy(*episodes.columns)
        .agg(F.expr("sum(n) AS n_sent"))
    )


def capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ICU change feed into an SCD Type 2 history of bed counts.

    One row per hospital and validity period, for point-in-time queries. An update with unchanged values
    extends the period, a delete closes it, and ``valid_to`` is exclusive.
    """
    return build_bed_history(read_table(spark, data_dir, "icu_changes"))


def icu_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's time-weighted free ICU beds per hour.

    One row per hospital and UTC hour with a known, non-negative count, including hours with no changes. ``known_sec``
    is the number of seconds covered in that hour. The last count is forward-filled to the feed's latest timestamp.
    """
    return compute_hourly_availability(read_table(spark, data_dir, "icu_changes"))


def icu_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when each ICU was full, with the number of patients the standard rule sent there.

    One row per contiguous period with exactly zero free beds. The standard rule uses only the static estimate, so
    ``n_sent`` measures the potential benefit of dispatching on live counts.
    """
    decisions = build_zone_dispatcher(spark, data_dir).decide(
        load_live_incidents(spark, data_dir)
    )
    return find_full_capacity_episodes(
        read_table(spark, data_dir, "icu_changes"), decisions
    )
