"""Streaming medallion pipeline: ingest live topics into bronze, clean them into silver and keep gold up to date.

Each table has its own query and checkpoint, and streams from the stored upstream layer. Silver tables are append-only
logs of cleaned batches so that gold can stream from them. Duplicates across batches are removed on read.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geodispatch.operators.ranking import first_per_key
from geodispatch.plans.dispatch.rule import build_zone_dispatcher
from geodispatch.plans.fleet.fixes import (
    FIRST_RECEIVED_ORDER,
    FIX_KEY,
    FIX_SCHEMA,
    rejected_fixes,
    usable_fixes,
)
from geodispatch.plans.incidents.parsing import (
    HAS_ID,
    INCIDENT_SCHEMA,
    decode_incidents,
)
from geodispatch.sources.stores import AppendOnlyTable
from geodispatch.sources.tables import SCHEMAS, table_path
from geodispatch.streaming.capacity import maintain_capacity_table, read_capacity
from geodispatch.streaming.dispatch import publish_decisions, published_decisions
from geodispatch.streaming.fleet import maintain_location_table, location_table
from geodispatch.streaming.incidents import maintain_open_incidents, read_open_incidents
from geodispatch.streaming.landing import read_landed, start_landing, stream_landed
from geodispatch.streaming.runs import StreamRun
from geodispatch.workspace import new_work_dir

_POLL_INTERVAL_SEC = 1


@dataclass(frozen=True)
class FeedSources:
    """Source topic or directory for each live feed. Unset feeds are read from the data directory."""

    messages: str | None = None
    gps: str | None = None
    changes: str | None = None
    closures: str | None = None


@dataclass(frozen=True)
class _SilverTableSpec:
    """Source, schema and transformations that derive a silver table from a bronze table."""

    feed: str
    topic: str
    schema: str
    accepted: Callable[[DataFrame], DataFrame]
    rejected: Callable[[DataFrame], DataFrame] | None = None
    without_repeats: Callable[[DataFrame], DataFrame] = lambda df: df


_SILVER_SPECS = {
    "parse_incidents": _SilverTableSpec(
        "messages",
        "incident_messages",
        INCIDENT_SCHEMA,
        lambda df: decode_incidents(df).drop("needed_specialty"),
    ),
    "silver_gps": _SilverTableSpec(
        "gps",
        "ambulance_gps",
        FIX_SCHEMA,
        usable_fixes,
        rejected_fixes,
        lambda df: first_per_key(df, FIX_KEY, FIRST_RECEIVED_ORDER),
    ),
    "silver_icu_changes": _SilverTableSpec(
        "changes",
        "icu_changes",
        SCHEMAS["icu_changes"],
        lambda df: df,
        without_repeats=lambda df: first_per_key(
            df, ["lsn", "facility_id"], "changed_at"
        ),
    ),
    "silver_closures": _SilverTableSpec(
        "closures",
        "incident_closures",
        SCHEMAS["incident_closures"],
        lambda df: df.where(HAS_ID),
        lambda df: df.where(f"({HAS_ID}) IS NOT TRUE").selectExpr(
            "*", "'missing_id' AS reason"
        ),
        lambda df: df.distinct(),
    ),
}


def keep_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run: StreamRun,
    feeds: FeedSources = FeedSources(),
) -> None:
    """Update bronze, silver and gold under ``root`` from the live feeds. If any query fails, all are stopped."""

    def start_bronze_streams() -> Iterable[StreamingQuery]:
        for spec in _SILVER_SPECS.values():
            source = getattr(feeds, spec.feed) or table_path(data_dir, spec.topic)
            yield start_landing(
                spark, spec.topic, source, f"{root}/bronze", run.for_topic("bronze")
            )

    _run_layers(
        [
            start_bronze_streams(),
            _start_silver_streams(spark, root, root, run),
            _start_gold_streams(spark, data_dir, root, run),
        ],
        run,
    )


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, root: str, output: str, run: StreamRun
) -> None:
    """Rebuild silver and gold under ``output`` from the bronze layer under ``root``, without reading any topic."""
    _run_layers(
        [
            _start_silver_streams(spark, root, output, run),
            _start_gold_streams(spark, data_dir, output, run),
        ],
        run,
    )


def read_refined_tables(
    spark: SparkSession, root: str
) -> dict[tuple[str, str], DataFrame]:
    """Return the current contents of each silver and gold table, keyed by layer and table name."""
    silver_tables = {
        ("silver", name): spec.without_repeats(
            _silver_table(root, name).read(spark).drop("batch_id")
        )
        for name, spec in _SILVER_SPECS.items()
    }
    return silver_tables | {
        ("gold", "active_incidents"): read_open_incidents(
            spark, f"{root}/gold/active_incidents"
        ),
        ("gold", "live_capacity"): read_capacity(spark, f"{root}/gold/live_capacity"),
        ("gold", "ambulance_live_location"): location_table(
            f"{root}/gold/ambulance_live_location"
        ).read(spark),
        ("gold", "dispatch_stream"): published_decisions(
            spark, f"{root}/gold/dispatch_stream"
        ),
    }


def _silver_table(root: str, name: str) -> AppendOnlyTable:
    return AppendOnlyTable(f"{root}/silver/{name}", _SILVER_SPECS[name].schema)


def _start_silver_streams(
    spark: SparkSession, root: str, output: str, run: StreamRun
) -> Iterable[StreamingQuery]:
    def write_batch(name: str, batch_df: DataFrame, batch_id: int) -> None:
        spec = _SILVER_SPECS[name]
        _silver_table(output, name).append(
            spec.without_repeats(spec.accepted(batch_df)), batch_id
        )
        if spec.rejected:
            quarantine = AppendOnlyTable(
                f"{output}/rejected/{spec.topic}",
                f"{SCHEMAS[spec.topic]}, reason string",
            )
            quarantine.append(spec.rejected(batch_df), batch_id)

    for name, spec in _SILVER_SPECS.items():
        bronze_df = stream_landed(spark, spec.topic, f"{root}/bronze")
        table = _silver_table(output, name)
        yield run.for_topic(f"silver/{name}").for_each_batch(
            bronze_df, partial(write_batch, name), owning=table.path
        )


def _start_gold_streams(
    spark: SparkSession, data_dir: str, root: str, run: StreamRun
) -> Iterable[StreamingQuery]:
    def read_silver(name: str) -> DataFrame:
        return _silver_table(root, name).stream(spark)

    def get_gold_sink(name: str) -> tuple[str, StreamRun]:
        return f"{root}/gold/{name}", run.for_topic(f"gold/{name}")

    yield maintain_open_incidents(
        read_silver("parse_incidents"),
        read_silver("silver_closures"),
        *get_gold_sink("active_incidents"),
    )
    yield maintain_capacity_table(
        read_silver("silver_icu_changes"), *get_gold_sink("live_capacity")
    )
    yield maintain_location_table(
        read_silver("silver_gps"), *get_gold_sink("ambulance_live_location")
    )
    yield publish_decisions(
        read_silver("parse_incidents"),
        build_zone_dispatcher(spark, data_dir),
        *get_gold_sink("dispatch_stream"),
    )


def _run_layers(layers: list[Iterable[StreamingQuery]], run: StreamRun) -> None:
    """Run each layer's queries. Unless ``run.follow`` is set, each layer finishes before the next one starts."""
    started_queries = []
    try:
        for layer in layers:
            for query in layer:
                started_queries.append(query)
            for query in () if run.follow else started_queries:
                query.awaitTermination()
        while not any(
            query.awaitTermination(_POLL_INTERVAL_SEC) for query in started_queries
        ):
            pass
    finally:
        for query in started_queries:
            query.stop()


def live_warehouse_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the four live feeds and return the row count of every bronze, silver and gold table.

    Table contents are unaffected by micro-batch boundaries, restarts or a rebuild from bronze.
    """
    root = new_work_dir(spark, "live-warehouse")
    keep_warehouse(spark, data_dir, root, StreamRun(f"{root}/progress"))
    bronze_tables = {
        ("bronze", spec.topic): read_landed(spark, spec.topic, f"{root}/bronze")
        for spec in _SILVER_SPECS.values()
    }
    counts = (
        df.selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS table_name", "count(*) AS n_rows"
        )
        for (layer, name), df in (
            bronze_tables | read_refined_tables(spark, root)
        ).items()
    )
    return reduce(DataFrame.union, counts)
