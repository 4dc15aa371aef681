"""Decision stream consumers: history, trauma alerts and inbound load per hospital.

Each consumer accepts any stream of decisions. Its ``start_*`` function subscribes it to the decisions published
by dispatch, so all consumers stay consistent with what was sent to the crews.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geodispatch.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    period_index,
    period_start,
)
from geodispatch.plans.dispatch.messages import (
    DECISION_SCHEMA,
    LATEST_DECISION_SCHEMA,
    DECISION_COUNTS_SCHEMA,
    merge_decision_counts,
    count_decisions,
)
from geodispatch.plans.dispatch.rule import build_zone_dispatcher
from geodispatch.plans.incidents.parsing import HAS_ID
from geodispatch.sources.jdbc import DatabaseTable, is_jdbc_url
from geodispatch.sources.stores import AppendOnlyTable, ChangeLogTable, KeyedTable
from geodispatch.sources.tables import table_path
from geodispatch.streaming.dedup import publish_first_occurrences
from geodispatch.streaming.dispatch import decision_stream, subscribe_to_decisions
from geodispatch.streaming.runs import StreamRun
from geodispatch.workspace import materialize_with_aggregates, new_work_dir

OPERATIONAL_TABLE = "incident_decisions"
ALERT_SCHEMA = (
    "incident_id string, facility_id bigint, msg_id bigint, severity int, incident_description string,"
    " alerted_at timestamp, eta timestamp"
)
LOAD_WINDOW_SEC = 3600
LOAD_SLIDE_SEC = 900

_LOAD_SCHEMA = (
    "facility_id bigint, window_start timestamp, n_decisions bigint, n_incidents bigint, icu_beds int,"
    " overloaded boolean"
)
_ARRIVAL_SCHEMA = "facility_id bigint, icu_beds int, slide bigint, incident_id string, n bigint, batch_id bigint"
_ARRIVAL_KEYS = ("facility_id", "slide", "incident_id", "batch_id")
_SLIDES_PER_DAY = SECONDS_PER_DAY // LOAD_SLIDE_SEC


def _operational_file_table(path: str) -> ChangeLogTable:
    return ChangeLogTable(
        path, LATEST_DECISION_SCHEMA, ("incident_id",), "n_decisions DESC"
    )


def record_decisions(
    stream: DataFrame, history: str, operational: str, run: StreamRun
) -> StreamingQuery:
    """Append all decisions to ``history`` and upsert the latest per incident into ``operational`` (path or JDBC URL).

    Per-batch counts are stored by incident in ``<history>/_tallies``. The operational rows are aggregated from
    these counts, so replaying a batch is idempotent and no batch has to scan the full history.
    """
    history_table = AppendOnlyTable(history, f"{DECISION_SCHEMA}, batch_id bigint")
    keys = ("incident_id", "facility_id", "batch_id")
    counts_table = ChangeLogTable(
        f"{history}/_tallies",
        f"{DECISION_COUNTS_SCHEMA}, batch_id bigint",
        keys,
        "n DESC",
    )
    if not is_jdbc_url(operational):
        _operational_file_table(operational).create(stream.sparkSession)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.append(batch_df, batch_id)
        decisions = history_table.read_batch(batch_df.sparkSession, batch_id)
        counts_table.merge(
            count_decisions(decisions).selectExpr("*", f"{batch_id}L AS batch_id")
        )
        latest = merge_decision_counts(
            counts_table.read_matching(decisions.select("incident_id"))
        )
        if is_jdbc_url(operational):
            DatabaseTable(operational, OPERATIONAL_TABLE).upsert(
                latest, key="incident_id"
            )
        else:
            _operational_file_table(operational).merge(latest)

    return run.for_each_batch(stream, write_batch, owning=history)


def start_decision_history(
    spark: SparkSession, source: str, history: str, operational: str, run: StreamRun
) -> StreamingQuery:
    """Append decisions from ``source`` to ``history`` and upsert the latest per incident into ``operational``."""
    return record_decisions(
        subscribe_to_decisions(spark, source, run), history, operational, run
    )


def read_operational_decisions(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest decision for each incident from the operational table."""
    if is_jdbc_url(location):
        return DatabaseTable(location, OPERATIONAL_TABLE).read(spark, split_by="msg_id")
    return _operational_file_table(location).read(spark)


def alert_trauma_teams(stream: DataFrame, sink: str, run: StreamRun) -> StreamingQuery:
    """Publish an alert to ``sink`` (topic or directory) the first time an incident is routed to each hospital."""
    travel_micros = f"try_multiply(ceil(travel_duration_seconds), {MICROS_PER_SECOND})"
    eta = f"timestamp_micros(try_add(unix_micros(kafka_timestamp), {travel_micros}))"
    alerts = stream.where(f"facility_id IS NOT NULL AND {HAS_ID}").selectExpr(
        "incident_id",
        "facility_id",
        "msg_id",
        "severity",
        "incident_description",
        "kafka_timestamp AS alerted_at",
        f"if(travel_duration_seconds >= 0, {eta}, NULL) AS eta",
    )
    return publish_first_occurrences(
        alerts, ["incident_id", "facility_id"], "msg_id", sink, run
    )


def start_trauma_alerts(
    spark: SparkSession, source: str, sink: str, run: StreamRun
) -> StreamingQuery:
    """Consume decisions from ``source`` and append an alert to ``sink`` for each new incident-hospital pair."""
    return alert_trauma_teams(subscribe_to_decisions(spark, source, run), sink, run)


def inbound_load_table(output: str) -> KeyedTable:
    """Return the table of inbound patient counts per hospital and sliding window."""
    keys = ("facility_id", "window_start")
    partition_expr = period_index("window_start", SECONDS_PER_DAY)
    return KeyedTable(
        f"{output}/windows", _LOAD_SCHEMA, keys, "n_decisions DESC", partition_expr
    )


def monitor_inbound_load(
    stream: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Count inbound patients per hospital in one-hour windows that slide every 15 minutes, and flag overload.

    Distinct counts are not additive across batches, so arrivals are stored in 15-minute buckets. Every window
    that a batch affects, however old, is recomputed from the relevant daily partitions of the arrivals table.
    """
    partition_expr = f"floor(slide / {_SLIDES_PER_DAY})"
    arrival_table = KeyedTable(
        f"{output}/arrivals", _ARRIVAL_SCHEMA, _ARRIVAL_KEYS, "n DESC", partition_expr
    )
    load_table = inbound_load_table(output)
    load_table.create(stream.sparkSession)
    overlap = LOAD_WINDOW_SEC // LOAD_SLIDE_SEC - 1

    def recompute_windows(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(*batch_df.columns).agg(
            F.expr("count(*) AS n"), F.expr(f"{batch_id}L AS batch_id")
        )
        arrivals, slides = materialize_with_aggregates(counts, "collect_set(slide)")
        if not slides:
            return
        arrival_table.merge(arrivals, mostly_new_keys=True)
        days = sorted(
            {
                (slide + offset) // _SLIDES_PER_DAY
                for slide in slides
                for offset in (-overlap, overlap)
            }
        )
        windows = (
            arrival_table.read(batch_df.sparkSession, days)
            .where(
                f"slide >= {min(slides) - overlap} AND slide <= {max(slides) + overlap}"
            )
            .selectExpr("*", f"explode(sequence(slide - {overlap}, slide)) AS window")
            .groupBy(
                "facility_id",
                F.expr(f"{period_start('window', LOAD_SLIDE_SEC)} AS window_start"),
            )
            .agg(
                F.expr("sum(n) AS n_decisions"),
                F.expr("count(DISTINCT incident_id) AS n_incidents"),
                F.expr("max_by(icu_beds, batch_id) AS icu_beds"),
                F.expr(f"max(batch_id) = {batch_id} AS touched"),
            )
        )
        load_table.merge(
            windows.where("touched").selectExpr(
                "* EXCEPT (touched)", "n_incidents > icu_beds AS overloaded"
            )
        )

    routed = stream.where("facility_id IS NOT NULL")
    slide_expr = f"{period_index('kafka_timestamp', LOAD_SLIDE_SEC)} AS slide"
    columns = (
        "facility_id",
        "available_icu_beds AS icu_beds",
        slide_expr,
        "nullif(incident_id, '') AS incident_id",
    )
    return run.for_each_batch(
        routed.selectExpr(*columns), recompute_windows, owning=output
    )


def start_inbound_load(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Consume decisions from ``source`` and count each hospital's inbound patients per one-hour sliding window."""
    return monitor_inbound_load(subscribe_to_decisions(spark, source, run), output, run)


def _prepare_decision_stream(
    spark: SparkSession, data_dir: str, prefix: str
) -> tuple[DataFrame, str, StreamRun]:
    """Return an unpublished stream of default decisions, plus a work directory and run config for its consumer."""
    source = table_path(data_dir, "incident_messages")
    work_dir = new_work_dir(spark, prefix)
    run = StreamRun(f"{work_dir}/progress")
    return (
        decision_stream(spark, source, build_zone_dispatcher(spark, data_dir), run),
        work_dir,
        run,
    )


def decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available messages and return each incident's latest decision and how often it changed.

    Every decision is also written to an append-only history, so routing can be audited later.
    """
    decisions, work_dir, run = _prepare_decision_stream(
        spark, data_dir, "decision-history"
    )
    record_decisions(
        decisions, f"{work_dir}/history", f"{work_dir}/latest", run
    ).awaitTermination()
    return read_operational_decisions(spark, f"{work_dir}/latest")


def trauma_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trauma team alerts for inbound patients, including condition and ETA.

    Alerts are deduplicated by incident and hospital: a repeated call raises no second alert, but rerouting to a
    new hospital does.
    """
    decisions, work_dir, run = _prepare_decision_stream(
        spark, data_dir, "trauma-alerts"
    )
    alert_trauma_teams(decisions, f"{work_dir}/alerts", run).awaitTermination()
    return (
        AppendOnlyTable(f"{work_dir}/alerts", ALERT_SCHEMA).read(spark).drop("batch_id")
    )


def hospital_inbound_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's inbound patients with its ICU capacity over one-hour sliding windows.

    Windows start every 15 minutes. A hospital is overloaded if it receives more distinct incidents than it has ICU
    beds. The dispatch rule cannot detect this because it never decrements bed counts.
    """
    decisions, work_dir, run = _prepare_decision_stream(spark, data_dir, "inbound-load")
    monitor_inbound_load(decisions, work_dir, run).awaitTermination()
    return inbound_load_table(work_dir).read(spark)
