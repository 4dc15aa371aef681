"""Output schemas, serialization and aggregation of dispatch decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodispatch.plans.dispatch.rule import TARGET_COLUMNS
from geodispatch.plans.incidents.parsing import HAS_ID
from geodispatch.sources.topics import JSON_OPTIONS, header_expr

# The fields of a decision message, in order.
MESSAGE_FIELDS = {
    "incident_id": "string",
    "severity": "int",
    "incident_start_time": "timestamp",
    "incident_lat": "double",
    "incident_lon": "double",
    "incident_description": "string",
    "kafka_timestamp": "timestamp",
    "target_hospital_name": "string",
    "target_hospital_lat": "double",
    "target_hospital_lon": "double",
    "available_icu_beds": "int",
    "travel_duration_seconds": "double",
    "travel_distance_meters": "double",
}
# Columns of a stored decision: the message fields plus the incident message id and the target hospital id.
DECISION_COLUMNS = (
    "msg_id",
    *(name for name in MESSAGE_FIELDS if name not in TARGET_COLUMNS),
    *TARGET_COLUMNS,
)
# Stored columns that are not in the message payload. They are sent as record headers on the broker.
DECISION_ID_COLUMNS = ("msg_id", "facility_id")
# Reduced column set: ids, available beds and travel metrics.
COMPACT_DECISION_COLUMNS = (
    "msg_id",
    "incident_id",
    *(name for name in TARGET_COLUMNS if not name.startswith("target_")),
)

_LATEST_COLUMNS = (
    "msg_id",
    "severity",
    "incident_start_time",
    "facility_id",
    "travel_duration_seconds",
)
_PUBLIC_COLUMN_NAMES = {
    "start_time": "incident_start_time",
    "lat": "incident_lat",
    "lon": "incident_lon",
    "description": "incident_description",
    "broker_ts": "kafka_timestamp",
}


def _build_schema(*columns: str) -> str:
    return ", ".join(f"{name} {MESSAGE_FIELDS.get(name, 'bigint')}" for name in columns)


DECISION_SCHEMA = _build_schema(*DECISION_COLUMNS)
COMPACT_DECISION_SCHEMA = _build_schema(*COMPACT_DECISION_COLUMNS)
LATEST_DECISION_SCHEMA = _build_schema(
    "incident_id", *_LATEST_COLUMNS, "n_decisions", "n_hospitals"
)
DECISION_COUNTS_SCHEMA = f"{_build_schema('incident_id', 'facility_id')}, last struct<{_build_schema(*_LATEST_COLUMNS)}>, n bigint"


def rename_to_public_columns(decisions: DataFrame) -> DataFrame:
    """Rename incident columns to their names in the public decision schema."""
    return decisions.withColumnsRenamed(_PUBLIC_COLUMN_NAMES)


def select_decision_columns(decisions: DataFrame) -> DataFrame:
    """Rename and project dispatcher output to :data:`DECISION_COLUMNS`."""
    return rename_to_public_columns(decisions).select(*DECISION_COLUMNS)


def with_message_columns(decisions: DataFrame) -> DataFrame:
    """Add ``message_key`` (the incident id) and ``message_value`` (JSON with UTC timestamps and nulls omitted)."""
    value_expr = f"to_json(struct({', '.join(MESSAGE_FIELDS)}), {JSON_OPTIONS})"
    return decisions.selectExpr(
        "*", "incident_id AS message_key", f"{value_expr} AS message_value"
    )


def decode_decisions(records: DataFrame) -> DataFrame:
    """Deserialize decision topic records into :data:`DECISION_COLUMNS`. Timestamps have millisecond precision."""
    id_exprs = (
        f"try_cast({header_expr(name)} AS bigint) AS {name}"
        for name in DECISION_ID_COLUMNS
    )
    decoded = records.selectExpr(
        *id_exprs,
        f"from_json(string(value), '{_build_schema(*MESSAGE_FIELDS)}') AS message",
    )
    return decoded.select(*DECISION_ID_COLUMNS, "message.*").select(*DECISION_COLUMNS)


def unpack_messages(messages: DataFrame) -> DataFrame:
    """Parse ``message_value`` into its JSON key names and one column per field, keeping ``msg_id, message_key``."""
    return messages.selectExpr(
        "msg_id",
        "message_key",
        "array_join(json_object_keys(message_value), ',') AS field_names",
        f"inline(array(from_json(message_value, '{_build_schema(*MESSAGE_FIELDS)}')))",
    )


def count_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision in log order (``last``) and the decision count (``n``) per incident and target."""
    grouped = decisions.where(HAS_ID).groupBy("incident_id", "facility_id")
    return grouped.agg(
        F.expr(f"max(struct({', '.join(_LATEST_COLUMNS)})) AS last"),
        F.expr("count(*) AS n"),
    )


def merge_decision_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge :func:`count_decisions` output from any number of batches into each incident's latest decision and totals."""
    return (
        partial_counts.groupBy("incident_id", "facility_id")
        .agg(F.expr("max(last) AS last"), F.expr("sum(n) AS n"))
        .groupBy("incident_id")
        .agg(
            F.expr("max(last) AS last"),
            F.expr("sum(n) AS n_decisions"),
            F.expr("count(facility_id) AS n_hospitals"),
        )
        .select("incident_id", "last.*", "n_decisions", "n_hospitals")
    )


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return each incident's latest decision in log order, with its counts of decisions and distinct hospitals."""
    last_expr = f"struct({', '.join(_LATEST_COLUMNS)}) AS last"
    return merge_decision_counts(
        decisions.where(HAS_ID).selectExpr(
            "incident_id", "facility_id", last_expr, "1 AS n"
        )
    )
