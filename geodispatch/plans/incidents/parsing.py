"""Parse raw incident messages into typed columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geodispatch.functions.times import parse_utc
from geodispatch.operators.ranking import first_per_key
from geodispatch.sources.tables import read_table

HAS_ID = "incident_id != ''"
INCIDENT_SCHEMA = (
    "msg_id bigint, broker_ts timestamp, incident_id string, severity int, start_time timestamp, lat double,"
    " lon double, description string"
)
OCCURRENCE_SCHEMA = "incident_id string, msg_id bigint, broker_ts timestamp, severity int, start_time timestamp, lat double, lon double"
OCCURRENCE_COLUMNS = (
    "incident_id",
    "msg_id",
    "broker_ts",
    "severity",
    "start_time",
    "lat",
    "lon",
)

PAYLOAD_SCHEMA = (
    "struct<ID: string, Severity: int, Start_Time: string, Start_Lat: double, Start_Lng: double,"
    " Description: string, Needed_Specialty: string>"
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_INTEGER_PATTERN = r"r'\A-?\d+\z'"
_NON_STRING_JSON_PATTERN = r"r'\A([-\d\[{]|true|false)'"


def decode_incidents(
    messages: DataFrame, kept: Sequence[str] = ("msg_id", "broker_ts")
) -> DataFrame:
    """Parse each message into one incident row, passing through the ``kept`` columns. Supports batch and streaming.

    A missing or mistyped field becomes null without affecting the others. If the payload is not a single JSON object,
    all parsed fields are null. No rows are dropped and value ranges are not validated.
    """
    # from_json ignores trailing content. To detect it, wrap the payload in an array followed by a sentinel object that
    # it cannot forge (its own MD5), and accept the payload only if the sentinel is parsed as the second element.
    wrapped_payload_expr = """concat('[', try_validate_utf8(string(payload)), ',{"ID":"', md5(payload), '"}]')"""
    is_single_object = "size(objects) = 2 AND get(objects, 1).ID = md5(payload)"
    objects_expr = f"from_json({wrapped_payload_expr}, 'array<{PAYLOAD_SCHEMA}>', {_STRICT_JSON_OPTIONS})"
    return (
        messages.selectExpr("*", f"{objects_expr} AS objects")
        .selectExpr(
            "*", f"inline_outer(if({is_single_object}, slice(objects, 1, 1), NULL))"
        )
        .selectExpr(
            *kept,
            f"if(ID RLIKE {_INTEGER_PATTERN}, ID, {_string_field_expr('ID')}) AS incident_id",
            "Severity AS severity",
            f"{parse_utc('Start_Time')} AS start_time",
            "Start_Lat AS lat",
            "Start_Lng AS lon",
            f"{_string_field_expr('Description')} AS description",
            f"{_string_field_expr('Needed_Specialty')} AS needed_specialty",
        )
    )


def _string_field_expr(field: str) -> str:
    """Return SQL that yields ``field`` if it is a JSON string, and null otherwise.

    Spark coerces any JSON value to a string, so the rare ambiguous value is reparsed as a variant to check its type.
    """
    is_string = f"schema_of_variant(from_json(string(payload), '{field} variant').{field}) = 'STRING'"
    return f"if({field} RLIKE {_NON_STRING_JSON_PATTERN}, if({is_string}, {field}, NULL), {field})"


def get_first_occurrences(incidents: DataFrame) -> DataFrame:
    """Deduplicate by ``incident_id``, keeping the earliest message in the log."""
    return first_per_key(
        incidents.where(HAS_ID).select(*OCCURRENCE_COLUMNS), ["incident_id"], "msg_id"
    )


def load_live_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and decode all messages from the incident topic."""
    return decode_incidents(
        read_table(spark, data_dir, "incident_messages", spread_by=["msg_id"])
    )


def parse_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every incident message into six typed fields, alongside its message id and broker timestamp.

    No rows are dropped: a missing or mistyped field is null, and all six are null if the payload is not a JSON object.
    """
    return load_live_incidents(spark, data_dir).drop("needed_specialty")
