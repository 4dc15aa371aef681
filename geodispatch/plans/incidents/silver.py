"""The silver incident table: live and archived records in a common schema, validated and deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.geo import is_valid_position
from geodispatch.functions.times import parse_utc
from geodispatch.plans.incidents.parsing import load_live_incidents
from geodispatch.session import run_concurrently
from geodispatch.sources.tables import read_table, replace_table
from geodispatch.workspace import new_work_dir

_REJECTION_REASON_EXPR = f"""
    CASE WHEN coalesce(incident_id, '') = '' THEN 'missing_id'
         WHEN start_time IS NULL THEN 'missing_start_time'
         WHEN NOT {is_valid_position()} THEN 'invalid_position' END"""

# Deduplication keeps the minimum of this struct: an incident's latest message, or else its most severe archived row.
_RANKED_RECORD_EXPR = """
    struct(msg_id IS NULL AS archived, ~msg_id AS age, -coalesce(severity, 0) AS mildness, start_time, lat, lon,
           description IS NULL AS undescribed, description, severity)"""


def normalize_archived_incidents(accidents: DataFrame) -> DataFrame:
    """Map archive rows to the schema of decoded messages."""
    return accidents.selectExpr(
        "id AS incident_id",
        "severity",
        f"{parse_utc('start_time')} AS start_time",
        "start_lat AS lat",
        "start_lng AS lon",
        "description",
    )


def standardize_records(incidents: DataFrame, accidents: DataFrame) -> DataFrame:
    """Union live and archived records and add a rejection ``reason``, which is null for valid records."""
    live = incidents.withColumn("origin", F.lit("stream"))
    archived = normalize_archived_incidents(accidents).withColumn(
        "origin", F.lit("archive")
    )
    return live.unionByName(archived, allowMissingColumns=True).selectExpr(
        "incident_id",
        "origin",
        "msg_id",
        "if(severity >= 1 AND severity <= 4, severity, NULL) AS severity",
        "start_time",
        "lat",
        "lon",
        "nullif(description, '') AS description",
        f"{_REJECTION_REASON_EXPR} AS reason",
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return the top-ranked valid record for each incident id, with the count of its valid records."""
    return (
        records.where("reason IS NULL")
        .groupBy("incident_id")
        .agg(
            F.expr(f"min({_RANKED_RECORD_EXPR}) AS best"),
            F.expr("count(*) AS n_records"),
        )
        .selectExpr(
            "incident_id",
            "if(best.archived, 'archive', 'stream') AS origin",
            *(
                f"best.{column}"
                for column in ("severity", "start_time", "lat", "lon", "description")
            ),
            "n_records",
        )
    )


def _load_standardized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_records(
        load_live_incidents(spark, data_dir), read_table(spark, data_dir, "accidents")
    )


def load_clean_incidents(
    spark: SparkSession, data_dir: str, descriptions: bool = False
) -> DataFrame:
    """Compute the clean incidents on the fly. Descriptions are excluded from the shuffle unless requested."""
    records = _load_standardized_records(spark, data_dir)
    if descriptions:
        return deduplicate_records(records)
    return deduplicate_records(
        records.withColumn("description", F.expr("string(NULL)"))
    ).drop("description")


def build_incident_table(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Overwrite ``<output>/incidents`` with the clean incidents and ``<output>/rejected`` with the invalid records."""
    records = _load_standardized_records(spark, data_dir)
    incidents, _ = run_concurrently(
        spark,
        lambda: replace_table(deduplicate_records(records), f"{output}/incidents"),
        lambda: replace_table(
            records.where("reason IS NOT NULL"), f"{output}/rejected"
        ),
    )
    return incidents


def silver_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validated table of live and archived incidents, with one row per incident.

    An incident's latest message takes precedence over its archived rows. Records without an id, a time or a valid
    position are quarantined with a rejection reason. This table is the input to the planning jobs and the models.
    """
    return build_incident_table(
        spark, data_dir, new_work_dir(spark, "silver-incidents")
    )
