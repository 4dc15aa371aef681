"""Incident closure reports from crews. Reports may be duplicated, amended or incomplete."""

from pyspark.sql import DataFrame

from geodispatch.operators.ranking import first_per_key


def get_latest_destinations(closures: DataFrame) -> DataFrame:
    """Return ``incident_id, taken_to`` from each incident's latest report with a non-null ``facility_id``."""
    transports = closures.where("facility_id IS NOT NULL")
    latest_transports = first_per_key(
        transports, ["incident_id"], "closed_at DESC NULLS LAST, facility_id"
    )
    return latest_transports.selectExpr("incident_id", "facility_id AS taken_to")
