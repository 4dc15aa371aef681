"""Name matching for provider records without a valid facility id and for duplicate hospital listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.geo import is_valid_position
from geodispatch.operators.fuzzy import edit_distance_join
from geodispatch.operators.lookup import lookup_join
from geodispatch.sources.tables import read_table

MAX_NAME_EDIT_DISTANCE = 4


def _normalize_name(column: str) -> str:
    """Return SQL that lowercases a name and keeps only letters and digits, yielding null if the result is empty."""
    return rf"nullif(regexp_replace(lower({column}), r'[^\p{{L}}\p{{Nd}}]', ''), '')"


def match_by_name(
    providers: DataFrame, hospitals: DataFrame, max_edits: int = MAX_NAME_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy-match records with an unknown facility to same-state hospitals; return the candidate count and best match.

    Names are deduplicated before the join, so each is matched once however many records or hospitals share it.
    """
    unmatched_providers = providers.join(
        hospitals, "facility_id", "left_anti"
    ).selectExpr("record_id", "state", f"{_normalize_name('provider_name')} AS given")
    hospital_names = (
        hospitals.groupBy("state", F.expr(f"{_normalize_name('name')} AS listed"))
        .agg(
            F.expr("count(*) AS n_hospitals"), F.expr("min(facility_id) AS facility_id")
        )
        .dropna()
    )
    provider_names = unmatched_providers.select("state", "given").dropna().distinct()
    matches = (
        edit_distance_join(
            provider_names, "given", hospital_names, "listed", max_edits, on=["state"]
        )
        .groupBy("state", "given")
        .agg(
            F.expr("sum(n_hospitals) AS n_candidates"),
            F.expr("min(struct(edit_distance, facility_id)) AS best"),
        )
    )
    return lookup_join(unmatched_providers, matches, ["state", "given"]).selectExpr(
        "record_id",
        "int(coalesce(n_candidates, 0)) AS n_candidates",
        "best.facility_id",
        "best.edit_distance",
    )


def find_duplicate_listings(hospitals: DataFrame) -> DataFrame:
    """Return listings with the same position and normalized name as a listing with a lower facility id."""
    dedup_keys = ["bare_name", "x", "y"]
    normalized = hospitals.where(is_valid_position("y", "x")).selectExpr(
        "facility_id", f"{_normalize_name('name')} bare_name", "x", "y"
    )
    listings = normalized.dropna()
    groups = listings.groupBy(*dedup_keys).agg(
        F.expr("min(facility_id) AS first_facility_id"),
        F.expr("count(*) AS n_listings"),
    )
    duplicates = lookup_join(
        listings, groups.where("n_listings > 1"), dedup_keys, "inner"
    )
    return duplicates.where("facility_id > first_facility_id").drop(*dedup_keys)


def duplicate_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals listed under multiple ids, each of which takes one of an incident's five candidate slots.

    Returns one row per duplicate listing, with the lowest id that has the same position and name, ignoring case and
    punctuation.
    """
    return find_duplicate_listings(read_table(spark, data_dir, "hospitals"))


def provider_hospital_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-matching hospital for each provider record whose facility id is missing or unknown.

    Names are compared within a state, ignoring case, spaces and punctuation, with a maximum edit distance of four.
    Matches with ``n_candidates`` above one need manual review.
    """
    return match_by_name(
        read_table(spark, data_dir, "providers"),
        read_table(spark, data_dir, "hospitals"),
    )
