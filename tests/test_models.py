"""Tests for the trained models, evaluated on held-out data."""

import math
import random
from collections import Counter
from statistics import fmean, median

import pytest
from geodispatch.plans.models.demand import forecast_year, incident_demand_forecast
from geodispatch.plans.models.score_weights import scoring_weights_fit
from geodispatch.plans.models.severity import SeverityGrader, severity_model
from geodispatch.plans.models.travel_time import travel_time_model
from tests.brute_force import geodesic_distance
from tests.building import timestamp_at, make_dataframe, write_tables
from tests.comparison import (
    collect_rows,
    run_sql,
    run_reference_query,
    collect_sorted_tuples,
)

INCIDENT_SCHEMA = "severity int, description string"


@pytest.fixture(scope="module")
def history(data_root):
    """Return a data directory with enough incidents for training, and its cleaned incidents."""
    return f"{data_root}/sf0.01", run_reference_query(
        f"{data_root}/sf0.01", "silver_incidents"
    )


def test_severity_model_beats_majority_class_baseline(spark, history):
    data_dir, incidents = history
    held_out_labels = {
        row["incident_id"]: row["severity"]
        for row in incidents
        if str(row["start_time"]) >= "2024-07-01"
    }
    [(majority_class, _)] = Counter(
        row["severity"]
        for row in incidents
        if row["incident_id"] not in held_out_labels
    ).most_common(1)
    predictions = collect_rows(severity_model(spark, data_dir))
    assert {
        row["incident_id"]: row["severity"] for row in predictions
    } == held_out_labels
    assert {row["predicted"] for row in predictions} == {1, 2, 3, 4}
    labeled_rows = [row for row in predictions if row["severity"]]
    assert (
        fmean(
            (row["predicted"] == row["severity"]) - (majority_class == row["severity"])
            for row in labeled_rows
        )
        >= 0.10
    )


def test_severity_grader_ignores_case_and_handles_missing_labels_and_text(spark):
    train_df = make_dataframe(
        spark,
        INCIDENT_SCHEMA,
        [(4, "großes Feuer"), (2, "scratch"), (2, "dent"), (2, None), (None, "fire")],
    )
    test_df = make_dataframe(
        spark,
        "description string",
        [(None,), ("",), ("GROSSES",), ("Scratch",), ("großes",)],
    )
    grader = SeverityGrader.fit(train_df.union(train_df).union(train_df))
    assert [row[1] for row in collect_sorted_tuples(grader.grade(test_df))] == [
        2,
        2,
        4,
        2,
        4,
    ]
    assert {
        row[1]
        for row in collect_sorted_tuples(
            SeverityGrader.fit(train_df.limit(0)).grade(test_df)
        )
    } == {2}


def test_travel_time_model_beats_constant_speed_baseline(spark, history):
    data_dir, _ = history
    sql = "SELECT * FROM travel_times JOIN hospitals USING (facility_id) WHERE abs(y) <= 90 AND abs(x) <= 180"
    trips = {
        (t["facility_id"], t["zone_lat"], t["zone_lon"]): t
        for t in run_sql(data_dir, sql).to_pylist()
    }
    distances_m = {
        key: geodesic_distance((key[1] + 0.5) / 50, (key[2] + 0.5) / 50, t["y"], t["x"])
        for key, t in trips.items()
    }
    durations_sec = {
        key: t["duration_sec"]
        for key, t in trips.items()
        if 0 < (t["duration_sec"] or 0) < math.inf
    }
    held_out_keys = {key for key in trips if (key[1] + key[2]) % 5 == 0}
    predictions = {
        row[:3]: row[4]
        for row in collect_sorted_tuples(travel_time_model(spark, data_dir))
    }
    assert predictions.keys() == held_out_keys | {
        key for key, trip in trips.items() if trip["duration_sec"] is None
    }
    assert all(0 < value < math.inf for value in predictions.values())

    median_sec_per_m = median(
        durations_sec[key] / distances_m[key]
        for key in durations_sec.keys() - held_out_keys
    )
    eval_keys = durations_sec.keys() & held_out_keys
    baseline_error = median(
        abs(median_sec_per_m * distances_m[key] / durations_sec[key] - 1)
        for key in eval_keys
    )
    assert (
        median(abs(predictions[key] / durations_sec[key] - 1) for key in eval_keys)
        <= 0.9 * baseline_error
    )


def test_held_out_durations_do_not_leak_into_predictions(spark, tmp_path):
    hospitals = [
        (1, "A", 0.0, 0.0, "NY", "OPEN", None),
        (2, "B", 0.1, 0.1, "NY", "OPEN", 5.0),
    ]
    train_rows = [
        (1, 1, 0, 200.0, None),
        (1, 3, 0, 500.0, 1.0),
        (1, 2, 0, math.nan, 1.0),
        (1, 4, 0, None, 1.0),
    ]
    predictions = []
    for duration_sec in (1.0, 9999.0):
        held_out_rows = [
            (1, -2, -3, duration_sec, duration_sec),
            (2, 5, 0, duration_sec, 1.0),
        ]
        data_dir = write_tables(
            tmp_path / str(duration_sec),
            hospitals=hospitals,
            travel_times=train_rows + held_out_rows,
        )
        predictions.append(
            collect_sorted_tuples(
                travel_time_model(spark, data_dir).drop("duration_sec")
            )
        )
    assert predictions[0] == predictions[1]
    assert len(predictions[0]) == 3


def test_demand_forecast_beats_historical_mean_baseline(spark, history):
    data_dir, incidents = history
    monthly_counts = Counter(
        (
            math.floor(row["lat"]),
            math.floor(row["lon"]),
            row["start_time"].date().replace(day=1),
        )
        for row in incidents
    )
    historical_counts = Counter(
        key[:2] for key in monthly_counts.elements() if key[2].year < 2024
    )
    forecasts = collect_sorted_tuples(incident_demand_forecast(spark, data_dir))
    assert Counter(row[:2] for row in forecasts) == dict.fromkeys(historical_counts, 12)
    assert all(
        row[3] == monthly_counts[row[:3]] and 0 <= row[4] < math.inf
        for row in forecasts
    )
    squared_error = sum((row[4] - row[3]) ** 2 for row in forecasts)
    assert (
        squared_error
        < sum((historical_counts[row[:2]] / 36 - row[3]) ** 2 for row in forecasts) / 2
    )


def test_forecast_ignores_target_year_and_is_flat_for_short_history(spark):
    seconds_per_day = 86400
    rows = (
        [(timestamp_at(-70 * seconds_per_day), 1.5, 1.5)] * 3
        + [(timestamp_at(-100 * seconds_per_day), 1.5, 1.5)]
        + [(timestamp_at(0), 1.5, 1.5), (timestamp_at(0), 9.0, 9.0)] * 50
    )
    forecast = collect_sorted_tuples(
        forecast_year(
            make_dataframe(spark, "start_time timestamp, lat double, lon double", rows),
            2025,
        )
    )
    assert [row[3:] for row in forecast] == [
        (50 * (month == 3), 2.0) for month in range(1, 13)
    ]


def test_five_year_old_incidents_still_affect_forecast(spark):
    rows = [
        (timestamp_at(-86400 * 30 * months_ago), 1.5 if months_ago > 50 else 2.5, 1.5)
        for months_ago in range(3, 63)
    ]
    incidents_df = make_dataframe(
        spark, "start_time timestamp, lat double, lon double", rows * 20
    )
    yearly_totals = dict(
        forecast_year(incidents_df, 2025).groupBy("cell_lat").sum("forecast").collect()
    )
    assert 10 < yearly_totals[1] < yearly_totals[2]


def test_fitted_weights_predict_crew_choice_better_than_defaults(spark, data_root):
    report = collect_rows(scoring_weights_fit(spark, f"{data_root}/sf0.1"))
    assert [row["term"] for row in report] == ["travel", "beds", "specialty", "wait"]
    assert report[0]["n_held_out"] > 1000
    assert report[0]["fitted_hit_rate"] > report[0]["default_hit_rate"]
    assert report[0]["fitted_log_likelihood"] > report[0]["default_log_likelihood"]


def test_fitted_weights_beat_default_log_likelihood_on_small_dataset(spark, data_root):
    report = scoring_weights_fit(spark, f"{data_root}/sf0.01").first()
    assert 0 > report.fitted_log_likelihood > report.default_log_likelihood
