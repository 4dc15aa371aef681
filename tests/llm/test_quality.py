"""Tests for the factorisation machine: agreement with an explicit pairwise sum, and accuracy on held-out labels."""

from itertools import combinations

import numpy as np
import pytest

from geodispatch.llm.quality import (
    LENGTH_BUCKET,
    FactorisationMachine,
    Features,
    TrainingConfig,
    fit_quality_model,
    quality_predictions,
    quality_score,
)
from tests.llm.corpora import EDGE_CASE_ROWS, INVALID_ID_ROWS, table

LABEL_SCHEMA = "doc_id bigint, label int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.3, (20, 5))
    features = Features(
        rng.integers(0, 20, 12), rng.random(12), np.array([0, 7, 7, 8, 12])
    )
    expected = []
    for start, end in zip(features.bounds, features.bounds[1:]):
        terms = [
            parameters[features.indices[i]] * features.values[i]
            for i in range(start, end)
        ]
        logit = sum(term[0] for term in terms) + sum(
            a[1:] @ b[1:] for a, b in combinations(terms, 2)
        )
        expected.append(1 / (1 + np.exp(-logit)))
    assert FactorisationMachine(parameters, 20, ()).forward(features)[
        0
    ] == pytest.approx(expected)


def test_model_learns_interaction_between_word_and_metadata(spark):
    rows = [
        (n, ("left", "rear")[n % 2], None, ("north", "south")[n // 2 % 2], None)
        for n in range(200)
    ]
    labels = spark.createDataFrame(
        [(n, n % 2 ^ n // 2 % 2) for n in range(100)], LABEL_SCHEMA
    )
    documents = table(spark, rows)
    scores = documents.select(
        "doc_id", quality_score(fit_quality_model(documents, labels, ["source"]))
    ).collect()
    assert all(abs(score - (n % 2 ^ n // 2 % 2)) < 0.2 for n, score in scores)


def test_edge_case_rows_and_labels_give_deterministic_model_and_valid_scores(
    spark, many_tasks
):
    rows = [*EDGE_CASE_ROWS, *INVALID_ID_ROWS]
    labels = [
        *((n, n % 2) for n in range(-3, 40)),
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    config = TrainingConfig(max_rows=30, min_steps=10)
    model, many_tasks_model = (
        fit_quality_model(
            table(session, rows),
            session.createDataFrame(labels, LABEL_SCHEMA),
            [LENGTH_BUCKET],
            config,
        )
        for session in (spark, many_tasks)
    )
    assert np.allclose(model.parameters, many_tasks_model.parameters)
    scores = table(many_tasks, rows).select(quality_score(model)).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score, in scores)


def test_empty_training_set_scores_every_row_one_half(spark):
    model = fit_quality_model(table(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
    assert {
        score
        for score, in table(spark, INVALID_ID_ROWS)
        .select(quality_score(model))
        .collect()
    } == {0.5}
    assert table(spark, []).select(quality_score(model)).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, corpus):
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    predictions = (
        quality_predictions(spark, corpus)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in predictions if row.quality == label]
            )
            > 0.85
        )
