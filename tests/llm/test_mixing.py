"""Tests for source mixing: target sizes, min-cost flow against exhaustive search, and document sampling."""

import random
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from geodispatch.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    resample_documents,
    solve_min_cost_flow,
    source_mix,
    compute_default_mix,
)
from geodispatch.llm.prefix_sums import with_prefix_sums
from tests.llm.corpora import EDGE_CASE_ROWS, INVALID_ID_ROWS, table, split_words


def reference_targets(sizes):
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        over_cap = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | allocations
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_matches_standard_mix(actual, documents_by_id):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    assert sorted(row.doc_id for row in actual) == sorted(documents_by_id)
    for row in actual:
        text, source = documents_by_id[row.doc_id]
        assert row.size == len(split_words(text)) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = reference_targets(sizes)
    for row in actual:
        source = documents_by_id[row.doc_id][1]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_sizes[source] - row.target) <= max_doc_sizes[source] / 2 + 1


def test_capped_source_excess_is_redistributed_by_weight():
    weights = {"a": 5, "b": 2, "c": 1, "unwanted": 0, "absent": 3}
    sizes = {"a": 10, "b": 35, "c": 100, "unwanted": 9}
    assert compute_capped_targets(weights, sizes, 150, 2) == {
        "a": 20,
        "b": 70,
        "c": 60,
        "unwanted": 0,
        "absent": 0,
    }


@pytest.mark.parametrize("seed", range(30))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(0, 2)
        for pattern in [("a", "b"), ("b", "c"), ("a",), ("c",)]
    }
    targets = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(flow):
        outflow = {
            pattern: sum(flow.get((pattern, source), 0) for source in pattern)
            for pattern in sizes
        }
        inflow = {
            source: sum(flow.get((pattern, source), 0) for pattern in sizes)
            for source in targets
        }
        if any(outflow[p] > 2 * sizes[p] for p in sizes) or any(
            inflow[s] > targets[s] for s in targets
        ):
            return (-1, 0)
        return sum(outflow.values()), -sum(
            max(outflow[pattern] - sizes[pattern], 0) for pattern in sizes
        )

    candidate_flows = product(
        *(
            range(min(2 * sizes[pattern], targets[source]) + 1)
            for pattern, source in arcs
        )
    )
    best_score = max(
        score_flow(dict(zip(arcs, amounts))) for amounts in candidate_flows
    )
    assert score_flow(solve_min_cost_flow(sizes, targets, 2)) == best_score


def test_multi_source_documents_are_assigned_to_minimize_repeats(spark):
    patterns = (
        [["wide"]] * 100
        + [["rare", "wide", "rare"]] * 20
        + [["wide", "rare"]] * 20
        + [["rare"]] * 10
    )
    rows = [
        *((n, 10, sources) for n, sources in enumerate(patterns)),
        (-1, 10, None),
        (-2, None, ["rare"]),
    ]
    memberships_df = table(
        spark, rows, "doc_id bigint, size bigint, sources array<string>"
    )
    actual = mix_sources(memberships_df, {"wide": 800, "rare": 500}).collect()
    assert Counter(source for row in actual for source in row.credited) == {
        "wide": 80,
        "rare": 50,
    }
    assert len(actual) == len(rows) and max(row.copies for row in actual) == 1
    assert sorted(actual) != sorted(
        mix_sources(memberships_df, {"wide": 800, "rare": 500}, seed=1).collect()
    )


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, many_tasks):
    actual = compute_default_mix(table(many_tasks, EDGE_CASE_ROWS)).collect()
    assert_matches_standard_mix(
        actual, {row[0]: (row[1], row[3]) for row in EDGE_CASE_ROWS}
    )
    assert sorted(actual) == sorted(
        compute_default_mix(table(spark, EDGE_CASE_ROWS[::-1], partitions=1)).collect()
    )


def test_resampling_replicates_rows_and_preserves_schema(spark):
    documents_df = table(spark, INVALID_ID_ROWS)
    resampled_df = resample_documents(documents_df)
    expected_copies = {
        row.doc_id: row.copies
        for row in compute_default_mix(documents_df).collect()
        if row.copies
    }
    assert (
        resampled_df.dtypes == documents_df.dtypes
        and Counter(row.doc_id for row in resampled_df.collect()) == expected_copies
    )
    assert (
        2 in expected_copies.values()
        and resample_documents(table(spark, [])).collect() == []
    )


def test_prefix_sums_match_window_function_and_split_hot_key_across_partitions(
    many_tasks,
):
    skewed_df = many_tasks.range(3000).selectExpr(
        "id", "if(id % 10 = 0, id % 7, NULL) AS key", "id % 13 AS amount"
    )
    prefix_sums_df = with_prefix_sums(skewed_df, "amount", ["id"], ["key"])
    expected_df = skewed_df.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY key ORDER BY id) - amount",
        "sum(amount) OVER (PARTITION BY key)",
    )
    actual = prefix_sums_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row[:-1] for row in actual) == sorted(
        map(tuple, expected_df.collect())
    )
    assert len({row.task for row in actual if row.key is None}) > 1


def test_query_meets_every_source_target(spark, corpus):
    documents = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    documents_by_id = {row["doc_id"]: (row["text"], row["source"]) for row in documents}
    assert_matches_standard_mix(source_mix(spark, corpus).collect(), documents_by_id)


def test_resampling_matches_planned_copies_without_shuffling_text(many_tasks, corpus):
    documents_df = many_tasks.read.parquet(f"{corpus}/documents.parquet")
    expected_copies = {
        row.doc_id: row.copies
        for row in compute_default_mix(documents_df).where("copies > 0").collect()
    }
    resampled_df = resample_documents(documents_df)
    assert (
        Counter(row.doc_id for row in resampled_df.select("doc_id").collect())
        == expected_copies
    )
    assert set(expected_copies.values()) == {1, 2}
    assert (
        "partitioning("
        not in resampled_df._jdf.queryExecution().executedPlan().toString()
    )
