"""Tests for exact deduplication against a reference that groups by full text."""

from collections import defaultdict

import pytest

from geodispatch.llm.bitmaps import FILTER_WORDS
from geodispatch.llm.documents import exclude_documents
from geodispatch.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_exact_duplicates,
)
from tests.comparison import assert_matches_reference
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    INVALID_ID_ROWS,
    make_document_rows,
    ascii_lower,
    table,
)


@pytest.mark.parametrize("filter_words", [FILTER_WORDS, 1])
def test_groups_match_full_text_grouping_even_with_saturated_filter(
    many_tasks, filter_words
):
    prefix = "The same long start. " * 30
    similar_texts = [
        prefix + "a",
        prefix + "b",
        prefix.upper() + "A",
        "é" + prefix,
        "É" + prefix,
        *["A crowd"] * 200,
    ]
    rows = [*EDGE_CASE_ROWS, *make_document_rows(similar_texts, first_id=100)]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[ascii_lower(text)].append(doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]
    actual = find_exact_duplicates(
        table(many_tasks, rows), filter_words=filter_words
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    documents_df = table(spark, INVALID_ID_ROWS)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    actual = sorted((row.doc_id, row.text) for row in deduplicated_df.collect())
    assert [doc_id for doc_id, _ in actual] == [-2, -1, 0, 1, 2, 3, 4] and actual[
        3
    ] == (1, "zebra crossing")
    assert drop_exact_duplicates(table(spark, [])).collect() == []


def test_saturated_filter_drops_only_excluded_documents(many_tasks):
    filtered_df = exclude_documents(
        table(many_tasks, EDGE_CASE_ROWS),
        many_tasks.range(5, 5000).toDF("doc_id"),
        filter_words=1,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(-3, 5))


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_reference(
        exact_duplicate_groups(spark, corpus), corpus, "exact_duplicate_groups"
    )
