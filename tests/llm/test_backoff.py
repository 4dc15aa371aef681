"""Tests for backoff scoring against an in-memory n-gram reference implementation."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from geodispatch.llm.backoff import backoff_scores, score_documents
from tests.comparison import assert_matches_reference
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    INVALID_ID_ROWS,
    make_document_rows,
    ascii_lower,
    generate_text,
    table,
    split_words,
)


def count_ngrams(text, order):
    words = split_words(ascii_lower(text))
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end]) for end in ends for n in range(min(order, end) + 1)
    )


def reference_scores(rows, order, training_rows=None):
    corpus_counts = Counter()
    for row in rows if training_rows is None else training_rows:
        corpus_counts.update(count_ngrams(row[1], order))
    for doc_id, text, *_ in rows:
        words = split_words(ascii_lower(text))
        doc_counts = count_ngrams(text, order) if training_rows is None else Counter()
        log_score, n_backed_off, n_unknown = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            backoff_factor = 1.0
            n_backed_off += corpus_counts[ngram] == doc_counts[ngram]
            while len(ngram) > 1 and corpus_counts[ngram] == doc_counts[ngram]:
                ngram = ngram[1:]
                backoff_factor = 0.4 * backoff_factor
            n_unknown += corpus_counts[ngram] == doc_counts[ngram]
            log_score += math.log10(
                backoff_factor
                * max(corpus_counts[ngram] - doc_counts[ngram], 1)
                / max(corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
            )
        yield doc_id, len(words), log_score, n_backed_off, n_unknown, 10 ** (
            -log_score / max(len(words), 1)
        )


def assert_same_scores(scored, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[0]), row[1], row[4]))
        for rows in (scored, expected)
    )
    assert list(map(tuple, actual)) == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize(
    "rows, order",
    [
        (EDGE_CASE_ROWS, 3),
        (EDGE_CASE_ROWS, 5),
        (INVALID_ID_ROWS, 1),
        (EDGE_CASE_ROWS[:3], 3),
        ([], 2),
    ],
)
def test_scores_use_leave_one_out_counts(many_tasks, rows, order):
    assert_same_scores(
        score_documents(table(many_tasks, rows), order=order).collect(),
        reference_scores(rows, order),
    )


def test_scores_with_separate_training_corpus(many_tasks):
    training_rows = make_document_rows(
        [generate_text(seed, 400) for seed in range(300)]
    )
    scored = score_documents(
        table(many_tasks, EDGE_CASE_ROWS), table(many_tasks, training_rows)
    ).collect()
    assert_same_scores(scored, reference_scores(EDGE_CASE_ROWS, 3, training_rows))


def test_shuffled_and_repetitive_texts_have_higher_perplexity(spark):
    passage = generate_text(0, 200)
    shuffled = " ".join(random.Random(0).sample(passage.split(), 200))
    rows = make_document_rows(
        [passage, shuffled, "spam " * 200, f"{generate_text(1, 200)} {passage}"]
    )
    perplexity = {
        row.doc_id: row.perplexity
        for row in score_documents(table(spark, rows)).collect()
    }
    assert perplexity[0] < perplexity[1] < perplexity[2]


def test_query_matches_reference_scores_and_reuses_exchange(spark, corpus):
    documents = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    scored_df = backoff_scores(spark, corpus)
    assert_same_scores(
        scored_df.collect(),
        reference_scores([(row["doc_id"], row["text"]) for row in documents], 3),
    )
    assert "ReusedExchange" in scored_df._jdf.queryExecution().executedPlan().toString()


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_reference(backoff_scores(spark, corpus), corpus, "backoff_scores")
