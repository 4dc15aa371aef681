"""Tests for cross-parsing against naive substring search and for language identification accuracy on held-out texts."""

import random

import numpy as np
import pytest

from geodispatch.llm.batches import lengths_to_offsets
from geodispatch.llm.documents import sample_training_documents
from geodispatch.llm.language import (
    identify_language,
    filter_known_languages,
    fit_language_models,
    predicted_languages,
)
from geodispatch.llm.suffix_automaton import (
    PASSAGE_BYTES,
    Passages,
    build_automaton,
    count_phrases,
)
from tests.llm.corpora import EDGE_CASE_ROWS, INVALID_ID_ROWS, generate_text, table

LANGUAGES = ("aa", "bb", "cc")
LABELLED_ROWS = [
    (1000 + n, generate_text(n, 150, LANGUAGES[n % 3]), LANGUAGES[n % 3], "web", None)
    for n in range(60)
]


def reference_phrases(sample, passage):
    start, n_phrases = 0, 0
    while start < len(passage):
        end = start + 1
        while end < len(passage) and passage[start : end + 1] in sample:
            end += 1
        start, n_phrases = end, n_phrases + 1
    return n_phrases


@pytest.mark.parametrize("seed", range(20))
def test_phrase_counts_match_reference_for_any_passage_length(seed):
    rng = random.Random(seed)
    sample = bytes(rng.choices(b"abc", k=rng.randint(1, 900)))
    periodic_texts = [b"a" * 2000, b"ab" * 1000, sample * 3]
    texts = [
        b"",
        sample,
        *periodic_texts,
        *(bytes(rng.choices(b"aaabbcz", k=rng.randint(0, 700))) for _ in range(20)),
    ]
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    automaton = build_automaton(sample)
    expected = [reference_phrases(sample, text) for text in texts]
    for passage_length in (1, 7, PASSAGE_BYTES):
        assert (
            count_phrases(
                automaton, Passages.of(symbols, offsets, passage_length)
            ).tolist()
            == expected
        )
    assert automaton[:, 2].max() < 2 * len(sample)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(many_tasks):
    expected_langs = {
        generate_text(100, 12, "bb").upper(): "bb",
        generate_text(101, 12, "cc"): "cc",
        f"{generate_text(102, 2000, 'bb')} {generate_text(103, 20_000, 'aa')}": "aa",
        **dict.fromkeys([None, "", " \n", "12 345 ... 😀"], "und"),
    }
    prediction_col = identify_language(
        fit_language_models(table(many_tasks, LABELLED_ROWS))
    )
    actual = (
        table(many_tasks, [(0, text, "xx", None, None) for text in expected_langs])
        .select("text", prediction_col)
        .collect()
    )
    assert {text: prediction.lang_pred for text, prediction in actual} == expected_langs
    assert all(
        score == 0 if lang == "und" else 0.99 < score <= 1
        for _, (lang, score) in actual
    )


def test_filter_drops_only_texts_without_letters_or_in_unknown_languages(spark):
    unknown_lang_row = (-50, "Совсем другой язык и другое письмо", None, "web", None)
    documents_df = table(
        spark,
        [
            *LABELLED_ROWS,
            LABELLED_ROWS[0],
            (None, *LABELLED_ROWS[1][1:]),
            unknown_lang_row,
            *EDGE_CASE_ROWS[:3],
            EDGE_CASE_ROWS[6],
        ],
    )
    filtered_df = filter_known_languages(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        1000,
        *range(1000, 1060),
    ]


def test_handles_unlabelled_and_empty_input(spark):
    unlabelled_df = table(
        spark,
        [(doc_id, text, None, *rest) for doc_id, text, _, *rest in INVALID_ID_ROWS],
    )
    assert {
        tuple(row[0]) for row in unlabelled_df.select(identify_language({})).collect()
    } == {("und", 0)}
    assert filter_known_languages(unlabelled_df).count() == 7
    assert filter_known_languages(table(spark, [])).collect() == []


def test_training_sample_is_bounded_deterministic_and_covers_every_group(spark):
    rows = [
        *LABELLED_ROWS,
        (0, generate_text(0, 5000), "long", None, None),
        (1, "short", "rare", None, None),
    ]
    sample, repartitioned_sample = (
        sample_training_documents(
            table(spark, rows, partitions=n), 4000, 0, "lang"
        ).collect()
        for n in (1, 4)
    )
    sizes = {
        lang: sum(len(row.text) for row in sample if row.lang == lang)
        for lang in (*LANGUAGES, "long", "rare")
    }
    assert (
        sorted(sample) == sorted(repartitioned_sample)
        and sizes.pop("rare") == 5
        and all(3500 < n <= 4000 for n in sizes.values())
    )


def test_query_is_accurate_on_held_out_documents(spark, corpus):
    labels_df = spark.read.parquet(f"{corpus}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = predicted_languages(spark, corpus).join(labels_df, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert (
        len(predictions) == labels_df.count()
        and len(is_correct) > len(predictions) / 4
        and np.mean(is_correct) > 0.98
    )
