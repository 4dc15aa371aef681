"""Tests for word-by-word token encoding and the token store."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from geodispatch.llm.token_store import (
    read_token_store,
    stored_token_ids,
    write_token_store,
)
from geodispatch.llm.tokens import Encoder, EncoderCache, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    INVALID_ID_ROWS,
    make_document_rows,
    generate_text,
    table,
)

_EDGE_CASE_TEXT_STRATEGY = st.text("aAsStTJé'’.,!<|>=1 \n\t ̸́̌İßΣ漢")


def ids_of(serialized, dtype="<u2"):
    return np.frombuffer(serialized, dtype).tolist()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(_EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=6))
def test_word_by_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(texts))
    assert list(map(ids_of, encoded.ids.to_pylist())) == list(map(plain_ids, texts))
    for n_tokens, ends in zip(encoded.n_tokens, encoded.sentence_ends.to_pylist()):
        assert ends == sorted(set(ends)) and all(0 < end < n_tokens - 1 for end in ends)


def test_worker_reuses_word_cache_across_tasks_without_changing_ids(
    spark, vocabulary, plain_ids
):
    encoder_cache = EncoderCache(spark, vocabulary)
    text = "The same few words."

    def encode(batches):
        for _ in batches:
            n_cached = len(encoder_cache.own().known)
            yield pa.record_batch(
                {
                    "n_known": [n_cached],
                    "ids": encoder_cache.own().encode(pa.array([text])).ids,
                }
            )

    rows = (
        spark.range(64, numPartitions=64)
        .mapInArrow(encode, "n_known bigint, ids binary")
        .collect()
    )
    assert [ids_of(row.ids) for row in rows] == [plain_ids(text)] * 64
    assert any(row.n_known for row in rows)


def test_latin_letters_split_from_trailing_punctuation_as_in_tokenizer(
    encoder, plain_ids
):
    texts = [f"A{chr(code)} a{chr(code)}< {chr(code)}'." for code in range(0x21, 0x400)]
    assert list(map(ids_of, encoder.encode(pa.array(texts)).ids.to_pylist())) == list(
        map(plain_ids, texts)
    )


def test_sentences_end_at_terminal_punctuation_and_line_breaks(encoder):
    assert encoder.vocabulary.by_word
    assert encoder.encode(
        pa.array(["a b. c, d\ne f! g.", ""])
    ).sentence_ends.to_pylist() == [[3, 6, 9], []]


def test_whitespace_preserving_vocabulary_encodes_full_texts():
    vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=70_000
    )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = ["a b. c d", *EDGE_CASE_TEXTS[1:]]
    encoded = Encoder(vocabulary).encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
        for text in texts
    ]
    assert [ids_of(ids, "<u4") for ids in encoded.ids.to_pylist()] == expected
    assert encoded.sentence_ends[0].as_py() == [3]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, INVALID_ID_ROWS, []], ids=["odd", "unruly", "empty"]
)
def test_store_round_trips_all_rows_in_order(
    many_tasks, vocabulary, plain_ids, tmp_path, rows
):
    store_dir = str(tmp_path / "a store")
    write_token_store(table(many_tasks, rows), store_dir, vocabulary)
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    ids = [plain_ids(row[1]) for row in sorted_rows]
    expected = list(
        zip(
            (row[0] for row in sorted_rows),
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )
    stored_rows = read_token_store(many_tasks, store_dir).collect()
    assert [
        (*row[:3], ids_of(row.ids))
        for row in sorted(stored_rows, key=lambda row: row.start)
    ] == expected


def test_short_documents_compress_better_with_dictionary_and_allow_random_access(
    spark, vocabulary, plain_ids, tmp_path
):
    rows = make_document_rows([generate_text(seed, 30) for seed in range(2000)])
    store_dir = tmp_path / "store"
    write_token_store(table(spark, rows), str(store_dir), vocabulary)
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(plain_ids(row[1]), "<u2").tobytes(), 6))
        for row in rows
    )
    assert (
        sum(shard.stat().st_size for shard in store_dir.glob("shards/*.bin"))
        < 0.8 * size_without_dictionary
    )
    actual = read_token_store(spark, str(store_dir), "doc_id IN (7, 8, 1500)").collect()
    assert {row.doc_id: ids_of(row.ids) for row in actual} == {
        doc_id: plain_ids(rows[doc_id][1]) for doc_id in (7, 8, 1500)
    }


def test_store_ignores_orphaned_shards_and_rejects_corrupt_ones(
    spark, vocabulary, tmp_path
):
    store_dir = tmp_path / "store"
    documents = table(spark, EDGE_CASE_ROWS[:6])
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, str(store_dir))
    write_token_store(documents, str(store_dir), vocabulary)
    with pytest.raises(FileExistsError):
        write_token_store(documents, str(store_dir), vocabulary)
    shard = next(store_dir.glob("shards/*.bin"))
    # Simulate a partial shard left by a failed task attempt, then a header with a mismatched dictionary hash.
    Path(store_dir, "shards", "000000000-lost.bin").write_bytes(shard.read_bytes()[:45])
    assert read_token_store(spark, str(store_dir)).count() == 6
    shard.write_bytes(shard.read_bytes()[:8] + bytes(32) + shard.read_bytes()[40:])
    with pytest.raises(PythonException, match="dictionary"):
        read_token_store(spark, str(store_dir)).collect()


def test_query_covers_all_tokens_in_corpus(spark, corpus, plain_ids):
    documents = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id")
    ids = list(map(plain_ids, documents["text"].to_pylist()))
    checksums = (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids)
    expected = zip(
        documents["doc_id"].to_pylist(),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        checksums,
    )
    assert sorted(map(tuple, stored_token_ids(spark, corpus).collect())) == list(
        expected
    )
