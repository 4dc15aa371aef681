"""Tests for multiset fingerprints: agreement with a reference vector sum, and algebraic properties."""

import hashlib
import re
import struct

import pytest

from geodispatch.llm.multiset_hash import (
    delete,
    fingerprint,
    fingerprint_documents,
    add_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, INVALID_ID_ROWS, table


def reference_fingerprint(text):
    sums = [0] * 144
    for paragraph in filter(None, re.split(r"[\r\n]", text or "")):
        words = struct.unpack(">16I", hashlib.sha512(paragraph.encode()).digest())
        signs = [
            1 if word >> bit & 1 else -1 for word in words[:4] for bit in range(32)
        ]
        sums = [total + lane for total, lane in zip(sums, [*words, *signs])]
    return "".join(
        [
            *(f"{total % 2**32:08x}" for total in sums[:16]),
            *(f"{total % 2**16:04x}" for total in sums[16:]),
        ]
    )


def evaluate(spark, expression, *text_rows):
    """Fingerprint each row's texts as columns a, b and c, then evaluate the SQL expression on them."""
    columns = "abc"[: len(text_rows[0])]
    texts_df = spark.createDataFrame(
        text_rows, ", ".join(f"{column} string" for column in columns)
    )
    fingerprints_df = texts_df.selectExpr(
        *(f"{fingerprint(column)} AS {column}" for column in columns)
    )
    return [row[0] for row in fingerprints_df.selectExpr(expression).collect()]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, INVALID_ID_ROWS, []], ids=["odd", "unruly", "empty"]
)
def test_fingerprint_equals_sum_of_paragraph_vectors(spark, rows):
    actual = fingerprint_documents(table(spark, rows)).collect()
    expected = [(row[0], reference_fingerprint(row[1])) for row in rows]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    pairs = [
        ("x\ny\nx", "y\r\n\nx\nx\n"),
        (None, "\n"),
        ("x\ny", "x\ny\nx"),
        ("x y", "y x"),
        ("x\n" * 65_536, ""),
    ]
    assert evaluate(spark, "a = b", *pairs) == [True, True, False, False, False]


def test_fingerprint_supports_incremental_insert_and_delete(spark):
    edits = [("one\ntwo\nthree", "two", "four\none"), ("one", "one", None)]
    updated = evaluate(spark, add_fingerprints(delete("a", "b"), "c"), *edits)
    assert updated == [reference_fingerprint("one\none\nthree\nfour"), "0" * 640]
    assert evaluate(spark, add_fingerprints("a", "string(NULL)"), ("one",)) == [None]


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def make_text(start):
        return "\n".join(f"line {line_no}" for line_no in range(start, start + 400))

    scores = evaluate(
        spark,
        fingerprint_similarity("a", "b"),
        *((make_text(0), make_text(start)) for start in (0, 40, 200, 400)),
    )
    assert scores[0] == 1 and scores == pytest.approx([1, 0.9, 0.5, 0], abs=0.2)
    assert evaluate(spark, fingerprint_similarity("a", "b"), ("", None), ("", "x")) == [
        1,
        0,
    ]


def test_plan_has_no_python_udf_or_shuffle(spark, corpus):
    fingerprints_df = fingerprint_documents(
        spark.read.parquet(f"{corpus}/documents.parquet")
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )
