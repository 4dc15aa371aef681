"""End-to-end tests for the corpus pipeline on a corpus with injected bad records."""

import pytest

import corpus_pipeline
from geodispatch.workspace import materialize
from tests.llm.corpora import INVALID_ID_ROWS, generate_text, table

CLEAN_ROWS = [
    (
        n,
        generate_text(n, 1500, "aa" if n % 2 else "bb"),
        "aa" if n % 2 else "bb",
        f"s{n % 3}",
        None,
    )
    for n in range(30)
]
DIRTY_ROWS = [
    (100, "12 34 !!", "aa", "s0", None),
    (101, None, None, None, None),
    (102, CLEAN_ROWS[1][1].upper(), "aa", "s1", None),
    (103, CLEAN_ROWS[2][1].replace("\n", " "), "bb", "s2", None),
]


def test_each_stage_output_propagates_downstream(spark, plain_ids):
    documents_df = table(spark, [*CLEAN_ROWS, *DIRTY_ROWS])
    df, ids_by_stage = documents_df, {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == documents_df.dtypes
        stage_input_df, df = df, materialize(stage(spark, df, "unused"))
        ids_by_stage[name] = sorted(row.doc_id for row in df.collect())
    assert ids_by_stage["language_id"] == [*range(30), 102, 103]
    assert ids_by_stage["exact_dedup"] == [0, *range(2, 30), 102, 103]
    assert ids_by_stage["simhash_near_dedup"] == [0, *range(2, 30), 102]
    assert (
        set(ids_by_stage["packing"])
        == set(ids_by_stage["source_mixing"])
        < set(ids_by_stage["simhash_near_dedup"])
    )
    assert len(ids_by_stage["source_mixing"]) == pytest.approx(45, abs=1)
    assert sum(row.length for row in df.collect()) == sum(
        len(plain_ids(row.text)) for row in stage_input_df.collect()
    )


@pytest.mark.parametrize(
    "rows", [[*INVALID_ID_ROWS, *CLEAN_ROWS[5:9]], []], ids=["unruly", "empty"]
)
def test_run_handles_invalid_ids_and_empty_input(spark, tmp_path, rows):
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == (not rows)
