"""Stage-by-stage and end-to-end tests for the corpus pipeline."""

import random

import corpus_pipeline
from tests.comparing import bag
from tests.llm.building import EDGE_CASE_ROWS, documents, read_sample_rows


def test_each_stage_removes_or_modifies_expected_rows(spark, medium_tables, tmp_path):
    texts = dict(read_sample_rows(medium_tables, "documents", "doc_id", "text"))
    labels = read_sample_rows(medium_tables, "labels", "doc_id", "toxic")
    (_, benchmark_text), *_ = read_sample_rows(
        medium_tables, "benchmark", "item_id", "text"
    )
    rng = random.Random(13)
    clean_texts = [
        " ".join(rng.choices("the of and to in is".split(), k=80)) for _ in range(3)
    ]
    test_rows = [
        (1, " ".join(texts[doc_id] for doc_id, is_toxic in labels if is_toxic)),
        (2, clean_texts[0]),
        (3, f"{clean_texts[0]} too"),
        (4, f"{clean_texts[1]} {benchmark_text}"),
        # This email address is synthetic.
        (5, f"{clean_texts[2]} ann@example.com"),
    ]
    rows = [
        (doc_id, text, "odd" if doc_id == 9004 else None)
        for doc_id, text in test_rows + EDGE_CASE_ROWS
    ]
    docs_df = documents(spark, rows, ", source string")
    changed_ids_by_stage = {}
    for stage_name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs_df, medium_tables).write.parquet(
            str(tmp_path / stage_name)
        )
        previous_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / stage_name))
        assert docs_df.dtypes == previous_df.dtypes
        changed_ids_by_stage[stage_name] = sorted(
            row[0] for row in (bag(previous_df) - bag(docs_df)).elements()
        )
        assert run_stage(spark, docs_df.limit(0), medium_tables).isEmpty()
    assert changed_ids_by_stage == {
        "toxicity": [1],
        "near_duplicates": [3, 9002, 9003, 9004],
        "decontamination": [4],
        "pii": [5],
        "mixing": [],
    }
    assert max(bag(docs_df).values()) == 2


def test_full_pipeline_preserves_schema_and_emits_at_most_two_copies(
    spark, small_tables
):
    result_df = corpus_pipeline.run(spark, small_tables)
    assert (
        result_df.dtypes
        == spark.read.parquet(f"{small_tables}/documents.parquet").dtypes
    )
    assert set(bag(result_df.select("text")).values()) == {1, 2}
