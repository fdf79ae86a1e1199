"""Tests for the corpus pipeline and its stages."""

from itertools import accumulate

import pytest

import corpus_pipeline
from calmroads.llm.corpus import read_corpus_table
from calmroads.runtime import materialize_as_parquet


def test_each_stage_transforms_previous_stage_output(spark, data_dir, sample_labels):
    docs = read_corpus_table(spark, data_dir)
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_parquet(spark, stage(spark, docs, data_dir))
        stage_outputs[name] = docs.toPandas()
    non_toxic, deduplicated, decontaminated, mixed, stored = stage_outputs.values()
    passed = sample_labels.doc_id.isin(non_toxic.doc_id)
    assert (
        passed[sample_labels.toxic == 0].mean() > 0.97
        and passed[sample_labels.toxic == 1].mean() < 0.15
    )
    assert (
        set(non_toxic.doc_id)
        > set(deduplicated.doc_id)
        > set(decontaminated.doc_id)
        > set(mixed.doc_id)
    )
    assert deduplicated.text.is_unique and not mixed.doc_id.is_unique
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark").toPandas().text
    assert not any(
        item in text for item in benchmark_items for text in decontaminated.text
    )
    stored = stored.sort_values("start")
    assert list(stored.doc_id) == sorted(mixed.doc_id)
    assert list(stored.start) == list(accumulate(stored.n_tokens, initial=0))[:-1]


@pytest.mark.parametrize("table, expected", [("odd", {-5, 1, 3, 4}), ("empty", set())])
def test_pipeline_handles_edge_cases_and_empty_input(
    spark, data_dir, tmp_path, request, table, expected
):
    request.getfixturevalue(table).write.parquet(str(tmp_path / "documents.parquet"))
    read_corpus_table(spark, data_dir, "benchmark").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    read_corpus_table(spark, data_dir, "labels").limit(0).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == expected
