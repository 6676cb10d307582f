"""Tests that each pipeline stage removes only the documents it targets."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import make_df, generate_words
from tests.support import collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture
def source(spark, tmp_path):
    def write_tables(documents: list[tuple], benchmark_items: list[tuple]) -> str:
        make_df(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_expected_documents(spark, source, tmp_path):
    clean_texts = [
        " ".join(generate_words(random.Random(seed), 3000 if seed == 5 else 120))
        for seed in range(8)
    ]
    rows = [(doc_id, clean_texts[doc_id], "xx") for doc_id in range(6)] + [
        (None, clean_texts[6], None),
        (3, clean_texts[3], "xx"),
    ]
    rows += [(10, None, "xx"), (11, "123 !!!", None), (12, "совсем другой язык", None)]
    rows += [
        (20, clean_texts[0] + "\n", "xx"),
        (30, clean_texts[1] + " baba", "xx"),
        (40, f"{clean_texts[2][:200]} {clean_texts[7]}", "xx"),
    ]
    source_dir = source(rows, [(1, clean_texts[7][100:300])])
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    expected_dtypes = docs.dtypes
    remaining_ids = [row[0] for row in rows]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12], [0, 3], [30], [40]]
    ):
        stage(spark, docs, source_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert sorted(
            (doc_id for (doc_id,) in collect_rows(docs, "doc_id")), key=str
        ) == sorted(remaining_ids, key=str)
    pieces = collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, source_dir), "doc_id", "piece"
    )
    assert {doc_id for doc_id, _ in pieces} == set(remaining_ids)
    assert {doc_id for doc_id, piece in pieces if piece} == {5}


def test_empty_input_returns_no_rows(spark, source):
    assert collect_rows(corpus_pipeline.run(spark, source([], []))) == []
