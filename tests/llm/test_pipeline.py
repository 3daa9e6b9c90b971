"""The documents and the email address in these tests are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    load_reference_tokenizer,
    generate_text,
    collect_sorted_tuples,
    words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(500, 25)


def write_tables(spark, folder, rows) -> str:
    documents(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = documents(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    rows = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    rows += [
        rows[0],
        (30, generate_text(0, 200), "aa"),
        (31, " ".join(apply_random_edits(words(2, 200), 2, seed=1)), "aa"),
        (32, f"{generate_text(32, 50)} {BENCHMARK_ITEM}", "aa"),
        (33, f"{generate_text(33, 50)} someone@example.org", None),
        (None, generate_text(34, 40_000), "aa"),
        *((40 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS[:4])),
    ]
    full_rows = [(*row, None, row[1] and len(row[1]) or None) for row in rows]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), full_rows)


def test_each_stage_processes_previous_stage_output(spark, tables, tmp_path):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, tables).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = collect_sorted_tuples(
            docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        )
        docs_df = output_df
    assert dropped_ids == {
        "language_id": [(40,), (41,), (42,), (43,)],
        "near_duplicates": [(0,), (30,), (31,)],
        "decontamination": [(32,)],
        "personal_data": [],
    }
    masked = f"{generate_text(33, 50)} <EMAIL>"
    assert collect_sorted_tuples(docs_df.where("doc_id = 33"), "text", "n_chars") == [
        (masked, len(masked))
    ]


def test_full_pipeline_packs_cleaned_documents(spark, tables):
    segments = corpus_pipeline.run(spark, tables).collect()
    assert {segment.doc_id for segment in segments} == {*range(20), 33, None}
    (token_ids,) = (
        np.frombuffer(segment.ids, "<u4").tolist()
        for segment in segments
        if segment.doc_id == 33
    )
    assert (
        load_reference_tokenizer().decode(token_ids[:-1])
        == f"{generate_text(33, 50)} <EMAIL>"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
