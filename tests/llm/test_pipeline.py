"""Test that each pipeline stage removes exactly the documents it targets."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lotwatch.cluster import written
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows

QUESTION = generate_text("question", 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, QUESTION), (2, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_targeted_documents(spark, data_dir):
    rows = [
        *EDGE_CASE_ROWS,
        (100, generate_text(100, 300)),
        (101, generate_text(100, 300).replace(" ", "  ")),
        (102, apply_random_edits(generate_text(100, 300), 3, 0)),
        (103, apply_random_edits(generate_text(100, 300), 60, 0)),
        (
            104,
            f"{generate_text(104, 100)} {apply_random_edits(QUESTION, 2, 0)} {generate_text(105, 100)}",
        ),
    ]
    docs = source_df = corpus(
        spark, rows, lang=pa.array(["ka" if doc_id else None for doc_id, _ in rows])
    )
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, data_dir))
        doc_ids_by_stage[name] = [
            row[0]
            for row in collect_sorted_rows(
                docs.filter("piece = 0") if name == "packing" else docs, "doc_id"
            )
        ]
        assert name == "packing" or docs.columns == source_df.columns

    assert doc_ids_by_stage == {
        "language_id": [
            -9,
            4,
            5,
            6,
            6,
            6,
            8,
            11,
            12,
            100,
            101,
            102,
            103,
            104,
            2**63 - 1,
            None,
            None,
        ],
        "exact_dedup": [-9, 4, 5, 6, 6, 11, 12, 100, 102, 103, 104, 2**63 - 1, None],
        "near_dedup": [-9, 4, 6, 6, 11, 12, 100, 103, 104, None],
        "decontamination": [-9, 4, 6, 6, 11, 12, 100, 103, None],
        "packing": [-9, 4, 6, 6, 11, 12, 100, 103, None],
    }


def test_pipeline_handles_empty_corpus(spark, no_docs, data_dir):
    no_docs.withColumn("lang", lit("ka")).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, data_dir).count() == 0


def test_packs_most_documents_without_truncation_or_duplicates(
    spark, tiny_dir, plain_ids
):
    texts = dict(read_parquet_rows(tiny_dir, "documents", "doc_id", "text"))
    token_counts = dict(
        collect_sorted_rows(
            corpus_pipeline.run_pipeline(spark, tiny_dir)
            .groupBy("doc_id")
            .sum("length")
        )
    )
    assert token_counts == {
        doc_id: len(plain_ids(texts[doc_id])) + 1 for doc_id in token_counts
    }
    assert (
        0.75 * len(texts)
        < len(token_counts)
        == len({texts[doc_id] for doc_id in token_counts})
        < len(texts)
    )
