"""Test the physical plan properties that determine the operators' cost at scale."""

import re

import pyarrow as pa
import pytest

from lotwatch.cluster import default_setting, written
from lotwatch.llm import exact_dedup
from lotwatch.llm.corpus import doc_key, filter_by_doc_keys, with_labels
from lotwatch.llm.decontamination import drop_contaminated
from lotwatch.llm.language import fit_language_model, filter_by_language_score
from lotwatch.llm.toxicity import count_by_class
from tests.llm.corpora import corpus, generate_text


@pytest.fixture(scope="module")
def docs(spark):
    return written(
        corpus(
            spark,
            [(doc_id, generate_text(doc_id, 20)) for doc_id in range(5)],
            lang=pa.array(["ka"] * 5),
        )
    )


@pytest.fixture
def operators(capsys):
    def get_plan_operators(df):
        df.explain("formatted")
        return re.findall(
            r"^\(\d+\) (\w+)\n(.*)", capsys.readouterr().out, re.MULTILINE
        )

    return get_plan_operators


def test_filters_evaluate_python_once_without_shuffle(docs, operators):
    benchmark_df = docs.selectExpr("doc_id AS item_id", "text")
    for filtered_df in (
        filter_by_language_score(docs, fit_language_model(docs)),
        drop_contaminated(docs, benchmark_df),
    ):
        names = [name for name, _ in operators(filtered_df)]
        assert names.count("ArrowEvalPython") == 1 and "Exchange" not in names


def test_filter_by_doc_keys_shuffles_text_once(spark, docs, operators):
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = operators(filter_by_doc_keys(docs, written(docs.select(doc_key()))))
    assert (
        sum(
            name == "Exchange" and bool(re.search(r"\b(row|text|first)#", inputs))
            for name, inputs in plan
        )
        == 1
    )


def test_count_by_class_does_not_shuffle_text_even_without_broadcast(
    spark, docs, operators, monkeypatch
):
    monkeypatch.setattr("lotwatch.llm.corpus.broadcast_if_small", lambda df: df)
    labels_df = spark.range(5).selectExpr("id AS doc_id", "id % 2 AS toxic")
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = operators(count_by_class(with_labels(docs, labels_df, "toxic")))
    shuffle_inputs = [inputs for name, inputs in plan if name == "Exchange"]
    assert len(shuffle_inputs) > 1 and not any(
        "text#" in inputs for inputs in shuffle_inputs
    )


def test_exact_deduplication_uses_no_python_udfs(docs, operators, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        exact_dedup, "written", lambda df: captured_dfs.append(df) or written(df)
    )
    captured_dfs.append(exact_dedup.drop_exact_duplicates(docs))
    names = " ".join(name for df in captured_dfs for name, _ in operators(df))
    assert "HashAggregate" in names and not re.search(
        "Python|Arrow|Pandas|Cartesian", names
    )
