"""Tests for the corpus pipeline with injected test cases. The toxic text and the credential are synthetic."""

import pytest

import corpus_pipeline
from modelwatch.runtime import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_toxicity import LABELS_SCHEMA, generate_text
from tests.support import column, collect_as_dict

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INJECTED_TEXTS = {
    900: generate_text(1).replace(" ", " \n"),
    901: generate_text(2) + " and more",
    902: "log in with password=made-up-1 please",
    903: None,
    904: "",
    905: " ".join(generate_words(30_000, "long")),
    None: "a row without an id",
}


@pytest.fixture
def planted(spark, data):
    texts = [
        *((n, generate_text(n)) for n in range(400)),
        *INJECTED_TEXTS.items(),
        (3, generate_text(3)),
    ]
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{data}/documents.parquet"
    )
    table(
        spark, [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    ).write.parquet(f"{data}/labels.parquet")
    return spark.read.parquet(f"{data}/documents.parquet")


def test_each_stage_affects_only_expected_rows(spark, planted, data):
    dropped_ids_by_stage = {
        "toxicity": range(0, 400, 5),
        "exact_dedup": [3, 900, 904],
        "jaccard_join": [901],
        "secret_scan": [],
    }
    docs_df = planted
    expected_ids = column(planted, "doc_id")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data))
        for doc_id in dropped_ids_by_stage[name]:
            expected_ids.remove(doc_id)
        assert docs_df.schema == planted.schema and sorted(
            column(docs_df, "doc_id"), key=str
        ) == sorted(expected_ids, key=str)

    assert_conflicting_columns_preserved(docs_df)
    assert collect_as_dict(docs_df.subtract(planted), "text", "n_chars") == {
        "log in with [REDACTED] please": 29
    }
    assert_valid_packing(
        docs_df.select("doc_id", "text").collect(),
        corpus_pipeline.run(spark, data),
        1024,
    )


def test_empty_input_returns_no_chunks(spark, data):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{data}/documents.parquet")
    table(spark, [], LABELS_SCHEMA).write.parquet(f"{data}/labels.parquet")
    assert corpus_pipeline.run(spark, data).count() == 0
