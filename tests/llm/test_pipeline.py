import hashlib

import pytest

import corpus_pipeline
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

QUESTION = generate_text(1, 30)


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    table(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, corpus):
    unique_texts = {doc_id: generate_text(doc_id + 10, 40) for doc_id in range(20)}
    banner = "welcome to the site"
    licence = generate_text(2, 12)
    rows = [(doc_id, f"{unique_texts[doc_id]}\n{licence}") for doc_id in range(5)]
    rows += [(doc_id, f"{banner}\n{unique_texts[doc_id]}") for doc_id in range(5, 20)]
    rows += [
        (20, "too short"),
        (21, "echo " * 50),
        (22, unique_texts[7].upper()),
        (23, f"{generate_text(3, 40)} {QUESTION}"),
    ]
    documents(spark, rows).write.parquet(f"{corpus}/documents.parquet")
    expected = unique_texts | {4: f"{unique_texts[4]}\n{licence}"}
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected.items()
    ]
    assert (
        to_sorted_tuples(corpus_pipeline.run(spark, corpus), "doc_id", "decoded_sha256")
        == digests
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", {900, 901, 902}),
        ("line_dedup", set()),
        ("simhash_near_dedup", {901, 902}),
        ("benchmark_decontamination", set()),
        ("byte_bpe", set()),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, name, dropped):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, make_edge_case_rows(), source=None)
    result = stage_fn(
        spark,
        with_conflicting_columns(docs, "kept", "component_id", "contaminated"),
        corpus,
    )
    assert to_sorted_tuples(result, "doc_id") == [
        (doc_id,) for doc_id in range(900, 906) if doc_id not in dropped
    ]
    assert name == "byte_bpe" or result.dtypes == docs.dtypes
    assert stage_fn(spark, docs.limit(0), corpus).count() == 0
