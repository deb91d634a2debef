"""Tests for the toxicity classifier. All insults and their misspellings are synthetic."""

import numpy as np
import pytest

from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from voltspan.llm.documents import load
from voltspan.llm.queries import HELD_OUT, toxicity_report
from voltspan.llm.toxicity import ToxicityModel, TrainingConfig

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("grubbleface", "dunderhumph", "fuzzbrained")


def test_model_generalizes_to_unseen_misspellings(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 25) + f" {INSULTS[doc_id % 3]}" * (doc_id % 4 == 0),
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    labels += [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (5_000, 1),
        *((doc_id, 0) for doc_id in range(900, 906)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows + make_edge_case_rows()), "toxic", "label", "score"
    )
    model = ToxicityModel.fit(
        docs_df, with_conflicting_columns(table(spark, labels, LABELS_SCHEMA), "text")
    )
    unseen_words = [
        "GRUBBLEFAZE!",
        "dunderhumf",
        "fuzzzbrained",
        "pleasant",
        "wonderful",
    ]
    unseen_rows = [
        (doc_id, f"{word} {generate_text(doc_id + 500, 12)}")
        for doc_id, word in enumerate(unseen_words)
    ]
    scores = to_sorted_tuples(model.score(table(spark, unseen_rows)))
    assert [score > 0.5 for _, score in scores] == [True, True, True, False, False]
    edge_case_scores = to_sorted_tuples(
        model.score(docs_df.where("doc_id >= 900 OR doc_id IS NULL")), "score"
    )
    assert len(edge_case_scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.5 for (score,) in edge_case_scores
    )


def test_scores_are_constant_with_fewer_than_two_classes(spark):
    docs_df = table(spark, [(1, "some words"), (2, None)])
    fast_config = TrainingConfig(steps=50)
    assert to_sorted_tuples(
        ToxicityModel.fit(docs_df, table(spark, [], LABELS_SCHEMA), fast_config).score(
            docs_df
        )
    ) == [(1, 0.5), (2, 0.5)]
    model = ToxicityModel.fit(
        docs_df, table(spark, [(1, 0)], LABELS_SCHEMA), fast_config
    )
    (_, first_score), (_, second_score) = to_sorted_tuples(model.score(docs_df))
    assert first_score == second_score < 0.5
    assert model.score(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "archive, least_f1", [("medium_archive", 0.7), ("large_archive", 0.9)]
)
def test_held_out_f1_meets_threshold(spark, request, archive, least_f1):
    archive_path = request.getfixturevalue(archive)
    scored_df = (
        toxicity_report(spark, archive_path)
        .where("held_out")
        .join(load(spark, archive_path, "labels"), "doc_id")
    )
    y_pred, y_true = np.array(to_sorted_tuples(scored_df, "predicted", "toxic")).T
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) >= least_f1


def test_held_out_labels_do_not_leak_into_scores(spark, small_archive, tmp_path):
    load(spark, small_archive, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = f"IF({HELD_OUT}, 1 - toxic, toxic) AS toxic"
    labels_df = load(spark, small_archive, "labels").selectExpr(
        "doc_id", "quality", flipped_label_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert to_sorted_tuples(toxicity_report(spark, str(tmp_path))) == to_sorted_tuples(
        toxicity_report(spark, small_archive)
    )
