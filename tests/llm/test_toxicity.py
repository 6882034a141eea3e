"""Tests for the classifier chain on held-out texts. The offensive words are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from martwright.llm.queries import document_toxicity, read_table
from martwright.llm.toxicity import ClassifierChain
from tests.comparing import collect_as_dict, rows_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_df_with_conflicting_columns,
    make_random_text,
    stored,
)

LABELS = "doc_id long, insult int, threat int"


def example(doc_id: int) -> tuple[str, int, int]:
    is_insult = doc_id % 4 == 0
    is_threat = doc_id % 8 == 0
    text = " ".join(
        [
            make_random_text(doc_id, 30),
            f"Zorvyx{doc_id}!" * is_insult,
            "wuzzt" * is_threat,
        ]
    )
    return text, int(is_insult), int(is_threat)


def fit_classifier_chain(
    spark, docs: list[tuple], labels: list[tuple]
) -> ClassifierChain:
    training_dfs = make_df_with_conflicting_columns(
        spark, docs
    ), make_df_with_conflicting_columns(spark, labels, LABELS)
    return ClassifierChain.fit(*training_dfs, ["insult", "threat"])


@pytest.fixture(scope="module")
def chain(spark) -> ClassifierChain:
    docs = [(doc_id, example(doc_id)[0]) for doc_id in range(400)]
    docs += [(1, example(1)[0]), (500, None), (None, "x")]
    labels = [(doc_id, *example(doc_id)[1:]) for doc_id in range(400)]
    labels += [(0, None, 0), (500, 0, None), (None, 1, 1), (999, 1, 1)]
    return fit_classifier_chain(spark, docs, labels)


def test_predicts_each_category_on_held_out_texts(spark, chain):
    examples = [example(doc_id) for doc_id in range(1000, 1100)]
    predictions_df = chain.predict(
        make_df_with_conflicting_columns(
            spark, examples, "text string, insult int, threat int"
        )
    )
    assert predictions_df.where(
        "int(is_insult) <> insult OR int(is_threat) <> threat"
    ).isEmpty()


def test_downstream_model_uses_upstream_category_prediction(spark):
    # The few texts labelled for the second category cover only some of the predictive words.
    predictive_words = [
        make_random_text(seed, 1, "qrstuvwxyz") * (seed % 2) for seed in range(60)
    ]
    docs = [
        (doc_id, f"{make_random_text(doc_id, 20)} {predictive_words[doc_id % 60]}")
        for doc_id in range(900)
    ]
    labels = [
        (doc_id, doc_id % 2, doc_id % 2 if doc_id < 40 else None)
        for doc_id in range(800)
    ]
    chain = fit_classifier_chain(spark, docs, labels)
    scores = collect_as_dict(
        chain.predict(make_df_with_conflicting_columns(spark, docs[800:])),
        "doc_id",
        "p_threat",
    )
    assert all((score > 0.5) == doc_id % 2 for doc_id, score in scores.items())


def test_overfitted_upstream_model_gets_low_weight(spark):
    docs = [
        (doc_id, make_random_text(doc_id // 8, 1, "abcdefghijklmnopqrstuvwxyz") * 3)
        for doc_id in range(800)
    ]
    labels = [(doc_id, doc_id // 8 % 2, doc_id // 8 % 2) for doc_id in range(800)]
    chain = fit_classifier_chain(spark, docs, labels)
    assert chain.models[0].feature_weights.max() > 2
    assert chain.models[1].number_weights[-1] < 0.5


def test_predict_handles_edge_case_texts_and_empty_input(spark, chain):
    long_text = f"{make_random_text(7, 80_000)} zorvyx"
    predictions_df = chain.predict(
        make_df_with_conflicting_columns(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, long_text, long_text]]
        )
    )
    flags = [p > 0.5 for (p,) in rows_of(predictions_df.select("p_insult"))]
    assert flags == [False] * len(EDGE_CASE_TEXTS) + [True] * 2
    assert not rows_of(chain.predict(make_df_with_conflicting_columns(spark, [])))


def test_predicts_zero_probability_when_fitted_without_labels(spark):
    docs_df = make_df_with_conflicting_columns(spark, [(1, "some words")])
    chain = ClassifierChain.fit(
        docs_df,
        make_df_with_conflicting_columns(spark, [], LABELS),
        ["insult", "threat"],
    )
    assert rows_of(chain.predict(docs_df).select("p_insult", "p_threat")) == [
        (0.0, 0.0)
    ]


def test_toxicity_job_classifies_held_out_sample_documents(spark, medium_dir, tmp_path):
    read_table(spark, medium_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    training_labels_df = read_table(spark, medium_dir, "labels").where(
        "doc_id % 4 <> 0"
    )
    training_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    predictions = collect_as_dict(
        document_toxicity(spark, str(tmp_path)), "doc_id", "toxic"
    )
    held_out_labels = [
        row
        for row in stored(medium_dir, "labels", "doc_id", "toxic")
        if row[0] % 4 == 0
    ]
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic in held_out_labels if toxic])
        > 0.9
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic in held_out_labels if not toxic])
        < 0.01
    )
