"""Tests for the toxicity classifier chain on synthetic toxic text and held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from topicflow.llm.tables import read_corpus_table
from topicflow.llm.toxicity import (
    fit_chain,
    predict_out_of_fold,
    score_toxicity,
    extract_text_features,
)
from topicflow.session import small_frame

INSULTS = ["zurg", "wuxt", "vyqs"]
THREATS = ["qwyz", "xxuv"]
CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    rng, texts, labels = random.Random(9), [], []
    for doc_id in range(600):
        insult = int(rng.random() < 0.2)
        threat = int(rng.random() < 0.1)
        texts.append(
            " ".join(
                [
                    random_text(rng, 40),
                    *rng.sample(INSULTS, insult),
                    *rng.sample(THREATS, threat),
                ]
            )
        )
        labels.append(
            (doc_id, insult, None if doc_id % 7 == 0 else threat, max(insult, threat))
        )
    labels += [*labels[:5], (None, 1, 1, 1), (600, 0, 0, 0), (9999, 1, 1, 1)]
    return fit_chain(
        documents(spark, [*texts, None]),
        small_frame(spark, labels, LABEL_SCHEMA),
        CATEGORIES,
    )


def test_detects_categories_anywhere_in_text(spark, chain):
    rng = random.Random(10)
    texts = [
        f"{random_text(rng, 30)} ZURG!",
        f"{random_text(rng, 100_000)} qwyz",
        random_text(rng, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_by_doc_id(score_toxicity(documents(spark, texts), chain))
    assert {doc_id for doc_id, row in predictions.items() if row.is_toxic} == {0, 1}
    assert (
        predictions[0].p_insult > 0.5 > predictions[0].p_threat
        and predictions[1].p_threat > 0.5 > predictions[1].p_insult
    )
    threats_df = score_toxicity(
        documents(spark, texts[:2]), chain, reject_on=["threat"]
    ).filter("is_toxic")
    assert [row.doc_id for row in threats_df.collect()] == [1]


def test_final_model_uses_earlier_category_predictions(chain):
    *_, insult_weight, threat_weight, _ = chain.models[-1].weights
    assert insult_weight > 1 and threat_weight > 1


def test_out_of_fold_predictions_have_no_label_leakage():
    folds = np.arange(200) % 2
    is_positive = np.arange(200) % 10 == 0
    features = extract_text_features(
        pa.array(["zurg" if label else "fine" for label in is_positive])
    )
    probabilities = predict_out_of_fold(
        features, np.zeros((200, 0)), is_positive, np.ones(200, bool), folds
    )
    assert probabilities[is_positive].max() < 0.5


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, chain):
    docs = with_conflicting_columns(
        documents(spark, [(None, "wuxt")] * 2), "p_toxic", "is_toxic"
    )
    first, second = score_toxicity(docs, chain).collect()
    assert first == second and first.is_toxic is True and first["odd.name"] == "kept"
    assert not score_toxicity(docs, chain, threshold=first.p_toxic).first().is_toxic
    assert score_toxicity(docs.limit(0), chain).isEmpty()
    untrained_chain = fit_chain(docs, small_frame(spark, [], LABEL_SCHEMA), CATEGORIES)
    assert {
        (row.p_toxic, row.is_toxic)
        for row in score_toxicity(docs, untrained_chain).collect()
    } == {(0, False)}


def test_precision_and_recall_on_held_out_sample_labels(spark, largest_sample):
    docs, labels = (
        read_corpus_table(spark, largest_sample.folder, name)
        for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 4 != 0").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    predictions = collect_by_doc_id(
        score_toxicity(
            docs.filter("doc_id % 4 = 0"),
            fit_chain(docs, train_labels, ["junk", "toxic"]),
        )
    )
    held_out = [
        label
        for label in read_table_rows(largest_sample, "labels")
        if label["doc_id"] % 4 == 0
    ]
    toxic_ids = {label["doc_id"] for label in held_out if label["toxic"]}
    flagged_ids = {
        label["doc_id"] for label in held_out if predictions[label["doc_id"]].is_toxic
    }
    assert len(toxic_ids & flagged_ids) >= 0.9 * max(len(toxic_ids), len(flagged_ids))
