"""Tests for language identification on synthetic languages and held-out documents."""

import random
import zlib

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from topicflow.llm.language import fit_dictionaries, identify_language
from topicflow.llm.queries import document_languages
from topicflow.session import small_frame

WORDS = {
    name: random_text(random.Random(name), 400).split() for name in ("north", "south")
}


def generate_text(language, n_words, seed=0):
    return " ".join(random.Random(seed).choices(WORDS[language], k=n_words))


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (generate_text(language, 200, seed), language)
        for language in WORDS
        for seed in range(1, 20)
    ]
    invalid_rows = [("no label", None), (None, "ghost"), ("123", "ghost")]
    return fit_dictionaries(
        small_frame(spark, rows + rows[:3] + invalid_rows, "text string, lang string")
    )


def test_predicts_language_that_best_compresses_full_text(spark, dictionaries):
    texts = [
        generate_text("north", 30),
        generate_text("south", 30).upper().replace(" ", "!! "),
        generate_text("north", 20_000) + " " + generate_text("south", 60_000),
    ]
    predictions = collect_by_doc_id(
        identify_language(documents(spark, texts), dictionaries)
    )
    assert list(dictionaries) == ["north", "south"]
    assert [predictions[doc_id].lang_pred for doc_id in range(3)] == [
        "north",
        "south",
        "south",
    ]
    assert all(row.accepted and 0 < row.score <= 1 for row in predictions.values())


def test_low_margin_predictions_are_labeled_but_rejected(spark, dictionaries):
    unknown_language_text = random_text(random.Random(1), 300, "αβγδεζηθικλμ")
    (row,) = identify_language(
        documents(spark, [unknown_language_text]), dictionaries
    ).collect()
    assert row.lang_pred in dictionaries and not row.accepted
    identical_dictionaries = {"b": dictionaries["north"], "a": dictionaries["north"]}
    (tied_row,) = identify_language(
        documents(spark, [generate_text("north", 50)]), identical_dictionaries
    ).collect()
    assert (tied_row.lang_pred, tied_row.score, tied_row.accepted) == ("a", 0, False)


def test_only_texts_without_letters_are_undetermined(spark, dictionaries):
    for row in identify_language(
        documents(spark, [*EDGE_CASE_TEXTS, "́"]), dictionaries
    ).collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1 and not (row.accepted and row.lang_pred == "und")


def test_handles_one_or_zero_dictionaries(spark, dictionaries):
    docs = documents(spark, [generate_text("north", 50)])
    assert identify_language(docs, {"north": dictionaries["north"]}).first().accepted
    empty_dictionaries = fit_dictionaries(
        small_frame(spark, [], "text string, lang string")
    )
    assert identify_language(docs, empty_dictionaries).first().lang_pred == "und"


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(
    spark, dictionaries
):
    docs = with_conflicting_columns(
        documents(spark, [(None, generate_text("south", 40))] * 2), "Score", "_0", "_1"
    )
    rows = identify_language(docs, dictionaries).collect()
    assert [(row.lang_pred, row["odd.name"], row._0) for row in rows] == [
        ("south", "kept", "clash")
    ] * 2
    assert identify_language(docs.limit(0), dictionaries).isEmpty()


def test_accuracy_on_held_out_sample(spark, sample):
    predictions = collect_by_doc_id(document_languages(spark, sample.folder))
    docs = read_table_rows(sample, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row.accepted for row in predictions.values()) >= 0.98 * len(docs)
