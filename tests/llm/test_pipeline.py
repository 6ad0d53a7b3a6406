"""Tests that each corpus pipeline stage affects only the synthetic documents it targets."""

import random

import corpus_pipeline
from tests.llm.texts import random_text
from topicflow.llm.frames import saved
from topicflow.session import small_frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, accepted string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
WORDS = {
    name: random_text(random.Random(name), 2000).split() for name in ("north", "south")
}


def write_corpus(spark, folder, texts, labels):
    rows = [
        (doc_id, text, list(WORDS)[doc_id % 2], None, len(text or ""), "own")
        for doc_id, text in texts
    ]
    small_frame(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    small_frame(spark, labels, LABEL_SCHEMA).write.parquet(f"{folder}/labels.parquet")


def test_each_stage_affects_only_expected_documents(spark, folder):
    rng = random.Random(11)
    texts = {
        doc_id: " ".join(rng.choices(list(WORDS.values())[doc_id % 2], k=80))
        for doc_id in range(200)
    }
    toxic_ids = set(range(150, 200))
    texts |= {doc_id: f"{texts[doc_id]} zurg" for doc_id in toxic_ids}
    rewrapped_text = texts[4].replace(" ", "\n", 40)
    texts |= {
        200: None,
        201: "12345",
        202: texts[2],
        204: rewrapped_text,
        3: f"{texts[3]}\n{texts[1]}",
    }
    write_corpus(
        spark,
        folder,
        [*texts.items(), (0, texts[0])],
        [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in range(180)],
    )

    docs, outputs = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == small_frame(spark, [], DOCUMENT_SCHEMA).schema
        docs = saved(stage(spark, docs, folder), name)
        outputs[name] = {row.doc_id: row for row in docs.collect()}
    assert set(outputs["language_id"]) == set(texts) - {200, 201}
    assert (
        set(outputs["toxicity"])
        == set(outputs["line_dedup"])
        == set(outputs["language_id"]) - toxic_ids
    )
    changed = {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in outputs["line_dedup"].items()
        if row.text != texts[doc_id]
    }
    assert changed == {
        3: (first_line := texts[3].split("\n")[0], len(first_line)),
        202: ("", 0),
    }
    assert (
        set(outputs["near_dedup"])
        == set(outputs["packing"])
        == set(outputs["line_dedup"]) - {204}
    )
    assert docs.count() == len(outputs["packing"]) and {
        row.accepted for row in outputs["near_dedup"].values()
    } == {"own"}


def test_empty_corpus_produces_empty_output(spark, folder):
    write_corpus(spark, folder, [], [])
    assert corpus_pipeline.run(spark, folder).isEmpty()
