"""Tests comparing near-duplicate clustering with a brute-force all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from topicflow.llm import frames
from topicflow.llm.dart_minhash import dart_minhash
from topicflow.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from topicflow.llm.queries import duplicate_classes


def shingle_weights(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    shingles = [
        tuple(words[start : start + 5]) or text or ""
        for start in range(max(1, len(words) - 4))
    ]
    return {
        shingle: 1 + math.log(count) for shingle, count in Counter(shingles).items()
    }


def brute_force_clusters(texts):
    weights = {doc_id: shingle_weights(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: frozenset(doc_weights) for doc_id, doc_weights in weights.items()
    }
    totals = {
        doc_id: sum(doc_weights.values()) for doc_id, doc_weights in weights.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        intersection = sum(
            min(weights[a][shingle], weights[b][shingle])
            for shingle in shingles[a] & shingles[b]
        )
        if (
            intersection / (totals[a] + totals[b] - intersection) >= 0.8
            and b not in clusters[a]
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return {doc_id: min(members) for doc_id, members in clusters.items()}


@pytest.mark.parametrize("n_elements", [1, 20, 5000])
def test_minhash_collision_rate_approximates_weighted_jaccard(n_elements):
    rng = np.random.default_rng(n_elements)
    elements = np.arange(n_elements, dtype=np.uint64)
    weights = rng.uniform(0.3, 9, (2, n_elements))
    signature_a, signature_b = dart_minhash(
        np.tile(elements, 2), weights.ravel(), np.array([0, 1, 2]) * n_elements, 4096
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert (
        dart_minhash(elements, weights[1], np.array([0, n_elements]), 4096)
        == signature_b
    ).all()


def test_clusters_match_brute_force_with_small_blocks(spark, many_chunks, monkeypatch):
    rng = random.Random(3)
    frequent_text = random_text(rng, 150)
    shared_prefix = random_text(rng, 60)
    long_text = random_text(rng, 60_000)
    edit_chain = [random_text(rng, 200)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[frequent_text] * 100,
        *(
            replace_random_words(rng, frequent_text, rng.randint(1, 5))
            for _ in range(150)
        ),
        *(f"{shared_prefix} {random_text(rng, rng.randint(3, 40))}" for _ in range(80)),
        *(
            long_text,
            replace_random_words(rng, long_text, 50),
            long_text[: len(long_text) // 2] + random_text(rng, 30_000),
        ),
        *("Two words", "two, WORDS!", "two other words", "???", "!!!"),
    ]
    rng.shuffle(texts)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rows = cluster_near_duplicates(documents(spark, texts), block_rows=8).collect()
    assert len(rows) == len(texts) and all(
        row.is_duplicate == (row.doc_id != row.class_id) for row in rows
    )
    assert {row.doc_id: row.class_id for row in rows} == brute_force_clusters(
        dict(enumerate(texts))
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(1), 100)
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (-3, None),
        (4, ""),
        (None, text),
        (7, "b"),
        (7, "a"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "class_id", "payload", "id")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(5, text), (-3, None), (None, text), (7, "a")]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_clusters_match_brute_force_on_sample(spark, sample):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(sample, "documents")}
    actual = {
        row.doc_id: row.class_id
        for row in duplicate_classes(spark, sample.folder).collect()
    }
    assert actual == brute_force_clusters(texts)
