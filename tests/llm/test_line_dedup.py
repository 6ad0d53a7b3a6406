"""Tests comparing the filtered line similarity join with a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.tables import Tables, get_physical_plan
from topicflow.llm import frames
from topicflow.llm.line_dedup import remove_repeated_lines
from topicflow.llm.queries import deduplicated_lines


def brute_force_line_dedup(texts, threshold="0.8"):
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    seen_word_sets, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        kept_lines, removed_line_numbers = [], []
        for line_number, line in enumerate([] if text is None else text.split("\n")):
            words = frozenset(re.findall(r"[^ \t\r]+", line.lower()))
            if words and any(
                len(words & seen) * (numerator + denominator)
                >= numerator * (len(words) + len(seen))
                for seen in seen_word_sets
            ):
                removed_line_numbers.append(line_number)
            else:
                kept_lines.append(line)
            seen_word_sets.add(words)
        result[doc_id] = (
            None if text is None else "\n".join(kept_lines),
            removed_line_numbers,
        )
    return result


def collect_dedup_results(df):
    return {
        doc_id: (row.text, row.removed_lines)
        for doc_id, row in collect_by_doc_id(df).items()
    }


@pytest.mark.parametrize(("threshold", "broadcast_bytes"), [("0.8", 2**20), ("0.5", 0)])
def test_candidate_filters_have_no_false_negatives(
    spark, many_chunks, monkeypatch, threshold, broadcast_bytes
):
    rng = random.Random(8)
    small_vocab = random_text(rng, 14).split()
    lines = [
        " ".join(rng.choices(small_vocab, k=rng.randint(0, 16))) for _ in range(500)
    ]
    for n_words in (5, 9, 30, 48, 128, 400):
        original = random_text(rng, n_words)
        for _ in range(60):
            variant = replace_random_words(
                rng, original, rng.randint(0, n_words // 5)
            ).split()
            lines.append(" ".join(variant[rng.randint(0, n_words // 5) :]))
    lines += ["A very common line"] * 400
    rng.shuffle(lines)
    long_line = random_text(rng, 30_000)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    texts += [*EDGE_CASE_TEXTS, long_line, replace_random_words(rng, long_line, 100)]

    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    deduped_df = remove_repeated_lines(
        documents(spark, texts), float(threshold), rarity_bits=10
    )
    assert collect_dedup_results(deduped_df) == brute_force_line_dedup(
        dict(enumerate(texts)), threshold
    )


def test_handles_boundary_cases_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "first of all"),
        (1, "a b c d\n\n \na  B c d e\nFirst of all"),
        (1, "a b c d\n\n \na  B c d e\nFirst of all"),
        (2, "a b c d e f"),
        (3, "a b c\n"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "doc", "line", "n", "n_lines"
    )
    actual = remove_repeated_lines(docs, rarity_bits=6).collect()
    expected = [
        (None, "first of all", 1),
        *[(1, "a b c d\n\n ", 5)] * 2,
        (2, "", 1),
        (3, "a b c\n", 2),
    ]
    assert Counter((row.doc_id, row.text, row.n_lines) for row in actual) == Counter(
        expected
    )
    assert {(row.doc, row.line, row.n, row["odd.name"]) for row in actual} == {
        ("clash", "clash", "clash", "kept")
    }


def test_lines_are_aggregated_only_after_shuffle(spark, monkeypatch):
    original_saved, plans = frames.saved, {}

    def capture_plan_and_save(df, purpose):
        plans[purpose] = get_physical_plan(df)
        return original_saved(df, purpose)

    monkeypatch.setattr(frames, "saved", capture_plan_and_save)
    texts = ["ĉu ne čaj\nother", "ČAJ\tĉu\tne\nne\rčaj\rĉu\nĉu\u00a0ne čaj"]
    original_conf = spark.conf.getAll
    deduped_df = remove_repeated_lines(documents(spark, texts), rarity_bits=6)
    assert collect_dedup_results(deduped_df) == brute_force_line_dedup(
        dict(enumerate(texts))
    )
    for purpose in ("wanted-lines", "kept-lines"):
        assert re.findall("Aggregate|Exchange", plans[purpose])[:3] == [
            "Aggregate",
            "Aggregate",
            "Exchange",
        ]
    assert spark.conf.getAll == original_conf


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert remove_repeated_lines(documents(spark, []), rarity_bits=6).isEmpty()
    with pytest.raises(ValueError):
        remove_repeated_lines(documents(spark, []), threshold=0)


def test_matches_brute_force_on_smallest_sample(spark, sample):
    tables = Tables(Path(sample.folder).with_name("sf0.001"))
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(tables, "documents")}
    assert collect_dedup_results(
        deduplicated_lines(spark, tables.folder)
    ) == brute_force_line_dedup(texts)
