"""Toxicity scoring with a classifier chain: one linear model per category, using earlier predictions as features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    distinct_per_segment,
    mix64,
    segment_ids,
)
from topicflow.llm.batches import to_list_array, sanitize_text, with_arrow_columns
from topicflow.llm.frames import bounded_sample, column
from topicflow.llm.linear import Features, LinearModel
from topicflow.llm.words import Words

_STEM_LENGTHS = (4, 6)


@dataclass(frozen=True)
class ClassifierChain:
    """Categories and their models, in prediction order."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def predict(self, features: Features) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        probabilities = np.zeros((features.n_rows, 0))
        for model in self.models:
            probabilities = np.column_stack(
                [probabilities, model.predict(features, probabilities)]
            )
        return probabilities


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int = 5,
    sample_rows: int = 20_000,
    sample_chars: int = 2**25,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ClassifierChain:
    """Train a classifier chain on ``docs`` joined by id to ``labels``, which has a 0/1 column per category.

    Each model is trained on the out-of-fold probabilities of the preceding models. These come from models that
    have not seen the text, so their uncertainty matches that on new data. Identical texts share a fold.

    Training uses a random sample capped at ``sample_rows`` labelled ids and ``sample_chars`` total characters,
    without truncating texts. A null label excludes the text from that category, null ids never match, and
    duplicate labels resolve to the maximum. A category with no positive examples is never predicted.
    """
    targets = [f"target_{i}" for i in range(len(categories))]
    labels_by_id = labels.groupBy(column(id_col).alias("id")).agg(
        *(
            F.max(column(name).cast("double")).alias(target)
            for name, target in zip(categories, targets, strict=True)
        )
    )
    sampled_labels = bounded_sample(
        labels_by_id.dropna(how="all", subset=targets),
        F.col("id"),
        F.lit(1),
        sample_rows,
    )
    examples = docs.select(
        column(id_col).alias("id"), column(text_col).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    examples = bounded_sample(examples, F.col("id"), F.length("text"), sample_chars)
    sample = (
        with_arrow_columns(
            examples,
            [sanitize_text("text")],
            _extract_feature_arrays,
            "features array<int>",
        )
        .select(
            "features",
            F.pmod(F.xxhash64("text"), F.lit(n_folds)).alias("fold"),
            *targets,
        )
        .toArrow()
    )

    values = pc.list_flatten(sample["features"]).to_numpy().view(np.uint32)
    features = Features(
        values, counts_to_offsets(pc.list_value_length(sample["features"]).to_numpy())
    )
    folds = sample["fold"].to_numpy()
    prev_probs = np.zeros((len(sample), 0))
    models = []
    for target in targets:
        y_true = sample[target].to_numpy()
        has_label = ~np.isnan(y_true)
        is_positive = y_true > 0
        models.append(LinearModel.fit(features, prev_probs, is_positive, has_label))
        if target != targets[-1]:
            prev_probs = np.column_stack(
                [
                    prev_probs,
                    predict_out_of_fold(
                        features, prev_probs, is_positive, has_label, folds
                    ),
                ]
            )
    return ClassifierChain(tuple(categories), tuple(models))


def predict_out_of_fold(
    features: Features,
    prev_probs: np.ndarray,
    is_positive: np.ndarray,
    has_label: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    """Predict each row's probability using a model trained on the other folds."""
    probabilities = np.zeros(features.n_rows)
    for fold in np.unique(folds):
        model = LinearModel.fit(
            features, prev_probs, is_positive, has_label & (folds != fold)
        )
        probabilities[folds == fold] = model.predict(features, prev_probs)[
            folds == fold
        ]
    return probabilities


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_on: Sequence[str] | None = None,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Score each full text and add a ``p_<category>`` column per category and ``is_toxic``, without a shuffle.

    A text is toxic if any category in ``reject_on`` (default: the last category) has a probability strictly
    greater than ``threshold``. Null text is treated as empty and scored as a text with no words.
    Duplicate rows get identical scores. Empty input produces empty output.
    """
    output_schema = ", ".join(f"`p_{name}` double" for name in chain.categories)
    scored_df = with_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        lambda texts: chain.predict(extract_text_features(texts)).T,
        output_schema,
    )
    above_threshold = [
        column(f"p_{name}") > threshold for name in reject_on or chain.categories[-1:]
    ]
    return scored_df.withColumn(
        "is_toxic", F.array_contains(F.array(*above_threshold), True)
    )


def extract_text_features(texts: pa.Array) -> Features:
    """Extract hashed words, stems and binned text statistics: length, symbol ratio and consecutive word repeat rate."""
    words, n_texts = Words(texts), len(texts)
    text_idx = segment_ids(words.counts)
    hashes = words.hashes()
    rows, values = [text_idx], [hashes]
    for length in _STEM_LENGTHS:
        long_enough, stems = words.stem_hashes(length)
        rows.append(text_idx[long_enough])
        values.append(stems)

    repeat_text_idx = text_idx[1:][
        (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    ]
    text_stats = (
        np.log2(1 + words.counts),
        10
        * np.bincount(text_idx, words.lengths, n_texts)
        / (1 + pc.utf8_length(texts).to_numpy()),
        5 * np.bincount(repeat_text_idx, minlength=n_texts) / (1 + words.counts),
    )
    for stat_id, stat_values in enumerate(text_stats, start=1):
        rows.append(np.arange(n_texts))
        values.append(
            mix64(
                (stat_values.astype(np.uint64) + np.uint64(64 * stat_id)) * GOLDEN_GAMMA
            )
        )
    return Features(
        *distinct_per_segment(
            np.concatenate(rows), np.concatenate(values).astype(np.uint32), n_texts
        )
    )


def _extract_feature_arrays(texts: pa.Array) -> list[pa.Array]:
    values, offsets = extract_text_features(texts)
    return [to_list_array(values.view(np.int32), offsets)]
