"""Toxicity scoring with two class-conditional Kneser-Ney bigram models.

A text is scored by its per-word log-likelihood ratio between the toxic and the ordinary model.
Most n-grams are too rare or too evenly distributed to separate the classes, and their sampling
noise would outweigh a few insults in a long text. For these, both models use the same pooled
counts; only discriminative n-grams keep their per-class counts. Both models also share the same
final backoff distribution.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, crc32, lit, struct

from termlens.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    segment_sums,
    sigmoid,
    text_slices,
)
from termlens.llm.frames import map_texts, named, text_or_empty
from termlens.llm.sampling import sample_texts
from termlens.llm.words import split_lowercase_words, window_hashes
from termlens.storage import checkpoint

_DISCOUNT = 0.75

# An n-gram is discriminative if it is over three times as frequent in one class as in the other,
# according to a likelihood-ratio test at p = 0.001.
_DISCRIMINATIVE_RATIO = 3.0
_CHI2_CRITICAL_VALUE = 10.83

# Count a word once per distinct window of this many words ending in it, to deduplicate passages.
_CONTEXT_WORDS = 5

# Pad text lengths by this many neutral words, so one word cannot dominate a short text's score.
_NEUTRAL_WORDS = 100

_CALIBRATION_PARTS = 4
_CALIBRATION_PENALTY = 1e-4
_NEWTON_STEPS = 40

_PREDICTION_TYPE = "struct<toxic_loglik: double, ordinary_loglik: double, margin: double, score: double>"
_CLASSES = ("ordinary", "toxic")


class KneserNeyPair:
    """Interpolated Kneser-Ney bigram models for both classes; arrays have one column per class.

    ``words`` holds the counts and distinct predecessor counts of each vocabulary word, ``bigrams``
    the counts of known bigrams. The probability mass of all other bigrams goes to the backoff.
    """

    def __init__(self, words: pa.Table, bigrams: pa.Table) -> None:
        self.words = pd.Index(words["word"].to_numpy())
        word_counts = _class_columns(words, "{}")
        class_shares = (word_counts.sum(axis=0) + 1) / (word_counts.sum() + 2)
        discriminative = _is_discriminative(word_counts, class_shares)

        # The last row of each word array represents all out-of-vocabulary words.
        continuations = _class_columns(words, "{}_predecessors")
        pooled = np.append(continuations.sum(axis=1), 0)[:, None] + 1.0
        class_counts = np.vstack(
            [
                _pool_non_discriminative_counts(
                    discriminative, continuations, class_shares
                ),
                [0, 0],
            ]
        )
        discounted_probs = np.maximum(class_counts - _DISCOUNT, 0) / np.maximum(
            class_counts.sum(axis=0), 1
        )
        unigram = (
            discounted_probs
            + (1 - discounted_probs.sum(axis=0)) * pooled / pooled.sum()
        )

        prev_ids, word_ids = (
            self._place(bigrams[name].to_numpy()) for name in ("previous", "word")
        )
        in_vocab = np.maximum(prev_ids, word_ids) < len(self.words)
        prev_ids, word_ids, counts = (
            prev_ids[in_vocab],
            word_ids[in_vocab],
            _class_columns(bigrams, "{}")[in_vocab],
        )
        class_counts = _pool_non_discriminative_counts(
            discriminative[word_ids] | _is_discriminative(counts, class_shares),
            counts,
            class_shares,
        )

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.bincount(prev_ids, v, len(unigram)) for v in values.T]
            )

        word_totals = np.append(word_counts.sum(axis=1), 0)[:, None]
        pruned_counts = np.maximum(
            word_totals - sum_by_context(counts).sum(axis=1, keepdims=True), 0
        )
        discounted_probs = (
            np.maximum(class_counts - _DISCOUNT, 0)
            / np.maximum(sum_by_context(class_counts) + pruned_counts, 1)[prev_ids]
        )
        backoff = 1 - sum_by_context(discounted_probs)

        self.bigrams = pd.Index(prev_ids * len(unigram) + word_ids)
        self.log_bigram = np.log(
            discounted_probs + backoff[prev_ids] * unigram[word_ids]
        )
        self.log_backoff = np.log(backoff)
        self.log_unigram = np.log(unigram)

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood under both models, and its word count."""
        words = split_lowercase_words(texts)
        word_ids = self._place(words.hashes().view(np.int64))
        prev_ids = np.roll(word_ids, 1)
        prev_ids[words.offsets[:-1][words.counts > 0]] = len(self.words)
        log_probs = self.log_backoff.take(prev_ids, axis=0) + self.log_unigram.take(
            word_ids, axis=0
        )
        bigram_ids = self.bigrams.get_indexer(
            prev_ids * len(self.log_unigram) + word_ids
        )
        matched = np.flatnonzero(bigram_ids >= 0)
        log_probs[matched] = self.log_bigram.take(bigram_ids[matched], axis=0)
        return segment_sums(log_probs, words.offsets), words.counts

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        indices = self.words.get_indexer(hashes)
        return np.where(indices < 0, len(self.words), indices)


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models and the logistic calibration that maps their margin to a probability."""

    pair: KneserNeyPair
    slope: float = 0.0
    intercept: float = 0.0

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's two per-word log-likelihoods, length-damped margin and score."""
        logliks, n_words = self.pair.log_likelihoods(texts)
        ordinary, toxic = logliks.T / np.maximum(n_words, 1)
        margin = (toxic - ordinary) * n_words / (n_words + _NEUTRAL_WORDS)
        score = sigmoid(self.slope * margin + self.intercept)
        names = ["toxic_loglik", "ordinary_loglik", "margin", "score"]
        return pa.StructArray.from_arrays([toxic, ordinary, margin, score], names)


def fit_toxicity_model(
    labelled: DataFrame,
    max_sample_bytes: int = 24 * 2**20,
    max_entries: int = 500_000,
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit both bigram models, calibrating the score on texts held out from a preliminary fit.

    Each class contributes a sample of half of ``max_sample_bytes``. The model keeps at most
    ``max_entries`` words and as many bigrams, the most frequent of those seen at least twice. Rows
    with a null label are ignored and repeated passages are deduplicated. If the data has no
    signal, every text scores the smoothed fraction of toxic rows.
    """
    training_df = labelled.where(named(label_col).isNotNull()).select(
        named(label_col).cast("boolean").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    is_holdout = crc32("text") % _CALIBRATION_PARTS == 0
    sample = checkpoint(
        sample_texts(training_df, max_sample_bytes).withColumn("left_out", is_holdout)
    )
    occurrences = sample.mapInArrow(
        _extract_word_occurrences,
        "label boolean, left_out boolean, run bigint, previous bigint, word bigint",
    )
    # Rows with the same window hash (``run``) always end in the same bigram.
    distinct_occurrences = occurrences.groupBy("label", "run").agg(
        *(F.min(name).alias(name) for name in ("left_out", "previous", "word"))
    )
    class_filters = dict(zip(_CLASSES, (~col("label"), col("label"))))
    counts = checkpoint(
        distinct_occurrences.groupBy("previous", "word").agg(
            *(
                struct(
                    *(
                        count_if(in_split & in_class).alias(c)
                        for c, in_class in class_filters.items()
                    )
                ).alias(name)
                for name, in_split in (
                    ("whole", lit(True)),
                    ("trial", ~col("left_out")),
                )
            )
        )
    )
    preliminary_model = ToxicityModel(
        _build_kneser_ney_pair(
            counts.select("previous", "word", "trial.*"), max_entries
        )
    )
    holdout_scores = (
        score_toxicity(sample.where("left_out"), preliminary_model)
        .select("margin", "label")
        .toArrow()
    )
    class_sizes = dict(sample.select("label", "label_rows").distinct().collect())
    slope, intercept = _calibrate(
        holdout_scores, class_sizes.get(True, 0), class_sizes.get(False, 0)
    )
    pair = _build_kneser_ney_pair(
        counts.select("previous", "word", "whole.*"), max_entries
    )
    return ToxicityModel(pair, slope, intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add per-word ``toxic_loglik`` and ``ordinary_loglik``, ``margin``, ``score``, ``predicted``.

    ``predicted`` is 1 if the score is at least ``threshold``. Whole texts are scored in one pass
    without a shuffle. A text that is null or has no words gets log-likelihoods and a margin of 0.
    Every row is returned, and existing columns with these names are overwritten.
    """
    prediction = map_texts(docs.sparkSession, model.judge, text_col, _PREDICTION_TYPE)
    names = ("toxic_loglik", "ordinary_loglik", "margin", "score")
    scored = docs.withColumns({name: prediction[name] for name in names})
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    prediction = map_texts(docs.sparkSession, model.judge, text_col, _PREDICTION_TYPE)
    return docs.where(prediction["score"] < threshold)


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per word, with hashes of it, its predecessor and the window ending in it."""
    for batch in batches:
        row_offset = 0
        for texts in text_slices(batch["text"]):
            words = split_lowercase_words(texts)
            padding = _CONTEXT_WORDS - 1
            offsets = counts_to_offsets(words.counts + padding)
            positions = concat_ranges(offsets[:-1] + padding, words.counts)
            padded_hashes = np.zeros(offsets[-1], np.uint64)
            padded_hashes[positions] = words.hashes()
            row_indices = np.repeat(
                np.arange(row_offset, row_offset + len(texts)), words.counts
            )
            row_offset += len(texts)
            yield pa.record_batch(
                {
                    "label": batch["label"].take(row_indices),
                    "left_out": batch["left_out"].take(row_indices),
                    "run": window_hashes(padded_hashes, _CONTEXT_WORDS)[
                        positions - padding
                    ].view(np.int64),
                    "previous": padded_hashes[positions - 1].view(np.int64),
                    "word": padded_hashes[positions].view(np.int64),
                }
            )


def _build_kneser_ney_pair(bigrams: DataFrame, max_entries: int) -> KneserNeyPair:
    words = bigrams.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in _CLASSES),
        *(count_if(col(name) > 0).alias(f"{name}_predecessors") for name in _CLASSES),
    )
    total = col("ordinary") + col("toxic")

    def collect_most_frequent(counts: DataFrame, *keys: str) -> pa.Table:
        return (
            counts.where(total > 1)
            .orderBy(total.desc(), *keys)
            .limit(max_entries)
            .toArrow()
        )

    return KneserNeyPair(
        collect_most_frequent(words, "word"),
        collect_most_frequent(bigrams, "previous", "word"),
    )


def _class_columns(table: pa.Table, pattern: str) -> np.ndarray:
    return np.column_stack(
        [table[pattern.format(c)].to_numpy() for c in _CLASSES]
    ).astype(float)


def _is_discriminative(counts: np.ndarray, class_shares: np.ndarray) -> np.ndarray:
    """Flag n-grams significantly over-represented in a class, given each class's share of words."""
    discriminative = np.zeros(len(counts), bool)
    for class_index, odds in enumerate(
        ([_DISCRIMINATIVE_RATIO, 1], [1, _DISCRIMINATIVE_RATIO]) * class_shares
    ):
        expected = counts.sum(axis=1, keepdims=True) * odds / odds.sum()
        statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
        discriminative |= (counts[:, class_index] > expected[:, class_index]) & (
            statistic >= _CHI2_CRITICAL_VALUE
        )
    return discriminative


def _pool_non_discriminative_counts(
    discriminative: np.ndarray, counts: np.ndarray, class_shares: np.ndarray
) -> np.ndarray:
    """Rescale class counts to the full sample for discriminative n-grams, and pool the rest."""
    return np.where(
        discriminative[:, None],
        counts / class_shares,
        counts.sum(axis=1, keepdims=True),
    )


def _calibrate(
    holdout_scores: pa.Table, n_toxic: int, n_ordinary: int
) -> tuple[float, float]:
    """Fit a logistic regression on the margins and correct its intercept to the corpus class prior.

    Margins are clipped to the range from the ordinary median to the upper toxic quartile, so that
    a few mislabelled rows cannot flatten the curve.
    """
    holdout_scores = holdout_scores.sort_by(
        [("margin", "ascending"), ("label", "ascending")]
    )
    margins = holdout_scores["margin"].to_numpy()
    labels = holdout_scores["label"].to_numpy().astype(bool)
    corpus_log_odds = float(np.log((n_toxic + 1) / (n_ordinary + 1)))
    if labels.all() or not labels.any():
        return 0.0, corpus_log_odds
    clip_min = np.median(margins[~labels])
    clip_range = np.quantile(margins[labels], 0.75) - clip_min
    if clip_range <= 0:
        return 0.0, corpus_log_odds
    features = np.column_stack(
        [np.clip((margins - clip_min) / clip_range, 0, 1), np.ones(len(margins))]
    )
    weights = np.zeros(2)
    penalty = _CALIBRATION_PENALTY * np.eye(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, (probs - labels) @ features + penalty @ weights
        )
    slope = weights[0] / clip_range
    sample_log_odds = np.log(labels.sum() / (~labels).sum())
    return float(slope), float(
        weights[1] - slope * clip_min + corpus_log_odds - sample_log_odds
    )
