"""Text quality classification using positive-unlabelled (PU) learning.

Trusted texts are the positive (high-quality) examples, and unlabelled web text is a mixture of
positives and negatives. Given the positive class prior, the negative-class loss can be estimated as
the loss on unlabelled text minus the prior times the loss on trusted text. Training minimises this
unbiased risk while keeping the estimate non-negative (Kiryo et al., 2017). The prior is obtained by
best bin estimation (Garg et al., 2021).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    crc32,
    expr,
    floor,
    lit,
    octet_length,
    xxhash64,
)

from termlens.llm.arrays import (
    mix64,
    counts_to_segment_ids,
    pack_binary,
    segment_sums,
    sigmoid,
    unpack_binary,
)
from termlens.llm.frames import map_texts, text_or_empty
from termlens.llm.sampling import weighted_sample
from termlens.llm.words import in_byte_range, spaced_words, window_hashes
from termlens.storage import checkpoint

FEATURES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "upper_case_bytes",
    "digit_bytes",
    "symbol_bytes",
    "non_ascii_bytes",
    "short_words",
    "long_words",
    "words_starting_without_letter",
    "words_ending_in_symbol",
    "words_ending_sentence",
    "words_ending_clause",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
)

_KNOT_QUANTILES = (0.005, 0.05, 0.25, 0.5, 0.75, 0.95, 0.995)
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_REG_PARAM = 2e-4
_PRIOR_RANGE = (0.01, 0.99)
_MARGIN_BIN_WIDTH = 2**-10


@dataclass(frozen=True)
class QualityModel:
    """A logistic model that is piecewise linear in each of the ``FEATURES``.

    ``prior`` is the estimated fraction of high-quality text in the unlabelled corpus.
    """

    knots: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        return pa.array(
            sigmoid(
                _piecewise_linear_basis(text_features(texts), self.knots) @ self.weights
            )
        )


def fit_quality_model(
    trusted_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float | None = None,
    max_sample_bytes: int = 64 * 2**20,
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model on trusted and unlabelled texts; no negative labels are required.

    Every row counts, including duplicates. ``prior`` is estimated from all rows unless provided.
    The model is fitted on a sample of about half of ``max_sample_bytes`` from each input, weighted
    to represent all of that input's rows; only the sample's features are collected to the driver.
    ``trusted_df`` should be representative of the high-quality part of ``unlabelled_df``: a text
    that is very common only in the unlabelled data is treated as low quality. If either input is
    empty, training is skipped and every text scores 0.5.
    """
    input_dfs = [
        df.select(lit(label).alias("label"), text_or_empty(text_col).alias("text"))
        for df, label in ((trusted_df, True), (unlabelled_df, False))
    ]
    features_df = _features_with_counts(input_dfs[0].union(input_dfs[1]))
    sample = (
        weighted_sample(features_df, max_sample_bytes)
        .toArrow()
        .sort_by([(name, "ascending") for name in ("order", "label", "draw")])
    )
    features = _unpack_features(sample["features"])
    is_trusted = sample["label"].to_numpy().astype(bool)
    if is_trusted.all() or not is_trusted.any():
        return QualityModel(np.zeros((len(FEATURES), 1)), np.zeros(1), 0.5)

    sample_weights = sample["stands_for"].to_numpy()
    knots = _compute_knots(
        features[is_trusted], features[~is_trusted], sample_weights[~is_trusted]
    )
    inputs = _piecewise_linear_basis(features, knots)
    if prior is None:
        fold = sample["order"].to_numpy() % 2
        norm_weights = _normalized_sample_weights(is_trusted, sample_weights)
        fold_models = [
            _minimize_with_adam(
                inputs[is_train],
                _make_logistic_gradient(is_trusted[is_train], norm_weights[is_train]),
            )
            for is_train in (fold != 0, fold != 1)
        ]
        prior = _estimate_prior(features_df, knots, np.array(fold_models))
    weights = _minimize_with_adam(
        inputs,
        lambda margins: risk_gradients(margins, is_trusted, prior, sample_weights),
    )
    return QualityModel(knots, weights, prior)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """Add each full text's ``score``, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Runs in one pass without a shuffle. Null text is scored as an empty string, whose features are
    all 0. All rows are returned, and existing columns with the same names are overwritten.
    """
    scored_df = docs.withColumn(
        "score", map_texts(docs.sparkSession, model.score, text_col, "double")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text: three log-scaled sizes, then byte and word ratios."""
    words = spaced_words(texts)
    data = words.data
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_idx = counts_to_segment_ids(words.counts)
    n_words = np.maximum(words.counts, 1)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.offsets) / n_words

    def compute_repetition_ratio(ngram_size: int) -> np.ndarray:
        starts = words.window_starts(ngram_size)
        fingerprints = (window_hashes(hashes, ngram_size)[starts] >> 32).view(np.int64)
        keys = np.sort(text_idx[starts] << 32 | fingerprints)
        return (
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))
            / n_words
        )

    is_upper = in_byte_range(data, "A", "Z")
    is_digit = in_byte_range(data, "0", "9")
    is_non_ascii = data >= 0x80
    is_letter = is_upper | is_non_ascii | in_byte_range(data, "a", "z")
    is_period = data == ord(".")
    is_comma = data == ord(",")
    is_symbol = (data > ord(" ")) & ~(is_letter | is_digit | is_period | is_comma)
    salted_hashes = hashes + mix64(text_idx)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = salted_hashes[1:] == salted_hashes[:-1]
    last_byte_idx = words.ends - 1

    sizes = (
        words.counts,
        average_over_words(lengths),
        words.counts / (1 + count_bytes(data == ord("\n"))),
    )
    byte_masks = is_upper, is_digit, is_symbol, is_non_ascii
    word_masks = (
        (lengths <= 3) & is_letter[words.starts],
        lengths >= 15,
        ~is_letter[words.starts],
        is_symbol[last_byte_idx],
        is_period[last_byte_idx],
        is_comma[last_byte_idx],
        repeats_previous,
    )
    columns = [
        *map(np.log1p, sizes),
        *(count_bytes(mask) / np.diff(words.text_offsets) for mask in byte_masks),
        *map(average_over_words, word_masks),
        compute_repetition_ratio(1),
        compute_repetition_ratio(3),
    ]
    return np.column_stack(columns).astype(np.float32)


def risk_gradients(
    margins: np.ndarray,
    is_trusted: np.ndarray,
    prior: float,
    sample_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the gradient of the non-negative logistic risk with respect to each example's margin.

    If the estimated negative-class loss is below zero, the model has overfitted, and the gradient
    only pushes that estimate back up. ``sample_weights`` is the row count each example represents.
    """
    norm_weights = _normalized_sample_weights(is_trusted, sample_weights)
    positive_weights = is_trusted * prior * norm_weights
    negative_weights = ~is_trusted * norm_weights - positive_weights
    probs = sigmoid(margins)
    if negative_weights @ np.logaddexp(0, margins) < 0:
        return -negative_weights * probs
    return positive_weights * (probs - 1) + negative_weights * probs


def _normalized_sample_weights(
    is_trusted: np.ndarray, sample_weights: np.ndarray | float
) -> np.ndarray:
    """Normalize sample weights so that the trusted and unlabelled weights each sum to 1."""
    return sample_weights / np.where(
        is_trusted,
        np.sum(sample_weights * is_trusted),
        np.sum(sample_weights * ~is_trusted),
    )


def _features_with_counts(texts: DataFrame) -> DataFrame:
    """Compute features and a ``copies`` count per distinct (label, text) without shuffling the text."""
    features_df = texts.select(
        "label",
        crc32("text").alias("order"),
        xxhash64("text").alias("draw"),
        octet_length("text").alias("n_bytes"),
        map_texts(texts.sparkSession, _pack_features, "text", "binary").alias(
            "features"
        ),
    )
    return checkpoint(
        features_df.groupBy(*features_df.columns).agg(count("*").alias("copies"))
    )


def _estimate_prior(
    features_df: DataFrame, knots: np.ndarray, fold_models: np.ndarray
) -> float:
    """Estimate the fraction of positives among all unlabelled rows.

    The two ``fold_models`` are trusted-vs-unlabelled classifiers, each scoring its held-out fold.
    Only positives score above a high enough threshold, so the ratio of the unlabelled and trusted
    tail fractions gives the prior. The threshold with the lowest upper confidence bound on that
    ratio is used. Only a histogram is collected, which stays small because the margins are bounded.
    """

    def compute_margins(features: pa.Array, text_hashes: pa.Array) -> pa.Array:
        inputs = _piecewise_linear_basis(_unpack_features(features), knots)
        return pa.array((inputs * fold_models[text_hashes.to_numpy() % 2]).sum(axis=1))

    margin = arrow_udf(compute_margins, "double")("features", "order")
    histogram = (
        features_df.withColumn("bin", floor(margin / _MARGIN_BIN_WIDTH))
        .groupBy("bin")
        .agg(
            expr("sum(if(label, copies, 0))").alias("good"),
            expr("sum(if(label, 0, copies))").alias("web"),
        )
        .toArrow()
        .sort_by([("bin", "descending")])
    )
    trusted_counts, unlabelled_counts = (
        np.cumsum(histogram[name].to_numpy()) for name in ("good", "web")
    )
    trusted_tail, unlabelled_tail = (
        counts[trusted_counts > 0] / counts[-1]
        for counts in (trusted_counts, unlabelled_counts)
    )
    uncertainty = sum(
        np.sqrt(np.log(40) / (2 * counts[-1]))
        for counts in (trusted_counts, unlabelled_counts)
    )
    best_bin = np.argmin((unlabelled_tail + uncertainty) / trusted_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / trusted_tail[best_bin], *_PRIOR_RANGE)
    )


def _make_logistic_gradient(labels: np.ndarray, sample_weights: np.ndarray) -> Callable:
    return lambda margins: sample_weights * (sigmoid(margins) - labels)


def _minimize_with_adam(
    inputs: np.ndarray, gradient_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Minimise a loss using Adam with learning rate decay, given its gradient w.r.t. the margins."""
    weights, first_moment, second_moment = np.zeros((3, inputs.shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = gradient_fn(inputs @ weights) @ inputs + _REG_PARAM * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


def _compute_knots(
    trusted: np.ndarray, unlabelled: np.ndarray, unlabelled_weights: np.ndarray
) -> np.ndarray:
    """Return per-feature knots: trusted quantiles, plus outer knots spanning most unlabelled values."""
    inner = np.quantile(trusted, _KNOT_QUANTILES, axis=0)
    low, high = np.quantile(
        unlabelled,
        [0.01, 0.99],
        axis=0,
        weights=unlabelled_weights,
        method="inverted_cdf",
    )
    padding = (inner[-1] - inner[0]) / 2 + 0.05
    outer = np.minimum(low, inner[0] - padding), np.maximum(high, inner[-1] + padding)
    return np.vstack([outer[0], inner, outer[1]]).T


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept and a median-centred term per feature and knot interval."""
    low, high = knots[:, :-1], knots[:, 1:]
    median = knots[:, [knots.shape[1] // 2]]
    basis = np.clip(features[:, :, None], low, high) - np.clip(median, low, high)
    basis /= (high - low).max(axis=1, keepdims=True, initial=1e-9)
    return np.column_stack(
        [np.ones(len(features)), basis.reshape(len(features), low.size)]
    )


def _pack_features(texts: pa.Array) -> pa.Array:
    return pack_binary(
        text_features(texts).ravel(), len(FEATURES) * np.arange(len(texts) + 1)
    )


def _unpack_features(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_binary(packed, np.float32)[0].reshape(-1, len(FEATURES))
