"""Language identification using prediction by partial matching (PPM).

Each language has a byte-level context tree. A text is classified as the language whose static model
compresses it to the fewest bits. Texts are first normalized to lowercase words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, row_number, when

from termlens.llm.arrays import (
    run_length_encode,
    counts_to_offsets,
    segment_sums,
    text_slices,
)
from termlens.llm.frames import map_texts, named, text_or_empty
from termlens.llm.sampling import sample_texts
from termlens.llm.words import split_lowercase_words

UNDETERMINED = "und"

_PREDICTION_TYPE = "struct<lang_pred: string, score: double, bits: double>"
_MAX_ORDER = 6
_N_SYMBOLS = 256


class ContextTree:
    """PPM model with escape method C and exclusions, precomputed from static counts.

    A context seen ``n`` times with ``d`` distinct successor bytes encodes a successor with
    probability ``count / (n + d)``, or escapes to the next lower order with ``d / (n + d)``.
    After an escape, those successors are excluded. They are a subset of the lower-order context's
    successors, so exclusion only renormalizes the rest, and that factor is included in the escape
    cost. Below order 0, the model falls back to a uniform distribution over unseen bytes.

    Each n-gram is a context and its next byte, packed into one big-endian integer.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.levels = []
        lower_order_ngrams = lower_order_probs = None
        for length in range(order + 1):
            vocab, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            ngram_counts = np.bincount(inverse, counts)
            contexts, offsets = run_length_encode(vocab >> 8)
            n_successors = np.diff(offsets)
            totals = segment_sums(ngram_counts, offsets) + n_successors
            probs = ngram_counts / np.repeat(totals, n_successors)
            if length:
                suffix_idx = np.searchsorted(
                    lower_order_ngrams, _last_bytes(vocab, length)
                )
                excluded_mass = segment_sums(lower_order_probs[suffix_idx], offsets)
            else:
                excluded_mass = n_successors / _N_SYMBOLS
            escape_probs = n_successors / totals / (1 - excluded_mass)
            level = (
                pd.Index(vocab),
                -np.log2(probs),
                pd.Index(contexts),
                -np.log2(escape_probs),
            )
            self.levels.append(level)
            lower_order_ngrams = vocab
            lower_order_probs = probs

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the number of bits needed to encode the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in reversed(range(len(self.levels))):
            vocab, symbol_bits, contexts, escape_bits = self.levels[length]
            suffixes = _last_bytes(ngrams[pending], length + 1)
            idx = vocab.get_indexer(suffixes)
            found = idx >= 0
            bits[pending[found]] += symbol_bits[idx[found]]
            pending = pending[~found]
            idx = contexts.get_indexer(suffixes[~found] >> 8)
            bits[pending[idx >= 0]] += escape_bits[idx[idx >= 0]]
        bits[pending] += np.log2(_N_SYMBOLS)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in alphabetical order."""

    trees: dict[str, ContextTree]
    order: int

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's predicted language, posterior (uniform prior) and code length."""
        ngrams, offsets = _byte_ngrams(texts, self.order)
        inverse, uniques = pd.factorize(ngrams)
        trees = self.trees.values()
        bits = np.array(
            [
                segment_sums(tree.code_lengths(uniques)[inverse], offsets)
                for tree in trees
            ]
        )
        min_bits = bits.min(axis=0)
        predicted = pa.array(list(self.trees)).take(bits.argmin(axis=0))
        posterior = 1 / np.exp2(min_bits - bits).sum(axis=0)
        return pa.StructArray.from_arrays(
            [predicted, posterior, min_bits], ["lang_pred", "score", "bits"]
        )


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    max_sample_bytes: int = 16 * 2**20,
    max_grams: int = 1_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a PPM model with contexts of up to ``order`` bytes for each language in ``docs``.

    Training samples ``max_sample_bytes`` of whole texts and keeps the ``max_grams`` most frequent
    n-grams. Both limits are shared across languages. Rows with a null language or no letters are
    ignored, and duplicate texts are counted once.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_label = pa.table(batch).group_by("label").aggregate([("text", "list")])
            for label, texts in zip(by_label["label"], by_label["text_list"]):
                for chunk in text_slices(texts.values):
                    ngrams, n = np.unique(
                        _byte_ngrams(chunk, order)[0], return_counts=True
                    )
                    labels = pa.repeat(label, len(ngrams))
                    yield pa.record_batch({"label": labels, "gram": ngrams, "n": n})

    labelled_df = docs.where(
        named(lang_col).isNotNull() & _has_letter(text_col)
    ).select(
        named(lang_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    counts_df = (
        sample_texts(labelled_df, max_sample_bytes)
        .mapInArrow(count_ngrams, "label string, gram bigint, n bigint")
        .groupBy("label", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(desc("n"), "gram"))
    top_ngrams = (
        counts_df.withColumn("rank", rank)
        .orderBy("rank", "label")
        .limit(max_grams)
        .toArrow()
    )
    by_label = (
        top_ngrams.group_by("label")
        .aggregate([("gram", "list"), ("n", "list")])
        .sort_by("label")
    )
    trees = {
        label.as_py(): ContextTree(ngrams.values.to_numpy(), n.values.to_numpy(), order)
        for label, ngrams, n in zip(
            by_label["label"], by_label["gram_list"], by_label["n_list"]
        )
    }
    return LanguageModel(trees, order)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` and the text's code length in ``bits``.

    Scores every byte of every word in one pass without a shuffle. Texts that are null or contain no
    letters get ``und``, score 0 and null bits, as do all texts if the model is empty. Ties are
    broken alphabetically by language. All rows are returned, and existing columns with the same
    names are overwritten.
    """
    prediction = lit(None).cast(_PREDICTION_TYPE)
    if model.trees:
        prediction = map_texts(
            docs.sparkSession, model.identify, text_col, _PREDICTION_TYPE
        )
    prediction = when(_has_letter(text_col), prediction)
    return docs.withColumns(
        {
            "lang_pred": coalesce(prediction["lang_pred"], lit(UNDETERMINED)),
            "score": coalesce(prediction["score"], lit(0.0)),
            "bits": prediction["bits"],
        }
    )


def _has_letter(text_col: str) -> Column:
    return text_or_empty(text_col).rlike(r"\p{L}")


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (2 ** (8 * n) - 1)


def _byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the normalized texts, and per-text offsets.

    Each word is followed by a space. A text's initial context is one space, left-padded with zeros.
    """
    words = split_lowercase_words(texts)
    delimited = words.data.copy()
    delimited[words.ends] = ord(" ")
    is_boundary = np.zeros(len(delimited) + 1, bool)
    is_boundary[words.starts] = True
    is_boundary[words.ends + 1] ^= True
    symbols = delimited[np.logical_xor.accumulate(is_boundary)[:-1]]
    offsets = counts_to_offsets(words.ends + 1 - words.starts)[words.offsets]

    padded = np.concatenate([np.full(8, ord(" "), np.uint8), symbols])
    sliding_windows = np.ndarray(len(symbols), ">i8", padded, offset=1, strides=(1,))
    ngrams = _last_bytes(sliding_windows, order + 1)
    for position in range(order):
        leading_idx = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[leading_idx] = _last_bytes(ngrams[leading_idx], position + 2)
    return ngrams, offsets
