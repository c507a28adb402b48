"""Feature analysis: keywords, selection stability, category similarity and term correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from termlens import limits
from termlens.features.model import FeatureModel
from termlens.features.selection import (
    NUM_FEATURES,
    build_vocabulary,
    count_occurrences,
    selected_terms,
)
from termlens.functions.expressions import constant
from termlens.functions.statistics import association
from termlens.functions.vectors import (
    top_k_entries,
    nonzero_entries,
    vector_indices,
    vector_values,
)
from termlens.learning.kernels import (
    COSINE_SCHEMA,
    PAIR_COUNT_SCHEMA,
    cosines_in_tile,
    count_pairs,
)
from termlens.operators.counters import term_frequencies, term_occurrences
from termlens.operators.partitioning import lookup_join, salt
from termlens.operators.ranking import top_k_per_group
from termlens.operators.term_scores import CELLS, is_over_represented
from termlens.profiles import VocabularyRules
from termlens.storage import checkpoint

_CENTROIDS_PER_BLOCK = 512
_CORRELATION_DECIMALS = 9


def tfidf_entries(
    docs: DataFrame, id_col: str, rules: VocabularyRules = VocabularyRules()
) -> DataFrame:
    """Fit a vocabulary and return ``tf`` and ``tfidf`` for each document's in-vocabulary terms."""
    vocabulary = build_vocabulary(count_occurrences(docs, None, rules))
    term_counts = term_occurrences(docs, id_col)
    matched = lookup_join(
        term_counts, vocabulary, ["term"], [id_col], max_lookup_rows=rules.size
    )
    weight = col("tf") * col("idf")
    return matched.select(id_col, "term", "term_idx", "tf", weight.alias("tfidf"))


def extract_keywords(
    docs: DataFrame, id_col: str, k: int = 5, rules: VocabularyRules = VocabularyRules()
) -> DataFrame:
    """Fit a vocabulary and rank each document's top ``k`` terms by TF-IDF, breaking ties by term.

    Terms are ranked within each document's vector, which avoids a corpus-sized shuffle.
    """
    vocabulary = build_vocabulary(count_occurrences(docs, None, rules)).select(
        "term", "idf"
    )
    terms, idf = (
        limits.collect_bounded(vocabulary, rules.size, "terms").sort_by("term").columns
    )
    model = FeatureModel((), tuple(terms.to_pylist()), tuple(idf.to_pylist()))
    top_entries = top_k_entries(
        vector_indices("features"), vector_values("features"), k
    )
    ranked = model.vectorize(docs, normalize=False).select(id_col, inline(top_entries))
    return model.name_features(ranked).select(
        id_col, "term", col("weight").alias("tfidf"), "term_rank"
    )


def count_known_tokens(
    docs: DataFrame, terms: Sequence[str], output_col: str
) -> DataFrame:
    """Add a column counting each document's tokens that are in ``terms``, including duplicates."""
    total = aggregate(vector_values("_tf"), lit(0.0), lambda acc, tf: acc + tf)
    with_tf = term_frequencies(docs, terms, "_tf")
    return with_tf.withColumn(output_col, total.cast("bigint")).drop("_tf")


def selection_frequencies(
    docs: DataFrame,
    runs: Sequence[Column],
    k: int = NUM_FEATURES,
    rules: VocabularyRules = VocabularyRules(),
) -> DataFrame:
    """Count the runs that select each term and the runs whose vocabulary contains it.

    Terms that are never selected are omitted.
    """
    ranked = selected_terms(
        count_occurrences(docs, "category", rules, runs), rules.size
    )
    return (
        ranked.groupBy("term")
        .agg(
            count_if(col("strength_rank") <= k).cast("int").alias("n_selected"),
            count("*").cast("int").alias("n_in_vocabulary"),
        )
        .filter(col("n_selected") > 0)
    )


def centroid_similarity(docs: DataFrame, model: FeatureModel) -> DataFrame:
    """Compute the cosine similarity and shared term count for each pair of category centroids.

    Categories are partitioned into blocks, and each pair of blocks is multiplied in its own task.
    This avoids both collecting the centroids to the driver and a self-join on term.
    """
    entry = when(col("feature_idx").isNotNull(), struct("feature_idx", "weight"))
    centroids = checkpoint(
        model.vectorize(docs)
        .select("category", inline_outer(nonzero_entries("features")))
        .groupBy("category", "feature_idx")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("category")
        .agg(collect_list(entry).alias("cells"))
        .selectExpr(
            "category AS name", "cells.feature_idx AS indices", "cells.weight AS values"
        )
    )
    max_block_size = limits.MAX_WEIGHTS // (8 * len(model.terms) + 1)
    n_blocks = (
        centroids.count() // min(max(max_block_size, 1), _CENTROIDS_PER_BLOCK) + 1
    )
    return (
        centroids.withColumn("block", salt(["name"], n_blocks))
        .withColumn("other", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("low", "high")
        .applyInArrow(cosines_in_tile, COSINE_SCHEMA)
        .toDF("category_a", "category_b", "n_shared_terms", "cosine")
    )


def correlated_features(docs: DataFrame, model: FeatureModel, k: int = 5) -> DataFrame:
    """Rank each feature's top ``k`` positively correlated features, based on term presence.

    Each task accumulates a feature co-occurrence matrix and shuffles only its non-zero entries.
    This scales to a few thousand selected terms, but not to a full vocabulary.
    """
    # Append a sentinel feature to every document to get the total document count.
    sentinel_idx = len(model.terms)
    indices = array_append(vector_indices("tf"), sentinel_idx).alias("indices")
    pair_counts = checkpoint(
        term_frequencies(docs, model.terms)
        .select(indices)
        .mapInArrow(
            lambda batches: count_pairs(sentinel_idx + 1, batches), PAIR_COUNT_SCHEMA
        )
        .groupBy("low", "high")
        .agg(F.sum("n_both").alias("a"))
    )
    doc_freq_by_idx = dict(
        pair_counts.filter("low = high").select("low", "a").collect()
    )
    doc_freq = constant(
        [doc_freq_by_idx.get(i, 0) for i in range(sentinel_idx)], "array<bigint>"
    )
    a, b, c, d = map(col, CELLS)
    denominator = sqrt(
        ((a + b).cast("double") * (c + d)) * ((a + c).cast("double") * (b + d))
    )
    terms = constant(model.terms, "array<string>")
    pairs = (
        pair_counts.filter((col("low") < col("high")) & (col("high") < sentinel_idx))
        .withColumns({"b": doc_freq[col("low")] - a, "c": doc_freq[col("high")] - a})
        .withColumn("d", doc_freq_by_idx.get(sentinel_idx, 0) - a - b - c)
        .filter(is_over_represented())
        .withColumn("correlation", least(association(*CELLS) / denominator, lit(1.0)))
        .withColumn("own", explode(array("low", "high")))
        .select(
            terms[col("own")].alias("term"),
            terms[expr("low + high - own")].alias("partner"),
            a.alias("n_both"),
            "correlation",
            F.round("correlation", _CORRELATION_DECIMALS).alias("rounded"),
        )
    )
    return top_k_per_group(
        pairs, ["term"], "rounded", "partner", k, "partner_rank"
    ).drop("rounded")
