"""Term rankings that compare two groups: categories, periods, or incorrect/correct predictions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lag,
    length,
    lit,
    sequence,
    size,
    struct,
    when,
)

from termlens.limits import can_broadcast
from termlens.operators.counters import (
    category_sizes,
    category_term_freq,
    count_documents,
)
from termlens.operators.documents import select_documents, tokenize
from termlens.operators.partitioning import lookup_join
from termlens.operators.ranking import number_rows
from termlens.operators.term_scores import (
    CELLS,
    TOP_TERMS,
    chi2_scores,
    is_over_represented,
    rank_terms,
    top_terms,
)
from termlens.profiles import REPORT
from termlens.storage import checkpoint

_SEED_TERMS_PER_RANK = 4


def with_previous_rank(ranked: DataFrame, period_col: str) -> DataFrame:
    """Add ``previous_rank``, the rank of each category and term in period ``period_col - 1``."""
    window = Window.partitionBy("category", "term").orderBy(period_col)
    is_consecutive = lag(period_col).over(window) == col(period_col) - 1
    return ranked.withColumn(
        "previous_rank", when(is_consecutive, lag("term_rank").over(window))
    )


def rank_drifted_terms(docs: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Rank each category's terms by their frequency drift between old and new documents.

    ``docs`` flags new documents with ``is_new``. Categories that lack either group are excluded.
    """
    a, b, c, d = map(col, CELLS)
    is_new = col("is_new")
    # A term found in both groups has two mirrored contingency tables; keep the new group's.
    is_candidate = (c + d > 0) & (is_new | (c == 0))
    counters = count_documents(docs, ["category", "is_new"])
    ranked_by_period = rank_terms(
        counters, "is_new", ["category"], k, among=is_candidate
    )
    group_share = a / (a + b)
    other_share = c / (c + d)
    return top_terms(ranked_by_period, ["category"], k).select(
        "category",
        "term",
        when(is_new, other_share).otherwise(group_share).alias("old_share"),
        when(is_new, group_share).otherwise(other_share).alias("new_share"),
        "chi2",
        "term_rank",
    )


def rank_misclassification_terms(
    predictions: DataFrame,
    reviews: DataFrame,
    stopwords: Collection[str],
    k: int = TOP_TERMS,
) -> DataFrame:
    """Rank the terms that are over-represented in each model's misclassified reviews.

    Predictions are pre-aggregated per review, so a frequently scored review still contributes one
    row to the join. Only the scored reviews are tokenized, once each.
    """
    is_wrong = (col("prediction") != col("label")).alias("is_wrong")
    outcomes = checkpoint(
        predictions.groupBy("review_id", "model_name", is_wrong)
        .count()
        .groupBy("review_id")
        .agg(collect_list(struct("model_name", "is_wrong", "count")).alias("verdicts"))
    )
    texts = select_documents(reviews, REPORT).select("review_id", "text")
    n_outcomes = outcomes.agg(F.sum(size("verdicts"))).first()[0] or 0
    # Both sides have one row per review, so a shuffle join needs no salting.
    lookup = broadcast(outcomes) if can_broadcast(n_outcomes) else outcomes
    scored = texts.join(lookup, "review_id")
    tokenized = tokenize(scored, REPORT, stopwords).select("tokens", inline("verdicts"))
    counters = count_documents(
        tokenized, ["model_name", "is_wrong"], weight=col("count")
    )
    is_candidate = col("is_wrong") & is_over_represented()
    ranked = rank_terms(counters, "is_wrong", ["model_name"], k, among=is_candidate)
    return ranked.select("model_name", "term", "chi2", "term_rank")


def rank_category_pair_terms(counters: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Rank the terms over-represented in each category relative to each other one (``rival``).

    Scoring every term against every rival would multiply the vocabulary by the number of
    categories. Instead, a category's top terms overall first give a lower bound on the top ``k``
    scores for each pair. A term scores highest if it never occurs in the rival, so that bound
    implies a minimum document frequency, and rarer terms can be pruned without changing the result.
    """
    counters = checkpoint(counters)
    counts = category_term_freq(counters).withColumnRenamed("n_docs", "a")
    rival_counts = counts.withColumnsRenamed({"category": "rival", "a": "c"})
    category_pairs = checkpoint(_build_category_pairs(category_sizes(counters)))
    n_own, n_rival = col("n_own"), col("n_rival")

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        cells = candidates.join(rival_counts, ["rival", "term"], "left").fillna(0, "c")
        cells = cells.withColumns({"b": n_own - col("a"), "d": n_rival - col("c")})
        return top_terms(
            chi2_scores(cells.filter(is_over_represented())), ["category", "rival"], k
        )

    seed_terms = rank_terms(
        counters, k=_SEED_TERMS_PER_RANK * k, among=is_over_represented()
    )
    ranked_seeds = rank_candidates(
        lookup_join(
            seed_terms.select(*counts.columns), category_pairs, ["category"], ["term"]
        )
    )
    kth_scores = ranked_seeds.filter(col("term_rank") == k).select(
        "category", "rival", "chi2"
    )
    min_score = coalesce("chi2", lit(0.0))
    n_total = n_own + n_rival
    min_a = floor(min_score * n_own / (n_rival + min_score * n_own / n_total))
    thresholds = checkpoint(
        category_pairs.join(kth_scores, ["category", "rival"], "left")
        .withColumn("min_a", min_a)
        .drop("chi2")
    )
    return rank_candidates(_join_on_min_count(counts, thresholds)).select(
        "category", "rival", "term", "chi2", "term_rank"
    )


def _join_on_min_count(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join each term to the category pairs where ``a >= min_a``, using a bucketed range join.

    Terms below their category's lowest threshold are filtered out first. The rest are joined only
    to thresholds in the same power-of-two bucket as ``a`` or a lower one.
    """

    def bucketize(count_col: str) -> Column:
        return length(F.bin(count_col))

    min_thresholds = checkpoint(
        thresholds.groupBy("category").agg(F.min("min_a").alias("lowest"))
    )
    candidates = lookup_join(counts, min_thresholds, ["category"], ["term"]).filter(
        "a >= lowest"
    )
    buckets = explode(sequence(bucketize("min_a"), bucketize("n_own")))
    return lookup_join(
        candidates.withColumn("band", bucketize("a")),
        thresholds.withColumn("band", buckets),
        ["category", "band"],
        ["term"],
    ).filter("a >= min_a")


def _build_category_pairs(sizes: DataFrame) -> DataFrame:
    """Return every ordered pair of distinct ``category`` and ``rival``, with document counts."""
    indexed = number_rows(sizes, ["category"], "seat")
    other_indices = array_remove(sequence(lit(1), lit(indexed.count())), col("seat"))
    categories = indexed.select(
        "category", col("n_docs").alias("n_own"), explode(other_indices).alias("seat")
    )
    rivals = indexed.withColumnsRenamed({"category": "rival", "n_docs": "n_rival"})
    return categories.join(rivals, "seat").drop("seat")
