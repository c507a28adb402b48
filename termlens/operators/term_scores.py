"""Score and rank terms by how well their presence distinguishes one label from the rest."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from termlens.functions.statistics import association, chi_square_2x2
from termlens.limits import MAX_COMMON_KEYS, can_broadcast
from termlens.operators.counters import (
    LABEL_SIZE,
    add_counters,
    category_sizes,
    category_term_freq,
    corpus_size,
    count_documents,
    build_high_cardinality_counters,
    term_doc_freq,
)
from termlens.operators.documents import prepare_documents
from termlens.operators.partitioning import find_largest_keys, salted_join
from termlens.operators.ranking import top_k_per_group
from termlens.profiles import REPORT, Profile
from termlens.storage import checkpoint

TOP_TERMS = 75
CELLS = ("a", "b", "c", "d")


def contingency_cells(
    counters: DataFrame, label_col: str = "category", within: Sequence[str] = ()
) -> DataFrame:
    """Build the 2x2 contingency table for each co-occurring label and term.

    ``a`` and ``b`` count the label's documents with and without the term, ``c`` and ``d`` all other
    documents with and without it. The ``within`` columns group the counters into separate corpora.
    Counters from ``build_high_cardinality_counters`` skip the label join and most of the shuffle.
    """
    return stored_contingency_cells(checkpoint(counters), label_col, within)


def stored_contingency_cells(
    counters: DataFrame, label_col: str = "category", within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``contingency_cells`` from already materialized counters that are cheap to rescan."""
    keys = [*within, label_col]
    pairs = category_term_freq(counters).withColumnRenamed("n_docs", "a")
    if LABEL_SIZE in counters.columns and not within:
        marginals = _with_totals(pairs, checkpoint(add_counters(counters, keys=())))
        return _cells(
            marginals.filter(col(label_col).isNotNull()), pairs.drop(LABEL_SIZE).columns
        )

    sizes = category_sizes(counters).select(*keys, col("n_docs").alias("_in_label"))
    n_labels, n_docs = sizes.agg(count("*"), F.sum("_in_label")).first()

    if can_broadcast(n_labels):
        # A term has at most one row per label, so no window partition exceeds the broadcast size.
        total = (
            F.sum("_in_label").over(Window.partitionBy(*within))
            if within
            else lit(n_docs)
        )
        doc_freq = F.sum("a").over(Window.partitionBy(*within, "term"))
        sizes = sizes.withColumn("_in_all", total.cast("bigint"))
        marginals = pairs.withColumn("_with_term", doc_freq).join(
            broadcast(sizes), keys
        )
    else:
        terms = term_doc_freq(counters, within).withColumnRenamed(
            "n_docs", "_with_term"
        )
        if within:
            totals = corpus_size(category_sizes(counters), within).toDF(
                *within, "_in_all"
            )
            sizes = salted_join(sizes, totals, within, spread_by=[label_col])
        else:
            sizes = sizes.withColumn("_in_all", lit(n_docs))
        marginals = salted_join(pairs, terms, [*within, "term"], spread_by=[label_col])
        terms_per_label = pairs.groupBy(*keys).count()
        marginals = salted_join(
            marginals, sizes, keys, ["term"], key_sizes=terms_per_label
        )

    return _cells(marginals, pairs.columns)


def _with_totals(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each term's document frequency and the corpus size without shuffling most pairs.

    ``totals`` is a materialized counter table with no grouping keys. The most common terms cover
    most pairs and are broadcast. Only the other pairs are shuffled, and their terms are too rare to
    cause skew.
    """
    (n_docs,) = corpus_size(category_sizes(totals)).first()
    common = find_largest_keys(category_term_freq(totals), "n_docs", MAX_COMMON_KEYS)
    common = broadcast(common.withColumnRenamed("n_docs", "_with_term"))
    doc_freq = F.sum("a").over(Window.partitionBy("term"))
    rare = pairs.join(common, "term", "left_anti").withColumn("_with_term", doc_freq)
    return (
        pairs.join(common, "term").unionByName(rare).withColumn("_in_all", lit(n_docs))
    )


def _cells(marginals: DataFrame, columns: Sequence[str]) -> DataFrame:
    return marginals.select(
        *columns,
        expr("_in_label - a AS b"),
        expr("_with_term - a AS c"),
        expr("_in_all - _in_label - _with_term + a AS d"),
    )


def chi2_scores(cells: DataFrame) -> DataFrame:
    """Add each table's ``chi2``. It is unsigned, so under-represented terms also score high."""
    return cells.withColumn("chi2", chi_square_2x2(*CELLS))


def is_over_represented() -> Column:
    """Return a predicate matching terms that are more common within the label than outside it."""
    return association(*CELLS) > 0


def top_terms(
    scores: DataFrame, group_cols: Sequence[str], k: int = TOP_TERMS
) -> DataFrame:
    """Return each group's top ``k`` terms with their ``term_rank``, breaking ties by term order."""
    return top_k_per_group(scores, group_cols, "chi2", "term", k, "term_rank")


def rank_terms(
    counters: DataFrame,
    label_col: str = "category",
    within: Sequence[str] = (),
    k: int = TOP_TERMS,
    among: Column | None = None,
) -> DataFrame:
    """Rank each label's terms from a counter table, including their contingency cells and scores.

    ``among`` is an optional filter on the keys and cells, applied before ranking.
    """
    cells = contingency_cells(counters, label_col, within)
    if among is not None:
        cells = cells.filter(among)
    return top_terms(chi2_scores(cells), [*within, label_col], k)


def discriminative_terms(
    df: DataFrame,
    label_col: str,
    text_cols: Sequence[str],
    stopwords: Collection[str] | None,
    k: int = TOP_TERMS,
    profile: Profile = REPORT,
    many_labels: bool = False,
) -> DataFrame:
    """Find the ``k`` terms that best distinguish each label in a table of labelled text.

    Returns the label, ``term``, ``chi2`` and ``term_rank``. Set ``many_labels`` for high-cardinality
    labels, such as products, where most have few documents. This gives the same result with a much
    smaller shuffle, but scans ``df`` twice and its label column a third time.
    """

    def prepare(rows: DataFrame) -> DataFrame:
        return prepare_documents(rows, profile, stopwords, label_col, text_cols)

    if many_labels:
        counters = build_high_cardinality_counters(df, label_col, prepare)
    else:
        counters = count_documents(prepare(df), [label_col])
    return rank_terms(counters, label_col, k=k).drop(*CELLS)
