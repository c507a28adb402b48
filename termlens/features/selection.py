"""Vocabulary, IDF and chi-square feature selection in a single pass over the text.

Spark ML would scan the corpus once each for labels, vocabulary, IDF and the test, and would order
equally frequent terms nondeterministically. This module derives all four from one histogram and
breaks ties deterministically.

Several training sets, such as cross-validation folds, can share that pass. They are called
*runs*; every table in this module has a ``run`` column, which is 0 if there is only one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    log,
    posexplode,
    rint,
    row_number,
    when,
)

from termlens import limits
from termlens.functions.expressions import constant
from termlens.functions.statistics import (
    chi_square_tail,
    repeatable_sum,
    round_significant,
)
from termlens.functions.text import is_present
from termlens.operators.counters import count_labels, term_occurrences
from termlens.operators.partitioning import lookup_join, salted_join
from termlens.operators.ranking import number_rows, top_k_per_group
from termlens.profiles import VocabularyRules
from termlens.sources.local import create_local_dataframe
from termlens.storage import checkpoint

NUM_FEATURES = 2_000

_VOCABULARY = ("run", "term", "term_idx", "term_count", "doc_freq", "idf")

# P-values are compared in steps of 2^-53, the floating-point resolution of 1 - p.
_P_VALUE_STEPS = float(2**53)

# Different contingency tables often have the same statistic. Round it so that floating-point
# error does not break those ties.
_STATISTIC_DIGITS = 11

# Spark sizes tasks by shuffle bytes. A cell takes a few bytes there but about 1 kB during the test.
_CELLS_PER_TASK = 150_000


@dataclass(frozen=True)
class TermHistogram:
    """Document counts by run, label, term and term frequency.

    Attributes:
        cells: Rows of ``run``, ``label``, ``term``, ``tf`` (at least 1) and ``n_docs``.
        n_cells: The number of rows in ``cells``.
        labels: Rows of ``run``, ``label`` and ``size`` (the label's document count).
        docs_per_run: The number of documents in each run.
        labels_per_run: The number of labels in each run.
        rules: The vocabulary size limit and document frequency thresholds.
    """

    cells: DataFrame
    n_cells: int
    labels: DataFrame
    docs_per_run: Sequence[int]
    labels_per_run: Sequence[int]
    rules: VocabularyRules

    @property
    def n_docs(self) -> Column:
        """The number of documents in a row's run."""
        return constant(self.docs_per_run, "array<bigint>")[col("run")]

    @property
    def n_labels(self) -> Column:
        """The number of labels in a row's run."""
        return constant(self.labels_per_run, "array<bigint>")[col("run")]

    def classes(self) -> list[list[str]]:
        """Collect each run's class labels, ordered by descending document count, then by name."""
        limits.check_size(max(self.labels_per_run), limits.MAX_CLASSES, "classes")
        labels_by_run: list[list[str]] = [[] for _ in self.labels_per_run]
        for row in sorted(
            self.labels.collect(), key=lambda row: (-row["size"], row["label"])
        ):
            labels_by_run[row["run"]].append(row["label"])
        return labels_by_run

    def label_index(self) -> DataFrame:
        """Index the first run's labels in ``index_labels`` order, without rescanning the text."""
        if self.labels_per_run[0] <= min(limits.MAX_BROADCAST_ROWS, limits.MAX_CLASSES):
            indexed = enumerate(self.classes()[0])
            return create_local_dataframe(
                self.labels.sparkSession, indexed, "label_idx int, label string"
            )
        label_counts = self.labels.filter("run = 0")
        indexed = number_rows(
            label_counts, [desc("size"), "label"], "label_idx", start=0
        )
        return indexed.select("label_idx", "label")


def index_labels(docs: DataFrame, label_col: str = "category") -> DataFrame:
    """Assign 0-based label indices by descending ``n_docs``, breaking ties by label."""
    label_counts = count_labels(docs, label_col)
    return number_rows(label_counts, [desc("n_docs"), label_col], "label_idx", start=0)


def with_label_idx(
    docs: DataFrame, labels: DataFrame, id_col: str, label_col: str = "category"
) -> DataFrame:
    """Add ``label_idx`` by joining a histogram's ``label_index`` table, which can be any size.

    Unseen labels map to the next unused index, and missing labels map to null.
    """
    n_labels = labels.count()
    lookup = labels.withColumnRenamed("label", label_col)
    joined = lookup_join(
        docs, lookup, [label_col], [id_col], "left", max_lookup_rows=n_labels
    )
    unseen_idx = when(is_present(col(label_col)), n_labels)
    return joined.withColumn("label_idx", coalesce("label_idx", unseen_idx))


def count_occurrences(
    docs: DataFrame,
    label_col: str | None = "category",
    rules: VocabularyRules = VocabularyRules(),
    runs: Sequence[Column] | None = None,
) -> TermHistogram:
    """Build a term histogram from tokenized documents.

    Each condition in ``runs`` selects the documents of one run. Runs may overlap: each cell is
    aggregated once, with a count per run, and then exploded into one row per run.
    ``label_col`` may be ``None`` if only a vocabulary is needed.
    """
    label = col(label_col).cast("string") if label_col else lit("")
    run_flags = {f"in_run_{run}": condition for run, condition in enumerate(runs or ())}
    occurrences = term_occurrences(
        docs.withColumns({**run_flags, "label": label}), *run_flags, "label"
    )
    by_cell = occurrences.groupBy("label", "term", "tf")
    if run_flags:
        counts = (
            by_cell.agg(array(*map(count_if, run_flags)).alias("per_run"))
            .select("label", "term", "tf", posexplode("per_run").alias("run", "n_docs"))
            .filter("n_docs > 0")
        )
    else:
        counts = by_cell.agg(count("*").alias("n_docs")).withColumn("run", lit(0))
    counts = checkpoint(counts)

    label_counts = counts.groupBy("run", "label").agg(
        expr("sum(n_docs) FILTER (WHERE term IS NULL) AS size"),
        count("term").alias("n_cells"),
    )
    collected_labels = label_counts.limit(limits.MAX_BROADCAST_ROWS + 1).toArrow()
    if limits.can_broadcast(collected_labels.num_rows):
        labels = docs.sparkSession.createDataFrame(collected_labels)
        totals = collected_labels.group_by("run").aggregate(
            [("size", "sum"), ("n_cells", "sum"), ("run", "count"), ("label", "count")]
        )
    else:
        labels = checkpoint(label_counts)
        totals = labels.groupBy("run").agg(
            *(F.sum(name).alias(f"{name}_sum") for name in ("size", "n_cells")),
            *(count(name).alias(f"{name}_count") for name in ("run", "label")),
        )
        totals = totals.toArrow()
    if totals["label_count"].to_pylist() != totals["run_count"].to_pylist():
        raise ValueError(
            f"features cannot be fitted on documents whose {label_col} is null"
        )

    def get_run_totals(column: str) -> list[int]:
        totals_by_run = dict(zip(totals["run"].to_pylist(), totals[column].to_pylist()))
        return [totals_by_run.get(run, 0) for run in range(len(run_flags) or 1)]

    return TermHistogram(
        cells=counts.filter("term IS NOT NULL"),
        n_cells=sum(get_run_totals("n_cells_sum")),
        labels=labels.drop("n_cells"),
        docs_per_run=get_run_totals("size_sum"),
        labels_per_run=get_run_totals("label_count"),
        rules=rules,
    )


def build_vocabulary(histogram: TermHistogram) -> DataFrame:
    """Build each run's vocabulary with ``term_idx``, ``term_count``, ``doc_freq`` and ``idf``.

    The most frequent terms within the document frequency bounds are kept and indexed from 0 by
    descending ``term_count``, breaking ties by term.
    """
    totals = histogram.cells.groupBy("run", "term").agg(
        expr("sum(tf * n_docs) AS term_count"), expr("sum(n_docs) AS doc_freq")
    )
    return _limit_vocabulary(totals, histogram)


def idf_weights(terms: DataFrame, n_docs: Column, min_doc_freq: int = 0) -> DataFrame:
    """Add ``idf = ln((n_docs + 1) / (doc_freq + 1))``, or 0 below ``min_doc_freq``."""
    doc_freq = col("doc_freq")
    idf = log((n_docs + 1) / (doc_freq + 1))
    return terms.withColumn("idf", when(doc_freq >= min_doc_freq, idf).otherwise(0.0))


def chi2_feature_test(histogram: TermHistogram) -> DataFrame:
    """Run Pearson's chi-square test of independence between each vocabulary term and the label.

    Every distinct TF-IDF value of a term, including 0, is a separate categorical level. Returns
    the vocabulary with ``statistic``, ``dof`` and ``p_value`` added.
    """
    terms = _limit_vocabulary(_chi2_partial_sums(histogram), histogram).withColumns(
        {
            "n_without": histogram.n_docs - col("doc_freq"),
            "n_labels": histogram.n_labels,
        }
    )
    # The residual of level 0 is the negated sum of the other levels' residuals, so its cells do
    # not need to be materialized.
    statistic = expr("levels + if(n_without = 0, 0, pooled * doc_freq / n_without)")
    dof = expr("if(idf = 0, 0, int((n_tfs - int(n_without = 0)) * (n_labels - 1)))")
    statistic = when(dof == 0, 0.0).otherwise(
        round_significant(statistic, _STATISTIC_DIGITS)
    )
    test_results = terms.select(
        *_VOCABULARY, statistic.alias("statistic"), dof.alias("dof")
    )
    return test_results.withColumn(
        "p_value", chi_square_tail(col("statistic"), col("dof"))
    )


def select_features(test_results: DataFrame, k: int = NUM_FEATURES) -> DataFrame:
    """Select each run's ``k`` terms with the smallest p-values, breaking ties by ``term_idx``.

    ``strength_rank`` is the 1-based rank in that order, and ``feature_idx`` is the 0-based index in
    vocabulary order. Each window partition holds one vocabulary, so its size is bounded.
    """
    run_window = Window.partitionBy("run")
    rank_window = run_window.orderBy(rint(col("p_value") * _P_VALUE_STEPS), "term_idx")
    return (
        test_results.withColumn("strength_rank", row_number().over(rank_window))
        .filter(col("strength_rank") <= k)
        .withColumn(
            "feature_idx", row_number().over(run_window.orderBy("term_idx")) - 1
        )
    )


def selected_terms(histogram: TermHistogram, k: int = NUM_FEATURES) -> DataFrame:
    """Build the vocabulary and select the top ``k`` terms with a chi-square test."""
    return select_features(chi2_feature_test(histogram), k)


def _chi2_partial_sums(histogram: TermHistogram) -> DataFrame:
    """Compute per-term totals and sums of ``(observed - expected) ** 2 / expected`` over labels.

    ``levels`` adds up that sum for each ``tf`` level. ``pooled`` is the sum with all documents
    containing the term treated as one level, encoded here as ``tf`` 0. An empty cell contributes
    exactly its expected count, so empty cells do not need to be materialized.
    """
    level_keys = ["run", "term", "tf"]
    can_broadcast_labels = limits.can_broadcast(sum(histogram.labels_per_run))
    if can_broadcast_labels:
        # With few labels each term has few cells, so all the steps below can share one shuffle.
        parallelism = histogram.cells.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(parallelism, math.ceil(histogram.n_cells / _CELLS_PER_TASK))
        by_term = histogram.cells.repartition(n_partitions, "run", "term")
        cells = by_term.join(broadcast(histogram.labels), ["run", "label"])
    else:
        cells = salted_join(
            histogram.cells, histogram.labels, ["run", "label"], ["term"]
        )
    cells = (
        cells.withColumn("tf", expr("explode(array(tf, 0))"))
        .groupBy(*level_keys, "label")
        .agg(expr("sum(n_docs) AS observed"), expr("max(size) AS size"))
    )
    if can_broadcast_labels:
        cells = cells.withColumn(
            "at_level", F.sum("observed").over(Window.partitionBy(*level_keys))
        )
    else:
        cells = checkpoint(cells)
        level_totals = cells.groupBy(*level_keys).agg(expr("sum(observed) AS at_level"))
        cells = salted_join(cells, level_totals, level_keys, ["label"])

    expected = col("at_level") * (col("size") / histogram.n_docs)
    residual = col("observed") - expected
    empty_cell_sum = F.sum("observed") * (
        (histogram.n_docs - F.sum("size")) / histogram.n_docs
    )
    level_stats = (
        cells.withColumn("deviation", residual * residual / expected)
        .groupBy(*level_keys)
        .agg(
            F.sum("observed").alias("n_docs"),
            (repeatable_sum("deviation") + empty_cell_sum).alias("total"),
        )
        .withColumn("own", expr("if(tf > 0, total, 0)"))
    )
    return level_stats.groupBy("run", "term").agg(
        expr("sum(tf * n_docs) AS term_count"),
        expr("max(n_docs) AS doc_freq"),
        expr("count(*) - 1 AS n_tfs"),
        repeatable_sum("own").alias("levels"),
        expr("max(if(tf = 0, total, 0)) AS pooled"),
    )


def _limit_vocabulary(terms: DataFrame, histogram: TermHistogram) -> DataFrame:
    rules = histogram.rules

    def to_doc_count(threshold: float) -> Column:
        return lit(threshold) if threshold >= 1 else threshold * histogram.n_docs

    terms = terms.filter(col("doc_freq") >= to_doc_count(rules.min_df))
    if rules.max_df is not None:
        terms = terms.filter(col("doc_freq") <= to_doc_count(rules.max_df))
    top_terms = top_k_per_group(
        terms, ["run"], "term_count", "term", rules.size, "place", histogram.n_cells
    )
    indexed = top_terms.selectExpr(
        "run", "term", "place - 1 AS term_idx", *terms.columns[2:]
    )
    return idf_weights(indexed, histogram.n_docs, rules.min_idf_df)
