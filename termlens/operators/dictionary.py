"""Outputs derived from ranked terms: report lines, the merged dictionary and its coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from termlens.functions.expressions import constant, let
from termlens.functions.text import format_fixed_decimals
from termlens.functions.vectors import vector_indices
from termlens.limits import can_broadcast
from termlens.operators.counters import (
    count_labels,
    explode_document_terms,
    term_frequencies,
)
from termlens.operators.partitioning import salted_join
from termlens.operators.ranking import number_rows
from termlens.storage import checkpoint


def format_category_lines(ranked: DataFrame) -> DataFrame:
    """Format one ``line`` per category: its name, then ``term:score`` (six decimals) by rank."""
    item = concat_ws(":", "term", format_fixed_decimals(col("chi2"), 6))
    items = sort_array(collect_list(struct("term_rank", item.alias("item"))))["item"]
    return ranked.groupBy("category").agg(
        concat_ws(" ", "category", items).alias("line")
    )


def format_term_line(terms: DataFrame) -> DataFrame:
    """Format a top-k table's distinct terms as one ``line``, ascending; empty if there are none."""
    return terms.agg(array_join(sort_array(collect_set("term")), " ").alias("line"))


def merged_dictionary(ranked: DataFrame) -> DataFrame:
    """Return one row per ranked term, with its category count, best category and best rank."""
    best = F.min(struct("term_rank", "category"))
    return ranked.groupBy("term").agg(
        count("*").cast("int").alias("n_categories"),
        best["category"].alias("best_category"),
        best["term_rank"].alias("best_rank"),
    )


def number_terms(terms: DataFrame) -> DataFrame:
    """Add ``term_no`` after ``term``, numbering distinct terms from 1 in code point order."""
    other_cols = [column for column in terms.columns if column != "term"]
    return number_rows(terms, ["term"], "term_no").select(
        "term", "term_no", *other_cols
    )


def compute_dictionary_coverage(
    docs: DataFrame, id_col: str, ranked: DataFrame
) -> DataFrame:
    """Count each category's documents, and how many documents the ranked terms cover.

    ``n_own`` and ``n_any`` count its documents that contain a term from its own list, or any list.
    ``n_foreign`` counts the documents of other categories that contain a term from its list.
    """
    term_lists = checkpoint(ranked.select("term", col("category").alias("listed_by")))
    if can_broadcast(term_lists.count()):
        matches = _match_term_lists_by_broadcast(docs, term_lists)
    else:
        joined = salted_join(
            explode_document_terms(docs, id_col, "category"),
            term_lists,
            ["term"],
            [id_col],
        )
        listed_by_with_rollup = explode(array("listed_by", lit(None))).alias(
            "listed_by"
        )
        matches = joined.select(id_col, "category", listed_by_with_rollup).distinct()
    same_category = col("listed_by") == col("category")
    metric_conditions = {
        "n_own": same_category,
        "n_any": col("listed_by").isNull(),
        "n_foreign": ~same_category,
    }
    coverage = matches.groupBy(coalesce("listed_by", "category").alias("credited")).agg(
        *(
            count_if(condition).alias(metric)
            for metric, condition in metric_conditions.items()
        )
    )
    coverage = coverage.withColumnRenamed("credited", "category")
    return (
        count_labels(docs)
        .join(coverage, "category", "left")
        .fillna(0, list(metric_conditions))
    )


def _match_term_lists_by_broadcast(docs: DataFrame, term_lists: DataFrame) -> DataFrame:
    """Return one row per document and matching term list, plus a null row if any list matches.

    Terms are looked up map-side in a copy of the lists, which avoids a shuffle.
    """
    by_term = term_lists.toArrow().group_by("term").aggregate([("listed_by", "list")])
    list_type = f"array<array<{dict(term_lists.dtypes)['listed_by']}>>"
    categories_by_term = constant(by_term["listed_by_list"].to_pylist(), list_type)
    matched_categories = flatten(
        transform(
            vector_indices("tf"), lambda term_index: categories_by_term[term_index]
        )
    )
    categories_with_rollup = let(
        array_distinct(matched_categories),
        lambda categories: when(
            size(categories) > 0, concat(categories, array(lit(None)))
        ),
    )
    vectorized = term_frequencies(docs, by_term["term"].to_pylist())
    return vectorized.select(
        "category", explode(categories_with_rollup).alias("listed_by")
    )
