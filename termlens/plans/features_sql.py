"""DuckDB reference SQL for the feature queries."""

from __future__ import annotations

from termlens.plans.inputs_sql import (
    MESSAGES,
    REVIEW_HASH_FRACTION,
    SPLIT_NAME,
    given,
    ml_documents,
    utc_week,
)
from termlens.plans.terms_sql import MERGED_DICTIONARY

# With z = statistic / 2, the chi-square tail is a finite sum, plus erfc(sqrt(z)) for an odd dof.
# erfc is evaluated with a power series near 0 and with a continued fraction for larger z.
_CHI2_P_VALUE = """CASE WHEN dof = 0 OR z = 0 THEN 1.0 ELSE least(1.0,
    coalesce(list_sum(list_transform(range(1, dof // 2 + 1),
        lambda k: exp((dof / 2 - k) * ln(z) - z - lgamma(dof / 2 - k + 1)))), 0)
    + CASE
        WHEN dof % 2 = 0 THEN 0
        WHEN z < 2 THEN 1 - list_sum(list_transform(range(40),
            lambda k: exp((k + 0.5) * ln(z) - z - lgamma(k + 1.5))))
        ELSE exp(-z) / sqrt(pi()) / list_reduce(range(200, 0, -1)::DOUBLE[],
            lambda rest, k: sqrt(z) + k / 2 / rest)
    END) END"""


def labels(docs: str) -> str:
    """Build SQL for each category's document count and label index."""
    return f"""
        SELECT category, count(*) AS n_docs,
            (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INTEGER AS label_idx
        FROM ({docs}) GROUP BY category
    """


def counts(docs: str, key_cols: str) -> str:
    """Build SQL for the term frequencies (``tf``) of each document, identified by ``key_cols``."""
    return f"""
        SELECT *, count(*)::INTEGER AS tf
        FROM (SELECT {key_cols}, unnest(tokens) AS term FROM ({docs})) GROUP BY ALL
    """


def _with_feature_ctes(docs: str, query: str) -> str:
    return f"""
        WITH corpus AS MATERIALIZED (
            SELECT row_number() OVER () AS doc, category, tokens FROM ({docs})
        ),
        sizes AS (SELECT category, count(*) AS in_label FROM corpus GROUP BY category),
        total AS (SELECT count(*) AS n FROM corpus),
        tfs AS MATERIALIZED ({counts("FROM corpus", "doc, category")}),
        vocabulary AS MATERIALIZED (
            SELECT term, (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INTEGER
                AS term_idx, term_count, doc_freq, ln((n + 1) / (doc_freq + 1)) AS idf
            FROM (
                SELECT term, sum(tf)::BIGINT AS term_count, count(*) AS doc_freq
                FROM tfs GROUP BY term
            ), total
            WHERE doc_freq BETWEEN 2 AND 0.95 * n QUALIFY term_idx < 50000
        ),
        present AS (
            SELECT term, category, tf, count(*) AS observed
            FROM tfs SEMI JOIN vocabulary USING (term) GROUP BY ALL
        ),
        cells AS MATERIALIZED (
            FROM present
            UNION ALL SELECT term, category, 0, in_label - coalesce(sum(observed), 0)
            FROM vocabulary CROSS JOIN sizes LEFT JOIN present USING (term, category)
            GROUP BY term, category, in_label
        ),
        expectations AS (
            SELECT term, tf, category, at_level * in_label / n AS expected
            FROM (SELECT term, tf, sum(observed) AS at_level FROM cells GROUP BY ALL), sizes, total
            WHERE at_level > 0
        ),
        statistics AS (
            SELECT term,
                printf('%.10e', fsum(pow(coalesce(observed, 0) - expected, 2) / expected))::DOUBLE
                AS statistic, statistic / 2 AS z,
                ((count(DISTINCT tf) - 1) * (count(DISTINCT category) - 1))::INTEGER AS dof
            FROM expectations LEFT JOIN cells USING (term, tf, category) GROUP BY term
        ),
        tests AS (SELECT *, {_CHI2_P_VALUE} AS p_value FROM vocabulary JOIN statistics USING (term)),
        selected AS (
            SELECT term, term_idx, (row_number() OVER (ORDER BY term_idx) - 1)::INTEGER
                AS feature_idx, idf
            FROM (FROM tests ORDER BY round(p_value * pow(2, 53)), term_idx LIMIT 2000)
        )
        {query}
    """


def vocabulary(docs: str) -> str:
    """Build SQL for the vocabulary with its term indices and IDF weights."""
    return _with_feature_ctes(docs, "FROM vocabulary")


def selected_features_sql(docs: str) -> str:
    """Build SQL that selects the top 2,000 terms by chi-square test."""
    return _with_feature_ctes(docs, "FROM selected")


def unit_vectors_sql(docs: str, key: str, features: str) -> str:
    """Build SQL for the non-zero weights of each document's unit vector over ``features``."""
    return f"""
        SELECT *, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY {key})) AS weight
        FROM ({counts(docs, key)}) JOIN ({features}) USING (term)
    """


def _labelled_vectors_sql(docs: str, key: str, training: str, also: str = "") -> str:
    return f"""
        WITH targets AS MATERIALIZED ({docs}), labels AS MATERIALIZED ({labels(training)})
        SELECT {key}, {also}
            CASE WHEN {given("category")}
                THEN coalesce(labels.label_idx, (SELECT count(*) FROM labels))::INTEGER
            END AS label_idx,
            term, feature_idx, weight
        FROM targets LEFT JOIN labels USING (category)
        LEFT JOIN ({unit_vectors_sql("FROM targets", key, selected_features_sql(training))}) USING ({key})
    """


_REVIEWS = ml_documents()
_FEED = ml_documents(MESSAGES, labelled=False)

LABEL_INDEX = labels(_REVIEWS)

REVIEW_SPLIT = (
    f"SELECT review_id, category, {SPLIT_NAME} AS split_name FROM ({_REVIEWS})"
)

TERM_VOCABULARY = vocabulary(_REVIEWS)

TFIDF_VECTORS = f"""
    SELECT review_id, term, term_idx, tf, tf * idf AS tfidf
    FROM ({counts(_REVIEWS, "review_id")}) JOIN ({TERM_VOCABULARY}) USING (term)
"""

REVIEW_KEYWORDS = f"""
    SELECT review_id, term, tfidf,
        (row_number() OVER (PARTITION BY review_id ORDER BY tfidf DESC, term))::INTEGER AS term_rank
    FROM ({TFIDF_VECTORS}) QUALIFY term_rank <= 5
"""

FEATURE_INDEPENDENCE_TEST = _with_feature_ctes(
    _REVIEWS, "SELECT term, term_idx, statistic, dof, p_value FROM tests"
)

SELECTED_FEATURES = selected_features_sql(_REVIEWS)

NORMALIZED_VECTORS = _labelled_vectors_sql(_REVIEWS, "review_id", training=_REVIEWS)

SPLIT_VECTORS = _labelled_vectors_sql(
    _REVIEWS,
    "review_id",
    training=f"FROM ({_REVIEWS}) WHERE {SPLIT_NAME} = 'train'",
    also=f"{SPLIT_NAME} AS split_name,",
)

FEED_VECTORS = _labelled_vectors_sql(_FEED, "message_id", training=_REVIEWS)

VOCABULARY_COVERAGE = _with_feature_ctes(
    _REVIEWS,
    f"""
    SELECT {utc_week("received_at")} AS week_start, count(DISTINCT message_id) AS n_messages,
        count(term) AS n_tokens, count(term) - count(doc_freq) AS n_unknown,
        count(feature_idx) AS n_selected,
        n_messages - count(DISTINCT message_id) FILTER (feature_idx >= 0) AS n_zero_vectors
    FROM (SELECT message_id, received_at, unnest(tokens || [NULL]) AS term FROM ({_FEED}))
    LEFT JOIN vocabulary USING (term) LEFT JOIN selected USING (term) GROUP BY week_start
    """,
)

SELECTION_OVERLAP = _with_feature_ctes(
    _REVIEWS,
    f"""
    SELECT term, CASE WHEN feature_idx IS NULL THEN 'report_only'
            WHEN best_rank IS NULL THEN 'selection_only' ELSE 'both' END AS found_in,
        best_rank, vocabulary.term_idx
    FROM ({MERGED_DICTIONARY}) FULL JOIN selected USING (term) LEFT JOIN vocabulary USING (term)
    """,
)

_PER_FOLD_SELECTIONS = " UNION ALL ".join(
    "({})".format(
        _with_feature_ctes(
            f"FROM all_docs WHERE floor(5 * {REVIEW_HASH_FRACTION}) <> {fold}",
            "SELECT term, feature_idx FROM vocabulary LEFT JOIN selected USING (term)",
        )
    )
    for fold in range(5)
)

SELECTION_STABILITY = f"""
    WITH all_docs AS MATERIALIZED ({_REVIEWS})
    SELECT term, count(feature_idx)::INTEGER AS n_selected, count(*)::INTEGER AS n_in_vocabulary
    FROM ({_PER_FOLD_SELECTIONS}) GROUP BY term HAVING n_selected > 0
"""

CATEGORY_SIMILARITY = f"""
    WITH names AS MATERIALIZED ({LABEL_INDEX}),
    directions AS MATERIALIZED (
        SELECT category, term,
            sum(weight) / sqrt(sum(pow(sum(weight), 2)) OVER (PARTITION BY category)) AS part
        FROM ({NORMALIZED_VECTORS}) JOIN names USING (label_idx)
        WHERE term IS NOT NULL GROUP BY category, term
    )
    SELECT a.category AS category_a, b.category AS category_b,
        count(y.term)::INTEGER AS n_shared_terms, coalesce(sum(x.part * y.part), 0) AS cosine
    FROM names AS a JOIN names AS b ON a.category < b.category
    LEFT JOIN directions AS x ON x.category = a.category
    LEFT JOIN directions AS y ON y.category = b.category AND y.term = x.term
    GROUP BY ALL
"""
