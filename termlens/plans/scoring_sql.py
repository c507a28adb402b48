"""DuckDB reference SQL for the stored-model scoring queries."""

from __future__ import annotations

from termlens.plans.features_sql import unit_vectors_sql
from termlens.plans.inputs_sql import given, ml_documents


def with_scoring_ctes(source: str, key: str, query: str) -> str:
    """Prepend the ``entries``, ``margins`` and ``predictions`` CTEs for ``source`` to ``query``."""
    return f"""
        WITH docs AS MATERIALIZED ({ml_documents(source, labelled=False)}),
        entries AS MATERIALIZED (
            SELECT {key}, term, weight AS x
            FROM ({unit_vectors_sql("FROM docs", key, "FROM model_terms")})
        ),
        margins AS MATERIALIZED (
            SELECT {key}, category AS class, count(x)::INTEGER AS n_features,
                intercept + coalesce(sum(x * weight ORDER BY term), 0) AS margin
            FROM (SELECT {key} FROM docs) CROSS JOIN model_classes
            LEFT JOIN entries USING ({key}) LEFT JOIN model_weights USING (category, term)
            GROUP BY {key}, category, intercept
        ),
        predictions AS (
            SELECT docs.*, n_features, class AS prediction, margin
            FROM docs JOIN margins USING ({key})
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY margin DESC, class) = 1
        )
        {query}
    """


def _with_review_scoring_ctes(query: str) -> str:
    return with_scoring_ctes("reviews", "review_id", query)


STORED_MODEL_PREDICTIONS = _with_review_scoring_ctes(
    "SELECT review_id, n_features, prediction, margin FROM predictions"
)

PREDICTION_EXPLANATIONS = _with_review_scoring_ctes("""
    SELECT review_id, prediction, entries.term, x * weight AS contribution,
        (row_number() OVER (PARTITION BY review_id ORDER BY x * weight DESC, entries.term))::INTEGER
            AS term_rank
    FROM predictions JOIN entries USING (review_id)
    JOIN model_weights AS w ON w.category = prediction AND w.term = entries.term
    WHERE contribution > 0 QUALIFY term_rank <= 3
""")

CONFIDENT_ERRORS = _with_review_scoring_ctes("""
    SELECT p.review_id, category, prediction, round(p.margin - own.margin, 9) AS gap,
        (row_number() OVER (PARTITION BY category ORDER BY gap DESC, p.review_id))::INTEGER
            AS error_rank
    FROM predictions AS p JOIN margins AS own ON own.review_id = p.review_id AND class = category
    WHERE category <> prediction QUALIFY error_rank <= 100
""")

PRODUCT_CATEGORY_VOTES = _with_review_scoring_ctes("""
    SELECT product_id, (sum(count(*)) OVER (PARTITION BY product_id))::BIGINT AS n_votes,
        prediction, count(*) / n_votes AS vote_share
    FROM predictions WHERE n_features > 0 AND product_id IS NOT NULL
    GROUP BY product_id, prediction
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, prediction) = 1
""")

STORED_MODEL_CLASS_QUALITY = _with_review_scoring_ctes(f"""
    , ranked AS (
        SELECT class, m.margin, CASE WHEN category = class THEN 1 ELSE -1 END AS y,
            (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mean_rank
        FROM docs JOIN margins AS m USING (review_id) WHERE {given("category")}
        WINDOW by_margin AS (PARTITION BY class ORDER BY round(m.margin, 9))
    )
    SELECT category, count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = -1) AS n_negative,
        avg(greatest(0, 1 - y * margin)) FILTER (y <> 0) AS hinge_loss,
        (sum(mean_rank) FILTER (y = 1) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM model_classes LEFT JOIN ranked ON class = category GROUP BY category
""")
