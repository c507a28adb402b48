"""Brute-force reference implementations of the exact corpus queries in DuckDB SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Connected components. Append to a WITH RECURSIVE clause that defines symmetric ``links(a, b)``.
_ROOTS_CTE = """
reachable(a, b) AS (
    FROM links UNION SELECT r.a, l.b FROM reachable r JOIN links l ON r.b = l.a
),
roots AS (SELECT a, least(a, min(b)) AS root FROM reachable GROUP BY a)
"""

DEDUPLICATED_PASSAGES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL.format("text")} AS words FROM documents
),
placed AS (
    SELECT doc, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM docs
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM placed
),
judged AS (
    SELECT doc, place, word,
        place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc)
GROUP BY doc, doc_id
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
),
usable AS MATERIALIZED (
    FROM numbered
    WHERE vec_id IS NOT NULL AND len(list_filter(v, lambda x: isfinite(x))) = len(v)
        AND len(list_filter(v, lambda x: x != 0)) > 0
),
pairs AS (
    SELECT x.n, x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v) AND x.n != y.n
    WHERE list_cosine_similarity(x.v, y.v) >= 0.98
),
links AS (SELECT a, b FROM pairs),
{_ROOTS_CTE}
SELECT vec_id, (SELECT count(*) FROM pairs WHERE pairs.n = numbered.n) AS n_links,
    coalesce(root, vec_id) AS component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered LEFT JOIN roots ON a = vec_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3])
    )) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL.format(_ASCII_LOWER_SQL)} AS words FROM documents)
),
postings AS (SELECT doc, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM postings x JOIN postings y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
    GROUP BY x.doc, y.doc, a, b, x.size, y.size
    HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
),
{_ROOTS_CTE}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(root, doc_id) AS component_id
FROM sets LEFT JOIN roots ON a = doc_id
"""
