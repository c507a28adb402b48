"""DuckDB reference SQL for the ingest queries."""

from __future__ import annotations

from termlens.plans.inputs_sql import STOPWORDS, given, strip_sql

_LINES = f"""
    SELECT *, CASE WHEN json_valid(bare) THEN json_type(bare) END AS line_type
    FROM (SELECT *, {strip_sql("line")} AS bare FROM review_lines)
"""

_FIELDS = f"""
    SELECT line_id, field.key AS name, field.type AS type, field.value AS value
    FROM ({_LINES}), json_each(CASE WHEN line_type = 'OBJECT' THEN bare END) AS field
    QUALIFY row_number() OVER (PARTITION BY line_id, field.key ORDER BY field.id DESC) = 1
"""


def _parsed_records_sql(field_filter: str) -> str:
    return f"""
        SELECT * FROM ({_LINES}) LEFT JOIN (
            SELECT line_id,
                max(value ->> '$') FILTER (name = 'category') AS category,
                max(value ->> '$') FILTER (name = 'summary') AS summary,
                max(value ->> '$') FILTER (name = 'reviewText') AS review_text
            FROM ({_FIELDS}) WHERE {field_filter} GROUP BY line_id
        ) USING (line_id)
    """


STRICT_RECORDS = _parsed_records_sql("type = 'VARCHAR'")

_LENIENT_RECORDS = _parsed_records_sql("type <> 'NULL'")

STRICT_JSON_REVIEWS = f"""
    SELECT category, summary, review_text FROM ({STRICT_RECORDS}) WHERE category <> ''
"""

LENIENT_JSON_REVIEWS = f"""
    SELECT category, summary, review_text FROM ({_LENIENT_RECORDS})
    WHERE {given("category")} AND ({given("summary")} OR {given("review_text")})
"""

LABELLED_CSV_RECORDS = r"""
    WITH matched AS (
        SELECT regexp_extract(
            line, '^("(?:[^"\\]|\\.)*"|[^,]*)(?:,("(?:[^"\\]|\\.)*"|[^,]*))?', ['label', 'text']
        ) AS raw
        FROM csv_lines WHERE line <> 'label,text' AND regexp_matches(line, '[^ \t-\r]')
    ), unquoted AS (
        SELECT list_transform([raw.label, raw.text], lambda field: CASE
            WHEN starts_with(field, '"') THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g')
            ELSE field
        END) AS fields
        FROM matched
    )
    SELECT nullif(fields[1], '') AS label, nullif(fields[2], '') AS text FROM unquoted
"""

STOPWORD_SET = STOPWORDS

JSON_LINE_AUDIT = f"""
    SELECT file_name,
        CASE
            WHEN bare = '' THEN 'blank'
            WHEN line_type IS NULL THEN 'malformed'
            WHEN line_type <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(category, '') = '' THEN 'no_category'
            WHEN {strip_sql("concat(summary, review_text)")} = '' THEN 'no_text'
            ELSE 'ok'
        END AS outcome,
        count(*) AS n_lines, min(line_no) AS first_line_no
    FROM ({STRICT_RECORDS}) GROUP BY ALL
"""

JSON_FIELD_TYPES = f"""
    WITH counts AS (
        SELECT name AS field_name,
            CASE
                WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
                ELSE 'number'
            END AS json_type,
            count(*) AS n_lines
        FROM ({_FIELDS}) GROUP BY ALL
    )
    SELECT *,
        n_lines / (SELECT count(*) FROM ({_LINES}) WHERE line_type = 'OBJECT') AS share,
        count(*) FILTER (json_type <> 'null') OVER (PARTITION BY field_name) > 1 AS is_mixed
    FROM counts
"""
