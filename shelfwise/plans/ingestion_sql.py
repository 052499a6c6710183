"""Reference SQL (DuckDB) for CSV ingestion, used by tests as an independent check."""

_FIELDS = r"""
WITH b AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM interaction_lines),
c AS (SELECT *, string_split(body, ',') AS parts,
             regexp_replace(body, '^\x{FEFF}', '') AS head FROM b),
f AS (SELECT *, list_transform(parts, lambda x: CASE
                 WHEN length(trim(x, E' \t\n\r\f\v')) >= 2 AND starts_with(trim(x, E' \t\n\r\f\v'), '"')
                      AND ends_with(trim(x, E' \t\n\r\f\v'), '"')
                 THEN substr(trim(x, E' \t\n\r\f\v'), 2, length(trim(x, E' \t\n\r\f\v')) - 2)
                 ELSE trim(x, E' \t\n\r\f\v') END) AS v FROM c),
g AS (SELECT *,
        CASE WHEN regexp_matches(body, '^\s*$') THEN 'skipped'
             WHEN head = 'user_id,book_id,is_read,rating,is_reviewed' THEN 'skipped'
             WHEN len(v) = 5
              AND regexp_matches(v[1], '^[0-9]+$') AND regexp_matches(v[2], '^[0-9]+$')
              AND TRY_CAST(v[1] AS HUGEINT) BETWEEN 1 AND 2147483647
              AND TRY_CAST(v[2] AS HUGEINT) BETWEEN 1 AND 2147483647
              AND v[3] IN ('0', '1') AND v[5] IN ('0', '1')
              AND (v[4] = '' OR regexp_matches(v[4], '^-?[0-9]+(\.[0-9]+)?$'))
             THEN 'parsed' ELSE 'bad' END AS status
      FROM f)"""

PARSED_INTERACTIONS_SQL = _FIELDS + """
SELECT file_name, line_no, CAST(v[1] AS INT) AS user_id, CAST(v[2] AS INT) AS book_id, CAST(v[3] AS INT) AS is_read,
       CASE WHEN v[4] = '' THEN NULL ELSE CAST(v[4] AS FLOAT) END AS rating, CAST(v[5] AS INT) AS is_reviewed
FROM g WHERE status = 'parsed'
"""

QUARANTINE_SQL = _FIELDS + """
SELECT file_name, line_no, line FROM g WHERE status = 'bad'
"""

SKIPPED_SQL = _FIELDS + """
SELECT file_name, line_no FROM g WHERE status = 'skipped'
"""
