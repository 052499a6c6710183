"""Shared fragments of the DuckDB reference SQL that tests compare jobs against.

The reference SQL restates each job's definition in the most direct way --
window functions, correlated filters and even cross joins over small test
tables -- so that an independent engine checks the Spark plans.  Tables are
the DuckDB views named after the data files (``interactions``, ``split_rows``,
``candidate_lists``, ``param_grid``, ``interaction_lines``).
"""

from __future__ import annotations


def h(*parts: str) -> str:
    """The portable hash over SQL fragments (string literals must be quoted)."""
    return f"CAST(concat('0x', substr(md5(concat_ws(':', {', '.join(parts)})), 1, 8)) AS BIGINT)"


VALID_RATING = "rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5"


def clean(source: str, keys: str = "") -> str:
    """Cleaned ratings of relation ``source``; ``keys`` is a comma-terminated list of extra grouping columns."""
    part = f"{keys} user_id, book_id"
    return f"""(
    SELECT {keys} user_id, book_id, rating, max(is_read) AS is_read
    FROM (SELECT *, max(rating) OVER (PARTITION BY {part}) AS top
          FROM (SELECT {keys} CAST(user_id AS INT) AS user_id, CAST(book_id AS INT) AS book_id,
                       CAST(is_read AS INT) AS is_read, CAST(rating AS FLOAT) AS rating
                FROM {source}
                WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND {VALID_RATING}))
    WHERE rating = top
    GROUP BY ALL
)"""


def per_user_metrics(group: str = "", k: int = 100) -> str:
    """CTEs ending in ``pu`` from ``recs(group..., user_id, book_id, rank_order)`` and ``rel(split, user_id, book_id)``.

    ``group`` is a comma-terminated list of grouping columns or empty.
    """
    using = f"{group} split, user_id"
    return f"""
lu AS (SELECT DISTINCT {group} user_id FROM recs WHERE rank_order <= {k}),
ts AS (SELECT split, user_id, count(DISTINCT book_id) AS t FROM rel GROUP BY ALL),
hits AS (SELECT {', '.join('recs.' + c.strip() for c in group.split(',') if c.strip())}{',' if group.strip() else ''}
                r.split, recs.user_id, recs.rank_order
         FROM recs JOIN (SELECT DISTINCT split, user_id, book_id FROM rel) r
           ON recs.user_id = r.user_id AND recs.book_id = r.book_id
         WHERE recs.rank_order <= {k}),
hr AS (SELECT *, row_number() OVER (PARTITION BY {using} ORDER BY rank_order) AS j FROM hits),
hs AS (SELECT {using}, count(*) AS h, sum(1 / log2(rank_order + 1)) AS dcg, sum(j / rank_order) AS aps
       FROM hr GROUP BY ALL),
pu AS (SELECT {group} ts.split, lu.user_id,
              CAST(coalesce(h, 0) AS INT) AS hits,
              coalesce(aps, 0) / t AS ap,
              coalesce(dcg, 0) / list_sum(list_transform(range(1, least({k}, t) + 1), lambda i: 1 / log2(i + 1))) AS ndcg,
              coalesce(h, 0) / {k} AS precision,
              coalesce(h, 0) / t AS recall
       FROM lu JOIN ts USING (user_id) LEFT JOIN hs USING ({using}))"""


def summary(group_frame: str, group: str = "", k: int = 100) -> str:
    """Plain means of ``pu`` per row of ``group_frame`` (columns ``group..., split``), zeros when empty."""
    using = f"{group} split"
    return f"""
SELECT {', '.join('f.' + c.strip() for c in using.split(',') if c.strip())}, CAST({k} AS INT) AS k,
       CAST(coalesce(m.n, 0) AS BIGINT) AS num_eval_users,
       coalesce(m.mean_ap, 0) AS mean_ap, coalesce(m.ndcg, 0) AS ndcg,
       coalesce(m.precision, 0) AS precision, coalesce(m.recall, 0) AS recall
FROM {group_frame} f LEFT JOIN (
    SELECT {using}, count(*) AS n, avg(ap) AS mean_ap, avg(ndcg) AS ndcg, avg(precision) AS precision, avg(recall) AS recall
    FROM pu GROUP BY ALL) m USING ({using})"""
