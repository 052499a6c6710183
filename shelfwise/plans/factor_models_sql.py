"""Reference SQL (DuckDB) for the rows of the model comparison that do not depend on a fit."""

from shelfwise.plans.delivered_splits_sql import _COHORTS, _POOL, _RELEVANT
from shelfwise.plans.sql_common import per_user_metrics, summary

POPULARITY_COMPARISON_ROWS_SQL = f"""
WITH {_COHORTS}, {_POOL}, {_RELEVANT},
seen AS (SELECT DISTINCT coh.split AS lsplit, CAST(r.user_id AS INT) AS user_id, CAST(r.book_id AS INT) AS book_id
         FROM split_rows r JOIN coh ON CAST(r.user_id AS INT) = coh.user_id
          AND r.split = coh.split || '_observed'),
cand AS (SELECT coh.split AS lsplit, coh.user_id, pool.book_id, pool.rank_order AS pr FROM coh CROSS JOIN pool
         WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.lsplit = coh.split AND s.user_id = coh.user_id
                                                 AND s.book_id = pool.book_id)),
recs AS (SELECT lsplit, user_id, book_id,
                CAST(row_number() OVER (PARTITION BY lsplit, user_id ORDER BY pr) AS INT) AS rank_order
         FROM cand QUALIFY rank_order <= 100),
{per_user_metrics('lsplit,')},
pu2 AS (SELECT * FROM pu WHERE split = lsplit),
frame AS (SELECT * FROM (VALUES ('validation'), ('test')) f0(split))
SELECT 'popularity' AS model, * FROM ({summary('frame').replace('FROM pu GROUP BY ALL', 'FROM pu2 GROUP BY ALL')})
"""
