"""Reference SQL (DuckDB) for the candidate-list jobs, used by tests as an independent check."""

from shelfwise.plans.delivered_splits_sql import _RELEVANT
from shelfwise.plans.sql_common import per_user_metrics, summary

_FLAT = """
fl AS (SELECT user_id, model, CAST(c.book_id AS INT) AS book_id, max(c.score) AS score
       FROM (SELECT CAST(user_id AS INT) AS user_id, model, unnest(candidates) AS c FROM candidate_lists)
       WHERE c IS NOT NULL AND c.book_id IS NOT NULL AND c.score IS NOT NULL
       GROUP BY ALL)"""

FLATTEN_CANDIDATE_LISTS_SQL = f"WITH {_FLAT} SELECT * FROM fl"

_RECS = f"""{_FLAT},
seen AS (SELECT DISTINCT CAST(user_id AS INT) AS user_id, CAST(book_id AS INT) AS book_id FROM split_rows
         WHERE split IN ('validation_observed', 'test_observed')),
un AS (SELECT * FROM fl WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.user_id = fl.user_id AND seen.book_id = fl.book_id)),
recs AS (SELECT user_id, model, book_id, score,
                CAST(row_number() OVER (PARTITION BY user_id, model ORDER BY score DESC, book_id) AS INT) AS rank_order
         FROM un QUALIFY rank_order <= 100)"""

RECOMMEND_UNSEEN_FROM_CANDIDATES_SQL = f"WITH {_RECS} SELECT * FROM recs"

CANDIDATE_SHORTFALL_USERS_SQL = f"""
WITH {_RECS},
lists AS (SELECT DISTINCT CAST(user_id AS INT) AS user_id, model FROM candidate_lists),
av AS (SELECT user_id, model, count(*) AS n FROM un GROUP BY ALL)
SELECT l.user_id, l.model, CAST(coalesce(av.n, 0) AS INT) AS available
FROM lists l LEFT JOIN av USING (user_id, model) WHERE coalesce(av.n, 0) < 100
"""

EVALUATION_PAIRS_SQL = f"""
WITH {_RECS}, {_RELEVANT},
ts AS (SELECT split, user_id, list_sort(list(DISTINCT book_id)) AS true_items FROM rel GROUP BY ALL),
pl AS (SELECT model, user_id, list(book_id ORDER BY rank_order) AS pred_items FROM recs GROUP BY ALL)
SELECT pl.model, ts.split, pl.user_id, pl.pred_items, ts.true_items FROM pl JOIN ts USING (user_id)
"""

_PER_USER = f"WITH {_RECS}, {_RELEVANT}, {per_user_metrics('model,')}"

PER_USER_RANKING_METRICS_SQL = f"{_PER_USER} SELECT model, split, user_id, hits, ap, ndcg, precision, recall FROM pu"

_FRAME = "(SELECT DISTINCT model, s.split FROM candidate_lists, (VALUES ('validation'), ('test')) s(split))"

EVALUATE_CANDIDATE_LISTS_SQL = f"{_PER_USER} {summary(_FRAME, 'model,')}"

SELECT_BEST_MODEL_SQL = f"""
{_PER_USER}, ev AS ({summary(_FRAME, 'model,')}),
best AS (SELECT model, ndcg AS validation_ndcg FROM ev WHERE split = 'validation' AND num_eval_users > 0
         ORDER BY ndcg DESC, model LIMIT 1)
SELECT best.model, best.validation_ndcg, ev.k, ev.num_eval_users, ev.mean_ap, ev.ndcg, ev.precision, ev.recall
FROM best JOIN ev ON ev.model = best.model AND ev.split = 'test'
"""

RECOMMENDATION_SAMPLE_SQL = f"""
WITH {_RECS},
tu AS (SELECT DISTINCT CAST(user_id AS INT) AS user_id FROM split_rows WHERE split IN ('test_observed', 'test_heldout')),
r AS (SELECT user_id, book_id, score, rank_order FROM recs
      WHERE model = 'combined_als' AND user_id IN (SELECT user_id FROM tu)),
u AS (SELECT DISTINCT user_id FROM r ORDER BY user_id LIMIT 20)
SELECT * FROM r WHERE user_id IN (SELECT user_id FROM u) ORDER BY user_id, rank_order
"""
