"""Reference SQL (DuckDB) for the interaction-log jobs, used by tests as an independent check."""

from shelfwise.plans.sql_common import VALID_RATING, clean, h, per_user_metrics, summary

CAST_INTERACTIONS_SQL = """
SELECT CAST(user_id AS INT) AS user_id, CAST(book_id AS INT) AS book_id,
       CAST(is_read AS INT) AS is_read, CAST(rating AS FLOAT) AS rating
FROM interactions WHERE user_id IS NOT NULL AND book_id IS NOT NULL
"""

CLEAN_RATINGS_SQL = f"SELECT user_id, book_id, rating, is_read FROM {clean('interactions')}"

DATASET_STATS_SQL = """
SELECT count(*) AS rows, count(DISTINCT user_id) AS distinct_users, count(DISTINCT book_id) AS distinct_books
FROM interactions
"""

QUALITY_REPORT_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE book_id IS NULL) AS null_book_id,
       count(*) FILTER (WHERE is_read IS NULL) AS null_is_read,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE updated_at IS NULL) AS null_updated_at,
       count(*) FILTER (WHERE isnan(rating)) AS nan_rating,
       count(*) FILTER (WHERE NOT isnan(rating) AND rating = 0) AS unrated,
       count(*) FILTER (WHERE NOT isnan(rating) AND rating <> 0 AND (rating < 1 OR rating > 5)) AS out_of_range,
       count(*) FILTER (WHERE NOT isnan(rating) AND rating BETWEEN 1 AND 5 AND rating <> floor(rating)) AS fractional,
       count(*) FILTER (WHERE {VALID_RATING}) AS valid_ratings,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interactions)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT user_id, book_id FROM interactions
                              WHERE user_id IS NOT NULL AND book_id IS NOT NULL
                              GROUP BY ALL HAVING count(*) > 1)) AS repeated_pairs
FROM interactions
"""

ELIGIBLE_USERS_SQL = """
SELECT CAST(user_id AS INT) AS user_id, count(*) AS read_rows
FROM interactions WHERE user_id IS NOT NULL AND is_read = 1
GROUP BY 1 HAVING count(*) >= 5
"""

_GROUPS = f"""
e AS ({ELIGIBLE_USERS_SQL}),
g AS (SELECT user_id,
             CASE WHEN {h("'split'", '42', 'user_id')} % 100 < 80 THEN 'train'
                  WHEN {h("'split'", '42', 'user_id')} % 100 < 90 THEN 'validation'
                  ELSE 'test' END AS grp
      FROM e)"""

USER_SPLIT_SQL = f"WITH {_GROUPS} SELECT user_id, grp AS split FROM g"

_HOLDOUT = f"""{_GROUPS},
p AS (SELECT DISTINCT CAST(user_id AS INT) AS user_id, CAST(book_id AS INT) AS book_id
      FROM interactions WHERE user_id IS NOT NULL AND book_id IS NOT NULL),
q AS (SELECT p.user_id, p.book_id, g.grp,
             row_number() OVER (PARTITION BY p.user_id ORDER BY {h("'holdout'", '42', 'p.user_id', 'p.book_id')}, p.book_id) AS pos,
             count(*) OVER (PARTITION BY p.user_id) AS n
      FROM p JOIN g USING (user_id) WHERE g.grp IN ('validation', 'test')),
ho AS (SELECT user_id, book_id, grp,
              CASE WHEN pos = 1 OR 10 * pos <= 7 * n THEN 'observed' ELSE 'heldout' END AS part,
              CAST(pos AS INT) AS position
       FROM q)"""

HOLDOUT_SPLIT_SQL = f"WITH {_HOLDOUT} SELECT user_id, book_id, grp AS split, part, position FROM ho"

_SPLITS = f"""{_HOLDOUT},
splits AS (
    SELECT CASE WHEN g.grp = 'train' THEN 'train' ELSE g.grp || '_' || ho.part END AS split,
           CAST(i.user_id AS INT) AS user_id, CAST(i.book_id AS INT) AS book_id,
           CAST(i.is_read AS INT) AS is_read, CAST(i.rating AS FLOAT) AS rating,
           CAST(i.is_reviewed AS INT) AS is_reviewed
    FROM interactions i
    JOIN g ON CAST(i.user_id AS INT) = g.user_id
    LEFT JOIN ho ON ho.user_id = CAST(i.user_id AS INT) AND ho.book_id = CAST(i.book_id AS INT)
    WHERE i.user_id IS NOT NULL AND i.book_id IS NOT NULL)"""

EXPERIMENT_SPLITS_SQL = f"WITH {_SPLITS} SELECT * FROM splits"

POPULARITY_MINIMUM_SLICE_SQL = f"""
WITH {_SPLITS},
pool AS (SELECT book_id, count(DISTINCT user_id) AS readers FROM splits
         WHERE split IN ('train', 'validation_observed') AND is_read = 1
         GROUP BY 1 ORDER BY readers DESC, book_id LIMIT 500),
poolr AS (SELECT *, row_number() OVER (ORDER BY readers DESC, book_id) AS pr FROM pool),
vr AS (SELECT DISTINCT user_id FROM splits WHERE split = 'validation_observed'),
seen AS (SELECT DISTINCT user_id, book_id FROM splits WHERE split = 'validation_observed'),
cand AS (SELECT vr.user_id, poolr.book_id, poolr.pr FROM vr CROSS JOIN poolr
         WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = vr.user_id AND s.book_id = poolr.book_id)),
recs AS (SELECT user_id, book_id, row_number() OVER (PARTITION BY user_id ORDER BY pr) AS rank_order FROM cand
         QUALIFY rank_order <= 100),
rel AS (SELECT 'validation' AS split, user_id, book_id
        FROM {clean("(SELECT * FROM splits WHERE split = 'validation_heldout')")}
        WHERE is_read = 1 AND rating >= 4),
{per_user_metrics()}
SELECT k, num_eval_users, mean_ap, ndcg, precision, recall
FROM ({summary("(SELECT 'validation' AS split)")})
"""

# approx_dataset_stats and approx_book_readers are estimates; tests compare
# them with the exact counts below within their error bounds.
BOOK_READERS_SQL = """
SELECT book_id, count(DISTINCT user_id) AS readers FROM interactions
WHERE is_read = 1 AND user_id IS NOT NULL AND book_id IS NOT NULL GROUP BY 1
"""
