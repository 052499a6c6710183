"""Reference SQL (DuckDB) for the delivered-split jobs, used by tests as an independent check."""

from shelfwise.plans.sql_common import VALID_RATING, clean, h, per_user_metrics, summary

_NAMES = "('train', 'validation_observed', 'validation_heldout', 'test_observed', 'test_heldout')"

LOAD_SPLIT_TABLES_SQL = f"""
SELECT split, CAST(user_id AS INT) AS user_id, CAST(book_id AS INT) AS book_id, CAST(is_read AS INT) AS is_read,
       CAST(rating AS FLOAT) AS rating, CAST(is_reviewed AS INT) AS is_reviewed
FROM split_rows WHERE split IN {_NAMES}
"""

SPLIT_SUMMARY_SQL = f"""
SELECT s.split, s.rows, s.users, coalesce(c.clean_rows, 0) AS clean_rows, coalesce(c.clean_users, 0) AS clean_users
FROM (SELECT split, count(*) AS rows, count(DISTINCT user_id) AS users FROM split_rows GROUP BY 1) s
LEFT JOIN (SELECT split, count(*) AS clean_rows, count(DISTINCT user_id) AS clean_users
           FROM {clean('split_rows', 'split,')} GROUP BY 1) c USING (split)
"""

SPLIT_INTEGRITY_CHECK_SQL = f"""
WITH k AS (SELECT * FROM split_rows WHERE split IN {_NAMES}),
grp AS (SELECT user_id, CASE WHEN split = 'train' THEN 'train'
                             WHEN split LIKE 'validation_%' THEN 'validation' ELSE 'test' END AS g FROM k)
SELECT 'users_in_two_groups' AS "check",
       (SELECT count(*) FROM (SELECT user_id FROM grp GROUP BY 1 HAVING count(DISTINCT g) > 1)) AS violations
UNION ALL
SELECT 'heldout_pairs_observed',
       (SELECT count(*) FROM (SELECT DISTINCT a.user_id, a.book_id FROM k a JOIN k b
                              ON a.user_id = b.user_id AND a.book_id = b.book_id
                              WHERE (a.split = 'validation_observed' AND b.split = 'validation_heldout')
                                 OR (a.split = 'test_observed' AND b.split = 'test_heldout')))
UNION ALL
SELECT 'heldout_pairs_in_train',
       (SELECT count(*) FROM (SELECT DISTINCT a.user_id, a.book_id FROM k a JOIN k b
                              ON a.user_id = b.user_id AND a.book_id = b.book_id
                              WHERE a.split IN ('validation_heldout', 'test_heldout') AND b.split = 'train'))
UNION ALL
SELECT 'unknown_split_rows', (SELECT count(*) FROM split_rows WHERE split IS NULL OR split NOT IN {_NAMES})
"""

_SAMPLE = f"""
SELECT CAST(user_id AS INT) AS user_id, CAST(book_id AS INT) AS book_id, CAST(is_read AS INT) AS is_read,
       CAST(rating AS FLOAT) AS rating, CAST(is_reviewed AS INT) AS is_reviewed
FROM split_rows
WHERE split = 'train' AND {h("'sample'", '37', 'user_id', 'book_id')} % 100 < 2
"""

TRAIN_ROW_SAMPLE_SQL = _SAMPLE

_COHORTS = f"""
cv AS (SELECT DISTINCT CAST(user_id AS INT) AS user_id, split FROM split_rows
       WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND {VALID_RATING}
         AND split IN ('validation_observed', 'test_observed')),
cr AS (SELECT CASE WHEN split = 'validation_observed' THEN 'validation' ELSE 'test' END AS split, user_id,
              row_number() OVER (PARTITION BY split ORDER BY
                  {h("'cohort'", "CASE WHEN split = 'validation_observed' THEN 37 ELSE 38 END", 'user_id')}, user_id) AS position
       FROM cv),
coh AS (SELECT split, user_id, CAST(position AS INT) AS position FROM cr WHERE position <= 5000)"""

EVALUATION_COHORTS_SQL = f"WITH {_COHORTS} SELECT * FROM coh"

_PREPARED = f"""{_COHORTS},
smp AS (SELECT 'train' AS split, * FROM ({_SAMPLE})),
ev AS (SELECT r.split, r.user_id, r.book_id, r.is_read, r.rating FROM split_rows r
       JOIN coh ON CAST(r.user_id AS INT) = coh.user_id
               AND coh.split = CASE WHEN r.split LIKE 'validation_%' THEN 'validation' ELSE 'test' END
       WHERE r.split IN ('validation_observed', 'validation_heldout', 'test_observed', 'test_heldout')),
un AS (SELECT split, user_id, book_id, is_read, rating FROM smp UNION ALL SELECT * FROM ev),
prep AS (SELECT split, user_id, book_id, rating, is_read FROM {clean('un', 'split,')})"""

PREPARE_EXPERIMENT_INPUTS_SQL = f"WITH {_PREPARED} SELECT * FROM prep"

OBSERVED_HELDOUT_OVERLAP_SQL = f"""
WITH {_PREPARED},
t AS (SELECT regexp_replace(split, '_(observed|heldout)$', '') AS grp, user_id,
             max(split LIKE '%_observed') AS o, max(split LIKE '%_heldout') AS h
      FROM prep WHERE split <> 'train' GROUP BY ALL)
SELECT f.split, count(*) FILTER (WHERE o) AS observed_users, count(*) FILTER (WHERE h) AS heldout_users,
       count(*) FILTER (WHERE o AND h) AS overlap_users
FROM (VALUES ('validation'), ('test')) f(split) LEFT JOIN t ON t.grp = f.split
GROUP BY f.split
"""

TUNING_TRAINING_SET_SQL = f"""
WITH {_PREPARED}
SELECT split AS source, user_id, book_id, rating, is_read FROM prep WHERE split IN ('train', 'validation_observed')
"""

FINAL_TRAINING_SET_SQL = f"""
WITH {_PREPARED}
SELECT split AS source, user_id, book_id, rating, is_read FROM prep
WHERE split IN ('train', 'validation_observed', 'test_observed')
"""

_RELEVANT = f"""
rel AS (SELECT split, user_id, book_id
        FROM {clean("(SELECT * REPLACE (replace(split, '_heldout', '') AS split) FROM split_rows WHERE split IN ('validation_heldout', 'test_heldout'))", 'split,')}
        WHERE is_read = 1 AND rating >= 4)"""

RELEVANT_HELDOUT_PAIRS_SQL = f"WITH {_RELEVANT} SELECT * FROM rel"

RELEVANCE_TRUTH_SETS_SQL = f"WITH {_RELEVANT} SELECT split, user_id, list_sort(list(DISTINCT book_id)) AS true_items FROM rel GROUP BY ALL"

_PAIR_MAXIMA = f"""
SELECT CAST(user_id AS INT) AS user_id, CAST(book_id AS INT) AS book_id,
       coalesce(max(is_read), 0) AS rd, coalesce(max(is_reviewed), 0) AS rv,
       coalesce(max(rating) FILTER (WHERE {VALID_RATING}), 0) AS rt
FROM split_rows
WHERE split IN ('train', 'validation_observed', 'test_observed') AND user_id IS NOT NULL AND book_id IS NOT NULL
GROUP BY 1, 2
"""

IMPLICIT_SIGNAL_SQL = f"""
SELECT user_id, book_id, CAST(rd + rv AS FLOAT) AS strength FROM ({_PAIR_MAXIMA}) WHERE rd + rv > 0
"""

COMBINED_SIGNAL_SQL = f"""
SELECT user_id, book_id, CAST(rd + rv + rt / 5.0 AS FLOAT) AS strength FROM ({_PAIR_MAXIMA}) WHERE rd + rv + rt / 5.0 > 0
"""

_POOL = """
pool AS (SELECT * FROM (
    SELECT book_id, readers, CAST(row_number() OVER (ORDER BY readers DESC, book_id) AS INT) AS rank_order
    FROM (SELECT CAST(book_id AS INT) AS book_id, count(DISTINCT user_id) AS readers FROM split_rows
          WHERE split IN ('train', 'validation_observed') AND is_read = 1
            AND user_id IS NOT NULL AND book_id IS NOT NULL GROUP BY 1))
    WHERE rank_order <= 500)"""

POPULAR_BOOKS_SQL = f"WITH {_POOL} SELECT * FROM pool"

_BASELINE = f"""{_POOL},
seen AS (SELECT DISTINCT CAST(user_id AS INT) AS user_id, CAST(book_id AS INT) AS book_id FROM split_rows
         WHERE split IN ('validation_observed', 'test_observed')),
rd AS (SELECT DISTINCT user_id FROM seen),
cand AS (SELECT rd.user_id, pool.book_id, pool.readers, pool.rank_order AS pr FROM rd CROSS JOIN pool
         WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = rd.user_id AND s.book_id = pool.book_id)),
recs AS (SELECT user_id, book_id, CAST(readers AS DOUBLE) AS score,
                CAST(row_number() OVER (PARTITION BY user_id ORDER BY pr) AS INT) AS rank_order
         FROM cand QUALIFY rank_order <= 100)"""

POPULARITY_BASELINE_SQL = f"WITH {_BASELINE} SELECT * FROM recs"

POPULARITY_EVALUATION_SQL = f"""
WITH {_BASELINE}, {_RELEVANT}, {per_user_metrics()}
{summary("(SELECT * FROM (VALUES ('validation'), ('test')) f0(split))")}
"""

PREPARED_SPLIT_SUMMARY_SQL = f"""
WITH {_PREPARED}
SELECT s.split, count(p.user_id) AS rows, count(DISTINCT p.user_id) AS users
FROM (VALUES ('train'), ('validation_observed'), ('validation_heldout'), ('test_observed'), ('test_heldout')) s(split)
LEFT JOIN prep p USING (split)
GROUP BY s.split
"""

EVALUATION_COHORT_REPORT_SQL = f"""
WITH {_COHORTS}, {_RELEVANT}
SELECT f.split,
       (SELECT count(DISTINCT user_id) FROM split_rows r WHERE r.split = f.split || '_observed') AS observed_users,
       (SELECT count(*) FROM cr WHERE cr.split = f.split) AS pool_users,
       (SELECT count(*) FROM coh WHERE coh.split = f.split) AS cohort_users,
       (SELECT count(DISTINCT rel.user_id) FROM rel JOIN coh USING (split, user_id) WHERE rel.split = f.split) AS evaluable_users
FROM (VALUES ('validation'), ('test')) f(split)
"""

RECALL_CEILING_BY_MODEL_SQL = f"""
WITH {_PREPARED}, {_RELEVANT}, {_POOL},
frame AS (SELECT model, split FROM (VALUES ('popularity'), ('explicit_als'), ('implicit_als'), ('combined_als')) m(model),
                                   (VALUES ('validation'), ('test')) s(split)),
trained AS (
    SELECT 'explicit_als' AS model, 'validation' AS split, user_id, book_id FROM prep WHERE split IN ('train', 'validation_observed')
    UNION ALL SELECT 'explicit_als', 'test', user_id, book_id FROM prep WHERE split IN ('train', 'validation_observed', 'test_observed')
    UNION ALL SELECT 'implicit_als', s, user_id, book_id FROM ({IMPLICIT_SIGNAL_SQL}), (VALUES ('validation'), ('test')) t(s)
    UNION ALL SELECT 'combined_als', s, user_id, book_id FROM ({COMBINED_SIGNAL_SQL}), (VALUES ('validation'), ('test')) t(s)),
pairs AS (
    SELECT f.model, rel.split, rel.user_id,
           NOT EXISTS (SELECT 1 FROM split_rows r WHERE r.split = rel.split || '_observed' AND r.user_id = rel.user_id AND r.book_id = rel.book_id)
           AND CASE WHEN f.model = 'popularity' THEN rel.book_id IN (SELECT book_id FROM pool)
                    ELSE EXISTS (SELECT 1 FROM trained t WHERE t.model = f.model AND t.split = f.split AND t.user_id = rel.user_id)
                     AND EXISTS (SELECT 1 FROM trained t WHERE t.model = f.model AND t.split = f.split AND t.book_id = rel.book_id) END AS reachable
    FROM frame f JOIN rel USING (split) JOIN coh USING (split, user_id)),
readers AS (SELECT model, split, user_id, count(*) AS n, count(*) FILTER (WHERE reachable) AS r FROM pairs GROUP BY ALL)
SELECT model, split, count(user_id) AS readers, CAST(coalesce(sum(n), 0) AS BIGINT) AS relevant_pairs,
       CAST(coalesce(sum(r), 0) AS BIGINT) AS reachable_pairs, coalesce(avg(least(100, r) / n), 0) AS recall_ceiling
FROM frame LEFT JOIN readers USING (model, split) GROUP BY ALL
"""
