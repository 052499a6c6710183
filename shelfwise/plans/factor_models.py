"""Matrix-factorization experiments: fit, score, tune, refit, test and compare.

The explicit-feedback protocol:

1. prepare inputs from the delivered splits (pair sample of train, cohorts,
   cleaning) and write them once, so every later fit restarts from files;
2. for each grid point, fit on the tuning set (train sample plus validation
   observed rows), take 500 candidates per validation cohort reader, drop
   books they have rated, keep 100 and score against relevant validation
   held-out books; each finished point is written at once, so a restarted
   search skips it;
3. refit the best point on the tuning set plus test observed rows and score
   the test cohort the same way.

The grid is tiny (a few dozen rows) and is iterated on the driver; every fit
and every scoring step is a distributed job.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import als, approx_topn, candidates, evaluation, popularity, prepared, signals, splitting
from shelfwise.operators.als import AlsParams
from shelfwise.operators.exact_topn import LISTS
from shelfwise.plans.delivered_splits import prepared_inputs, write_input_reports
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table
from shelfwise.sources.writers import finished_table, input_state, write_once, write_parquet, write_report_csv

K = 100
CANDIDATES = 500
SAMPLE_READERS = 20
EXPLICIT = "explicit_als"
IMPLICIT = "implicit_als"
COMBINED = "combined_als"
SIGNALS = {IMPLICIT: signals.IMPLICIT, COMBINED: signals.COMBINED}
GRID_COLUMNS = ["grid_id", "rank", "reg_param", "max_iter"]
METRIC_COLUMNS = ["k", "num_eval_users", "mean_ap", "ndcg", "precision", "recall"]
# Grid points fitted at the same time.  Small fits leave most of the cluster
# idle, so a few run side by side; each is still a distributed job.
PARALLEL_FITS = 4
CANDIDATES_SCHEMA = "user_id int, book_id int, score float"
EXPLICIT_DEFAULT = AlsParams(rank=5, reg_param=0.1, max_iter=5)
RESULT_SCHEMA = (
    "grid_id bigint, rank int, reg_param double, max_iter int, k int, num_eval_users bigint, "
    "mean_ap double, ndcg double, precision double, recall double"
)


# ---------------------------------------------------------------- inputs


def write_prepared(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Prepared inputs written under ``work``; reused only if an earlier run finished them from the same files."""
    state = input_state(spark, f"{data_dir}/split_rows.parquet")
    columns = ["split", "user_id", "book_id", "rating", "is_read"]
    return write_once(prepared_inputs(spark, data_dir).select(columns), f"{work}/prepared/{state}")


def _part(prep: DataFrame, split: str) -> DataFrame:
    return prep.where(F.col("split") == split)


def grid_points(spark: SparkSession, data_dir: str, model: str) -> list[dict]:
    """Grid rows of ``model`` in grid_id order (a handful of rows, read to the driver)."""
    rows = read_table(spark, data_dir, "param_grid").where(F.col("model") == model).orderBy("grid_id").collect()
    return [r.asDict() for r in rows]


@dataclass(frozen=True)
class ExperimentSettings:
    """What an explicit-feedback experiment draws, lists and fits; the defaults are the standard protocol.

    ``cohort_size`` None takes all evaluation readers; ``blocks`` None sizes the factor
    blocks from the prepared rows.
    """

    sample_percent: int = splitting.SAMPLE_PERCENT
    cohort_size: int | None = splitting.COHORT_SIZE
    sample_seed: int = splitting.SAMPLE_SEED
    validation_cohort_seed: int = splitting.VALIDATION_COHORT_SEED
    test_cohort_seed: int = splitting.TEST_COHORT_SEED
    fit_seed: int = als.FIT_SEED
    k: int = K
    n_candidates: int = CANDIDATES
    blocks: int | None = None


STANDARD = ExperimentSettings()


def prepare(split_rows: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Cleaned training sample and evaluation rows of ``split_rows`` under ``settings`` (lazy)."""
    cohorts = None
    if settings.cohort_size is not None:
        cohorts = splitting.evaluation_cohorts(
            split_rows, settings.cohort_size, settings.validation_cohort_seed, settings.test_cohort_seed).select("split", "user_id")
    return prepared.prepare_inputs(split_rows, cohorts, settings.sample_percent, settings.sample_seed)


def _blocks(prep: DataFrame, settings: ExperimentSettings = STANDARD) -> int:
    return settings.blocks or als.blocks_for(prep.count())


def _params(point: dict, implicit: bool = False, seed: int = als.FIT_SEED) -> AlsParams:
    return AlsParams(
        seed=seed,
        rank=int(point["rank"]),
        reg_param=float(point["reg_param"]),
        max_iter=int(point["max_iter"]),
        alpha=point.get("alpha"),
        implicit=implicit,
    )


# ---------------------------------------------------------------- scoring


def recommend(model, readers: DataFrame, seen: DataFrame, n_candidates: int = CANDIDATES, k: int = K) -> DataFrame:
    """Top ``k`` unseen books among each reader's ``n_candidates`` best: ``user_id, book_id, score, rank_order``."""
    return als.unseen_for_users(model, readers, seen, n_candidates, k)


def score_lists(recs: DataFrame, relevant: DataFrame, split: str, k: int = K) -> dict:
    """Mean metrics of ``recs`` against ``relevant`` pairs (tagged ``split``); one small row to the driver."""
    per_user = evaluation.per_user_metrics(recs, relevant, k, group_cols=())
    frame = recs.sparkSession.createDataFrame([(split,)], "split string")
    return evaluation.summarize(per_user, frame, k).drop("split").collect()[0].asDict()


def _relevant(prep: DataFrame, heldout_split: str, tag: str) -> DataFrame:
    return evaluation.relevant_from_clean(_part(prep, heldout_split)).select(
        F.lit(tag).alias("split"), "user_id", "book_id"
    )


# ---------------------------------------------------------------- single fits


def _explicit_default(spark: SparkSession, data_dir: str, out_dir: str | None, job: str):
    prep = write_prepared(spark, data_dir, out_dir or new_work_dir(spark, job))
    return prep, als.fit_als(prepared.tuning_training_set(prep), EXPLICIT_DEFAULT, blocks=_blocks(prep))


def als_explicit_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Explicit factors (rank 5, reg 0.1, 5 rounds, seed 42) fitted on the tuning training rows."""
    return als.factor_table(_explicit_default(spark, data_dir, out_dir, "als_explicit_fit")[1])


def als_candidates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 500 best-scoring books of each validation cohort reader under the explicit model."""
    prep, model = _explicit_default(spark, data_dir, out_dir, "als_candidates")
    readers = _part(prep, splitting.VALIDATION_OBSERVED).select("user_id")
    return als.top_n_for_users(model, readers, CANDIDATES)


def approx_als_candidates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """About the 500 best books of each validation cohort reader, scoring only probed clusters."""
    prep, model = _explicit_default(spark, data_dir, out_dir, "approx_als_candidates")
    readers = _part(prep, splitting.VALIDATION_OBSERVED).select("user_id").distinct()
    users = model.userFactors.select(F.col("id").alias("user_id"), "features").join(readers, "user_id", "left_semi")
    books = model.itemFactors.select(F.col("id").alias("book_id"), "features")
    return approx_topn.approx_top_n(users, books, CANDIDATES).select(
        F.col("user_id").cast("int").alias("user_id"), F.col("book_id").cast("int").alias("book_id"), "score"
    )


def recommend_unseen_als(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each validation cohort reader's top 100 candidates not among their rated observed books."""
    prep, model = _explicit_default(spark, data_dir, out_dir, "recommend_unseen_als")
    observed = _part(prep, splitting.VALIDATION_OBSERVED)
    return recommend(model, observed.select("user_id"), observed)


def _write_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both strengths of every pair, grouped and written once: a fit reads its ratings more than once."""
    strengths = signals.pair_strengths(read_table(spark, data_dir, "split_rows"))
    return spark.read.parquet(write_parquet(strengths, new_work_dir(spark, "pair_strengths")))


def _implicit_fit(spark: SparkSession, data_dir: str, model_name: str, strengths: DataFrame):
    """The model ``model_name`` at its first grid point, fitted on written ``strengths``."""
    point = grid_points(spark, data_dir, model_name)[0]
    signal = signals.signal_of(strengths, SIGNALS[model_name])
    return als.fit_als(signal, _params(point, implicit=True), rating_col="strength", blocks=als.blocks_for(signal.count()))


def als_implicit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit factors on reading and reviewing strength, at the first implicit grid point."""
    return als.factor_table(_implicit_fit(spark, data_dir, IMPLICIT, _write_strengths(spark, data_dir)))


def als_combined_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit factors on combined strength, at the first combined grid point."""
    return als.factor_table(_implicit_fit(spark, data_dir, COMBINED, _write_strengths(spark, data_dir)))


# ---------------------------------------------------------------- tuning


def _validation_lists(prep: DataFrame, point: dict, state_dir: str, settings: ExperimentSettings, kind: str, schema: str, lists) -> DataFrame:
    """``lists(model, readers)`` for the validation readers at one grid point.

    Written to ``state_dir`` as soon as the fit finishes, under a name made from the
    prepared files, the point's parameters and the settings.  A point whose
    complete lists are already there is not fitted again.
    """
    params, blocks = _params(point, seed=settings.fit_seed), _blocks(prep, settings)
    name = repr((sorted(prep.inputFiles()), params, settings.n_candidates, settings.k, blocks))
    path = f"{state_dir}/{kind}/{hashlib.md5(name.encode()).hexdigest()}"
    found = finished_table(prep.sparkSession, path, schema)
    if found is None:
        model = als.fit_als(prepared.tuning_training_set(prep), params, blocks=blocks)
        found = write_once(lists(model, _part(prep, splitting.VALIDATION_OBSERVED).select("user_id")), path)
    return found


def validation_candidates(prep: DataFrame, point: dict, state_dir: str, settings: ExperimentSettings = STANDARD) -> DataFrame:
    """The best books of each validation reader at one grid point, seen or not: ``user_id, book_id, score``."""
    return _validation_lists(prep, point, state_dir, settings, "candidates", CANDIDATES_SCHEMA,
                             lambda model, readers: als.top_n_for_users(model, readers, settings.n_candidates))


def validation_recommendations(prep: DataFrame, point: dict, state_dir: str, settings: ExperimentSettings = STANDARD) -> DataFrame:
    """The lists that tuning measures at one grid point, without rated observed books (see ``recommend``)."""
    observed = _part(prep, splitting.VALIDATION_OBSERVED)
    return _validation_lists(prep, point, state_dir, settings, "recommendations", LISTS,
                             lambda model, readers: recommend(model, readers, observed, settings.n_candidates, settings.k))


def run_grid(
    prep: DataFrame, grid: list[dict], state_dir: str, settings: ExperimentSettings = STANDARD, parallel_fits: int = PARALLEL_FITS
) -> DataFrame:
    """Validation metrics for every grid point; returns one row per point (``RESULT_SCHEMA``) in grid order.

    Finished points are not fitted again (see ``_validation_lists``), so a stopped
    search resumes where it was, and new data or parameters start afresh.  Up to
    ``parallel_fits`` points are fitted concurrently from driver threads (each result is the
    same as when fitted alone), and their factors are released at the end.  All points are
    then scored in one pass, with the grid id as a grouping key.
    """
    spark, k = prep.sparkSession, settings.k

    def point_lists(point: dict) -> DataFrame:
        return validation_recommendations(prep, point, state_dir, settings).withColumn("grid_id", F.lit(int(point["grid_id"])).cast("bigint"))

    with als.releasing_factors(spark), ThreadPoolExecutor(max_workers=max(1, min(parallel_fits, len(grid)))) as pool:
        lists = reduce(DataFrame.unionByName, pool.map(point_lists, grid))
    relevant = _relevant(prep, splitting.VALIDATION_HELDOUT, "validation")
    per_user = evaluation.per_user_metrics(lists, relevant, k, group_cols=("grid_id",))
    params = spark.createDataFrame(
        [(int(p["grid_id"]), int(p["rank"]), float(p["reg_param"]), int(p["max_iter"])) for p in grid],
        "grid_id bigint, rank int, reg_param double, max_iter int",
    )
    frame = params.select("grid_id", F.lit("validation").alias("split"))
    scores = {r["grid_id"]: r.asDict() for r in evaluation.summarize(per_user, frame, k).collect()}
    rows = []
    for p in grid:
        score = scores[int(p["grid_id"])]
        rows.append(
            (int(p["grid_id"]), int(p["rank"]), float(p["reg_param"]), int(p["max_iter"]))
            + tuple(score[c] for c in METRIC_COLUMNS)
        )
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def best_point(results: DataFrame) -> dict:
    """Highest validation NDCG among points with evaluated readers; ties to the smaller grid_id."""
    best = (
        results.where(F.col("num_eval_users") > 0).orderBy(F.desc("ndcg"), F.asc("grid_id")).take(1)
    )
    if not best:
        raise ValueError("no grid point evaluated any validation reader")
    return best[0].asDict()


def grid_search_explicit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tune the explicit model on validation NDCG@100; writes the grid results as one CSV."""
    work = out_dir or new_work_dir(spark, "grid_search_explicit")
    prep = write_prepared(spark, data_dir, work)
    results = run_grid(prep, grid_points(spark, data_dir, EXPLICIT), f"{work}/grid_state")
    write_report_csv(results, f"{work}/validation_results_csv", order_by=["grid_id"])
    return results


# ---------------------------------------------------------------- refit and test


def refit_on_test(prep: DataFrame, best: dict, work: str, settings: ExperimentSettings = STANDARD) -> tuple[DataFrame, DataFrame]:
    """Refit the point ``best`` on the final training rows and measure it on the test readers.

    Returns the metrics row and the lists; writes both and the lists of a few readers under ``work``.
    """
    spark, k = prep.sparkSession, settings.k
    observed = _part(prep, splitting.TEST_OBSERVED)
    with als.releasing_factors(spark):
        model = als.fit_als(prepared.final_training_set(prep), _params(best, seed=settings.fit_seed), blocks=_blocks(prep, settings))
        recs = recommend(model, observed.select("user_id"), observed, settings.n_candidates, k)
        recs_path = write_parquet(recs, f"{work}/test_recommendations")
    recs = spark.read.parquet(recs_path)
    metrics = score_lists(recs, _relevant(prep, splitting.TEST_HELDOUT, "test"), "test", k)
    row = {c: best[c] for c in GRID_COLUMNS}
    row.update(metrics)
    result = spark.createDataFrame([tuple(row[c] for c in GRID_COLUMNS + METRIC_COLUMNS)], RESULT_SCHEMA)
    write_report_csv(result, f"{work}/test_metrics_csv")
    sample = candidates.lowest_reader_lists(recs, SAMPLE_READERS).select("user_id", "book_id", "score", "rank_order")
    write_report_csv(sample, f"{work}/test_sample_csv", order_by=["user_id", "rank_order"])
    return result, recs


def refit_and_test(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit the best grid point on training plus observed rows and score the test cohort.

    Writes the test metrics CSV, all test recommendations as Parquet and the
    20-reader sample CSV under the output folder.
    """
    work = out_dir or new_work_dir(spark, "refit_and_test")
    prep = write_prepared(spark, data_dir, work)
    results = run_grid(prep, grid_points(spark, data_dir, EXPLICIT), f"{work}/grid_state")
    return refit_on_test(prep, best_point(results), work)[0]


def explicit_als_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole explicit experiment; returns every validation grid row and the test row.

    Rerunning with the same ``out_dir`` after a stop reuses the prepared
    tables and every finished grid point.
    """
    work = out_dir or new_work_dir(spark, "explicit_als_experiment")
    prep = write_prepared(spark, data_dir, work)
    write_input_reports(prep, work)
    results = run_grid(prep, grid_points(spark, data_dir, EXPLICIT), f"{work}/grid_state")
    write_report_csv(results, f"{work}/validation_results_csv", order_by=["grid_id"])
    test_row, _ = refit_on_test(prep, best_point(results), work)
    stage = [F.lit("validation").alias("stage")]
    return results.select(*stage, "*").unionByName(test_row.select(F.lit("test").alias("stage"), "*"))


def _final_model(spark: SparkSession, data_dir: str, work: str):
    """The final training rows and the best grid point's model fitted to them."""
    prep = write_prepared(spark, data_dir, work)
    best = best_point(run_grid(prep, grid_points(spark, data_dir, EXPLICIT), f"{work}/grid_state"))
    final = prepared.final_training_set(prep)
    return final, als.fit_als(final, _params(best), blocks=_blocks(prep))


def _write_unseen(spark: SparkSession, cands: DataFrame, seen: DataFrame, path: str) -> DataFrame:
    recs = candidates.top_k_per_user(candidates.exclude_seen(cands, seen), K).select("user_id", "book_id", "score", "rank_order")
    return spark.read.parquet(write_parquet(recs, path))


def recommend_all_users_als(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 100 unseen books for every reader with a vector, from the best point refit on the final set.

    Written as Parquet; returns the written table.
    """
    work = out_dir or new_work_dir(spark, "recommend_all_users_als")
    with als.releasing_factors(spark):
        final, model = _final_model(spark, data_dir, work)
        recs = als.unseen_for_users(model, None, final, CANDIDATES, K)
        return spark.read.parquet(write_parquet(recs, f"{work}/all_user_recommendations"))


def recommend_all_users_approx(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``recommend_all_users_als`` for catalogs too large to score every book (see ``operators.approx_topn``).

    Also writes the reader and book vectors it used, ``user_vectors`` and ``book_vectors``, so that
    its lists can be compared with exact ones.
    """
    work = out_dir or new_work_dir(spark, "recommend_all_users_approx")
    with als.releasing_factors(spark):
        final, model = _final_model(spark, data_dir, work)
        users, books = (
            spark.read.parquet(write_parquet(factors.select(F.col("id").cast("int").alias(name), "features"), f"{work}/{kind}_vectors"))
            for factors, name, kind in ((model.userFactors, "user_id", "user"), (model.itemFactors, "book_id", "book")))
    return _write_unseen(spark, approx_topn.approx_top_n(users, books, CANDIDATES), final, f"{work}/all_user_recommendations")


def heldout_rating_error(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How closely the explicit model predicts held-out ratings: RMSE and MAE per split.

    The model is fitted to all cleaned training and observed rows.  A held-out pair is
    scored when its reader and its book occur there; every scored pair is written
    with its rating and prediction to ``scored_pairs``.
    """
    work = out_dir or new_work_dir(spark, "heldout_rating_error")
    everything = ExperimentSettings(sample_percent=100, cohort_size=None)
    prep = prepare(read_table(spark, data_dir, "split_rows"), everything)
    prep = spark.read.parquet(write_parquet(prep, f"{work}/prepared"))
    heldout = prep.where(F.col("split").isin(splitting.VALIDATION_HELDOUT, splitting.TEST_HELDOUT)).select(
        F.regexp_replace("split", "_heldout$", "").alias("split"), "user_id", "book_id", "rating")
    training = prepared.final_training_set(prep)
    scored = spark.createDataFrame([], "split string, user_id int, book_id int, rating float, prediction double")
    if not training.isEmpty():
        with als.releasing_factors(spark):
            model = als.fit_als(training, EXPLICIT_DEFAULT, blocks=_blocks(prep))
            scored = spark.read.parquet(write_parquet(als.predict_pairs(model, heldout), f"{work}/scored_pairs"))
    return evaluation.rating_error(heldout, scored)


# ---------------------------------------------------------------- comparison


def model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Popularity, explicit, implicit and combined models on shared cohorts, seen sets and truth.

    Seen books are every book of the reader's raw observed rows of that split;
    truth is the relevant held-out pairs.  Writes the table as one CSV.
    """
    work = out_dir or new_work_dir(spark, "model_comparison")
    rows = read_table(spark, data_dir, "split_rows")
    prep = write_prepared(spark, data_dir, work)
    cohorts = splitting.evaluation_cohorts(rows).select("split", "user_id")
    cohorts = spark.read.parquet(write_parquet(cohorts, f"{work}/cohorts"))
    relevant = evaluation.relevant_heldout_pairs(rows)
    observed = {
        "validation": rows.where(F.col("split") == splitting.VALIDATION_OBSERVED),
        "test": rows.where(F.col("split") == splitting.TEST_OBSERVED),
    }
    readers = {s: cohorts.where(F.col("split") == s).select("user_id") for s in observed}
    seen = {
        s: df.select(F.col("user_id").cast("int").alias("user_id"), F.col("book_id").cast("int").alias("book_id"))
        .join(F.broadcast(readers[s]), "user_id", "left_semi")
        for s, df in observed.items()
    }

    lists = []
    pool = popularity.popular_books(rows.where(F.col("split").isin(splitting.TRAIN, splitting.VALIDATION_OBSERVED)))
    for s in observed:
        pop = popularity.popularity_lists(pool, readers[s], seen[s], CANDIDATES, K)
        lists.append(pop.select(F.lit("popularity").alias("model"), F.lit(s).alias("list_split"), "user_id", "book_id", "rank_order"))

    best = best_point(run_grid(prep, grid_points(spark, data_dir, EXPLICIT), f"{work}/grid_state"))
    # Each fitted model scores the cohorts it serves in one pass; the cohort
    # tag then picks each reader's seen set.
    members = {s: cohorts.where(F.col("split").isin(*s)).select("user_id", F.col("split").alias("list_split"))
               for s in (("validation",), ("test",), ("validation", "test"))}

    def scored_by(model, *served_splits: str) -> DataFrame:
        return als.top_n_for_users(model, members[served_splits], CANDIDATES)

    strengths = _write_strengths(spark, data_dir)
    with als.releasing_factors(spark):
        final_explicit = als.fit_als(prepared.final_training_set(prep), _params(best), blocks=_blocks(prep))
        served = [
            (EXPLICIT, ("validation",), validation_candidates(prep, best, f"{work}/grid_state")),
            (EXPLICIT, ("test",), scored_by(final_explicit, "test")),
            (IMPLICIT, ("validation", "test"), scored_by(_implicit_fit(spark, data_dir, IMPLICIT, strengths), "validation", "test")),
            (COMBINED, ("validation", "test"), scored_by(_implicit_fit(spark, data_dir, COMBINED, strengths), "validation", "test")),
        ]
        all_seen = seen["validation"].withColumn("list_split", F.lit("validation")).unionByName(
            seen["test"].withColumn("list_split", F.lit("test"))
        )
        for name, splits_served, found in served:
            cands = found.join(F.broadcast(members[splits_served]), "user_id")
            unseen = cands.join(all_seen, ["list_split", "user_id", "book_id"], "left_anti")
            recs = candidates.top_k_per_user(unseen, K, group_cols=("list_split",))
            lists.append(recs.select(F.lit(name).alias("model"), "list_split", "user_id", "book_id", "rank_order"))

        all_lists = lists[0]
        for extra in lists[1:]:
            all_lists = all_lists.unionByName(extra)
        all_lists = spark.read.parquet(write_parquet(all_lists, f"{work}/comparison_lists"))
    per_user = evaluation.per_user_metrics(all_lists, relevant, K, group_cols=("model", "list_split")).where(
        F.col("split") == F.col("list_split")
    )
    frame = spark.createDataFrame(
        [(m, s) for m in ("popularity", EXPLICIT, IMPLICIT, COMBINED) for s in ("validation", "test")],
        "model string, split string",
    )
    table = evaluation.summarize(per_user.drop("list_split"), frame, K)
    table = spark.read.parquet(write_parquet(table, f"{work}/comparison"))
    write_report_csv(table, f"{work}/comparison_csv", order_by=["model", "split"])
    return table
