"""Runnable reports over a data folder: each takes (spark, data_dir).

``data_dir`` holds the stored tables (``train_posts``, ``predict_posts``,
``post_lines``, ``submission_lines``) as Parquet. Every function reads the
tables it needs, runs one job of the package on them and returns the result
as a DataFrame. Jobs that also write files keep them in a lasting folder for
the job and data folder under the session's shared folder
(``spark.checkpoint.dir``): a rerun replaces its outputs, updates its stored
table or resumes its stream there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postcast.columns import (
    CONTENT,
    DEFAULT_BLEND_WEIGHT,
    DEFAULT_CUTOFF,
    LABELLED_SCHEMA,
    MEAN_MODEL,
    MID,
    PREDICTIONS,
    QUANTILE_MODEL,
    TARGETS,
    TIME,
    UID,
    UNLABELLED_SCHEMA,
)
from postcast.functions.metric import engagement_weight, passes, total_interactions
from postcast.operators import audit, drift, features, profiles, submissions, text_model
from postcast.operators.baselines import (
    as_count_columns,
    attach_statistics,
    quantile_prediction_columns,
    with_blend,
    with_mean_prediction,
    with_quantile_prediction,
)
from postcast.operators.best_triple import BEST_TRIPLE_MODEL, with_best_triple
from postcast.operators.comparison import compare_models as compare
from postcast.operators.corrections import merge_versions
from postcast.operators.folds import check_folds, fit_fold, fold_counts, validation_fold
from postcast.operators.folds import recent_history as recent_slice
from postcast.operators.folds import time_split as split_folds
from postcast.operators.loading import load_labelled as load_labelled_posts
from postcast.operators.loading import load_unlabelled as load_unlabelled_posts
from postcast.operators.profiles import user_profile as profile_of
from postcast.operators.profiles import user_quantiles
from postcast.operators.sampling import author_sample as sample_authors
from postcast.operators.scoring import candidate_columns, candidate_rows, score, with_precision
from postcast.operators.scoring import leaderboard as board_of
from postcast.operators.scoring import select_model as select_of
from postcast.operators.signals import text_signal_lift as lift_of_signals
from postcast.plans import grids, refresh, text_forecast
from postcast.plans.forecast import author_predictions, export_forecast, final_predictions, forecast_with_delivery, run_forecast
from postcast.plans.ingest import CURATED_COLUMNS, ingest
from postcast.session import job_folder, shared_dir, stored
from postcast.sources import delivery, tsv
from postcast.sources.tables import (
    DELIVERY_TABLE,
    LABELLED_TABLE,
    SUBMISSION_TABLE,
    UNLABELLED_TABLE,
    first_rows,
    read_in_stored_order,
    read_table,
    table_path,
)
from postcast.sources.tsv import submission_lines
from postcast.streaming import jobs as streams

TRUTH = (UID, MID, TIME, *TARGETS)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labelled_posts(read_table(spark, data_dir, LABELLED_TABLE))


def unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_unlabelled_posts(read_table(spark, data_dir, UNLABELLED_TABLE))


def _folds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    posts = labelled(spark, data_dir)
    return posts, fit_fold(posts), validation_fold(posts)


# Loading and folds ---------------------------------------------------------

def load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed labelled posts with cleaned content and calendar columns."""
    return labelled(spark, data_dir)


def load_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed unlabelled posts with cleaned content and calendar columns."""
    return unlabelled(spark, data_dir)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled post with its fold ('fit' before the cutoff, else 'validation')."""
    return split_folds(labelled(spark, data_dir)).select(UID, MID, TIME, "fold")


def fold_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the fit, validation and prediction sets; fails on an empty fold."""
    sizes = fold_counts(labelled(spark, data_dir)).first()
    check_folds(sizes["fit_rows"], sizes["validation_rows"])
    predict_rows = read_table(spark, data_dir, UNLABELLED_TABLE).count()
    return spark.createDataFrame(
        [(sizes["fit_rows"], sizes["validation_rows"], predict_rows)],
        "fit_rows bigint, validation_rows bigint, predict_rows bigint",
    )


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit-fold rows no older than 30 days before the fold's latest time."""
    _, fit, _ = _folds(spark, data_dir)
    return recent_slice(fit).select(UID, MID, TIME, *TARGETS, "anchor")


# Profiles and quantiles ----------------------------------------------------

def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author statistics over the fit fold."""
    _, fit, _ = _folds(spark, data_dir)
    return profile_of(fit)


def user_recent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author exact 0.58 quantiles over the recent slice of the fit fold."""
    _, fit, _ = _folds(spark, data_dir)
    return user_quantiles(recent_slice(fit), 0.58)


# Baselines -----------------------------------------------------------------

def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation posts predicted by their author's rounded fit-fold means."""
    _, fit, validation = _folds(spark, data_dir)
    return as_count_columns(with_mean_prediction(validation.select(UID, MID), fit))


def recent_quantile_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation posts predicted by their author's rounded recent 0.58 quantiles."""
    _, fit, validation = _folds(spark, data_dir)
    return as_count_columns(with_quantile_prediction(validation.select(UID, MID), fit, scales=None))


def scaled_quantile_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent-quantile predictions calibrated by 1.1, 0.8 and 1.0."""
    _, fit, validation = _folds(spark, data_dir)
    return as_count_columns(with_quantile_prediction(validation.select(UID, MID), fit))


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.65 of the mean baseline plus 0.35 of the scaled quantile baseline, rounded."""
    _, fit, validation = _folds(spark, data_dir)
    rows = candidate_columns(validation.select(UID, MID), fit)
    return as_count_columns(with_blend(rows, "m_", "q_", DEFAULT_BLEND_WEIGHT))


def final_mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """August predictions of the mean candidate (fit-fold history)."""
    return final_predictions(MEAN_MODEL, unlabelled(spark, data_dir), labelled(spark, data_dir))


def final_quantile_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """August predictions of the scaled quantile candidate (all labelled history)."""
    return final_predictions(QUANTILE_MODEL, unlabelled(spark, data_dir), labelled(spark, data_dir))


# Scoring -------------------------------------------------------------------

def engagement_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled post: total interactions and the capped weight."""
    counts = [F.col(t) for t in TARGETS]
    return read_table(spark, data_dir, LABELLED_TABLE).select(
        UID, MID, total_interactions(counts).alias("total_interactions"), engagement_weight(counts).alias("weight")
    )


def _mean_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit, validation = _folds(spark, data_dir)
    return with_mean_prediction(validation.select(*TRUTH), fit)


def post_precision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation post: the mean baseline's precision and whether it passes."""
    rows = with_precision(_mean_scored(spark, data_dir))
    return rows.select(UID, MID, "precision", passes(F.col("precision")).alias("passed"))


def score_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted hit rate of the mean baseline on the validation fold."""
    return score(_mean_scored(spark, data_dir), "indicator")


def score_math_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed weighted score of the mean baseline on the validation fold."""
    return score(_mean_scored(spark, data_dir), "math_sign")


def score_signed_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator score with signed instead of absolute deviations."""
    return score(_mean_scored(spark, data_dir), "indicator", absolute=False)


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit, validation = _folds(spark, data_dir)
    return candidate_rows(validation, fit)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both scores and pass counts of each history candidate."""
    return board_of(_candidates(spark, data_dir)).select(
        "model", "position", "indicator_precision", "math_sign_precision", "passed_posts", "total_posts"
    )


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning candidate and its two scores."""
    return select_of(board_of(_candidates(spark, data_dir)))


def candidate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation post and candidate: prediction, precision and weight."""
    rows = _candidates(spark, data_dir)
    return rows.select(
        UID, MID, "model", *[F.col(p).alias(t) for p, t in zip(PREDICTIONS, TARGETS)], "precision", "weight"
    )


def tie_weight_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight sitting exactly on the pass threshold, per candidate."""
    return audit.tie_weight_share(_candidates(spark, data_dir))


def score_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate and author: posts, passes, weight and weighted hit rate."""
    return audit.score_by_user(_candidates(spark, data_dir))


def score_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate and validation date: posts, passes, weight and hit rate."""
    return audit.score_by_calendar(_candidates(spark, data_dir))


def deviation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate and target: mean absolute and signed deviations."""
    return audit.deviation_breakdown(_candidates(spark, data_dir))


def cold_start_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation posts whose author has no fit-fold post."""
    _, fit, validation = _folds(spark, data_dir)
    return audit.cold_start_posts(validation, fit)


# The forecast --------------------------------------------------------------

def _forecast(spark: SparkSession, data_dir: str, job: str):
    result = run_forecast(labelled(spark, data_dir), unlabelled(spark, data_dir))
    report = export_forecast(spark, result, job_folder(spark, job, data_dir))
    return result, report


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a history candidate on the holdout and predict every unlabelled row.

    Also writes the submission lines and the JSON report.
    """
    result, _ = _forecast(spark, data_dir, "forecast")
    return result.predictions


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row run report of the forecast."""
    _, report = _forecast(spark, data_dir, "validation_report")
    return report


def submission_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast as submission lines (uid, mid, 'f,c,l')."""
    result, _ = _forecast(spark, data_dir, "submission_export")
    return submission_lines(result.predictions)


def delivery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast with a late delivery in the history, and which rows it changes.

    The delivery is taken into the curated posts table first, bad records into its
    quarantine; submission lines and the report are written anew.
    """
    folder = job_folder(spark, "delivery_forecast", data_dir)
    delivered = ingest(spark, _lines(spark, data_dir), f"{folder}/posts", f"{folder}/quarantine").posts
    result = forecast_with_delivery(labelled(spark, data_dir), delivered, unlabelled(spark, data_dir))
    export_forecast(spark, result, folder)
    return result.predictions


def best_triple_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and final predictions of the best past triple per author.

    Its validation scores are written beside those of the other candidates.
    """
    posts, fit, validation = _folds(spark, data_dir)
    held_out = stored(with_best_triple(validation.select(*TRUTH), fit), "best_triple")
    final = with_best_triple(unlabelled(spark, data_dir).select(UID, MID), posts)
    scored = with_precision(held_out).withColumns({"model": F.lit(BEST_TRIPLE_MODEL), "position": F.lit(3)})
    board = board_of(candidate_rows(validation, fit)).unionByName(board_of(scored))
    board.coalesce(1).write.mode("overwrite").json(f"{job_folder(spark, 'best_triple_baseline', data_dir)}/leaderboard")
    both = as_count_columns(held_out.withColumn("set", F.lit("validation")), ("set", UID, MID))
    return both.union(as_count_columns(final.withColumn("set", F.lit("unlabelled")), ("set", UID, MID)))


# Features --------------------------------------------------------------------

def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve text features of every labelled post."""
    return features.text_features(labelled(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar columns of every distinct posting time, labelled or not."""
    times = labelled(spark, data_dir).select(TIME).unionByName(unlabelled(spark, data_dir).select(TIME))
    return features.calendar_features(times)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 float features of each validation post (profile over the fit fold)."""
    _, fit, validation = _folds(spark, data_dir)
    return features.feature_table(validation, fit)


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character 2- and 3-grams of each distinct labelled text."""
    return features.char_ngram_table(labelled(spark, data_dir))


def hashed_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length hashed n-gram vectors of each distinct labelled text."""
    return features.hashed_text_vectors(labelled(spark, data_dir))


def hashed_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct n-grams of all texts share each hash bucket."""
    texts = labelled(spark, data_dir).select(CONTENT).union(unlabelled(spark, data_dir).select(CONTENT))
    return features.hashed_bucket_collisions(texts)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature moves from the fit fold to the holdout and to the unlabelled posts."""
    _, fit, validation = _folds(spark, data_dir)
    return drift.feature_drift(fit, {"validation": validation, "unlabelled": unlabelled(spark, data_dir)})


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse design vectors of the validation posts."""
    _, fit, validation = _folds(spark, data_dir)
    return features.design_vectors(features.feature_table(validation, fit, (CONTENT,)))


def text_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit-fold design vectors with log targets and engagement weights."""
    _, fit, _ = _folds(spark, data_dir)
    return text_model.training_set(fit)


# Deliveries ------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DELIVERY_TABLE)


def ingest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivered records as typed posts, written to the curated table."""
    folder = job_folder(spark, "ingest", data_dir)
    done = ingest(spark, _lines(spark, data_dir), f"{folder}/posts", f"{folder}/quarantine")
    return done.posts


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and delivered posts as one current row per post, kept as a table that
    each run replaces as a whole."""
    folder = job_folder(spark, "merge_corrections", data_dir)
    delivered = ingest(spark, _lines(spark, data_dir), f"{folder}/delivered", f"{folder}/quarantine").posts
    columns = [UID, MID, TIME, *TARGETS, CONTENT]
    merged = merge_versions(labelled(spark, data_dir).select(columns).union(delivered.select(columns)))
    merged.write.mode("overwrite").parquet(f"{folder}/posts")
    return spark.read.schema(merged.schema).parquet(f"{folder}/posts")


def delivery_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid delivered records with position, line count and first failed rule."""
    return delivery.rejected_records(delivery.parsed_delivery(_lines(spark, data_dir)))


def resolve_parts(spark: SparkSession, data_dir: str, name: str = delivery.DEFAULT_DELIVERY_NAME) -> DataFrame:
    """The files a delivery name resolves to, with line and record counts."""
    lines = _lines(spark, data_dir)
    files = delivery.selected_files(lines, name)
    delivery.require_files(files, name)
    chosen = lines.join(files.select(delivery.FILE), delivery.FILE, "left_semi")
    line_counts = chosen.groupBy(delivery.FILE).agg(F.count(F.lit(1)).alias("line_count"))
    records = delivery.assemble_records(chosen).groupBy(delivery.FILE).agg(F.count(F.lit(1)).alias("record_count"))
    return (
        files.join(line_counts, delivery.FILE, "left").join(records, delivery.FILE, "left")
        .select(delivery.FILE, F.col("read_order").cast("int"), "line_count",
                F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"))
    )


def limit_rows(spark: SparkSession, data_dir: str, n: int = 200_000,
               name: str = delivery.DEFAULT_DELIVERY_NAME) -> DataFrame:
    """The first n valid records across the resolved files, in delivery order."""
    lines = _lines(spark, data_dir)
    files = delivery.selected_files(lines, name)
    delivery.require_files(files, name)
    chosen = lines.join(files.select(delivery.FILE), delivery.FILE, "left_semi")
    posts = delivery.valid_posts(delivery.parsed_delivery(chosen))
    return delivery.first_records(posts.join(files, delivery.FILE), n).select(*CURATED_COLUMNS)


def export_posts_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts as headerless TSV records in the delivery dialect (also written)."""
    records = tsv.posts_as_records(read_table(spark, data_dir, LABELLED_TABLE))
    tsv.write_lines(records, "record", f"{job_folder(spark, 'export', data_dir)}/posts")
    return records


# Submitted runs --------------------------------------------------------------

def _submitted(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBMISSION_TABLE)


def parse_submission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submitted line with its three parsed counts and a validity flag."""
    return submissions.parse_submission_lines(_submitted(spark, data_dir))


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submitted run: malformed, repeated, missing and unknown posts."""
    _, _, validation = _folds(spark, data_dir)
    return submissions.validate_submissions(_submitted(spark, data_dir), validation)


def score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both weighted scores of each accepted run; nulls for refused runs."""
    _, _, validation = _folds(spark, data_dir)
    return submissions.score_submissions(_submitted(spark, data_dir), validation)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of candidates and accepted runs: which one is better, and whether clearly so."""
    _, fit, validation = _folds(spark, data_dir)
    validation = validation.where(F.col(MID).isNotNull())
    counts = submissions.post_line_counts(submissions.parse_submission_lines(read_table(spark, data_dir, SUBMISSION_TABLE)))
    runs = submissions.scored_posts(counts, submissions.verdicts(counts, submissions.truth_posts(validation)), validation)
    return compare(candidate_rows(validation, fit).select(UID, "model", "precision", "weight").union(
        runs.select(UID, submissions.RUN, "precision", "weight")))


def submission_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted runs ranked by indicator score."""
    return submissions.submission_leaderboard(score_submissions(spark, data_dir))


# Data audits -----------------------------------------------------------------

def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and shape of the fit, validation and unlabelled sets."""
    _, fit, validation = _folds(spark, data_dir)
    return audit.data_profile(fit, validation, unlabelled(spark, data_dir))


def post_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled post ids on several rows: exact repeats against differing versions."""
    return audit.post_key_audit(read_table(spark, data_dir, LABELLED_TABLE))


def template_text_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, the share of posts whose text repeats another of the author's posts."""
    return audit.template_text_share(labelled(spark, data_dir))


def text_signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per emoticon and topic, the interactions of its posts against their authors' other posts."""
    return lift_of_signals(labelled(spark, data_dir))


def author_sample(spark: SparkSession, data_dir: str, key: str = "trial run") -> DataFrame:
    """A tenth of all authors with their whole history and coded ids, also written as text
    files that the forecast reads. To share a sample, pass a secret ``key``."""
    sample = sample_authors(read_table(spark, data_dir, LABELLED_TABLE), read_table(spark, data_dir, UNLABELLED_TABLE), key)
    folder = job_folder(spark, "author_sample", data_dir)
    for name, schema in (("labelled", LABELLED_SCHEMA), ("unlabelled", UNLABELLED_SCHEMA)):
        tsv.write_lines(tsv.posts_as_records(sample.where(F.col("set") == name), schema.names), "record", f"{folder}/{name}")
    return sample


def engagement_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean engagement and zero share of labelled posts by weekday and hour."""
    return audit.engagement_by_hour(labelled(spark, data_dir))


def cold_start_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per set: rows and scoring weight from authors with no fit-fold history."""
    _, fit, validation = _folds(spark, data_dir)
    return audit.cold_start_share(fit, validation, unlabelled(spark, data_dir))


def top_engagement_users(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k fit-fold authors with the most interactions."""
    _, fit, _ = _folds(spark, data_dir)
    return audit.top_engagement_users(fit, k)


# Grids and backtests ---------------------------------------------------------

def backtest_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both candidates scored at four monthly cutoffs, with the winner of each."""
    return grids.backtest_cutoffs(labelled(spark, data_dir))


def recipe_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled recent-quantile scores over quantile levels and look-back lengths."""
    _, fit, validation = _folds(spark, data_dir)
    return grids.recipe_grid(validation, fit)


def scale_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-quantile scores over forward and comment calibration scales."""
    _, fit, validation = _folds(spark, data_dir)
    return grids.scale_grid(validation, fit)


def blend_weight_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of blends of the two history candidates, weights 0 to 1 by 0.05."""
    _, fit, validation = _folds(spark, data_dir)
    return grids.blend_weight_grid(validation, fit)


# Approximate statistics ------------------------------------------------------

def approx_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author 0.58 quantiles of the recent fit-fold slice from bounded sketches."""
    _, fit, _ = _folds(spark, data_dir)
    return profiles.approx_user_quantiles(recent_slice(fit), 0.58)


def approx_profile_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author approximate medians over the fit fold, exact post counts."""
    _, fit, _ = _folds(spark, data_dir)
    return profiles.approx_profile_medians(fit)


def approx_validation_score(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                            seed: int | None = None) -> DataFrame:
    """The mean baseline's indicator score estimated on a Bernoulli sample of
    validation rows (each kept with probability ``fraction``)."""
    _, fit, validation = _folds(spark, data_dir)
    rows = validation.select(*TRUTH)
    if fraction < 1.0:
        rows = rows.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    scored = score(with_mean_prediction(rows, fit), "indicator")
    return scored.select(F.lit(float(fraction)).alias("fraction"), "precision",
                         F.col("total_posts").alias("sampled_posts"))


def approx_recent_quantile_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-quantile predictions of validation posts from approximate quantiles."""
    _, fit, validation = _folds(spark, data_dir)
    stats = profiles.approx_user_quantiles(recent_slice(fit), 0.58)
    joined = attach_statistics(validation.select(UID, MID), stats, [UID])
    return as_count_columns(joined.withColumns(quantile_prediction_columns(None)))


# The capped smoke run ----------------------------------------------------------

def smoke_forecast(spark: SparkSession, data_dir: str, n_train: int = 200_000,
                   n_predict: int = 50_000) -> DataFrame:
    """The forecast on the first rows of each table, in stored order."""
    raw_l = first_rows(read_in_stored_order(spark, data_dir, LABELLED_TABLE), n_train)
    raw_u = first_rows(read_in_stored_order(spark, data_dir, UNLABELLED_TABLE), n_predict)
    result = run_forecast(load_labelled_posts(raw_l), load_unlabelled_posts(raw_u))
    export_forecast(spark, result, job_folder(spark, "smoke_forecast", data_dir))
    return result.predictions


def profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fit-fold author profile upserted with the delivered fit-period posts."""
    _, fit, _ = _folds(spark, data_dir)
    delivered = fit_fold(delivery.valid_posts(delivery.parsed_delivery(_lines(spark, data_dir))))
    store = f"{job_folder(spark, 'profile_refresh', data_dir)}/profile"
    return refresh.upsert_profile(spark, store, fit, delivered)


# Streams -----------------------------------------------------------------------

def _run_stream(spark: SparkSession, data_dir: str, job: str, start) -> str:
    """Run a stream over everything new since its last run, then stop; returns its output folder."""
    folder = job_folder(spark, job, data_dir)
    query = start(f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return f"{folder}/out"


def _post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.file_stream(spark, table_path(data_dir, LABELLED_TABLE), streams.RAW_POST_SCHEMA)


def stream_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author statistics kept current as labelled posts stream in."""
    out = _run_stream(spark, data_dir, "stream_user_profile",
                      lambda o, c: streams.user_profile_stream(_post_stream(spark, data_dir), o, c))
    return streams.published(spark, out)


def stream_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily post and interaction totals kept current as posts stream in."""
    out = _run_stream(spark, data_dir, "stream_daily_engagement",
                      lambda o, c: streams.daily_engagement_stream(_post_stream(spark, data_dir), o, c))
    return streams.published(spark, out)


def stream_validation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running weighted score of the mean baseline as validation posts stream in.

    The means come from the first run; restarts go on with them.
    """
    _, fit, _ = _folds(spark, data_dir)
    means = streams.fixed_table(spark, f"{job_folder(spark, 'stream_validation_score', data_dir)}/means", lambda: profiles.user_means(fit))
    out = _run_stream(spark, data_dir, "stream_validation_score",
                      lambda o, c: streams.validation_score_stream(_post_stream(spark, data_dir), means, o, c))
    return streams.published(spark, out)


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the unlabelled posts as they stream in, by the model that the
    holdout selected before the first of them arrived."""
    model = streams.fixed_table(spark, f"{job_folder(spark, 'stream_forecast', data_dir)}/model",
                                lambda: author_predictions(labelled(spark, data_dir)))
    source = streams.file_stream(spark, table_path(data_dir, UNLABELLED_TABLE), UNLABELLED_SCHEMA)
    out = _run_stream(spark, data_dir, "stream_forecast", lambda o, c: streams.forecast_stream(source, model, o, c))
    return streams.arrived_predictions(spark, out)


def stream_recent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author recent 0.58 quantiles kept current as posts stream in."""
    out = _run_stream(spark, data_dir, "stream_recent_quantiles",
                      lambda o, c: streams.recent_quantiles_stream(_post_stream(spark, data_dir), o, c))
    return streams.published(spark, out)


def stream_submission_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts and scores of submitted runs as their lines stream in."""
    _, _, validation = _folds(spark, data_dir)
    source = streams.file_stream(spark, table_path(data_dir, SUBMISSION_TABLE), streams.SUBMISSION_SCHEMA)
    out = _run_stream(spark, data_dir, "stream_submission_scores",
                      lambda o, c: streams.submission_scores_stream(source, validation, o, c))
    return streams.published(spark, out)


def stream_ingest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records assembled, checked and stored as their lines stream in."""
    source = streams.file_stream(spark, table_path(data_dir, DELIVERY_TABLE), streams.LINE_SCHEMA)
    out = _run_stream(spark, data_dir, "stream_ingest_delivery", lambda o, c: streams.delivery_stream(source, o, c))
    streams.flush_pending(spark, out)
    return streams.delivered_posts(spark, out)


# Text model ----------------------------------------------------------------------

def _input_fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    seen = []
    while files.hasNext():
        status = files.next()
        seen.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return "|".join(sorted(seen))


def _model_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the text models fitted on ``data_dir`` are stored.

    The key covers the labelled input files (names, sizes, modification
    times), the cutoff and the fit settings, so changed data or settings
    never reuse old models.
    """
    settings = (DEFAULT_CUTOFF, text_model.DEFAULT_ALPHA, text_model.DEFAULT_DELTA, text_model.DEFAULT_GAP)
    source = _input_fingerprint(spark, table_path(data_dir, LABELLED_TABLE))
    key = hashlib.sha1(f"{source}|{settings}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/text_models/{key}"


def text_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three weighted Huber regressions of log counts (stored for prediction)."""
    _, fit, _ = _folds(spark, data_dir)
    fits = text_model.fitted_models(spark, text_model.training_set(fit), _model_folder(spark, data_dir))
    return text_model.fits_frame(spark, fits)


def _text_forecast(spark: SparkSession, data_dir: str):
    return text_forecast.run_text_forecast(
        labelled(spark, data_dir), unlabelled(spark, data_dir), _model_folder(spark, data_dir)
    )


def text_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-model counts for validation and unlabelled posts."""
    result = _text_forecast(spark, data_dir)
    prefix = text_forecast.TEXT_PREFIX
    return text_forecast.counts_of(result.validation, prefix, "validation").unionByName(
        text_forecast.counts_of(result.unlabelled, prefix, "unlabelled"))


def text_blend_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The better history baseline blended 0.65 to 0.35 with the text-model counts."""
    result = _text_forecast(spark, data_dir)
    return text_forecast.counts_of(result.validation, "b_", "validation").unionByName(
        text_forecast.counts_of(result.unlabelled, "b_", "unlabelled"))


def text_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation scores of the text blend, the text model and the selected baseline."""
    return text_forecast.score_table(_text_forecast(spark, data_dir))


def forecast_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast with the text blend as a third candidate."""
    return text_forecast.export_text_forecast(_text_forecast(spark, data_dir), job_folder(spark, "forecast_with_text", data_dir))[0]


def text_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report of the forecast with the text model, over all three candidates."""
    return text_forecast.export_text_forecast(_text_forecast(spark, data_dir), job_folder(spark, "text_forecast_report", data_dir))[1]
