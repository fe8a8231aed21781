"""The end-to-end forecast: holdout scoring, model selection, export, report.

Only a few summary rows reach the Spark driver: the fold sizes and one score
row per candidate. Everything else stays distributed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postcast.columns import (
    DEFAULT_CUTOFF,
    DEFAULT_VALIDATION_START,
    MEAN_MODEL,
    MID,
    PREDICTIONS,
    QUANTILE_MODEL,
    TARGETS,
    TIME,
    UID,
    UNLABELLED_SCHEMA,
)
from postcast.operators.baselines import as_count_columns, with_mean_prediction, with_quantile_prediction
from postcast.operators.folds import check_folds, fit_fold, fold_counts, validation_fold
from postcast.operators.loading import load_labelled, load_unlabelled
from postcast.operators.scoring import candidate_rows, leaderboard
from postcast.session import stored
from postcast.sources.tsv import read_posts_tsv, submission_lines, write_submission

SCORE_STRUCT = T.StructType(
    [T.StructField("indicator_precision", T.DoubleType()), T.StructField("math_sign_precision", T.DoubleType())]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("validation_rows", T.LongType()),
        T.StructField("predict_rows", T.LongType()),
        T.StructField("validation_start", T.StringType()),
        T.StructField("submission_path", T.StringType()),
        T.StructField("selected_model", T.StringType()),
        T.StructField("indicator_precision", T.DoubleType()),
        T.StructField("indicator_passed_posts", T.LongType()),
        T.StructField("math_sign_precision", T.DoubleType()),
        T.StructField("math_sign_passed_posts", T.LongType()),
        T.StructField("candidate_metrics", T.MapType(T.StringType(), SCORE_STRUCT)),
        T.StructField("notes", T.ArrayType(T.StringType())),
    ]
)


@dataclass
class Forecast:
    """The winner's predictions for the unlabelled posts and the run summary."""

    predictions: DataFrame
    selected_model: str
    board: list[Row]
    fit_rows: int
    validation_rows: int
    # Counted from the written predictions (one row per unlabelled row).
    predict_rows: int | None
    notes: list[str] = field(default_factory=list)


def pick_winner(board: list[Row]) -> Row:
    """Highest indicator score; among equal scores the later candidate."""
    return max(board, key=lambda r: (r["indicator_precision"], r["position"]))


def predict_with(model: str, posts: DataFrame, fit: DataFrame, labelled: DataFrame) -> DataFrame:
    """Final predictions of a history candidate for ``posts``.

    The mean candidate keeps using the fit fold; the quantile candidate is
    rebuilt from all labelled posts.
    """
    if model == MEAN_MODEL:
        return with_mean_prediction(posts, fit)
    if model == QUANTILE_MODEL:
        return with_quantile_prediction(posts, labelled)
    raise ValueError(f"unknown history candidate {model!r}")


def run_forecast(labelled: DataFrame, unlabelled: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> Forecast:
    """Score both history candidates on the holdout and predict with the winner.

    ``labelled`` and ``unlabelled`` are loaded posts (see ``operators.loading``).
    An empty fold raises ``ValueError`` before any model is built, and so does a
    bad time or count in any row.
    """
    sizes = fold_counts(labelled, cutoff, evaluated=TARGETS).first()
    unlabelled.agg(F.count(TIME)).first()
    check_folds(sizes["fit_rows"], sizes["validation_rows"])
    fit, validation = fit_fold(labelled, cutoff), validation_fold(labelled, cutoff)
    board = leaderboard(candidate_rows(validation, fit)).collect()
    winner = pick_winner(board)["model"]
    predicted = predict_with(winner, unlabelled.select(UID, MID), fit, labelled)
    predictions = as_count_columns(predicted).withColumn("selected_model", F.lit(winner))
    return Forecast(
        predictions=predictions,
        selected_model=winner,
        board=sorted(board, key=lambda r: r["position"]),
        fit_rows=sizes["fit_rows"],
        validation_rows=sizes["validation_rows"],
        predict_rows=None,
        notes=[
            "candidates are scored on the validation fold; the indicator score selects",
            f"{MEAN_MODEL} predicts from the fit fold, {QUANTILE_MODEL} from all labelled posts",
        ],
    )


def report_frame(spark: SparkSession, result: Forecast, submission_path: str | None,
                 validation_start: str = DEFAULT_VALIDATION_START) -> DataFrame:
    """The one-row run report."""
    best = next(r for r in result.board if r["model"] == result.selected_model)
    metrics = {
        r["model"]: (r["indicator_precision"], r["math_sign_precision"]) for r in result.board
    }
    row = (
        result.fit_rows,
        result.validation_rows,
        result.predict_rows,
        validation_start,
        submission_path,
        result.selected_model,
        best["indicator_precision"],
        best["passed_posts"],
        best["math_sign_precision"],
        best["passed_posts"],
        metrics,
        list(result.notes),
    )
    return spark.createDataFrame([row], REPORT_SCHEMA)


def export_forecast(spark: SparkSession, result: Forecast, output_dir: str,
                    validation_start: str = DEFAULT_VALIDATION_START) -> DataFrame:
    """Write the predictions, the submission lines and the JSON report under
    ``output_dir``, and point ``result.predictions`` at the written table.

    Predictions are computed once: the submission lines are formatted from the
    written table, and later readers scan it instead of recomputing the job.
    Every output is written in overwrite mode, so a rerun replaces them.
    Returns the report.
    """
    table = f"{output_dir}/predictions"
    result.predictions.write.mode("overwrite").parquet(table)
    result.predictions = spark.read.parquet(table)
    result.predict_rows = result.predictions.count()
    submission_path = f"{output_dir}/submission"
    write_submission(submission_lines(result.predictions), submission_path)
    report = report_frame(spark, result, submission_path, validation_start)
    report.coalesce(1).write.mode("overwrite").json(f"{output_dir}/report")
    return report


def forecast_from_files(spark: SparkSession, labelled_path: str, unlabelled_path: str, output_dir: str,
                        cutoff: str = DEFAULT_VALIDATION_START) -> Forecast:
    """The whole forecast from headerless tab-separated text files.

    ``labelled_path`` is a file (or folder) or stands for its '.part' files. Posts
    from ``cutoff`` on (a date, or a date and time) are held out for scoring. A
    missing file, a malformed record, a bad time or an empty fold fails the run.
    Predictions, submission lines and the report go to ``output_dir``.
    """
    # Each file is parsed once; the steps of the forecast read the stored posts.
    labelled = stored(load_labelled(read_posts_tsv(spark, labelled_path)), "file_posts")
    unlabelled = stored(load_unlabelled(read_posts_tsv(spark, unlabelled_path, UNLABELLED_SCHEMA)), "file_posts")
    result = run_forecast(labelled, unlabelled, cutoff)
    export_forecast(spark, result, output_dir, cutoff)
    return result


def forecast_with_delivery(labelled: DataFrame, delivered: DataFrame, unlabelled: DataFrame,
                           cutoff: str = DEFAULT_CUTOFF) -> Forecast:
    """The forecast anew with delivered posts in the history, and what it changes.

    ``changed`` tells whether any count of a row differs from the forecast without
    them. Both forecasts are made side by side on the row, as rows may repeat and ids
    may be missing.
    """
    columns = [UID, MID, TIME, *TARGETS]
    together = labelled.select(columns).union(delivered.select(columns))
    before, after = run_forecast(labelled, unlabelled, cutoff), run_forecast(together, unlabelled, cutoff)
    old = predict_with(before.selected_model, unlabelled.select(UID, MID), fit_fold(labelled, cutoff), labelled)
    old = old.withColumnsRenamed({p: f"old_{p}" for p in PREDICTIONS})
    both = predict_with(after.selected_model, old, fit_fold(together, cutoff), together)
    both = both.withColumn("changed", reduce(or_, [F.col(p) != F.col(f"old_{p}") for p in PREDICTIONS]))
    after.predictions = as_count_columns(both, (UID, MID, "changed")).select(
        UID, MID, *TARGETS, F.lit(after.selected_model).alias("selected_model"), "changed")
    after.notes.append(f"without the delivery {before.selected_model} was selected")
    return after


def author_predictions(labelled: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The selected candidate as a table: ``uid``, pred_* and ``selected_model``.

    The row without a uid is for authors that are not in it.
    """
    fit, validation = fit_fold(labelled, cutoff), validation_fold(labelled, cutoff)
    sizes = fold_counts(labelled, cutoff, evaluated=TARGETS).first()
    check_folds(sizes["fit_rows"], sizes["validation_rows"])
    winner = pick_winner(leaderboard(candidate_rows(validation, fit)).collect())["model"]
    authors = labelled.select(UID).where(F.col(UID).isNotNull()).distinct()
    nobody = labelled.sparkSession.createDataFrame([(None,)], f"{UID} string")
    return predict_with(winner, authors.union(nobody), fit, labelled).withColumn("selected_model", F.lit(winner))


def final_predictions(model: str, unlabelled: DataFrame, labelled: DataFrame,
                      cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """uid, mid and the three counts of ``model`` for every unlabelled row."""
    fit = fit_fold(labelled, cutoff)
    return as_count_columns(predict_with(model, unlabelled.select(UID, MID), fit, labelled))


__all__ = [
    "Forecast",
    "REPORT_SCHEMA",
    "author_predictions",
    "export_forecast",
    "final_predictions",
    "forecast_from_files",
    "forecast_with_delivery",
    "pick_winner",
    "predict_with",
    "report_frame",
    "run_forecast",
]
