"""Checking and scoring submitted prediction runs against the holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postcast.columns import MID, PREDICTIONS, TARGETS, UID
from postcast.functions.metric import score_aggregates
from postcast.operators.scoring import with_precision

RUN = "run_name"
_TRIPLET = r"^([0-9]+),([0-9]+),([0-9]+)\z"


def parse_submission_lines(lines: DataFrame) -> DataFrame:
    """Each line with its three counts, or nulls and ``valid`` false when the
    text is not exactly three ASCII digit runs joined by single commas, each
    within int range."""
    text = F.col("counts")
    shaped = text.rlike(_TRIPLET)
    parts = [F.regexp_extract(text, _TRIPLET, i + 1).try_cast("int") for i in range(3)]
    valid = F.coalesce(shaped & parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull(), F.lit(False))
    return lines.select(
        RUN, UID, MID,
        *[F.when(valid, p).alias(t) for p, t in zip(parts, TARGETS)],
        valid.alias("valid"),
    )


def post_line_counts(parsed: DataFrame) -> DataFrame:
    """Per run and mid: lines, malformed lines and the (single) line's counts.

    This summary is all the checks need, so lines are reduced to it first; a
    stream keeps it as its state.
    """
    malformed = F.col(MID).isNull() | ~F.col("valid")
    return parsed.groupBy(RUN, MID).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(malformed).alias("_malformed"),
        *[F.max(t).alias(p) for t, p in zip(TARGETS, PREDICTIONS)],
    )


def truth_posts(validation: DataFrame) -> DataFrame:
    """Distinct non-null post ids of the validation fold."""
    return validation.where(F.col(MID).isNotNull()).select(MID).distinct()


def verdicts(counts: DataFrame, truth: DataFrame) -> DataFrame:
    """Per run: lines, malformed lines, repeated, missing and unknown posts, acceptance."""
    total_truth = truth.select(F.count(F.lit(1))).scalar()
    flagged = counts.join(truth.withColumn("_truth", F.lit(True)), MID, "left")
    has_mid = F.col(MID).isNotNull()
    per_run = flagged.groupBy(RUN).agg(
        F.sum("_lines").alias("lines"),
        F.sum("_malformed").alias("malformed_lines"),
        F.count_if(has_mid & (F.col("_lines") >= 2)).alias("repeated_posts"),
        (total_truth - F.count_if(F.col("_truth").isNotNull())).alias("missing_posts"),
        F.count_if(has_mid & F.col("_truth").isNull()).alias("unknown_posts"),
    )
    checks = ["malformed_lines", "repeated_posts", "missing_posts", "unknown_posts"]
    accepted = F.lit(True)
    for c in checks:
        accepted = accepted & (F.col(c) == 0)
    return per_run.select(RUN, *[F.col(c).cast("long").alias(c) for c in ["lines", *checks]], accepted.alias("accepted"))


def scored_posts(counts: DataFrame, checked: DataFrame, validation: DataFrame) -> DataFrame:
    """Every validation row with a mid beside the prediction of each accepted run, with
    precision and weight."""
    accepted = counts.join(checked.where("accepted").select(RUN), RUN, "left_semi")
    truth = validation.where(F.col(MID).isNotNull()).select(UID, MID, *TARGETS)
    return with_precision(truth.join(accepted.select(RUN, MID, *PREDICTIONS), MID))


def run_scores(counts: DataFrame, validation: DataFrame) -> DataFrame:
    """Per run: acceptance and, for accepted runs, both weighted scores.

    Every validation row with a mid is scored against the run's line for that
    mid (an accepted run has exactly one). Refused runs get null scores.
    """
    checked = verdicts(counts, truth_posts(validation))
    scores = scored_posts(counts, checked, validation).groupBy(RUN).agg(*score_aggregates(F.col("precision"), F.col("weight")))
    return checked.select(RUN, "accepted").join(scores, RUN, "left").select(
        RUN, "accepted", "indicator_precision", "math_sign_precision", "passed_posts", "total_posts"
    )


def validate_submissions(lines: DataFrame, validation: DataFrame) -> DataFrame:
    """Per run: malformed, repeated, missing and unknown posts against the truth posts."""
    return verdicts(post_line_counts(parse_submission_lines(lines)), truth_posts(validation))


def score_submissions(lines: DataFrame, validation: DataFrame) -> DataFrame:
    """Both weighted scores of each accepted run; nulls for refused runs."""
    return run_scores(post_line_counts(parse_submission_lines(lines)), validation)


def submission_leaderboard(scores: DataFrame) -> DataFrame:
    """Accepted runs ranked by indicator score, ties by run name.

    One row per run: the ranking window spans a handful of rows.
    """
    accepted = scores.where("accepted")
    order = Window.orderBy(F.desc("indicator_precision"), F.asc(RUN))
    return accepted.select(
        RUN, F.row_number().over(order).cast("int").alias("rank"), "indicator_precision", "math_sign_precision"
    )
