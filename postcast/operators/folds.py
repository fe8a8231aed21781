"""Time holdout folds and the recent slice of a history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.columns import DEFAULT_CUTOFF, DEFAULT_RECENT_DAYS, TIME


def cutoff_literal(cutoff: str = DEFAULT_CUTOFF) -> F.Column:
    return F.lit(cutoff).cast("timestamp_ntz")


def fit_fold(posts: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Posts strictly before the cutoff."""
    return posts.where(F.col(TIME) < cutoff_literal(cutoff))


def validation_fold(posts: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Posts at or after the cutoff (a post exactly at it is validation)."""
    return posts.where(F.col(TIME) >= cutoff_literal(cutoff))


def fold_counts(posts: DataFrame, cutoff: str = DEFAULT_CUTOFF, evaluated: Sequence[str] = ()) -> DataFrame:
    """One row: fit_rows and validation_rows, in a single pass.

    The columns ``evaluated`` are computed on every row on the way, so that the
    checks of loaded posts fail the job even where later steps skip a column.
    """
    before = F.col(TIME) < cutoff_literal(cutoff)
    return posts.agg(
        F.count_if(before).alias("fit_rows"), F.count_if(~before).alias("validation_rows"),
        *[F.count(c).alias(f"{c}_values") for c in evaluated],
    )


def check_folds(fit_rows: int, validation_rows: int) -> None:
    if fit_rows == 0 or validation_rows == 0:
        raise ValueError(
            f"empty fold: fit has {fit_rows} rows and validation has {validation_rows} rows"
        )


def time_split(posts: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Label each post 'fit' or 'validation'; fails if a fold is empty."""
    counts = fold_counts(posts, cutoff).first()
    check_folds(counts["fit_rows"], counts["validation_rows"])
    return posts.withColumn(
        "fold", F.when(F.col(TIME) < cutoff_literal(cutoff), "fit").otherwise("validation")
    )


def recent_history(history: DataFrame, recent_days: int = DEFAULT_RECENT_DAYS,
                   by: Sequence[str] = ()) -> DataFrame:
    """Rows no older than ``recent_days`` before the latest time of the history.

    The anchor is one instant for the whole history (or per ``by`` group, for
    several histories stacked in one frame), never per author. The bound is
    inclusive and keeps the time of day. Adds an ``anchor`` column.
    """
    span = F.make_dt_interval(F.lit(int(recent_days)))
    if not by:
        anchor = history.select(F.max(TIME)).scalar()
        with_anchor = history.withColumn("anchor", anchor)
    else:
        # One row per scenario (a handful of grid points): small by construction.
        anchors = history.groupBy(*by).agg(F.max(TIME).alias("anchor"))
        with_anchor = history.join(F.broadcast(anchors), list(by))
    return with_anchor.where(F.col(TIME) >= F.col("anchor") - span)
