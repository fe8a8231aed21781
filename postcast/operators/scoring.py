"""Per-post precision, weighted scores, the leaderboard and model selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.columns import (
    DEFAULT_QUANTILE,
    DEFAULT_RECENT_DAYS,
    DEFAULT_SCALES,
    DEFAULT_THRESHOLD,
    DEFAULT_WEIGHT_CAP,
    MEAN_MODEL,
    MID,
    PREDICTIONS,
    QUANTILE_MODEL,
    TARGETS,
    TIME,
    UID,
)
from postcast.functions.metric import (
    SIGN_MODES,
    engagement_weight,
    passes,
    post_precision,
    score_aggregates,
    signed_hit,
)
from postcast.operators.baselines import (
    MEAN_COLUMNS,
    attach_statistics,
    mean_prediction_columns,
    quantile_prediction_columns,
    recent_quantiles,
)
from postcast.operators.profiles import QUANTILE_COLUMNS, user_means


def with_precision(scored: DataFrame, absolute: bool = True, cap: int = DEFAULT_WEIGHT_CAP) -> DataFrame:
    """Adds ``precision`` (pred_* against the true counts) and ``weight``."""
    truths = [F.col(t) for t in TARGETS]
    return scored.withColumns(
        {
            "precision": post_precision([F.col(p) for p in PREDICTIONS], truths, absolute),
            "weight": engagement_weight(truths, cap),
        }
    )


def score(scored: DataFrame, sign_mode: str = "indicator", absolute: bool = True,
          threshold: float = DEFAULT_THRESHOLD, by: Sequence[str] = ()) -> DataFrame:
    """precision (the weighted score in ``sign_mode``), passed_posts, total_posts."""
    if sign_mode not in SIGN_MODES:
        raise ValueError(f"unsupported sign mode: {sign_mode!r}")
    rows = with_precision(scored, absolute)
    p, w = F.col("precision"), F.col("weight")
    return rows.groupBy(*by).agg(
        F.try_divide(F.sum(signed_hit(p, w, sign_mode, threshold)).cast("double"),
                     F.sum(w).cast("double")).alias("precision"),
        F.count_if(passes(p, threshold)).alias("passed_posts"),
        F.count(F.lit(1)).alias("total_posts"),
    )


def candidate_columns(posts: DataFrame, history: DataFrame, quantile_history: DataFrame | None = None,
                      quantile: float = DEFAULT_QUANTILE, recent_days: int = DEFAULT_RECENT_DAYS,
                      scales: Sequence[float] = DEFAULT_SCALES, by: Sequence[str] = ()) -> DataFrame:
    """Posts with both history candidates side by side: m_pred_* and q_pred_*.

    The mean candidate is built from ``history``, the quantile one from
    ``quantile_history`` (default: the same history). Both are put into one
    per-author table, which is joined once.
    """
    quantile_history = history if quantile_history is None else quantile_history
    keys = [*by, UID]
    stats = user_means(history, by).join(recent_quantiles(quantile_history, quantile, recent_days, by), keys, "full")
    joined = attach_statistics(posts, stats, keys)
    preds = joined.withColumns({**mean_prediction_columns("m_"), **quantile_prediction_columns(scales, "q_")})
    return preds.drop(*MEAN_COLUMNS, *QUANTILE_COLUMNS)


def candidate_rows(validation: DataFrame, history: DataFrame, quantile_history: DataFrame | None = None,
                   quantile: float = DEFAULT_QUANTILE, recent_days: int = DEFAULT_RECENT_DAYS,
                   scales: Sequence[float] = DEFAULT_SCALES, by: Sequence[str] = (),
                   keep: Sequence[str] = ()) -> DataFrame:
    """Both history candidates for every post, two rows per post.

    Columns: the ``by`` keys, uid, mid, time, the true counts, ``keep``,
    ``model``, ``position`` (tie order), pred_*, ``precision`` and ``weight``.
    Both predictions are computed on the same row, then unstacked, so the
    per-author tables are joined only once.
    """
    base = validation.select(*by, UID, MID, TIME, *TARGETS, *keep)
    preds = candidate_columns(base, history, quantile_history, quantile, recent_days, scales, by)
    choices = F.array(
        F.struct(F.lit(MEAN_MODEL).alias("model"), F.lit(1).alias("position"),
                 *[F.col("m_" + p).alias(p) for p in PREDICTIONS]),
        F.struct(F.lit(QUANTILE_MODEL).alias("model"), F.lit(2).alias("position"),
                 *[F.col("q_" + p).alias(p) for p in PREDICTIONS]),
    )
    stacked = preds.select(*by, UID, MID, TIME, *TARGETS, *keep, F.inline(choices))
    return with_precision(stacked)


def leaderboard(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both scores and pass counts per candidate, in one aggregation pass."""
    return candidates.groupBy(*by, "model", "position").agg(
        *score_aggregates(F.col("precision"), F.col("weight"))
    )


def select_model(board: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The candidate with the highest indicator score; ties go to the later one.

    The board has one row per candidate, so the ordering runs over a handful
    of rows per group.
    """
    best = F.max_by(
        F.struct("model", "indicator_precision", "math_sign_precision"),
        F.struct("indicator_precision", "position"),
    )
    return board.groupBy(*by).agg(best.alias("_best")).select(
        *by,
        F.col("_best.model").alias("selected_model"),
        F.col("_best.indicator_precision").alias("indicator_precision"),
        F.col("_best.math_sign_precision").alias("math_sign_precision"),
    )
