"""History baselines: predictions carried as columns beside each post.

Every predictor takes its history explicitly, so no candidate can see rows it
must not (the mean candidate, for instance, always uses the fit fold).
Authors with no history (or a null author) are cold starts and get zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.columns import (
    DEFAULT_QUANTILE,
    DEFAULT_RECENT_DAYS,
    DEFAULT_SCALES,
    MID,
    PREDICTIONS,
    TARGETS,
    UID,
)
from postcast.functions.counts import blend_counts, scale_count, to_count
from postcast.operators.folds import recent_history
from postcast.operators.profiles import QUANTILE_COLUMNS, user_means, user_quantiles
from postcast.session import stored

MEAN_COLUMNS = ("uid_forward_mean", "uid_comment_mean", "uid_like_mean")


def attach_statistics(posts: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of per-author statistics (one row per key) onto posts.

    The statistics are stored first, so that a heavy author's posts are split.
    """
    return posts.join(stored(stats, "author_statistics"), list(keys), "left")


def mean_prediction_columns(prefix: str = "") -> dict[str, F.Column]:
    """Rounded means, narrowed to 32-bit floats first; null (cold start) -> 0."""
    return {
        prefix + p: F.coalesce(to_count(F.col(m).cast("float")), F.lit(0))
        for p, m in zip(PREDICTIONS, MEAN_COLUMNS)
    }


def quantile_prediction_columns(scales: Sequence[float] | None = DEFAULT_SCALES,
                                prefix: str = "") -> dict[str, F.Column]:
    """Rounded quantiles, optionally calibrated and rounded again; null -> 0."""
    out = {}
    for i, (p, q) in enumerate(zip(PREDICTIONS, QUANTILE_COLUMNS)):
        count = to_count(F.col(q))
        if scales is not None:
            count = scale_count(count, scales[i])
        out[prefix + p] = F.coalesce(count, F.lit(0))
    return out


def with_mean_prediction(posts: DataFrame, history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds pred_* columns: each author's rounded history means."""
    attached = attach_statistics(posts, user_means(history, by), [*by, UID])
    return attached.withColumns(mean_prediction_columns()).drop(*MEAN_COLUMNS)


def recent_quantiles(history: DataFrame, quantile: float = DEFAULT_QUANTILE,
                     recent_days: int = DEFAULT_RECENT_DAYS, by: Sequence[str] = ()) -> DataFrame:
    """Per-author quantiles over the recent slice of the history."""
    return user_quantiles(recent_history(history, recent_days, by), quantile, by)


def with_quantile_prediction(posts: DataFrame, history: DataFrame, quantile: float = DEFAULT_QUANTILE,
                             recent_days: int = DEFAULT_RECENT_DAYS,
                             scales: Sequence[float] | None = DEFAULT_SCALES,
                             by: Sequence[str] = ()) -> DataFrame:
    """Adds pred_* columns: recent-quantile counts, calibrated by ``scales``."""
    stats = recent_quantiles(history, quantile, recent_days, by)
    attached = attach_statistics(posts, stats, [*by, UID])
    return attached.withColumns(quantile_prediction_columns(scales)).drop(*QUANTILE_COLUMNS)


def with_blend(posts: DataFrame, left_prefix: str, right_prefix: str, right_weight: float) -> DataFrame:
    """Adds pred_* columns blending two prefixed prediction sets."""
    return posts.withColumns(
        {
            p: blend_counts(F.col(left_prefix + p), F.col(right_prefix + p), right_weight)
            for p in PREDICTIONS
        }
    )


def as_count_columns(predicted: DataFrame, keep: Sequence[str] = (UID, MID)) -> DataFrame:
    """Rename pred_* columns to the output count names."""
    return predicted.select(*keep, *[F.col(p).alias(t) for p, t in zip(PREDICTIONS, TARGETS)])
