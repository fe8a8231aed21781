"""Parameter grids and the rolling backtest of the history candidates.

Each grid is one job: the grid points are attached to every holdout row
(a small literal array exploded per row), predictions are computed per point
and all points are scored in one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.columns import DEFAULT_SCALES, MID, PREDICTIONS, TARGETS, TIME, UID
from postcast.functions.counts import to_count
from postcast.functions.metric import score_aggregates
from postcast.operators.baselines import attach_statistics, quantile_prediction_columns
from postcast.operators.profiles import QUANTILE_COLUMNS, user_quantile_grid
from postcast.operators.scoring import candidate_columns, candidate_rows, leaderboard, select_model, with_precision

BACKTEST_CUTOFFS = ("2015-04-01 00:00:00", "2015-05-01 00:00:00", "2015-06-01 00:00:00", "2015-07-01 00:00:00")
RECIPE_QUANTILES = (0.5, 0.55, 0.58, 0.6, 0.65, 0.7)
RECIPE_DAYS = (7, 14, 30, 60)
FORWARD_SCALES = (0.8, 0.9, 1.0, 1.1, 1.2, 1.3)
COMMENT_SCALES = (0.6, 0.7, 0.8, 0.9, 1.0)
BLEND_WEIGHTS = tuple(k / 20 for k in range(21))


def _scores(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    scored = with_precision(rows)
    return scored.groupBy(*by).agg(*score_aggregates(F.col("precision"), F.col("weight")))


def _explode_grid(rows: DataFrame, points: Sequence[dict]) -> DataFrame:
    grid = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in p.items()]) for p in points])
    return rows.select("*", F.inline(grid))


def backtest_cutoffs(labelled: DataFrame, cutoffs: Sequence[str] = BACKTEST_CUTOFFS) -> DataFrame:
    """Both candidates at several monthly cutoffs: history before each cutoff,
    holdout the month that starts at it."""
    cuts = [F.lit(c).cast("timestamp_ntz") for c in cutoffs]
    history = labelled.select(
        "*", F.explode(F.filter(F.array(*cuts), lambda c: F.col(TIME) < c)).alias("cutoff")
    )
    month = F.trunc(F.col(TIME), "month").cast("timestamp_ntz")
    holdout = labelled.withColumn("cutoff", month).where(F.col("cutoff").isin(*cuts))
    board = leaderboard(candidate_rows(holdout, history, by=["cutoff"]), by=["cutoff"])
    winners = select_model(board, by=["cutoff"]).select("cutoff", F.col("selected_model").alias("_winner"))
    return board.join(winners, "cutoff").select(
        "cutoff", "model", F.col("total_posts").alias("holdout_rows"), "indicator_precision",
        "math_sign_precision", "passed_posts", (F.col("model") == F.col("_winner")).alias("winner"),
    )


def recipe_grid(validation: DataFrame, fit: DataFrame, quantiles: Sequence[float] = RECIPE_QUANTILES,
                days: Sequence[int] = RECIPE_DAYS, scales: Sequence[float] = DEFAULT_SCALES) -> DataFrame:
    """Scaled recent-quantile scores for every (q, recent_days) pair.

    An author's quantiles of all pairs travel as one map, so each post is joined
    once and copied for the pairs only afterwards.
    """
    anchored = fit.withColumn("_anchor", fit.select(F.max(TIME)).scalar())
    windows = F.filter(
        F.array(*[F.lit(int(d)) for d in days]),
        lambda d: F.col(TIME) >= F.col("_anchor") - F.make_dt_interval(d),
    )
    recent = anchored.select("*", F.explode(windows).alias("recent_days")).drop("_anchor")
    quantiles_by_point = user_quantile_grid(recent, quantiles, by=["recent_days"])
    points = [{"q": float(q), "recent_days": int(d)} for q in quantiles for d in days]
    point = F.struct("q", "recent_days")
    per_author = quantiles_by_point.groupBy(UID).agg(
        F.map_from_entries(F.collect_list(F.struct(point, F.struct(*QUANTILE_COLUMNS)))).alias("_quantiles"))
    joined = attach_statistics(validation.select(UID, MID, *TARGETS), per_author, [UID])
    rows = _explode_grid(joined, points).withColumn("_at", F.try_element_at("_quantiles", point))
    predicted = rows.select("q", "recent_days", *TARGETS, "_at.*").withColumns(quantile_prediction_columns(scales))
    return _scores(predicted, ["q", "recent_days"]).select(
        "q", "recent_days", "indicator_precision", "math_sign_precision", "passed_posts"
    )


def scale_grid(validation: DataFrame, fit: DataFrame, forward_scales: Sequence[float] = FORWARD_SCALES,
               comment_scales: Sequence[float] = COMMENT_SCALES, like_scale: float = 1.0) -> DataFrame:
    """Recent-quantile scores for every (forward, comment) calibration pair."""
    base = candidate_columns(validation.select(UID, MID, *TARGETS), fit, scales=None)
    points = [{"forward_scale": float(f), "comment_scale": float(c)} for f in forward_scales for c in comment_scales]
    rows = _explode_grid(base, points)
    factors = (F.col("forward_scale"), F.col("comment_scale"), F.lit(float(like_scale)))
    scaled = rows.withColumns(
        {p: to_count(F.col("q_" + p).cast("double") * f) for p, f in zip(PREDICTIONS, factors)}
    )
    return _scores(scaled, ["forward_scale", "comment_scale"]).select(
        "forward_scale", "comment_scale", "indicator_precision", "math_sign_precision", "passed_posts"
    )


def blend_weight_grid(validation: DataFrame, fit: DataFrame, weights: Sequence[float] = BLEND_WEIGHTS) -> DataFrame:
    """Scores of (1 - w) mean + w scaled quantile for every weight w."""
    base = candidate_columns(validation.select(UID, MID, *TARGETS), fit)
    rows = _explode_grid(base, [{"w": float(w)} for w in weights])
    w = F.col("w")
    blended = rows.withColumns(
        {
            p: to_count((F.lit(1.0) - w) * F.col("m_" + p).cast("double") + w * F.col("q_" + p).cast("double"))
            for p in PREDICTIONS
        }
    )
    return _scores(blended, ["w"]).select("w", "indicator_precision", "math_sign_precision", "passed_posts")

