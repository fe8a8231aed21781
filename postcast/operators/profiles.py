"""Per-author history statistics and quantiles.

Exact medians and quantiles use Spark's exact percentile aggregate, whose
buffer is a value-to-count map: partial aggregation merges it map-side, so a
heavy author ships one entry per distinct value instead of one per post.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.columns import COMMENT, FORWARD, LIKE, PROFILE_COLUMNS, TARGETS, UID
from postcast.functions.metric import total_interactions

QUANTILE_COLUMNS = ("forward_q", "comment_q", "like_q")


def _with_total(history: DataFrame) -> DataFrame:
    return history.withColumn("total", total_interactions([F.col(c) for c in TARGETS]))


def user_profile(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """13 statistics per non-null author: count, means, exact medians, maxima
    and the share of posts with any interaction. Every row counts."""
    keys = [*by, UID]
    rows = _with_total(history.where(F.col(UID).isNotNull()))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("uid_post_count"),
        F.avg(FORWARD).alias("uid_forward_mean"),
        F.avg(COMMENT).alias("uid_comment_mean"),
        F.avg(LIKE).alias("uid_like_mean"),
        F.avg("total").alias("uid_total_mean"),
        F.median(FORWARD).alias("uid_forward_median"),
        F.median(COMMENT).alias("uid_comment_median"),
        F.median(LIKE).alias("uid_like_median"),
        F.median("total").alias("uid_total_median"),
        F.max(FORWARD).alias("uid_forward_max"),
        F.max(COMMENT).alias("uid_comment_max"),
        F.max(LIKE).alias("uid_like_max"),
        F.avg((F.col("total") > 0).cast("double")).alias("uid_nonzero_rate"),
    )


PROFILE_SOURCES = (FORWARD, COMMENT, LIKE, "total")


def profile_histogram(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Value histogram of the three counts and their total per non-null author."""
    rows = _with_total(history.where(F.col(UID).isNotNull()))
    return value_histogram(rows, [*by, UID], PROFILE_SOURCES)


def profile_from_histogram(hist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The :func:`user_profile` columns computed from a :func:`profile_histogram`.

    Sums are taken as exact integers and divided once, so the means equal
    those computed from the rows themselves.
    """
    keys = [*by, UID]
    n = F.col("_n")
    value = F.col("_v").cast("long")

    def of(k: int, expr: F.Column) -> F.Column:
        return F.when(F.col("_k") == k, expr)

    stats = hist.groupBy(*keys).agg(
        F.sum(of(0, n)).alias("uid_post_count"),
        *[(F.sum(of(k, value * n)) / F.sum(of(k, n))).alias(f"uid_{name}_mean")
          for k, name in enumerate(("forward", "comment", "like", "total"))],
        *[F.max(of(k, value)).cast("int").alias(f"uid_{name}_max") for k, name in enumerate(("forward", "comment", "like"))],
        (F.sum(of(3, F.when(value > 0, n).otherwise(0))) / F.sum(of(3, n))).alias("uid_nonzero_rate"),
    )
    medians = quantiles_from_histogram(
        hist, keys, [0.5], [f"uid_{name}_median" for name in ("forward", "comment", "like", "total")]
    ).drop("q")
    return stats.join(medians, keys).select(*by, UID, *PROFILE_COLUMNS)


def user_means(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Only the per-author means of the three counts (what the mean baseline needs)."""
    rows = history.where(F.col(UID).isNotNull())
    return rows.groupBy(*by, UID).agg(
        F.avg(FORWARD).alias("uid_forward_mean"),
        F.avg(COMMENT).alias("uid_comment_mean"),
        F.avg(LIKE).alias("uid_like_mean"),
    )


def value_histogram(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(keys, _k, _v, _n): how often each value occurs per group and column.

    ``_k`` is the column's position in ``columns``. The aggregate combines
    map-side, so a heavy group ships one row per distinct value.
    """
    entries = F.array(
        *[F.struct(F.lit(i).alias("_k"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(columns)]
    )
    stacked = rows.select(*keys, F.inline(entries))
    return stacked.groupBy(*keys, "_k", "_v").agg(F.count(F.lit(1)).alias("_n"))


def _levels(quantiles: Sequence[float]) -> F.Column:
    return F.array(*[F.lit(float(q)) for q in quantiles])


def _by_level(grouped: DataFrame, keys: Sequence[str], quantiles: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row per group and level from per-column arrays of quantiles."""
    levels = F.arrays_zip(_levels(quantiles).alias("q"), *[F.col(n).alias(n) for n in names])
    return grouped.select(*keys, F.inline(levels))


def exact_quantiles(rows: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    quantiles: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Interpolated quantiles of ``columns`` per group, for several levels at once.

    For n sorted values v0..v(n-1) of a group and level q, h = (n - 1) q and the
    result interpolates linearly between v(floor h) and v(ceil h). The exact
    percentile aggregate keeps a value-to-count map per group and merges the
    maps map-side first, so a heavy group costs one entry per distinct value.
    Returns one row per group and level, with a ``q`` column.
    """
    grouped = rows.groupBy(*keys).agg(
        *[F.percentile(F.col(c).cast("double"), _levels(quantiles)).alias(n) for c, n in zip(columns, names)]
    )
    return _by_level(grouped, keys, quantiles, names)


def quantiles_from_histogram(hist: DataFrame, keys: Sequence[str], quantiles: Sequence[float],
                             names: Sequence[str]) -> DataFrame:
    """The same quantiles from a :func:`value_histogram` (counts as frequencies)."""
    keys = list(keys)
    per_column = hist.groupBy(*keys, "_k").agg(F.percentile(F.col("_v"), _levels(quantiles), F.col("_n")).alias("_q"))
    grouped = per_column.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_k") == i, F.col("_q"))).alias(n) for i, n in enumerate(names)]
    )
    return _by_level(grouped, keys, quantiles, names)


def user_quantiles(recent: DataFrame, quantile: float, by: Sequence[str] = ()) -> DataFrame:
    """Per non-null author: the ``quantile`` of each count (forward_q, ...)."""
    rows = recent.where(F.col(UID).isNotNull())
    out = exact_quantiles(rows, [*by, UID], TARGETS, [quantile], QUANTILE_COLUMNS)
    return out.drop("q")


def user_quantile_grid(recent: DataFrame, quantiles: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`user_quantiles` for several levels at once (adds ``q``)."""
    rows = recent.where(F.col(UID).isNotNull())
    return exact_quantiles(rows, [*by, UID], TARGETS, quantiles, QUANTILE_COLUMNS)


def approx_user_quantiles(recent: DataFrame, quantile: float, accuracy: int = 10000) -> DataFrame:
    """Per-author quantiles from bounded-size sketches (rank error about n / accuracy).

    Each author keeps a fixed-size summary regardless of its post count, so a
    heavy author costs no more memory than a light one.
    """
    rows = recent.where(F.col(UID).isNotNull())
    return rows.groupBy(UID).agg(
        *[
            F.percentile_approx(c, float(quantile), accuracy).cast("double").alias(name)
            for c, name in zip(TARGETS, QUANTILE_COLUMNS)
        ]
    )


def approx_profile_medians(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-author approximate medians of the counts and their total; exact post count."""
    rows = _with_total(history.where(F.col(UID).isNotNull()))
    names = ("forward_median", "comment_median", "like_median", "total_median")
    return rows.groupBy(UID).agg(
        F.count(F.lit(1)).alias("posts"),
        *[
            F.percentile_approx(c, 0.5, accuracy).cast("double").alias(name)
            for c, name in zip((*TARGETS, "total"), names)
        ],
    )
