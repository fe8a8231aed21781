"""The engagement-weighted precision metric as column expressions.

Per post and target k, the relative deviation is d_k = (p_k - t_k) / (t_k + 5)
(absolute by default). A post's precision is 1 - 0.5 d_forward - 0.25
d_comment - 0.25 d_like, evaluated left to right in doubles. A post passes when
its precision is strictly above 0.8. Its weight is min(total, 100) + 1 from the
true counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postcast.columns import (
    DEFAULT_SMOOTHING,
    DEFAULT_TARGET_WEIGHTS,
    DEFAULT_THRESHOLD,
    DEFAULT_WEIGHT_CAP,
)

SIGN_MODES = ("indicator", "math_sign")


def total_interactions(counts: Sequence[Column]) -> Column:
    """Sum of the counts as a 64-bit integer."""
    total = counts[0].cast("long")
    for count in counts[1:]:
        total = total + count.cast("long")
    return total


def engagement_weight(counts: Sequence[Column], cap: int = DEFAULT_WEIGHT_CAP) -> Column:
    """min(total, cap) + 1, as a 64-bit integer."""
    return F.least(total_interactions(counts), F.lit(int(cap)).cast("long")) + F.lit(1).cast("long")


def relative_deviation(pred: Column, truth: Column, absolute: bool = True,
                       smoothing: float = DEFAULT_SMOOTHING) -> Column:
    """(p - t) / (t + smoothing) in doubles; absolute unless asked otherwise."""
    t = truth.cast("double")
    d = (pred.cast("double") - t) / (t + F.lit(float(smoothing)))
    return F.abs(d) if absolute else d


def post_precision(preds: Sequence[Column], truths: Sequence[Column], absolute: bool = True,
                   smoothing: float = DEFAULT_SMOOTHING,
                   target_weights: Sequence[float] = DEFAULT_TARGET_WEIGHTS) -> Column:
    """1 - w0 d0 - w1 d1 - w2 d2, subtracted left to right without regrouping."""
    precision = F.lit(1.0)
    for pred, truth, weight in zip(preds, truths, target_weights):
        precision = precision - F.lit(float(weight)) * relative_deviation(pred, truth, absolute, smoothing)
    return precision


def passes(precision: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    return precision > F.lit(float(threshold))


def signed_hit(precision: Column, weight: Column, sign_mode: str,
               threshold: float = DEFAULT_THRESHOLD) -> Column:
    """The weight a post contributes to the numerator of the score."""
    if sign_mode == "indicator":
        return F.when(passes(precision, threshold), weight).otherwise(F.lit(0).cast("long"))
    if sign_mode == "math_sign":
        thr = F.lit(float(threshold))
        return (
            F.when(precision > thr, weight)
            .when(precision < thr, -weight)
            .otherwise(F.lit(0).cast("long"))
        )
    raise ValueError(f"unsupported sign mode: {sign_mode!r}")


def score_aggregates(precision: Column, weight: Column, threshold: float = DEFAULT_THRESHOLD,
                     prefix: str = "") -> list[Column]:
    """Aggregate expressions for both scores and the pass counts.

    Weights are summed as 64-bit integers, so the scores do not depend on row
    order or partitioning. Empty input gives null scores.
    """
    hit = F.sum(signed_hit(precision, weight, "indicator", threshold))
    signed = F.sum(signed_hit(precision, weight, "math_sign", threshold))
    total = F.sum(weight)
    return [
        F.try_divide(hit.cast("double"), total.cast("double")).alias(prefix + "indicator_precision"),
        F.try_divide(signed.cast("double"), total.cast("double")).alias(prefix + "math_sign_precision"),
        F.count_if(passes(precision, threshold)).alias(prefix + "passed_posts"),
        F.count(F.lit(1)).alias(prefix + "total_posts"),
    ]
