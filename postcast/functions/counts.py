"""Turning real-valued predictions into counts, and the log target transform."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from postcast.columns import DEFAULT_PREDICTION_CAP


def to_count(value: Column) -> Column:
    """Floor at 0, round half to even in double precision, as a 32-bit int."""
    return F.rint(F.greatest(value.cast("double"), F.lit(0.0))).cast("int")


def scale_count(count: Column, factor: float) -> Column:
    """Multiply an integer count by a double factor and round again."""
    return to_count(count.cast("double") * F.lit(float(factor)))


def blend_counts(left: Column, right: Column, right_weight: float) -> Column:
    """(1 - w) * left + w * right in double precision, rounded to a count."""
    w = float(right_weight)
    return to_count(F.lit(1.0 - w) * left.cast("double") + F.lit(w) * right.cast("double"))


def log_target(count: Column) -> Column:
    """ln(1 + count)."""
    return F.log1p(count.cast("double"))


def inverse_log_target(value: Column, cap: int = DEFAULT_PREDICTION_CAP) -> Column:
    """Clip a log-scale prediction to [0, ln(1 + cap)] and map it back."""
    upper = F.lit(math.log1p(cap))
    return F.expm1(F.least(F.greatest(value.cast("double"), F.lit(0.0)), upper))
