"""How far the distribution of each model feature moves from one set to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postcast.columns import NUMERIC_FEATURES
from postcast.operators.features import feature_table
from postcast.session import stored

FIT = "fit"

# Ranges of values per doubling; each is summed up in a task of its own.
RANGES_PER_DOUBLING = 64


def distribution_distances(values: DataFrame, base: str = FIT) -> DataFrame:
    """Kolmogorov-Smirnov distances between sets, from rows of ``set``, ``feature`` and ``value``.

    Per feature and set other than ``base``: the largest difference between the shares
    of both sets' rows at or below any value, and both means. Equal values are counted
    together first. The running shares are summed up within ranges of values, on top
    of the totals of the ranges below, so no task sorts a whole feature.
    """
    counted = values.groupBy("feature", "value", "set").agg(F.count(F.lit(1)).alias("n"))
    span = F.signum("value") * F.floor(F.log2(1 + F.abs(F.col("value").cast("double"))) * RANGES_PER_DOUBLING)
    counted = stored(counted.withColumn("range", span), "value_counts")
    totals = counted.groupBy("feature", "set").agg(
        F.sum("n").alias("rows"), (F.sum(F.col("value").cast("double") * F.col("n")) / F.sum("n")).alias("mean"))
    fit = totals.where(F.col("set") == base).select("feature", F.col("rows").alias("fit_rows"), F.col("mean").alias("fit_mean"))
    # A few rows per feature, compared with all values of the base set and of one other.
    pairs = totals.where(F.col("set") != base).select("feature", F.col("set").alias("other"), "rows", F.col("mean").alias("set_mean")).join(fit, "feature")
    met = counted.join(pairs, "feature").where((F.col("set") == base) | (F.col("set") == F.col("other")))
    # Whole counts are summed and divided last, so equal distributions give exactly 0.
    key = ["feature", "other"]
    own = F.sum(F.when(F.col("set") != base, F.col("n")).otherwise(0))
    their = F.sum(F.when(F.col("set") == base, F.col("n")).otherwise(0))
    steps = met.groupBy(*key, "range", "value", "rows", "fit_rows").agg(own.alias("own"), their.alias("their"))
    below = Window.partitionBy(*key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = steps.groupBy(*key, "range").agg(F.sum("own").alias("own"), F.sum("their").alias("their")).select(
        *key, "range", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("own", "their")])
    upto = Window.partitionBy(*key, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.abs((F.col("own_below") + F.sum("own").over(upto)) / F.col("rows")
                  - (F.col("their_below") + F.sum("their").over(upto)) / F.col("fit_rows"))
    distances = steps.join(offsets, [*key, "range"]).withColumn("apart", apart).groupBy(*key).agg(F.max("apart").alias("distance"))
    return distances.join(pairs, key).select("feature", F.col("other").alias("set"), "distance", "fit_mean", "set_mean")


def feature_drift(fit: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """The distance of each of the 30 features between the fit fold and each other set;
    author profiles always come from the fit fold."""
    def features(name: str, posts: DataFrame) -> DataFrame:
        return feature_table(posts, fit).select(F.lit(name).alias("set"), *NUMERIC_FEATURES)

    rows = features(FIT, fit)
    for name, posts in others.items():
        rows = rows.union(features(name, posts))
    return distribution_distances(rows.unpivot("set", list(NUMERIC_FEATURES), "feature", "value"))
