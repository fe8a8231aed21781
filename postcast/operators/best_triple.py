"""A history candidate that answers with a past result of the same author.

An author's options are the (forward, comment, like) triples of past posts. Each is
worth the weight of the past posts that would have passed had it been predicted for
them all, and the best one is predicted from then on.

Equal triples are compared once, with the weight of all their posts. A prediction can
only pass if its forwards come near the true ones, so options meet only the triples in
their own and the two neighbouring bands of forward counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postcast.columns import DEFAULT_SMOOTHING, DEFAULT_TARGET_WEIGHTS, DEFAULT_THRESHOLD, PREDICTIONS, TARGETS, UID
from postcast.functions.metric import engagement_weight, passes, post_precision, total_interactions
from postcast.operators.baselines import attach_statistics
from postcast.session import stored

BEST_TRIPLE_MODEL = "author_best_triple"

# Forwards alone may deviate by this share before a post fails; in logarithms, bands
# slightly wider than that keep all passing pairs within one band of each other.
_REACH = (1 - DEFAULT_THRESHOLD) / DEFAULT_TARGET_WEIGHTS[0]
_BAND = -math.log(1 - _REACH) * 1.001


def _band(forwards: Column) -> Column:
    near = F.greatest(forwards + F.lit(DEFAULT_SMOOTHING), F.lit(1.0))
    return F.floor(F.log(near) / _BAND)


def best_triples(history: DataFrame) -> DataFrame:
    """``uid`` and pred_*: the triple of each author that scores highest over the
    author's own rows. Of equal ones the smallest total comes first, then the fewest
    forwards, then the fewest comments."""
    truths = [F.col(t) for t in TARGETS]
    triples = history.where(F.col(UID).isNotNull()).groupBy(UID, *TARGETS).agg(
        F.sum(engagement_weight(truths)).alias("weight")).withColumn("band", _band(F.col(TARGETS[0])))
    # Read back from storage, a heavy author's triples are split in the join.
    triples = stored(triples, "author_triples")
    options = triples.select(UID, *[F.col(t).alias(p) for t, p in zip(TARGETS, PREDICTIONS)],
                             F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    choice = [F.col(p) for p in PREDICTIONS]
    values = options.join(triples, [UID, "band"]).where(passes(post_precision(choice, truths))).groupBy(
        UID, *PREDICTIONS).agg(F.sum("weight").alias("value"))
    order = F.struct(F.col("value"), -total_interactions(choice), -choice[0], -choice[1])
    return values.groupBy(UID).agg(F.max_by(F.struct(*PREDICTIONS), order).alias("best")).select(UID, "best.*")


def with_best_triple(posts: DataFrame, history: DataFrame) -> DataFrame:
    """Adds pred_* columns: the author's best past triple, or zeros without history."""
    joined = attach_statistics(posts, best_triples(history), [UID])
    return joined.withColumns({p: F.coalesce(F.col(p), F.lit(0)) for p in PREDICTIONS})
