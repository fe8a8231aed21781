"""Tells whether one set of predictions beats another, or only by chance over authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.columns import UID
from postcast.functions.metric import signed_hit

CLEAR = 1.96  # standard errors


def compare_models(scored: DataFrame) -> DataFrame:
    """Per pair of models: the difference of their indicator scores, its standard error and
    whether it is clear.

    ``scored`` holds ``uid``, ``model``, ``precision`` and ``weight``; all models predict the
    same posts. The error is the jackknife's over authors: posts of one author rise and
    fall together, so each author is left out as a whole. Rows without an author
    count as one. With a single author there is no error to state.
    """
    per_author = scored.groupBy(UID, "model").agg(
        F.sum(signed_hit(F.col("precision"), F.col("weight"), "indicator")).alias("hit"), F.sum("weight").alias("weight"))
    # One row per model.
    whole = per_author.groupBy("model").agg(F.sum("hit").alias("all_hit"), F.sum("weight").alias("all_weight"))
    without = F.try_divide((F.col("all_hit") - F.col("hit")).cast("double"), (F.col("all_weight") - F.col("weight")).cast("double"))
    entries = per_author.join(F.broadcast(whole), "model").groupBy(UID).agg(F.collect_list(F.struct(
        "model", (F.col("all_hit") / F.col("all_weight")).alias("score"), without.alias("without"))).alias("entries"))
    pairs = F.flatten(F.transform("entries", lambda a: F.transform(
        F.filter("entries", lambda b: b["model"] > a["model"]),
        lambda b: F.struct(a["model"].alias("model_a"), b["model"].alias("model_b"), (a["score"] - b["score"]).alias("difference"),
                           (a["without"] - b["without"]).alias("left_out")))))
    compared = entries.select(F.inline(pairs)).groupBy("model_a", "model_b").agg(
        F.max("difference").alias("difference"), F.sqrt((F.count(F.lit(1)) - 1) * F.var_pop("left_out")).alias("standard_error"),
        F.count(F.lit(1)).alias("authors"))
    return compared.withColumn("clear", F.abs("difference") > CLEAR * F.col("standard_error"))
