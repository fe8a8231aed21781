"""Data and error-analysis reports over posts and scored candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postcast.columns import CONTENT, MID, PREDICTIONS, TARGET_NAMES, TARGETS, TIME, UID
from postcast.functions.calendar import calendar_columns
from postcast.functions.metric import engagement_weight, passes, relative_deviation, total_interactions
from postcast.session import stored

FIELDS = (UID, MID, TIME, *TARGETS, CONTENT)


def _hit_rate(hit_weight: F.Column, weight: F.Column) -> F.Column:
    return F.try_divide(hit_weight.cast("double"), weight.cast("double"))


def tie_weight_share(candidates: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per candidate: weight and posts whose precision is exactly the threshold."""
    tie = F.col("precision") == F.lit(float(threshold))
    out = candidates.groupBy("model").agg(
        F.sum(F.when(tie, F.col("weight")).otherwise(0)).cast("long").alias("tie_weight"),
        F.count_if(tie).alias("tie_posts"),
        F.sum("weight").cast("long").alias("total_weight"),
    )
    return out.withColumn("tie_share", _hit_rate(F.col("tie_weight"), F.col("total_weight")))


def _pass_stats() -> list[F.Column]:
    hit = passes(F.col("precision"))
    return [
        F.count(F.lit(1)).alias("posts"),
        F.count_if(hit).alias("passed_posts"),
        F.sum("weight").cast("long").alias("weight"),
        _hit_rate(F.sum(F.when(hit, F.col("weight")).otherwise(0)), F.sum("weight")).alias("indicator_precision"),
    ]


def score_by_user(candidates: DataFrame) -> DataFrame:
    """Per candidate and non-null author of the scored posts."""
    return candidates.where(F.col(UID).isNotNull()).groupBy("model", UID).agg(*_pass_stats())


def score_by_calendar(candidates: DataFrame) -> DataFrame:
    """Per candidate and posting date of the scored posts."""
    cal = calendar_columns(F.col(TIME))
    dated = candidates.withColumns({"date": cal["date"], "dayofweek": cal["dayofweek"]})
    return dated.groupBy("model", "date", "dayofweek").agg(*_pass_stats())


def deviation_breakdown(candidates: DataFrame) -> DataFrame:
    """Per candidate and target: mean |d|, mean d, and over/under shares."""
    per_target = F.array(
        *[
            F.struct(
                F.lit(name).alias("target"),
                relative_deviation(F.col(p), F.col(t), absolute=False).alias("d"),
                (F.col(p) > F.col(t)).alias("over"),
                (F.col(p) < F.col(t)).alias("under"),
            )
            for name, p, t in zip(TARGET_NAMES, PREDICTIONS, TARGETS)
        ]
    )
    rows = candidates.select("model", F.inline(per_target))
    return rows.groupBy("model", "target").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(F.abs("d")).alias("mean_abs_deviation"),
        F.avg("d").alias("mean_signed_deviation"),
        F.avg(F.col("over").cast("double")).alias("over_share"),
        F.avg(F.col("under").cast("double")).alias("under_share"),
    )


def cold_start_posts(validation: DataFrame, fit: DataFrame) -> DataFrame:
    """Posts whose author is null or has no post in ``fit`` (exact match)."""
    known = stored(fit.where(F.col(UID).isNotNull()).select(UID).distinct(), "known_authors")
    return validation.join(known, UID, "left_anti").select(UID, MID, TIME, *TARGETS)


def data_profile(fit: DataFrame, validation: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Rows, authors, zero and heavy posts, empty texts, text volume and cold
    starts of each set.

    The three sets are stacked and summed up per author before anything moves.
    """
    known = fit.where(F.col(UID).isNotNull()).select(UID).distinct().withColumn("_known", F.lit(True))
    total = total_interactions([F.col(t) for t in TARGETS])
    labelled_cols = [UID, CONTENT, total.alias("_total")]
    stacked = (
        fit.select(F.lit("fit").alias("set"), *labelled_cols)
        .unionByName(validation.select(F.lit("validation").alias("set"), *labelled_cols))
        .unionByName(unlabelled.select(F.lit("unlabelled").alias("set"), UID, CONTENT, F.lit(None).cast("long").alias("_total")))
    )
    per_author = stacked.groupBy("set", UID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_total") == 0).alias("zero_posts"),
        F.count_if(F.col("_total") > 100).alias("heavy_posts"),
        F.count_if(F.col(CONTENT) == "").alias("empty_content"),
        F.sum(F.length(CONTENT)).alias("content_chars"),
    )
    cold = (F.col("set") != "fit") & F.col("_known").isNull()
    labelled_set = F.col("set") != "unlabelled"
    return per_author.join(known, UID, "left").groupBy("set").agg(
        F.sum("rows").alias("rows"),
        F.count(UID).alias("authors"),
        F.when(labelled_set, F.sum("zero_posts")).alias("zero_posts"),
        F.when(labelled_set, F.sum("heavy_posts")).alias("heavy_posts"),
        F.sum("empty_content").alias("empty_content"),
        F.sum("content_chars").alias("content_chars"),
        F.sum(F.when(cold, F.col("rows")).otherwise(F.lit(0).cast("long"))).alias("cold_start_posts"),
    )


def post_key_audit(raw: DataFrame) -> DataFrame:
    """Post ids on two or more rows: rows, distinct versions, largest total.

    Repeated ids are found first from a narrow per-id count (map-side
    combined); only the rows of those ids then move with their text to have
    their distinct versions counted.
    """
    keyed = raw.where(F.col(MID).isNotNull())
    total = total_interactions([F.col(t) for t in TARGETS])
    repeated = keyed.groupBy(MID).agg(
        F.count(F.lit(1)).alias("rows"), F.max(total).alias("max_total")
    ).where(F.col("rows") >= 2)
    rows = keyed.join(repeated.select(MID), MID, "left_semi")
    versions = rows.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("_n")).groupBy(MID).agg(
        F.count(F.lit(1)).alias("versions")
    )
    return repeated.join(versions, MID).select(
        MID, "rows", "versions", (F.col("versions") == 1).alias("exact_repeat"), "max_total"
    )


def engagement_by_hour(posts: DataFrame) -> DataFrame:
    """Per weekday and hour: posts, mean counts and the share with no interaction."""
    total = total_interactions([F.col(t) for t in TARGETS])
    return posts.groupBy("dayofweek", "hour").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.avg(t).alias(f"mean_{n}") for n, t in zip(TARGET_NAMES, TARGETS)],
        F.avg(total).alias("mean_total"),
        F.avg((total == 0).cast("double")).alias("zero_share"),
    )


def top_engagement_users(fit: DataFrame, k: int = 100) -> DataFrame:
    """The k authors with the most interactions, with their share of all of them.

    The ranking is a top-k: each partition keeps its best k and one task
    merges them, so only k rows per partition move.
    """
    total = total_interactions([F.col(t) for t in TARGETS])
    grand = fit.select(F.sum(total)).scalar()
    per_user = fit.where(F.col(UID).isNotNull()).groupBy(UID).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(total).alias("interactions")
    )
    top = per_user.orderBy(F.desc("interactions"), F.asc(UID)).limit(int(k))
    # The window runs over the k rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("interactions"), F.asc(UID))))
    return ranked.select(
        F.col("rank").cast("int"), UID, "posts", "interactions",
        F.try_divide(F.col("interactions").cast("double"), grand.cast("double")).alias("share"),
    )


def cold_start_share(fit: DataFrame, validation: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Per set: rows and engagement weight from authors with no fit-fold post.

    Such authors get zero from every history baseline, so their weight share
    bounds what better cold-start handling could gain. Weights are null for
    the unlabelled set, which has no counts.
    """
    known = fit.where(F.col(UID).isNotNull()).select(UID).distinct().withColumn("_known", F.lit(True))
    weight = engagement_weight([F.col(t) for t in TARGETS])
    stacked = validation.select(F.lit("validation").alias("set"), UID, weight.alias("_w")).unionByName(
        unlabelled.select(F.lit("unlabelled").alias("set"), UID, F.lit(None).cast("long").alias("_w"))
    )
    cold = F.col("_known").isNull()
    per_author = stacked.groupBy("set", UID).agg(F.count(F.lit(1)).alias("rows"), F.sum("_w").alias("_w"))
    out = per_author.join(known, UID, "left").groupBy("set").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(cold, F.col("rows")).otherwise(F.lit(0).cast("long"))).alias("cold_rows"),
        F.sum("_w").alias("weight"),
        F.sum(F.when(cold, F.col("_w")).otherwise(F.lit(0).cast("long"))).alias("cold_weight"),
    )
    return out.select(
        "set", "rows", "cold_rows",
        F.try_divide(F.col("cold_rows").cast("double"), F.col("rows").cast("double")).alias("cold_share"),
        "weight", F.when(F.col("weight").isNotNull(), F.col("cold_weight")).alias("cold_weight"),
        F.try_divide(F.col("cold_weight").cast("double"), F.col("weight").cast("double")).alias("cold_weight_share"),
    )


def template_text_share(posts: DataFrame) -> DataFrame:
    """Per author: posts, posts whose text another post of the author repeats, and their share.

    A post is a distinct post id of the author; each row without one is a post of its
    own. Texts are told apart by their SHA-256 digest, and an empty text repeats nothing.
    Posts are counted per author and text before they meet again, so the author of a
    million equal texts is a handful of rows.
    """
    text = F.when(F.col(CONTENT) != "", F.sha2(F.col(CONTENT), 256))
    rows = posts.where(F.col(UID).isNotNull()).select(UID, MID, text.alias("text"))
    # One row per post id and text, and one for all rows without an id.
    seen = stored(rows.groupBy(UID, MID, "text").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "posts", F.when(F.col(MID).isNull(), F.col("rows")).otherwise(1)), "author_texts")
    repeated = seen.where(F.col("text").isNotNull()).groupBy(UID, "text").agg(F.sum("posts").alias("posts")).where("posts > 1")
    marked = seen.join(repeated.select(UID, "text", F.lit(True).alias("repeats")), [UID, "text"], "left")
    # A post id may stand for several texts; it is one post all the same.
    repeats = F.coalesce("repeats", F.lit(False))
    known = marked.where(F.col(MID).isNotNull()).groupBy(UID, MID).agg(
        F.lit(1).cast("long").alias("posts"), F.max(repeats).cast("long").alias("template_posts"))
    unknown = marked.where(F.col(MID).isNull()).select(UID, MID, "posts", (repeats.cast("long") * F.col("posts")).alias("template_posts"))
    return known.union(unknown).groupBy(UID).agg(F.sum("posts").alias("posts"), F.sum("template_posts").alias("template_posts")).withColumn(
        "template_share", F.col("template_posts") / F.col("posts"))
