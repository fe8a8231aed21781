"""What topics and emoticons in a text add to a post's interactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postcast.columns import CONTENT, TARGETS, UID
from postcast.functions.metric import total_interactions
from postcast.functions.text import BRACKET_EMOJI
from postcast.session import stored

TOPIC = "#[^#]+#"


def _signals(text: Column) -> Column:
    """The distinct emoticons and topics of a text, with their marks."""
    def found(kind: str, pattern: str) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("signal")))

    return F.array_distinct(F.concat(found("emoticon", BRACKET_EMOJI), found("topic", TOPIC)))


def text_signal_lift(posts: DataFrame) -> DataFrame:
    """Per emoticon and topic: its posts and authors, and the mean interactions of its posts
    over what the same authors' posts earn without it.

    Authors whose posts all have the signal say nothing about it and are left out of the
    comparison. Posts are summed up per author and signal first; an author's posts
    without a signal are then all posts less those with it.
    """
    rows = posts.where(F.col(UID).isNotNull()).select(
        UID, total_interactions([F.col(t) for t in TARGETS]).alias("total"), _signals(F.col(CONTENT)).alias("signals"))
    authors = rows.groupBy(UID).agg(F.count(F.lit(1)).alias("all_posts"), F.sum("total").alias("all_total"))
    # Stored, so that the join can split an author of very many signals.
    having = stored(rows.select(UID, "total", F.inline("signals")).groupBy(UID, "kind", "signal").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("total").alias("total")), "author_signals")
    others = F.col("all_posts") - F.col("posts")
    usual = F.col("posts") * F.try_divide((F.col("all_total") - F.col("total")).cast("double"), others.cast("double"))
    lifts = having.join(authors, UID).groupBy("kind", "signal").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("authors"), F.sum(F.when(others > 0, F.col("posts")).otherwise(0)).alias("compared_posts"),
        F.sum(F.when(others > 0, F.col("total"))).alias("total"), F.sum(usual).alias("usual"))
    return lifts.select(
        "kind", "signal", "posts", "authors", "compared_posts", F.try_divide("total", "compared_posts").alias("mean_total"),
        F.try_divide("usual", "compared_posts").alias("usual_total"), F.try_divide(F.col("total").cast("double"), F.col("usual")).alias("lift"))
