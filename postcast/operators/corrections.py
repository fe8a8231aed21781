"""One current row per post from stored rows, repeats and later corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.columns import CONTENT, MID, TARGETS, TIME, UID

IDENTITY = (UID, MID, TIME, CONTENT)


def merge_versions(posts: DataFrame) -> DataFrame:
    """Rows that agree in author, post id, time and text become one, with the largest
    value of each count and the number of ``versions`` behind it.

    Counts only grow during the week that they cover, so the largest is the latest.
    Null authors agree with each other. A row without a post id can't be matched and
    stays as it is.
    """
    known = posts.where(F.col(MID).isNotNull()).groupBy(*IDENTITY).agg(
        *[F.max(t).alias(t) for t in TARGETS], F.count(F.lit(1)).alias("versions"))
    unknown = posts.where(F.col(MID).isNull()).withColumn("versions", F.lit(1).cast("long"))
    columns = [UID, MID, TIME, *TARGETS, CONTENT, "versions"]
    return known.select(columns).union(unknown.select(columns))
