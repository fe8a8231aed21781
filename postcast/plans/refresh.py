"""Upserting the stored author profile with a new delivery.

The store is a folder of numbered versions (``version=N``); readers take the
latest. An upsert recomputes only the authors the delivery touches, over all
of their rows (old history plus delivered posts, so medians and maxima are
exact, never merged from summaries), keeps every other author's stored row,
and writes the result as the next version. Because touched authors are
recomputed from the history and the delivery themselves, rerunning the same
delivery writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postcast.columns import TARGETS, TIME, UID
from postcast.operators.profiles import user_profile
from postcast.sources import versions


def refreshed_profile(stored: DataFrame, history: DataFrame, delivered: DataFrame) -> DataFrame:
    """The stored profile with every author of ``delivered`` recomputed."""
    touched = delivered.where(F.col(UID).isNotNull()).select(UID).distinct()
    columns = [UID, TIME, *TARGETS]
    rows = history.select(*columns).join(touched, UID, "left_semi").unionByName(delivered.select(*columns))
    recomputed = user_profile(rows)
    kept = stored.join(touched, UID, "left_anti")
    return kept.unionByName(recomputed.select(*stored.columns))


def latest_profile(spark: SparkSession, store: str) -> DataFrame | None:
    return versions.latest(spark, store)


def save_profile(spark: SparkSession, store: str, profile: DataFrame) -> DataFrame:
    """Write ``profile`` as the next version of the store and return it, read back."""
    found = versions.versions(spark, store)
    number = (found[-1] + 1) if found else 1
    versions.write_version(profile, store, number)
    return spark.read.parquet(versions.version_path(store, number))


def upsert_profile(spark: SparkSession, store: str, history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Apply a delivery to the latest stored profile (built from ``history``
    when the store is empty) and store the result as a new version."""
    stored = latest_profile(spark, store)
    if stored is None:
        stored = save_profile(spark, store, user_profile(history))
    return save_profile(spark, store, refreshed_profile(stored, history, delivered))
