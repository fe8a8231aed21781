"""Model features: calendar, text, per-author profile and hashed n-gram vectors."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postcast.columns import (
    CALENDAR_COLUMNS,
    CONTENT,
    MID,
    NUMERIC_FEATURES,
    PROFILE_COLUMNS,
    TEXT_FEATURE_COLUMNS,
    TIME,
    UID,
)
from postcast.functions.calendar import calendar_columns
from postcast.functions.hashing import bucket_batches, vector_batches
from postcast.functions.text import char_ngrams, collapse_whitespace, text_feature_columns
from postcast.operators.profiles import user_profile
from postcast.session import stored

DEFAULT_BUCKETS = 65536
ENTRIES = T.ArrayType(T.StructType().add("index", T.IntegerType()).add("value", T.DoubleType()))


def text_features(posts: DataFrame) -> DataFrame:
    """uid, mid and the twelve text features of each post's cleaned content."""
    cols = text_feature_columns(F.col(CONTENT))
    return posts.select(UID, MID, *[cols[name].alias(name) for name in TEXT_FEATURE_COLUMNS])


def calendar_features(times: DataFrame) -> DataFrame:
    """Calendar columns per distinct parsed time."""
    distinct = times.select(TIME).distinct()
    return distinct.select(TIME, *[c.alias(n) for n, c in calendar_columns(F.col(TIME)).items()])


def feature_table(posts: DataFrame, history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 30 numeric features per post, as 32-bit floats.

    Calendar columns come from the loaded posts, text features from their
    content, profile columns from ``history`` (zeros for a null or unseen
    author). ``keep`` names extra columns to carry along. Texts are measured
    before the join, so they only move if they are kept.
    """
    text = text_feature_columns(F.col(CONTENT))
    own = posts.select(
        UID, MID, *keep,
        *[F.col(c).cast("float").alias(c) for c in CALENDAR_COLUMNS],
        *[text[c].alias(c) for c in TEXT_FEATURE_COLUMNS],
    )
    profile = [F.coalesce(F.col(c).cast("float"), F.lit(0.0).cast("float")).alias(c) for c in PROFILE_COLUMNS]
    joined = own.join(stored(user_profile(history), "author_statistics"), UID, "left")
    return joined.select(*own.columns, *profile)


def char_ngram_table(posts: DataFrame) -> DataFrame:
    """Each distinct cleaned content with its character 2- and 3-grams."""
    return posts.select(CONTENT).distinct().select(CONTENT, char_ngrams(F.col(CONTENT)).alias("ngrams"))


def with_vector(rows: DataFrame, numbers: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS, name: str = "vector") -> DataFrame:
    """Replaces the columns ``text`` and ``numbers`` by a vector of (index, value) pairs, sorted
    by index: the non-zero numbers, then the unit-length hashed n-gram counts of ``text``.

    The n-grams are those of :func:`char_ngrams`, hashed with seed-0 MurmurHash3 on whole
    Arrow batches. It is a narrow step: no shuffle.
    """
    texts = rows.withColumn("text", collapse_whitespace(F.col("text")))
    schema = T.StructType([f for f in rows.schema.fields if f.name not in ("text", *numbers)]).add(name, ENTRIES)
    return texts.mapInArrow(functools.partial(vector_batches, numbers=numbers, buckets=buckets, name=name), schema)


def hashed_text_vectors(posts: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One hashed vector per distinct cleaned content."""
    return with_vector(posts.select(CONTENT).distinct().withColumn("text", F.col(CONTENT)), buckets=buckets)


def hashed_bucket_collisions(texts: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per bucket that some n-gram of ``content`` falls into: how many distinct ones share it.

    Each task drops its repeated n-grams before they move, so the shuffle grows with
    the distinct n-grams and not with the texts.
    """
    grams = texts.select(F.explode(char_ngrams(F.col(CONTENT))).alias("ngram")).distinct()
    hashed = grams.mapInArrow(functools.partial(bucket_batches, buckets=buckets), "bucket int")
    return hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("ngrams"))


def design_vectors(features: DataFrame, keep: tuple[str, ...] = (), buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """uid, mid, ``keep`` and the sparse design vector (numeric block, then text).

    ``features`` is a :func:`feature_table` that keeps ``content``; the text block is hashed row by
    row, so the texts never move between tasks.
    """
    rows = features.select(UID, MID, *keep, *NUMERIC_FEATURES, F.col(CONTENT).alias("text"))
    return with_vector(rows, NUMERIC_FEATURES, buckets, "features")
