"""Typed, cleaned post tables with calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.columns import CONTENT, MID, TARGETS, TIME, UID
from postcast.functions.calendar import calendar_columns
from postcast.functions.cleaning import clean_content, fail_when, parse_time


def _checked_time(raw: DataFrame) -> F.Column:
    parsed = parse_time(F.col(TIME))
    return fail_when(parsed.isNull(), "unparseable post time", parsed)


def load_labelled(raw: DataFrame) -> DataFrame:
    """Labelled posts: parsed time, cleaned content, calendar columns.

    Every row is kept. An unparseable time or a null count fails the job.
    """
    time = _checked_time(raw).alias(TIME)
    counts = [
        fail_when(F.col(c).isNull(), f"null {c}", F.col(c).cast("int")).alias(c) for c in TARGETS
    ]
    typed = raw.select(F.col(UID), F.col(MID), time, *counts, clean_content(F.col(CONTENT)).alias(CONTENT))
    return typed.withColumns(calendar_columns(F.col(TIME)))


def load_unlabelled(raw: DataFrame) -> DataFrame:
    """Unlabelled posts: parsed time, cleaned content, calendar columns."""
    typed = raw.select(
        F.col(UID), F.col(MID), _checked_time(raw).alias(TIME), clean_content(F.col(CONTENT)).alias(CONTENT)
    )
    return typed.withColumns(calendar_columns(F.col(TIME)))
