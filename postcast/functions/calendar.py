"""Calendar columns derived from a wall-clock timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(time: Column) -> dict[str, Column]:
    """date, hour, day of month, month, weekday (Monday 0) and weekend flag."""
    weekday = F.weekday(time)
    return {
        "date": F.to_date(time),
        "hour": F.hour(time).cast("tinyint"),
        "day": F.dayofmonth(time).cast("tinyint"),
        "month": F.month(time).cast("tinyint"),
        "dayofweek": weekday.cast("tinyint"),
        "is_weekend": weekday.isin(5, 6).cast("tinyint"),
    }
