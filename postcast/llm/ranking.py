"""Exact positions in a sorted order, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that share a slice are numbered in one task.
SLICE_ROWS = 50_000


def slice_count(rows: int, slice_rows: int = SLICE_ROWS) -> int:
    return max(1, -(-rows // slice_rows))


def group_key(column: Column) -> Column:
    """A text that is never null and differs wherever the column differs."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def hashed_unit(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def ranked(df: DataFrame, group: str, slices: list[str], order: list[Column], facts: DataFrame | None = None) -> DataFrame:
    """Adds ``rank``, the position (from 0) of each row within its group, and
    ``group_rows``, the group's number of rows.

    Rows are ordered by the columns ``slices``, then by ``order``; none of ``group``
    and ``slices`` may be null. The slices must be even enough for a task to hold
    one, and few enough for their counts to be summed up within a group: the
    caller cuts them, for example from a hash. A row's position is its slice's
    offset plus its position there, so a group of any size is spread over many
    tasks. ``facts``, one row per ``group``, are joined on the way.
    """
    keys = [group, *slices]
    whole = Window.partitionBy(group)
    before = whole.orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), F.sum("_n").over(whole).alias("group_rows"))
    if facts is not None:
        offsets = offsets.join(facts, group)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return df.withColumn("_place", place).join(offsets, keys).withColumn(
        "rank", F.col("_offset") + F.col("_place")).drop("_offset", "_place")


def numbered(documents: DataFrame, key: str, source: str) -> DataFrame:
    """Adds ``_key`` and ``_turn``, which tell rows apart even if they repeat ``key``:
    short columns can be worked on alone and then join the full rows again."""
    turn = F.row_number().over(Window.partitionBy("_key").orderBy(F.col(source)))
    return documents.withColumn("_key", group_key(F.col(key))).withColumn("_turn", turn)
