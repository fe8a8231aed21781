"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from postcast.session import run_folder

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back, so that
    later steps neither recompute it nor depend on any executor."""
    return _write(df, run_folder(df.sparkSession, job))


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like ``written`` for large tables that only this block needs.

    Its tables go at the end of the block, and the shuffle files of each write go as
    soon as its table stands.
    """
    folder, number = run_folder(spark, job), count()
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield lambda df: _write(df, f"{folder}/{next(number)}")
    finally:
        spark.conf.unset(_REMOVE_SHUFFLES) if before is None else spark.conf.set(_REMOVE_SHUFFLES, before)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
