"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LABELLED_TABLE = "train_posts"
UNLABELLED_TABLE = "predict_posts"
DELIVERY_TABLE = "post_lines"
SUBMISSION_TABLE = "submission_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of ``data_dir`` as a DataFrame (Parquet, pushdown on)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_in_stored_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with each row's file and position within it (``_file``, ``_row``)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def first_rows(positioned: DataFrame, n: int) -> DataFrame:
    """The first n rows in stored order (files by name, rows in file order).

    Only per-file row counts are ordered (one row per file); the rows
    themselves are kept or dropped by a filter, so no task sorts the table.
    """
    sizes = positioned.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    ordered = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_rows").over(ordered), F.lit(0)).alias("_offset"))
    # One row per file of the table: a small, bounded side.
    kept = positioned.join(F.broadcast(offsets.where(F.col("_offset") < int(n))), "_file")
    return kept.where(F.col("_offset") + F.col("_row") < int(n)).drop("_file", "_row", "_offset")
