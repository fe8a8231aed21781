"""Ingesting a delivery into the curated posts table, exactly once per file.

Valid records are written partitioned by ``file_name`` with dynamic partition
overwrite: a rerun of the same delivery (after a stop, say) replaces exactly
the partitions of its files, so no record is ever stored twice, and a new
delivery adds its own partitions beside the old ones. Invalid records go to a
quarantine table the same way.

An overwrite touches only partitions that get rows. So each delivered file also
leaves one receipt in both tables, a row with nothing but the file's name: a file
that comes again without a valid (or without an invalid) record loses its old rows
too. ``stored_records`` reads a table without its receipts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postcast.sources.delivery import FILE, DEFAULT_BLOCK_LINES, parsed_delivery, rejected_records, valid_posts

CURATED_COLUMNS = (FILE, "line_no", "uid", "mid", "time", "forward_count", "comment_count", "like_count", "content")


@dataclass
class Ingested:
    posts: DataFrame
    rejects: DataFrame


def stored_records(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The records of a table that ``ingest`` writes, with the columns of ``like``.

    The schema is given, since a table may hold no record yet, and a file may be
    named like a number.
    """
    return spark.read.schema(like.schema).parquet(path).where(F.col("line_no").isNotNull()).select(like.columns)


def ingest(spark: SparkSession, lines: DataFrame, curated_path: str, quarantine_path: str,
           block_lines: int = DEFAULT_BLOCK_LINES) -> Ingested:
    """Parse delivered lines, write valid and invalid records, and return both
    as read back from the written tables (restricted to the delivered files)."""
    parsed = parsed_delivery(lines, block_lines).persist()
    files = lines.select(FILE).distinct()
    posts, rejects = valid_posts(parsed).select(*CURATED_COLUMNS), rejected_records(parsed)
    try:
        for frame, path in ((posts, curated_path), (rejects, quarantine_path)):
            (frame.unionByName(files, allowMissingColumns=True).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(FILE).parquet(path))
    finally:
        parsed.unpersist()
    return Ingested(
        stored_records(spark, curated_path, posts).join(files, FILE, "left_semi"),
        stored_records(spark, quarantine_path, rejects).join(files, FILE, "left_semi"))
