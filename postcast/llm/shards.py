"""Deals documents into training shards that all have the corpus's mixture.

Proportional stratified interleaving: the documents of each source are put in a
seeded random order, each gets its fractional rank there, and all are sorted by
that rank. A random offset per source keeps small sources from meeting at one rank. Every stretch of the result then holds the sources in the corpus's
proportions, and cutting it into equal stretches gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.llm.ranking import SLICE_ROWS, group_key, hashed_unit, numbered, ranked, slice_count
from postcast.llm.storage import written

SHARDS = 40
LAW = "rows"  # the shards' row counts differ by one at most


def sharded(documents: DataFrame, carry: list[str], shards: int = SHARDS, seed: int = 0,
            key: str = "doc_id", source: str = "source", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``row`` (a struct of the columns in ``carry``, which should be short ones),
    ``shard`` and ``slot``, the place in the shard, from 0 without gaps.

    The same rows and seed give the same shards. A null source is a source of
    its own. Rows that repeat a key count one by one. With fewer rows than
    shards some shards stay empty.
    """
    rows = documents.select(
        F.struct(*carry).alias("row"), group_key(F.col(source)).alias("origin"),
        hashed_unit(seed, F.col(key)).alias("draw"), F.xxhash64(*carry).alias("tie"))
    n = documents.count()
    pieces = slice_count(n, slice_rows)
    first = ranked(rows.withColumn("part", F.floor(F.col("draw") * pieces)), "origin", ["part"], [F.col("draw"), F.col("tie")])
    fraction = (F.col("rank") + hashed_unit(seed + 1, F.col("origin"))) / F.col("group_rows")
    first = written(first.select("row", "origin", fraction.alias("fraction"), F.col("rank").alias("turn")), "shards")
    placed = ranked(first.withColumn("part", F.floor(F.col("fraction") * pieces)).withColumn("all", F.lit(0)),
                    "all", ["part"], [F.col("fraction"), F.col("origin"), F.col("turn")])
    # Shard s holds the places from ceil(s n / shards) on.
    return placed.withColumn("shard", F.expr(f"(rank * {shards}) div {max(n, 1)}")).select(
        "row", F.col("shard").cast("int").alias("shard"),
        (F.col("rank") - F.expr(f"(shard * {n} + {shards - 1}) div {shards}")).alias("slot"))


def shard_report(documents: DataFrame) -> DataFrame:
    """Per document: stored size (text bytes and a header of 16), the text's
    CRC-32, the law the shards keep to, its shard and its slot there."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    facts = documents.select("doc_id", "source", (F.octet_length(content) + 16).cast("long").alias("size"),
                             F.crc32(content).alias("text_crc32"))
    return sharded(facts, ["doc_id", "size", "text_crc32"]).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit(LAW).alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(documents: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The documents with the new columns ``shard`` and ``slot``, which replace
    columns of the same names.

    Shards are dealt over keys and sources alone; the texts then move once, to
    meet their shard by key and turn among rows that repeat the key.
    """
    rows = numbered(documents.drop("shard", "slot"), key, source)
    dealt = sharded(rows.select("_key", "_turn", source), ["_key", "_turn"], key="_key", source=source)
    return rows.join(dealt.select("row.*", "shard", "slot"), ["_key", "_turn"]).drop("_key", "_turn")
