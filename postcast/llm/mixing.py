"""Mixes sources to target weights by systematic sampling.

Each source has a target number of words, so each of its documents has an
expected number of copies: target over size of the source. Along the source's
documents these expectations are summed up, one random offset is added, and a
document is taken once for every whole number its sum crosses. The number of
copies is then the expected one rounded up or down, and the total is exact to
one document. Documents stand in order of length (in classes), so long and short
ones are taken alike and the words come out near the target too. In a small source a
few long documents decide the words, so of several random offsets the one that comes
nearest to the target is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postcast.llm.ranking import SLICE_ROWS, group_key, hashed_unit, numbered, ranked, slice_count
from postcast.llm.storage import written

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in order, repeating
TOTAL_SHARE = 1.5  # words of the mix over words of the corpus
MOST_COPIES = 2.0

OFFSETS = 32  # tried for each source

# Lengths within a class differ by less than a twentieth.
CLASSES_PER_DOUBLING = 16


def word_count(text: Column) -> Column:
    """Number of stretches without white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    The sources share ``total_share`` of all words by weight; what would exceed
    ``most_copies`` of a source's words goes to the others, again by weight.
    There is one row for each source, so they are ordered in one task.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    everything = Window.partitionBy(F.lit(0))
    weighed = per_source.withColumn("weight", cycle).withColumn("all", F.sum("source_size").over(everything))
    # Sources reach their cap in order of cap over weight. With the first k of them
    # capped, the level (words per unit of weight) of the others is what is left
    # over their weights. It rises until no further source reaches its cap.
    weighed = weighed.withColumn("cap", F.col("source_size") * most_copies).withColumn("full_at", F.col("cap") / F.col("weight"))
    by_level = Window.partitionBy(F.lit(0)).orderBy("full_at", F.col("source").asc_nulls_last())
    before, here = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("all") * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(here)
    return weighed.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def mixed(facts: DataFrame, carry: list[str], seed: int = 0, key: str = "doc_id", slice_rows: int = SLICE_ROWS,
          **shares) -> DataFrame:
    """``row`` (a struct of the columns in ``carry``), ``size``, ``source_size``, ``target``
    and ``copies``: how often the mix takes the document.

    ``facts`` holds the key, ``source`` and ``size`` (words) of each document. The
    same rows and seed give the same mix. A null source is a source of its own and
    sorts last. A source without any word has the target 0 and is not taken.
    """
    facts = written(facts, "mixing")
    rows = facts.select(
        F.struct(*carry).alias("row"), "size", group_key(F.col("source")).alias("origin"),
        hashed_unit(seed, F.col(key)).alias("draw"), F.xxhash64(*carry).alias("tie"))
    targets = source_targets(facts, **shares).select(group_key(F.col("source")).alias("origin"), "source_size", "target")
    pieces = slice_count(facts.count(), slice_rows)
    rows = rows.withColumn("length", F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING)).withColumn(
        "part", F.floor(F.col("draw") * pieces))
    rows = ranked(rows, "origin", ["length", "part"], [F.col("size"), F.col("draw"), F.col("tie")], targets)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = written(rows.select("row", "origin", "size", "source_size", "target", "rank", expected.alias("expected")), "mixing")

    def crossed(offset: Column) -> Column:
        return F.floor((F.col("rank") + 1) * F.col("expected") + offset) - F.floor(F.col("rank") * F.col("expected") + offset)

    offsets = [hashed_unit(seed + k, F.col("origin")) for k in range(1, OFFSETS + 1)]
    # Stored, so that its size is known before the join: a small table spares the rows a shuffle by source.
    nearest = written(rows.groupBy("origin").agg(F.array_min(F.array(*[
        F.struct(F.abs(F.sum(F.col("size") * crossed(o)) - F.max("target")).alias("miss"), o.alias("offset")) for o in offsets]))["offset"].alias("offset")), "mixing")
    return rows.join(nearest, "origin").select("row", "size", "source_size", "target", crossed(F.col("offset")).alias("copies"))


def mixed_documents(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents of the mix, unchanged, each as often as it is taken.

    Copies are decided over keys, sources and lengths alone; the texts then move
    once, to meet the decision.
    """
    facts = numbered(documents.select(key, F.col(source).alias("source"), word_count(F.col(text)).alias("size")), key, "source")
    taken = mixed(facts.select("_key", "_turn", "source", "size"), ["_key", "_turn"], key="_key")
    taken = taken.where(F.col("copies") > 0).select("row.*", "copies")
    rows = numbered(documents, key, source).select("_key", "_turn", F.struct(*documents.columns).alias("row"))
    return rows.join(taken, ["_key", "_turn"]).select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixture_report(documents: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words taken."""
    facts = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixed(facts, ["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))
