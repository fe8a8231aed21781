"""Near-duplicate vectors by lattice hashing.

Random projections take a vector to eight dimensions, several times over; there
the nearest point of the E8 lattice, the densest packing, is its cell. Vectors
are compared with those in their own cell and, since a close vector may lie just
across a border, the cells next in line. The cosine decides.

Equal vectors are handled as one. A cell's vectors are dealt into blocks, and
only a block and its partner meet in a task, so a crowded cell is shared out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.llm.components import connected_components
from postcast.llm.storage import written
from postcast.llm.textscan import mix

LEAST_COSINE = 0.98
TABLES = 6
PROBES = 3  # neighbouring cells searched besides the own one
# Cells to the length of a unit vector: vectors at the least cosine then lie
# about half a cell apart.
SCALE = 1.0
BLOCK = 4_000


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """Twice the nearest E8 point of each row: the better of the nearest points of
    D8 (integers with an even sum) and of D8 shifted by a half."""
    def even(y: np.ndarray) -> np.ndarray:
        whole = np.rint(y)
        off = y - whole
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(whole.sum(axis=1) % 2)
        whole[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
        return whole

    a, b = even(x), even(x - 0.5) + 0.5
    nearer = ((x - b) ** 2).sum(axis=1) < ((x - a) ** 2).sum(axis=1)
    return (2 * np.where(nearer[:, None], b, a)).astype(np.int64)


def cells(unit: np.ndarray, seed: int = 0) -> np.ndarray:
    """Keys (vectors x tables x 1 + probes) of each vector's own cell and of those
    reached by a step along the axes where it lies closest to a border."""
    n, size = unit.shape
    out = np.zeros((n, TABLES, 1 + PROBES), np.uint64)
    random = np.random.default_rng([seed, size])
    for t in range(TABLES):
        x = unit @ (random.standard_normal((size, 8)) * SCALE)
        own = nearest_lattice_points(x)
        rest = 2 * x - own
        # Neighbours lie at (+-1, +-1, 0, ...) or (+-1/2, ...) from a lattice point;
        # the likeliest follow the largest remainders.
        order = np.argsort(-np.abs(rest), axis=1)
        sign = np.where(rest >= 0, 1, -1)
        points = [own]
        for first, second in ((0, 1), (0, 2)):
            step = np.zeros_like(own)
            for k in (first, second):
                np.put_along_axis(step, order[:, k: k + 1], 2 * np.take_along_axis(sign, order[:, k: k + 1], 1), 1)
            points.append(own + step)
        half = sign.copy()
        odd = np.flatnonzero((half < 0).sum(axis=1) % 2)
        half[odd, order[odd, -1]] *= -1
        points.append(own + half)
        for p, point in enumerate(points[: 1 + PROBES]):
            key = np.full(n, t + 1, np.uint64)
            for k in range(8):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + point[:, k].astype(np.uint64))
            out[:, t, p] = key
    return out


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        keys: list = [None] * len(vectors)
        for size in {len(v) for v in vectors}:
            rows = [i for i, v in enumerate(vectors) if len(v) == size]
            unit = np.array([vectors[i] for i in rows], np.float64)
            unit /= np.linalg.norm(unit, axis=1)[:, None]
            for i, key in zip(rows, cells(unit).view(np.int64).reshape(len(rows), -1)):
                keys[i] = key
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), batch.column("copies"), batch.column("vector"), pa.array(keys, pa.list_(pa.int64()))],
            ["id", "label", "copies", "vector", "cells"])


def _meet(least: float):
    """Compares vectors that share a meeting: residents of a cell with each other
    and with those that look in from a neighbouring cell."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["meeting", "visitor"])
        unit = np.array(group["vector"].tolist(), np.float64)
        norm = np.linalg.norm(unit, axis=1)
        ids, side, both = (group[c].to_numpy() for c in ("id", "side", "both"))
        resident, meeting = ~group["visitor"].to_numpy(), group["meeting"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(meeting)) + 1).tolist(), len(group)]
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, stop in zip(cuts, cuts[1:]):
            end = start + int(resident[start:stop].sum())
            for at in range(start, end, 1024):
                to = min(at + 1024, end)
                i, j = np.nonzero(unit[at:to] @ unit[start:stop].T / np.outer(norm[at:to], norm[start:stop]) >= least)
                i, j = i + at, j + start
                # Two blocks that meet leave the pairs within each to its own meeting.
                new = (ids[i] != ids[j]) & (~both[i] | (side[i] != side[j]))
                a.append(np.minimum(ids[i], ids[j])[new])
                b.append(np.maximum(ids[i], ids[j])[new])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()

    return run


def near_vector_links(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Linked pairs ``a`` < ``b`` of distinct vectors with equal labels, from rows of
    ``id``, ``label``, ``copies`` and ``vector`` (array<double>, finite, not zero)."""
    indexed = written(vectors.mapInArrow(_index, "id long, label int, copies long, vector array<double>, cells array<long>"), "near_vectors")
    places = indexed.select("id", "label", F.size("vector").alias("size"), F.posexplode("cells").alias("n", "cell")).withColumn(
        "visitor", F.col("n") % (1 + PROBES) != 0).drop("n")
    key = ["label", "size", "cell"]
    crowd = places.groupBy(*key).agg(F.count(F.lit(1)).alias("members"), F.sum((~F.col("visitor")).cast("long")).alias("residents"))
    crowd = crowd.where("members > 1 and residents > 0").withColumn("blocks", F.ceil(F.col("members") / BLOCK))
    placed = places.join(crowd.select(*key, "blocks"), key).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    # Every two blocks of a cell meet once, and each block meets itself.
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    meeting = F.xxhash64(*key, F.least("block", "partner"), F.greatest("block", "partner"))
    meetings = placed.withColumn("partner", partner).select(
        meeting.alias("meeting"), "id", "visitor", F.col("block").alias("side"), (F.col("block") != F.col("partner")).alias("both"))
    meetings = written(meetings, "near_vectors")
    # Many small meetings share a task's call; a full block has about one of its own.
    calls = max(1, meetings.count() // BLOCK)
    full = meetings.join(indexed.select("id", "vector"), "id").withColumn("call", F.pmod("meeting", F.lit(calls)))
    return full.groupBy("call").applyInPandas(_meet(least), "a long, b long").distinct()


def near_duplicate_vectors(embeddings: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest vec_id reachable by links) and ``kept`` (whether that is its own).

    Two vectors are linked if their labels are equal and not null and their cosine
    is ``least`` or more. Vectors that are null, zero, empty or hold null or
    non-finite components, and those without a label, are linked with nothing.
    Rows that repeat an id are vectors of their own in the counts.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        (F.size("embedding") > 0) & F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    good = embeddings.where(usable).select("vec_id", F.col("label").cast("int").alias("label"), vector.alias("vector"))
    distinct = written(good.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "near_vectors")
    links = written(near_vector_links(distinct.select("id", "label", "copies", "vector"), least), "near_vectors")
    both = links.union(links.select("b", "a"))
    others = both.join(distinct.select(F.col("id").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    roots = connected_components(links)
    classes = distinct.join(others, distinct["id"] == others["a"], "left").join(roots, distinct["id"] == roots["node"], "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    linked = good.join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = embeddings.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
