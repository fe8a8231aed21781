"""Hard negatives: vectors of another label that score almost like a true match.

Vectors are compared by the inner product of their rounded components. The search is a
threshold join in the manner of L2AP (Anastasiu and Karypis, 2014). The index holds a
vector under its leading dimensions only, up to where the norm of the rest cannot make
up a score by itself. The scores of these dimensions are summed up, a pair is dropped
if the norms of both rests cannot lift it to the threshold, and the others are
completed. Thresholds begin high and sink until each anchor's window is full or its
lower end is reached, so the result is exact.

Anchors and vectors are dealt into blocks, and each block of anchors meets each block
of vectors in a group of its own: no task holds more than one of either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postcast.llm.storage import written

LEVELS = 256  # steps to a component's unit
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80

BLOCK_ROWS = 20_000
BLOCK_ANCHORS = 2_000

# Dimensions added to the partial scores at once, anchors searched at once, and pairs
# completed at once.
STEP = 8
TOGETHER = 64
PAIRS = 1 << 16
# Parts of a window searched in turn, from its upper end.
SINKING = (0.125, 0.25, 0.5, 1.0)


def _rests(vectors: np.ndarray) -> np.ndarray:
    """For each vector the norm of what follows its first 0, 1, 2, ... steps of dimensions."""
    rest = np.zeros((len(vectors), -(-vectors.shape[1] // STEP) + 1))
    for step in range(rest.shape[1] - 2, -1, -1):
        rest[:, step] = rest[:, step + 1] + (vectors[:, step * STEP: (step + 1) * STEP] ** 2).sum(axis=1)
    return np.sqrt(rest)


class VectorIndex:
    """Vectors by dimension, those that carry most first."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.whole = vectors
        self.leading = np.argsort(-(vectors.astype(np.float64) ** 2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.leading].astype(np.float64)
        self.rest = _rests(self.vectors)
        self.longest = float(self.rest[:, 0].max(initial=0.0))

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vector and score of all pairs that score ``least`` (one per query) or more."""
        q = queries[:, self.leading].astype(np.float64)
        q_rest = _rests(q)
        if self.longest * q_rest[:, 0].max() >= 2.0 ** 52:
            # Doubles would round such scores; whole numbers of any size do not.
            score = np.clip(queries.astype(object) @ self.whole.astype(object).T, -(1 << 63), (1 << 63) - 1).astype(np.int64)
            i, j = np.nonzero(score >= least[:, None])
            return i, j, score[i, j]
        # Scores are whole numbers, so half a unit covers the rounding of norms.
        bar = least - 0.5
        entered = (self.rest * q_rest.max(axis=0) >= bar.min())[:, :-1].sum(axis=1)
        order = np.argsort(-entered, kind="stable")
        order = order[: np.count_nonzero(entered)] if bar.min() > 0 else order
        entered = entered[order]
        score = np.zeros((len(q), len(order)))
        for step in range(self.rest.shape[1] - 1):
            under = order[: np.count_nonzero(entered > step)]
            part = slice(step * STEP, (step + 1) * STEP)
            score[:, : len(under)] += q[:, part] @ self.vectors[under, part].T
        i, j = np.nonzero(score + q_rest[:, entered] * self.rest[order, entered] >= bar[:, None])
        total, j, entered = score[i, j], order[j], entered[j]
        for at in range(0, len(i), PAIRS):
            open_ = at + np.flatnonzero(entered[at: at + PAIRS] < self.rest.shape[1] - 1)
            total[open_] = np.einsum("ij,ij->i", q[i[open_]], self.vectors[j[open_]])
        fits = total >= bar[i]
        return i[fits], j[fits], np.rint(total[fits]).astype(np.int64)


def fill_windows(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchors: pd.DataFrame, wanted: int, same: bool) -> pd.DataFrame:
    """The best ``wanted`` vectors of each anchor with a score from ``low`` to ``high``,
    of its own label (without itself) if ``same``, else of others."""
    index, found = VectorIndex(vectors), []
    for at in range(0, len(anchors), TOGETHER):
        part = anchors.iloc[at: at + TOGETHER]
        queries, anchor, label, low, high = (np.array(part[c].tolist()) for c in ("vector", "id", "label", "low", "high"))
        reach = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1)) * index.longest + 1
        top, bottom = np.minimum(high, reach), np.maximum(low, -reach)
        left = np.flatnonzero(top >= bottom)
        for share in SINKING:
            if not len(left):
                break
            least = np.floor(top[left] - share * (top[left] - bottom[left])) if share < 1 else np.maximum(low[left], -reach[left])
            i, j, score = index.reaching(queries[left], least)
            i = left[i]
            fits = (score <= high[i]) & ((labels[j] == label[i]) & (ids[j] != anchor[i]) if same else labels[j] != label[i])
            i, j, score = i[fits], j[fits], score[fits]
            order = np.lexsort((ids[j], -score, i))
            i, j, score = i[order], j[order], score[order]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            done = np.bincount(i, minlength=len(part))[left] >= wanted if share < 1 else np.ones(len(left), bool)
            take = (place < wanted) & np.isin(i, left[done])
            found.append(pd.DataFrame({"anchor": anchor[i[take]], "high": high[i[take]], "id": ids[j[take]], "score": score[take]}))
            left = left[~done]
    return pd.concat(found) if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("anchor", "high", "id", "score")})


def _best(vectors: DataFrame, rows: int, anchors: DataFrame, wanted: int, same: bool) -> DataFrame:
    """``anchor``, ``high``, ``id``, ``score`` and ``rank`` of each anchor's best ``wanted``."""
    row_blocks, anchor_blocks = max(1, -(-rows // BLOCK_ROWS)), max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, *more: Column) -> DataFrame:
        return frame.select("id", "label", "vector", *more, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    # Never null, or pandas would round all limits to doubles.
    no_limit = F.lit(0).cast("long")
    meetings = dealt(vectors, "rows", row_blocks, "anchors", anchor_blocks, no_limit.alias("low"), no_limit.alias("high"), F.lit(False).alias("asks")).unionByName(
        dealt(anchors, "anchors", anchor_blocks, "rows", row_blocks, F.col("low"), F.col("high"), F.lit(True).alias("asks")))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy(bool)
        stored, asking = group[~asks], group[asks]
        if not len(stored) or not len(asking):
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("anchor", "high", "id", "score")})
        return fill_windows(stored["id"].to_numpy(), stored["label"].to_numpy(), np.array(stored["vector"].tolist(), np.int64), asking, wanted, same)

    found = meetings.groupBy(F.size("vector"), "rows", "anchors").applyInPandas(run, "anchor long, high long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "high").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= wanted)


def hard_negatives(embeddings: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   levels: int = LEVELS, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Negatives for each anchor and each of its best positives.

    ``anchor`` says which rows are anchors. A component x counts as floor(``levels``
    x), and two vectors score the inner product of these. An anchor's positives are
    its ``positives`` best rows of the same label; the negatives of each are the
    ``negatives`` best rows of other labels that score no more than the positive and
    at least ``least_percent`` of it. Of equal scores the smaller id comes first.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id or label, a null
    vector or a null or non-finite component take no part; vectors of unlike lengths
    never meet; a repeated id counts once, with its least label and vector. Scores
    beyond 64 bits count as the largest or smallest such number.
    """
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(levels * x.cast("double")))
    usable = embeddings.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = usable.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"), anchor.alias("asks")).alias("row"))
    vectors = written(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "hard_negatives")
    count = vectors.count()
    far = (1 << 63) - 1
    anchors = vectors.where("asks").drop("asks").withColumns({"low": F.lit(-far), "high": F.lit(far)})
    best = written(_best(vectors, count, anchors, positives, True).select(
        F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "hard_negatives")
    # Below zero the window is empty: such a share of a score is more than the score.
    score = F.col("positive_score")
    low = F.call_function("div", score.cast("decimal(20,0)") * least_percent + 99, F.lit(100).cast("decimal(3,0)"))
    windows = best.where(score >= 0).select("anchor_id", low.alias("low"), score.alias("high")).distinct()
    asking = anchors.drop("low", "high").join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    near = _best(vectors, count, asking, negatives, False).select(
        F.col("anchor").alias("anchor_id"), F.col("high").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.join(near, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
