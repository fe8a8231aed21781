"""Scores texts with a weighted backoff automaton over words.

Every word of the corpus is a state: the history of the word that follows it. An
arc reads a word that the corpus has there and carries its smoothed
log-probability; all other words take the state's failure arc, which costs the
weight of backing off, and are read without a history. A text is read once from
left to right, its state being the last word, and the weights are added up.

The automaton grows with the corpus, so it is a distributed table. The weight of an
arc is stored as its gain over the failure arc: a traversal always adds the weight
of failing, and the gain where the arc exists. Frequent arcs are at hand in every
task; the keys of all others are looked up in one join.

A text is read as its lower-cased words (A-Z only) and an end, which is also the
state it starts from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postcast.llm.language_id import held_out
from postcast.llm.storage import scratch_tables, written
from postcast.llm.textscan import NOT_SPACE, Words, WordScanner, slices

DISCOUNT = 0.75  # taken from every count and given to what was not seen

# Arcs that make up this share of the corpus or more go to every task. There are at
# most 2 / LEAST_SHARE of them, however large the corpus is.
LEAST_SHARE = 5e-7

# Parts that the states are split into, a power of two. More parts need less disk at a
# time and read the training texts more often.
PARTS = 4

# Distinct pairs of words that a task counts before it hands them on.
_FLUSH = 1 << 21

_END = np.uint64(0x9E3779B97F4A7C15)
_ONE, _REST = np.uint64(1), np.uint64(63)


def _steps(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, state and token of every step of reading the texts."""
    state = np.full(len(words.key) + len(words.first) - 1, _END, np.uint64)
    state[np.arange(len(words.key)) + words.row + 1] = words.key
    # A text's last step reads the end, with which the next text starts.
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first) + 1), state, np.roll(state, -1)


def _merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """State, token and count of the distinct pairs in ``parts``."""
    state, token, n = (np.concatenate(x) for x in zip(*parts))
    _, at, where = np.unique(_arc_keys(state, token), return_index=True, return_inverse=True)
    return state[at], token[at], np.bincount(where, n, len(at)).astype(np.int64)


def _counted(texts: DataFrame, part: int | None = None) -> DataFrame:
    """``state``, ``token`` and ``n`` of the pairs of words whose state is in ``part``; without
    a part, how often each word occurs (its state is 0).

    Counts are merged over a task as far as memory allows, before they are shuffled.
    """
    def rows(state: np.ndarray, token: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        whole = pa.RecordBatch.from_arrays([pa.array(state.view(np.int64)), pa.array(token.view(np.int64)), pa.array(n)], ["state", "token", "n"])
        for at in range(0, len(n), 1 << 16):
            yield whole.slice(at, 1 << 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, parts, merged, waiting = WordScanner(NOT_SPACE), [], 0, 0
        for batch in slices(batches, "text"):
            _, state, token = _steps(scanner.scan(batch.column("text")))
            if part is None:
                state = np.zeros_like(token)
            else:
                here = _part(state) == part
                state, token = state[here], token[here]
            parts.append(_merged([(state, token, np.ones(len(state), np.int64))]))
            waiting += len(parts[-1][2])
            if waiting > max(merged, _FLUSH // 4):
                parts = [_merged(parts)]
                merged, waiting = len(parts[0][2]), 0
                if merged > _FLUSH:
                    yield from rows(*parts.pop())
                    merged = 0
        if parts:
            yield from rows(*_merged(parts))

    return texts.select("text").mapInArrow(run, "state long, token long, n long").groupBy("state", "token").agg(F.sum("n").alias("n"))


def _part(state: np.ndarray) -> np.ndarray:
    return state & np.uint64(PARTS - 1)


def _arc_keys(state: np.ndarray, token: np.ndarray) -> np.ndarray:
    return (state << _ONE | state >> _REST) ^ token


def _arc_key(state: str, token: str) -> Column:
    """The same key as ``_arc_keys``."""
    return F.shiftleft(state, 1).bitwiseOR(F.shiftrightunsigned(state, 63)).bitwiseXOR(F.col(token))


class Automaton(NamedTuple):
    """The tables of the automaton, one for each part of its states, the number of
    tokens it was learned from and that of distinct ones.

    A table has a row for each word (``seen`` is how often it occurs) and for each
    arc (``seen`` is null): ``key``, ``n`` and ``gain``. A word's gain is its log10
    probability without a history plus the weight of its failure arc.
    """

    parts: list[DataFrame]
    tokens: int
    distinct: int


def learn_automaton(texts: DataFrame, save: Callable[[DataFrame], DataFrame]) -> Automaton:
    """The automaton of all texts; ``save`` stores its tables.

    All arcs of a state are in one part. The parts are learned one after the other,
    which bounds the disk that the pairs of words need on their way.
    """
    words = save(_counted(texts).select(F.col("token").alias("state"), F.col("n").alias("seen")))
    tokens, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count(F.lit(1))).first()
    words = words.withColumn("alone", (F.col("seen") - DISCOUNT) / max(tokens, 1) + unseen_probability(tokens, distinct))
    parts = []
    for part in range(PARTS):
        with scratch_tables(texts.sparkSession, "language_model") as save_arcs:
            arcs = save_arcs(_counted(texts, part))
            states = save_arcs(arcs.groupBy("state").agg((DISCOUNT * F.count(F.lit(1))).alias("left")).join(words, "state"))
            gains = arcs.join(states.select("state", "left"), "state").join(words.select(F.col("state").alias("token"), "alone"), "token").select(
                _arc_key("state", "token").alias("key"), "n", F.lit(None).cast("long").alias("seen"),
                F.log10(1 + (F.col("n") - DISCOUNT) / (F.col("left") * F.col("alone"))).cast("float").alias("gain"))
            alone = states.select(F.col("state").alias("key"), F.col("seen").alias("n"), "seen",
                                  F.log10(F.col("alone") * F.col("left") / F.col("seen")).cast("float").alias("gain"))
            parts.append(save(alone.union(gains)))
    return Automaton(parts, tokens, distinct)


def unseen_probability(tokens: int, distinct: int) -> float:
    """Of a word that the corpus lacks: an equal part of what the discounts left over."""
    return DISCOUNT * distinct / tokens / (distinct + 1) if tokens else 1.0


def score_texts(documents: DataFrame, training: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Scores the column ``text`` of ``documents`` by models of ``training``.

    Returns ``row`` (a struct of the document's columns, or those in ``carry``),
    ``n_tokens`` (words and one end), ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (add-one word model) and ``score`` (automaton), both
    log10 probabilities. A null text counts as empty: it is its end alone. Without
    any training text every token is the one unseen word, and both scores are 0.
    """
    spark = documents.sparkSession
    with scratch_tables(spark, "language_model") as save:
        automaton, tokens, distinct = learn_automaton(training, save)
        often = pd.concat([part.where(F.col("n") >= LEAST_SHARE * tokens).select("key", F.coalesce("seen", F.lit(0)).alias("seen"), "gain").toPandas()
                           for part in automaton]).sort_values("key")
        steps = save(_walked(documents, often, carry))
        rare = [save(steps.select("at", F.explode(f"rare_{k}").alias("key")).join(part, "key").groupBy("at").agg(
            F.count("seen").alias("more_known"), F.sum(F.log10(F.coalesce("seen", F.lit(0)) + 1)).alias("more_base"),
            F.sum(F.col("gain").cast("double")).alias("more_gain"))) for k, part in enumerate(automaton)]
        more = reduce(DataFrame.union, rare).groupBy("at").agg(*[F.sum(c).alias(c) for c in ("more_known", "more_base", "more_gain")])
        n_known = F.col("known") + F.coalesce("more_known", F.lit(0))
        unseen = float(np.log10(unseen_probability(tokens, distinct)))
        scored = steps.drop(*[f"rare_{k}" for k in range(PARTS)]).join(more, "at", "left").select(
            "row", "n_tokens", n_known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
            (F.col("gain") + F.coalesce("more_gain", F.lit(0.0)) + (F.col("n_tokens") - n_known) * unseen).alias("score"))
        return written(scored, "language_model")


def _walked(documents: DataFrame, often: pd.DataFrame, carry: list[str] | None) -> DataFrame:
    """Per document, numbered by ``at``: its tokens, what the frequent words and arcs in
    ``often`` add, and for each part of the automaton the keys to look up there."""
    shared = documents.sparkSession.sparkContext.broadcast(cloudpickle.dumps(tuple(often[c].to_numpy() for c in ("key", "seen", "gain"))))
    lists = [f"rare_{k}" for k in range(PARTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, gain = cloudpickle.loads(shared.value)
        base, scanner = np.log10(seen + 1.0), WordScanner(NOT_SPACE)
        for batch in slices(batches, "text"):
            n = batch.num_rows
            row, state, token = _steps(scanner.scan(batch.column("text")))
            length = np.bincount(row, minlength=n)
            key, row, part = np.concatenate([state, _arc_keys(state, token)]).view(np.int64), np.concatenate([row, row]), np.tile(_part(state), 2)
            at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
            hit = known[at] == key if len(known) else np.zeros(len(key), bool)
            here, at, rest, key, part = row[hit], at[hit], row[~hit], key[~hit], part[~hit]
            order = np.argsort(rest, kind="stable")
            rest, key, part = rest[order], key[order], part[order]
            rare = []
            for k in range(PARTS):
                offsets = np.concatenate([[0], np.cumsum(np.bincount(rest[part == k], minlength=n))])
                rare.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(key[part == k])))
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array(length, pa.int64()), pa.array(np.bincount(here[seen[at] > 0], minlength=n), pa.int64()),
                pa.array(np.bincount(here, base[at], n), pa.float64()), pa.array(np.bincount(here, gain[at], n), pa.float64()), *rare,
            ], ["row", "n_tokens", "known", "base", "gain", *lists])

    rows = documents.select(F.struct(*(carry or documents.columns)).alias("row"), "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, known long, base double, gain double, " + ", ".join(
        f"{c} array<long>" for c in lists)).withColumn("at", F.monotonically_increasing_id())


def language_model_report(documents: DataFrame) -> DataFrame:
    """Scores of every document; six of seven folds are learned from, ``held_out``
    marks documents of the seventh."""
    return score_texts(documents, documents.where(~held_out("doc_id", 7, 2)), ["doc_id"]).select(
        "row.doc_id", held_out("row.doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
