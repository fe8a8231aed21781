"""Finds passages of benchmark items in documents (multi-pattern search).

Every run of ``window`` consecutive words of an item is a pattern; a shorter
item is one pattern as a whole. Documents are searched as Wu and Manber do, with
words for letters: a table tells for the last two words of a position how far
the search may move on before any pattern can end; where it can't move, the
pattern's first and last words choose the few patterns to look at, and a direct
comparison of the words decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.llm.textscan import WordScanner, mix, slices
from postcast.session import shared_dir

WINDOW = 13
LEAST_SHARE = 0.05  # of a document's words, from which it counts as contaminated

# Benchmark text searched in one pass over the documents. It bounds what each
# task holds; a larger benchmark takes more passes.
BLOCK_BYTES = 8 << 20

_SLOTS = 1 << 20
_LANE = 256


class PhraseTable:
    """All patterns of one length, with the tables to search for them."""

    def __init__(self, size: int, keys: np.ndarray, starts: np.ndarray, items: np.ndarray, phrases: list[bytes]) -> None:
        self.size, self.block = size, min(2, size)
        self.furthest = size - self.block + 1
        self.shift = np.full(_SLOTS, self.furthest, np.uint8)
        for j in range(self.block - 1, size):
            slot = self._slot(keys, starts + j)
            np.minimum.at(self.shift, slot, size - 1 - j)
        bucket = self._bucket(keys, starts + size - 1)
        order = np.argsort(bucket, kind="stable")
        self.bucket, self.items = bucket[order], items[order]
        self.phrases = [phrases[i] for i in order]

    def _pair(self, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        return mix(keys[at] + (keys[at - 1] << np.uint64(1) if self.block == 2 else np.uint64(0)))

    def _slot(self, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (self._pair(keys, at) % np.uint64(_SLOTS)).astype(np.int64)

    def _bucket(self, keys: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix(self._pair(keys, last) ^ mix(self._pair(keys, last - self.size + self.block)))

    def find(self, words) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern of every occurrence."""
        # Stretches of up to _LANE possible last words are searched side by side.
        low, high = words.first[:-1] + self.size - 1, words.first[1:]
        lanes = np.maximum(0, -(-(high - low) // _LANE))
        at = np.repeat(low, lanes) + _LANE * (np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        stop = np.minimum(at + _LANE, np.repeat(high, lanes))
        found = []
        while len(at):
            step = self.shift[self._slot(words.key, at)]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            open_ = at < stop
            at, stop = at[open_], stop[open_]
        last = np.concatenate(found) if found else np.zeros(0, np.int64)
        bucket = self._bucket(words.key, last)
        a, b = (np.searchsorted(self.bucket, bucket, side) for side in ("left", "right"))
        first = np.repeat(last - self.size + 1, b - a)
        pattern = np.repeat(a, b - a) + np.arange(len(first)) - np.repeat(np.cumsum(b - a) - (b - a), b - a)
        same = np.fromiter(
            (phrase_text(words, i, self.size) == self.phrases[p] for i, p in zip(first.tolist(), pattern.tolist())),
            bool, len(first))
        return first[same], pattern[same]


def phrase_text(words, first: int, size: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.start[first: first + size].tolist(),
                                                              words.end[first: first + size].tolist()))


def phrase_tables(items: list[tuple[str | None, str]], window: int) -> list[PhraseTable]:
    """Search tables for (item id, text) pairs, one for each pattern length."""
    words = WordScanner().scan(pa.array([text for _, text in items], pa.string()))
    names = np.array([name for name, _ in items], object)
    count = np.diff(words.first)
    tables = []
    for size in sorted({min(int(n), window) for n in count if n}):
        rows = np.flatnonzero(count >= window if size == window else count == size)
        starts = np.concatenate([np.arange(words.first[r], words.first[r + 1] - size + 1) for r in rows])
        phrases = [phrase_text(words, i, size) for i in starts.tolist()]
        tables.append(PhraseTable(size, words.key, starts, names[words.row[starts]], phrases))
    return tables


def _blocks(benchmark: DataFrame, most_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull()).distinct()
    for name, text in rows.toLocalIterator():
        block.append((name, text))
        size += len(text)
        if size >= most_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _ranges(hit: np.ndarray, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last word (from 0 in the row) of each stretch of hit words."""
    edge = np.zeros(len(hit) + 1, bool)
    edge[words.first] = True
    joined = hit[1:] & hit[:-1] & ~edge[1:-1]
    a, b = hit.copy(), hit.copy()
    a[1:] &= ~joined
    b[:-1] &= ~joined
    a, b = np.flatnonzero(a), np.flatnonzero(b)
    row = words.row[a]
    return row, a - words.first[row], b - words.first[row]


_FOUND = "n_words long, items array<string>, passages array<struct<first:int,last:int>>"


def find_passages(documents: DataFrame, benchmark: DataFrame, carry: list[str] | None = None, text: str = "text",
                  window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document with the benchmark passages it holds.

    Returns ``row`` (a struct of the document's columns, or those in ``carry``,
    so that no name can clash), ``n_words``, ``items`` (distinct ids of the items
    found; an item without an id marks words but is not named) and ``passages``
    (first and last word, from 0, of each stretch of words inside occurrences).
    A null text has no words; repeated documents are judged one by one; an empty
    benchmark finds nothing.
    """
    spark = documents.sparkSession
    found = documents.select(
        F.struct(*(carry or documents.columns)).alias("row"), F.col(text).alias("text"),
        F.lit(None).cast("long").alias("n_words"), F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<first:int,last:int>>").alias("passages"))
    kind = found.schema["row"].dataType.simpleString()
    passes = 0
    for block in _blocks(benchmark, block_bytes):
        if passes:
            shared_dir(spark)
            found = found.checkpoint()
        tables = spark.sparkContext.broadcast(cloudpickle.dumps(phrase_tables(block, window)))
        found = found.mapInArrow(_search(tables), f"row {kind}, text string, {_FOUND}")
        passes += 1
    if not passes:
        tables = spark.sparkContext.broadcast(cloudpickle.dumps([]))
        found = found.mapInArrow(_search(tables), f"row {kind}, text string, {_FOUND}")
    return found.drop("text")


def _search(tables):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, phrases = WordScanner(), cloudpickle.loads(tables.value)
        for batch in slices(batches, "text"):
            words = scanner.scan(batch.column("text"))
            hit = np.zeros(len(words.key) + 1, np.int32)
            names = batch.column("items").to_pylist()
            rows, first, last = (x for x in _earlier(batch.column("passages"), words))
            np.add.at(hit, first, 1)
            np.add.at(hit, last + 1, -1)
            for table in phrases:
                at, pattern = table.find(words)
                np.add.at(hit, at, 1)
                np.add.at(hit, at + table.size, -1)
                for r, name in set(zip(words.row[at].tolist(), table.items[pattern].tolist())):
                    if name is not None and name not in names[r]:
                        names[r].append(name)
            rows, first, last = _ranges(np.cumsum(hit[:-1]) > 0, words)
            offsets = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            spans = pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["first", "last"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(np.diff(words.first), pa.int64()),
                 pa.array(names, pa.list_(pa.string())), pa.ListArray.from_arrays(offsets, spans)],
                ["row", "text", "n_words", "items", "passages"])

    return run


def _earlier(passages: pa.ListArray, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words marked by an earlier pass, as positions among all words."""
    rows = passages.value_parent_indices().to_numpy(zero_copy_only=False) if hasattr(passages, "value_parent_indices") \
        else np.repeat(np.arange(len(passages)), [len(x) for x in passages.to_pylist()])
    flat = passages.flatten()
    first, last = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    return rows, first + words.first[rows], last + words.first[rows]


def with_verdict(found: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Adds ``n_hit`` and ``contaminated``: some words are hit, and they make up
    ``least_share`` of the document or more."""
    hits = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"] + 1)
    return found.withColumn("n_hit", hits).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share) * F.col("n_words")))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    judged = with_verdict(find_passages(documents, benchmark))
    return judged.where(~F.col("contaminated")).select("row.*")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, hit words, items found (count and a hash of their
    sorted ids) and the verdict."""
    judged = with_verdict(find_passages(documents, benchmark, ["doc_id"]))
    return judged.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), "contaminated")
