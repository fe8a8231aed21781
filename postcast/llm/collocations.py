"""Collocations: phrases that occur more often than their parts would suggest.

The documents of a task are cut into shards, and each shard gets an index of its
word ids in the order of the suffixes that begin there, as the Burrows-Wheeler
transform has it. A phrase is an interval of that order. One step over the column of
preceding words extends all intervals to the left at once; a phrase is only extended
if what stands to its right is kept as well. The counts of all shards are summed up.

A phrase cannot be frequent unless its parts are, so phrases grow word by word, and
after each length the frequent ones go to the shards as a bitmap of fixed size. What
collides there is counted in vain, never lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postcast.llm.storage import written
from postcast.llm.textscan import LOWER, PIECE_BYTES, WordScanner, mix, slices, text_buffer

LEAST_COUNT = 10
LONGEST = 3
# A phrase is left out if a longer one makes up this share (in percent) of its places.
COVERED_PERCENT = 50
PER_LANGUAGE = 2_000
UNKNOWN_LANGUAGE = "und"

# Words indexed at once. A single longer text is indexed whole.
SHARD_WORDS = 250_000
# Phrases handed on at once: both ends hold a batch in memory.
BATCH_ROWS = 1 << 15
# Bits of the bitmap of frequent phrases: 8 MB, whatever the corpus.
FILTER_BITS = 1 << 26
_CHUNK_BITS = 1 << 15  # what Spark's bitmap functions put in a row

# Pieces of text end at . , ; : ! ? and at line breaks; blanks and tabs part words.
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[9, 32]] = False
_ANY = np.ones(256, bool)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lower-cased words of a column, with the piece and the row of each."""
    data, offsets = text_buffer(texts)
    low = LOWER[data]
    inside = np.zeros(len(low) + 2, bool)
    inside[1:-1] = _IN_WORD[low]
    edge = np.zeros(len(low) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    ends = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    letters = low[inside[1:-1]]
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(letters))
    edge[:-1] |= _ENDS_PIECE[low]
    piece = np.searchsorted(np.flatnonzero(edge), start, "right")
    return words, piece, np.searchsorted(offsets, start, "right") - 1


class PhraseIndex:
    """The phrases of a text of word ids, where 0 ends a piece.

    ``order`` lists the places where phrases of the current length begin, sorted by
    phrase; ``first`` says where each phrase's interval begins in it.
    """

    def __init__(self, text: np.ndarray) -> None:
        self.text = text
        order = np.argsort(text, kind="stable")
        self.order = order[np.searchsorted(text[order], 1):]
        self.first = self._borders(text[self.order])

    @staticmethod
    def _borders(*columns: np.ndarray) -> np.ndarray:
        new = np.zeros(len(columns[0]), bool)
        new[:1] = True
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        return np.flatnonzero(new)

    def counts(self) -> np.ndarray:
        return np.diff(np.append(self.first, len(self.order)))

    def places(self) -> np.ndarray:
        """One place of each phrase."""
        return self.order[self.first]

    def extend(self, kept: np.ndarray) -> None:
        """Goes on to the phrases that are one word longer and whose parts, without
        their last and without their first word, are both ``kept``."""
        interval = np.repeat(np.arange(len(kept)), self.counts())
        chosen = kept[interval]
        order, interval = self.order[chosen], interval[chosen]
        begins = np.zeros(len(self.text), bool)
        begins[order] = True
        # Places before the kept phrases; a stable sort by the word there leaves each
        # longer phrase in one interval.
        before = order - 1
        chosen = (self.text[before] > 0) & begins[before]
        before, interval = before[chosen], interval[chosen]
        word = self.text[before]
        moved = np.argsort(word, kind="stable")
        self.order = before[moved]
        self.first = self._borders(word[moved], interval[moved])


class Shard:
    """Words of many documents, gathered until there are enough for an index."""

    def __init__(self) -> None:
        self.words: list[pa.Array] = []
        self.languages: list[pa.Array] = []
        self.pieces: list[np.ndarray] = []
        self.size = 0

    def add(self, languages: pa.Array, texts: pa.Array) -> None:
        words, piece, row = split_words(texts)
        self.words.append(words)
        self.languages.append(languages.take(pa.array(row)))
        self.pieces.append(piece)
        self.size += len(words)

    def phrases(self, length: int, filters: list[np.ndarray], scanner: WordScanner) -> pa.RecordBatch:
        """Language, phrase and count of the phrases of ``length`` words."""
        words = pa.chunked_array(self.words).combine_chunks().dictionary_encode()
        languages = pa.chunked_array(self.languages).combine_chunks().dictionary_encode()
        vocabulary = max(1, len(words.dictionary))
        ids = languages.indices.to_numpy().astype(np.int64) * vocabulary + words.indices.to_numpy() + 1
        new = [np.ones(min(1, len(p)), np.int64) for p in self.pieces]
        gaps = np.concatenate([np.concatenate([n, np.diff(p) != 0]) for n, p in zip(new, self.pieces)]).astype(np.int64)
        text = np.zeros(len(ids) + int(gaps.sum()) + 1, np.int64)
        text[np.arange(len(ids)) + np.cumsum(gaps)] = ids
        index = PhraseIndex(text)

        def named(size: int) -> tuple[pa.Array, pa.Array]:
            at = index.places()
            parts = [words.dictionary.take(pa.array((text[at + k] - 1) % vocabulary)) for k in range(size)]
            phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if size > 1 else parts[0]
            return languages.dictionary.take(pa.array((text[at] - 1) // vocabulary)), phrase

        for size, frequent in enumerate(filters, 1):
            slot = phrase_slots(*named(size), scanner)
            index.extend((frequent[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool))
        language, phrase = named(length)
        return pa.RecordBatch.from_arrays(
            [language.cast(pa.string()), phrase.cast(pa.string()), pa.array(index.counts().astype(np.int64))], ["lang", "phrase", "n"])


def phrase_slots(languages: pa.Array, phrases: pa.Array, scanner: WordScanner) -> np.ndarray:
    """The place of each phrase in the bitmap; ``scanner`` takes all bytes as one word."""
    if not len(phrases):
        return np.zeros(0, np.int64)
    languages = languages.dictionary_encode()
    names = scanner.scan(pc.binary_join_element_wise(languages.dictionary, "", "=").cast(pa.string())).key
    return (mix(scanner.scan(phrases).key ^ names[languages.indices.to_numpy()]) % np.uint64(FILTER_BITS)).astype(np.int64)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bytes of a bitmap with a bit for each phrase: at most FILTER_BITS bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(_ANY)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(phrase_slots(*(batch.column(c) for c in ("lang", "phrase")), scanner) + 1)], ["slot"])

    slots = phrases.select("lang", "phrase").mapInArrow(run, "slot long")
    chunks = slots.groupBy(F.bitmap_bucket_number("slot").alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros((FILTER_BITS // _CHUNK_BITS, _CHUNK_BITS // 8), np.uint8)
    for chunk, bits in chunks.collect():
        bitmap[chunk - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def phrase_counts(documents: DataFrame, length: int, filters: list, text: str = "text", language: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` and ``n``, its count over all documents, for phrases of
    ``length`` words; ``filters`` holds a broadcast bitmap for each shorter length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, scanner, bitmaps = Shard(), WordScanner(_ANY), [f.value for f in filters]

        def counted() -> Iterator[pa.RecordBatch]:
            phrases = shard.phrases(length, bitmaps, scanner)
            for at in range(0, phrases.num_rows, BATCH_ROWS):
                yield phrases.slice(at, BATCH_ROWS)

        for batch in slices(batches, "text", PIECE_BYTES):
            shard.add(batch.column("lang"), batch.column("text"))
            if shard.size >= SHARD_WORDS:
                yield from counted()
                shard = Shard()
                pa.default_memory_pool().release_unused()
        if shard.size:
            yield from counted()

    rows = documents.select(F.coalesce(F.col(language).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _share(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left right)), exact for counts up to 10^15."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def collocations(documents: DataFrame, text: str = "text", language: str = "lang", longest: int = LONGEST,
                 least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The strongest phrases of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    breaks, and those into words at blanks and tabs. Phrases of 2 to ``longest``
    words with ``least`` or more places are cut in two at every word; their score is
    that of the cut that explains them best, in millionths: their count squared over
    the product of the counts of both parts. A phrase goes if a longer frequent one
    that contains it has ``covered_percent`` or more of its count.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and ``r``
    (those of its parts), ``n`` (all words of the language) and ``score``. A null
    text has no words, a null language is "und", and repeated documents all count.
    """
    context, filters, levels = documents.sparkSession.sparkContext, [], []
    for length in range(1, longest + 1):
        counted = phrase_counts(documents, length, filters, text, language)
        # Rare words still count towards the size of their language.
        counted = written(counted if length == 1 else counted.where(F.col("n") >= least), "collocations")
        levels.append(counted.where(F.col("n") >= least))
        if length == 1:
            sizes = counted.groupBy("lang").agg(F.sum("n").alias("size"))
        if length < longest:
            filters.append(context.broadcast(_bitmap(levels[-1])))

    def all_of(tables: list[DataFrame]) -> DataFrame:
        whole = tables[0]
        for table in tables[1:]:
            whole = whole.union(table)
        return whole

    candidates = all_of(levels[1:]).withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, size), " ").alias("right"))
    parts = all_of(levels[:-1])
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct(_share(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*")
    longer = candidates.where(size > 2).select("lang", F.col("n").alias("longer"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda k: F.transform(
            F.sequence(F.lit(1), size - k + 1), lambda at: F.array_join(F.slice("words", at, k), " "))))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", place.cast("long")).where(F.col("rank") <= per_language)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("size").alias("n"), "score")


def collocation_report(documents: DataFrame) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations(documents)
