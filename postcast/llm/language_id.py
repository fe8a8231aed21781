"""Language identification by rank-ordered character n-grams.

After Cavnar and Trenkle: a language's profile is the list of its most frequent
n-grams (one to three characters, words padded with a blank) in order of
frequency. A document is compared by how far each of its own most frequent
n-grams is out of place in each profile; the closest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postcast.llm.storage import written
from postcast.llm.textscan import slices

PROFILE_SIZE = 400
UNDETERMINED = "und"

# Sharpness of the score: how fast it nears 1 as the second-best profile falls
# behind (in units of the largest possible distance).
SHARPNESS = 40.0

# A text is foreign if it lies farther from the closest profile than nearly all
# labelled texts of its length do from theirs, by this margin.
USUAL_SHARE = 0.999
FOREIGN_MARGIN = 0.05

_BLANK = np.uint64(32)
_FLUSH = 1 << 20


class NgramReader:
    """N-gram codes of a text: three characters of 21 bits, zero for none."""

    def __init__(self) -> None:
        # No letter lies beyond this range of code points.
        self.letter = np.fromiter((chr(i).isalpha() for i in range(0x40000)), bool, 0x40000)

    def read(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        letter = self.letter[np.minimum(codes, 0x3FFFF)]
        codes = np.where(letter, codes, 32).astype(np.uint64)
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        codes = np.concatenate([[_BLANK], codes[kept], [_BLANK]])
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        ones = codes[codes != _BLANK]
        twos = codes[:-1] << np.uint64(21) | codes[1:]
        twos = twos[(codes[:-1] != _BLANK) | (codes[1:] != _BLANK)]
        threes = (a << np.uint64(42) | b << np.uint64(21) | c)[b != _BLANK]
        return np.concatenate([ones, twos, threes])


def _added(totals: tuple[np.ndarray, np.ndarray] | None, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(grams, return_counts=True)
    if totals is None:
        return keys, counts
    merged, where = np.unique(np.concatenate([totals[0], keys]), return_inverse=True)
    return merged, np.bincount(where, np.concatenate([totals[1], counts]), len(merged)).astype(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader, totals = NgramReader(), {}

    def rows(lang: str) -> pa.RecordBatch:
        keys, counts = totals.pop(lang)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(counts, pa.int64())],
            ["lang", "gram", "n"])

    for batch in slices(batches, "text"):
        texts: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts.setdefault(lang, []).append(reader.read(text))
        for lang, grams in texts.items():
            totals[lang] = _added(totals.get(lang), np.concatenate(grams))
            if len(totals[lang][0]) > _FLUSH:
                yield rows(lang)
    for lang in list(totals):
        yield rows(lang)


def language_profiles(documents: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``lang``, ``gram`` and ``place`` (from 0) of each language's most frequent
    n-grams over all ``documents`` with a text and a language."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = labelled.mapInArrow(_count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size).drop("n")


class ProfileMatcher:
    def __init__(self, profiles: list[tuple[str, int, int]], size: int) -> None:
        self.languages = sorted({p[0] for p in profiles})
        self.size = size
        self.grams = np.unique(np.array([p[1] for p in profiles], np.int64).astype(np.uint64))
        self.place = np.full((len(self.languages), len(self.grams) + 1), 2 * size, np.int64)
        for lang, gram, place in profiles:
            self.place[self.languages.index(lang), np.searchsorted(self.grams, np.uint64(gram))] = place

    def closest(self, grams: np.ndarray) -> tuple[str, float, float]:
        """Language, score and mean distance (0 to 1) of a text's n-grams."""
        keys, counts = np.unique(grams, return_counts=True)
        top = keys[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.searchsorted(self.grams, top)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != top)] = len(self.grams)
        off = np.minimum(np.abs(self.place[:, at] - np.arange(len(top))), self.size).mean(axis=1) / self.size
        best = int(off.argmin())
        return self.languages[best], float(1 / np.exp(-SHARPNESS * (off - off[best])).sum()), float(off[best])


def identify_language(documents: DataFrame, profiles: DataFrame, carry: list[str] | None = None, text: str = "text",
                      size: int = PROFILE_SIZE) -> DataFrame:
    """Each document with the language of the closest profile.

    Returns ``row`` (a struct of the document's columns, or those in ``carry``),
    ``lang_pred``, ``score`` (0 to 1: how clearly the closest profile leads) and
    ``distance`` (0 to 1). A text that is null or holds no letter is ``und`` with
    score 0 and distance 1, and so is every text if there are no profiles. On a
    tie the language that sorts first wins. The profiles hold ``size`` rows for
    each language, so they go to every task whole.
    """
    matcher = ProfileMatcher([tuple(r) for r in profiles.select("lang", "gram", "place").collect()], size)
    rows = documents.select(
        F.struct(*(carry or documents.columns)).alias("row"),
        F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = NgramReader()
        for batch in slices(batches, "text"):
            found = []
            for value in batch.column("text").to_pylist():
                grams = reader.read(value) if value and matcher.languages else ()
                found.append(matcher.closest(grams) if len(grams) else (UNDETERMINED, 0.0, 1.0))
            lang, score, distance = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(distance, pa.float64())],
                ["row", "lang_pred", "score", "distance"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, lang_pred string, score double, distance double")


def _length_class(text: str) -> F.Column:
    """The binary logarithm of the text's length, rounded down."""
    return F.floor(F.log2(F.greatest(F.length(F.trim(text)), F.lit(1)))).cast("int")


def usual_distances(documents: DataFrame, profiles: DataFrame) -> dict[int, float]:
    """By length class, the distance within which nearly all labelled texts lie.

    Short texts lie farther from any profile than long ones. Pieces from anywhere in
    the labelled texts, each twice as long as the last, show how far at every length.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(F.trim("text").alias("text"))
    lengths = F.transform(F.sequence(F.lit(0), _length_class("text")), lambda k: F.pow(F.lit(2), k).cast("int"))
    pieces = labelled.select(F.explode(F.transform(lengths, lambda n: F.substring(
        "text", F.pmod(F.xxhash64("text", n), F.length("text") - n + 1).cast("int") + 1, n))).alias("text"))
    judged = identify_language(pieces.withColumn("class", _length_class("text")), profiles, ["class"])
    usual = dict(judged.where(F.col("lang_pred") != UNDETERMINED).groupBy("row.class").agg(
        F.percentile_approx("distance", USUAL_SHARE, 10_000)).collect())
    # What is usual for a longer text is so for a shorter one.
    return {k: max(d for n, d in usual.items() if n >= k) for k in range(max(usual, default=-1) + 1)}


def in_known_language(documents: DataFrame, margin: float = FOREIGN_MARGIN) -> DataFrame:
    """The documents written in one of the languages that ``lang`` names, unchanged.

    Profiles come from all documents with a language. Rejected are texts without
    a letter, texts that share no n-gram with a profile, and texts farther from the
    closest one than is usual for their length.
    """
    profiles = written(language_profiles(documents), "language")
    usual = usual_distances(documents, profiles)
    judged = identify_language(documents, profiles)
    if not usual:
        return judged.where(F.col("lang_pred") != UNDETERMINED).select("row.*")
    limits = F.array(*[F.lit(usual[k] + margin) for k in sorted(usual)])
    limit = F.element_at(limits, F.least(_length_class("row.text"), F.lit(max(usual))) + 1)
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("distance") < F.least(limit, F.lit(1.0)))).select("row.*")


def held_out(key: str, folds: int, fold: int) -> F.Column:
    """Whether the CRC-32 of the key's text falls into the given fold."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_report(documents: DataFrame) -> DataFrame:
    """Predicted language of every document, with profiles from three of four
    folds; ``held_out`` marks documents of the fourth."""
    profiles = language_profiles(documents.where(~held_out("doc_id", 4, 2)))
    return identify_language(documents, profiles, ["doc_id"]).select(
        "row.doc_id", held_out("row.doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
