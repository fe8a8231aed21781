"""Near-duplicate texts by weighted minimum hashing with darts.

A text is a set of weighted elements: its runs of five words. Christiani's
DartMinHash sees each element as a strip as wide as its weight and throws
darts at it, the same ones wherever the element occurs. Every dart has a rank
and a coordinate; a text's signature keeps the dart of least rank at each
coordinate. Two texts agree at a coordinate with a probability equal to their
weighted Jaccard similarity, and the work follows the number of darts, not
elements times coordinates.

Signatures are cut into bands. Texts that share a band are compared with the most
typical text of that band, and an exact similarity decides. Most bands are then
settled: their texts are all in one group. Bands that are not hold crowds, such as
texts around one long passage, in which comparing each with each would find next to
nothing. Their texts go through an exact prefix join instead (Chaudhuri et al., 2006;
Xiao et al., 2008): with shingles ordered from rare to common, two texts that are
similar enough share one of their first few, and how few follows from both sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postcast.llm.components import connected_components
from postcast.llm.storage import written
from postcast.llm.textscan import WordScanner, mix, slices, windows

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8

# With 25 bands of 5 coordinates, two texts of similarity 0.8 share no band once
# in 20,000 times.
BANDS = 25
BAND_SIZE = 5

# Texts of a crowd are joined by classes of size, each so many times the one before:
# the better the sizes are known, the fewer shingles have to be joined.
SIZE_STEP = 1.05

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from random 64-bit integers."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def _regions(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Element, lower end and width of the weight regions [0, 1), [1, 2), [2, 4), ...
    that each weight reaches into."""
    reached = np.where(weights > 1, np.ceil(np.log2(np.maximum(weights, 1))), 0).astype(np.int64) + 1
    element = np.repeat(np.arange(len(weights)), reached)
    level = np.arange(len(element)) - np.repeat(np.cumsum(reached) - reached, reached)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    return element, low, np.maximum(low, 1.0)


def dart_signatures(rows: np.ndarray, keys: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Signatures (n_rows x size) of the weighted elements (row, key, weight).

    Rows without an element have zeros.
    """
    signature = np.zeros((n_rows, size), np.uint64)
    total = np.bincount(rows, weights, n_rows)
    # So many darts reach every coordinate nearly always; a row that misses one
    # is thrown at again with twice as many.
    wanted = np.where(total > 0, size * (np.log(size) + 2), 0.0)
    while wanted.any():
        limit = np.divide(wanted, total, out=np.zeros(n_rows), where=total > 0)
        chosen = np.flatnonzero(wanted[rows] > 0)
        element, low, width = _regions(weights[chosen])
        element = chosen[element]
        stream = mix(keys[element] + mix(low.view(np.uint64) + _GOLDEN))
        rank = np.zeros(len(element))
        thrown = []
        while len(element):
            # Darts hit a region one after the other, by rising rank.
            stream = mix(stream + _GOLDEN)
            rank = rank - np.log(_uniform(stream)) / width
            near = rank <= limit[rows[element]]
            element, low, width, stream, rank = element[near], low[near], width[near], stream[near], rank[near]
            inside = low + width * _uniform(mix(stream ^ _GOLDEN)) <= weights[element]
            thrown.append((rows[element[inside]], stream[inside], rank[inside]))
        row, dart, rank = (np.concatenate(x) for x in zip(*thrown))
        coordinate = (mix(dart + np.uint64(1)) % np.uint64(size)).astype(np.int64)
        order = np.argsort(-rank, kind="stable")  # the last one written has the least rank
        signature[row[order], coordinate[order]] = dart[order] | np.uint64(1)
        missed = (signature == 0).any(axis=1) & (total > 0)
        wanted = np.where(missed, 2 * wanted, 0.0)
        signature[missed] = 0
    return signature


def _shingles(scanner: WordScanner, column: pa.Array, counted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, key and weight of the distinct shingles of each text."""
    row, key = windows(scanner.scan(column), SHINGLE_WORDS)
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    at = np.flatnonzero(new)
    weight = np.diff(np.append(at, len(row))).astype(np.float64) if counted else np.ones(len(at))
    return row[at], key[at], weight


def _digest(text: str) -> F.Column:
    return F.unhex(F.md5(F.col(text).cast("binary")))


def band_keys(documents: DataFrame, key: str = "doc_id", text: str = "text", counted: bool = False) -> DataFrame:
    """``id`` and ``bands`` (one 64-bit key per band; none for a text without words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for batch in slices(batches, "text"):
            row, shingle, weight = _shingles(scanner, batch.column("text"), counted)
            signature = dart_signatures(row, shingle, weight, batch.num_rows, BANDS * BAND_SIZE)
            full = signature.any(axis=1)
            parts = signature[full].reshape(-1, BANDS, BAND_SIZE)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
            for k in range(BAND_SIZE):
                band = mix(band * _GOLDEN + parts[:, :, k])
            offsets = pa.array(np.concatenate([[0], np.cumsum(full) * BANDS]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("digest"), pa.ListArray.from_arrays(offsets, pa.array(band.ravel().view(np.int64)))],
                ["id", "digest", "bands"])

    rows = documents.select(F.col(key).alias("id"), _digest(text).alias("digest"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, digest binary, bands array<long>")


def text_similarity(pairs: DataFrame, counted: bool = False) -> DataFrame:
    """``a``, ``b`` and the Jaccard similarity of their shingles, for rows with
    ``a``, ``b``, ``text_a`` and ``text_b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for big in slices(batches, "text_a"):
            for batch in slices(iter([big]), "text_b"):
                sides = [_shingles(scanner, batch.column(c), counted) for c in ("text_a", "text_b")]
                row, key, weight = (np.concatenate(x) for x in zip(*sides))
                order = np.lexsort((key, row))
                row, key, weight = row[order], key[order], weight[order]
                both = np.flatnonzero((row[1:] == row[:-1]) & (key[1:] == key[:-1]))
                shared = np.bincount(row[both], np.minimum(weight[both], weight[both + 1]), batch.num_rows)
                total = np.bincount(row, weight, batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(shared / np.maximum(total - shared, 1e-300))],
                    ["a", "b", "similarity"])

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}, similarity double")


def _verified(pairs: DataFrame, texts: DataFrame, least: float, counted: bool) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    with_b = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return text_similarity(with_both, counted).where(F.col("similarity") >= least).select("a", "b")


def _elements(texts: DataFrame, counted: bool) -> DataFrame:
    """``id``, ``size`` (elements of the text) and one row per ``element``: a shingle, or
    with ``counted`` each occurrence of one, so that sizes and overlaps add up weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for batch in slices(batches, "text"):
            row, key, weight = _shingles(scanner, batch.column("text"), counted)
            times = weight.astype(np.int64)
            first = np.repeat(np.cumsum(times) - times, times)
            row, key = np.repeat(row, times), np.repeat(key, times) + _GOLDEN * (np.arange(len(first)) - first).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(np.bincount(row, minlength=batch.num_rows)[row]), pa.array(key.view(np.int64))],
                ["id", "size", "element"])

    return texts.select("id", "text").mapInArrow(run, "id long, size long, element long")


def _crowd_pairs(texts: DataFrame, groups: DataFrame, least: float, counted: bool) -> DataFrame:
    """Pairs ``a``, ``b`` of texts in different groups that may be similar enough, none
    that is missing. ``groups`` has the ``id`` and ``group`` of every text in question."""
    elements = written(_elements(texts.join(groups, "id", "left_semi"), counted), "near_text")
    shared = elements.groupBy("element").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    # Elements of one text alone come first in its order; only their number matters.
    own = Window.partitionBy("id")
    placed = elements.join(shared, "element").withColumn(
        "place", F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("texts", "element")))
    step = float(np.log(SIZE_STEP))

    def size_class(size: F.Column) -> F.Column:
        return F.floor(F.log(size) / step)

    size = F.col("size").cast("double")
    # Two texts of this similarity share this part of their sizes' sum. The partner's
    # size is known by its class; a hair less keeps rounding on the safe side.
    smallest = F.greatest(size * least, F.exp(F.col("partner") * step)) * (1 - 1e-9)
    overlap = F.ceil(least / (1 + least) * (size + smallest) - 1e-6)
    joined = placed.withColumn("class", size_class(size)).select(
        "*", F.explode(F.sequence(size_class(size * least * (1 - 1e-9)), size_class(size / least * (1 + 1e-9)))).alias("partner"))
    joined = joined.where(F.col("place") <= F.col("size") - overlap + 1).join(groups, "id").select(
        "element", F.least("class", "partner").alias("low"), F.greatest("class", "partner").alias("high"), "class", "id", "group")
    joined = written(joined, "near_text")
    # Pairs within a group have nothing to add. So all texts of a place but those of its
    # largest group look for partners there, and a place with one group has no pairs.
    key = ["element", "low", "high"]
    largest = joined.groupBy(*key, "group").agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(
        F.max_by("group", "n").alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups")
    mixed = written(joined.join(largest, key), "near_text")
    asking = mixed.where("group != largest").select(*key, F.col("id").alias("a"), F.col("group").alias("a_group"), F.col("class").alias("a_class"))
    met = asking.join(mixed.select(*key, "id", "group", "class"), key).where(
        (F.col("group") != F.col("a_group")) & ((F.col("low") == F.col("high")) | (F.col("class") != F.col("a_class"))))
    return met.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()


def _grouped_texts(documents: DataFrame, key: str, text: str, least: float, counted: bool) -> tuple[DataFrame, DataFrame]:
    """``id`` and ``digest`` of every document; and for each distinct text its
    ``digest`` and ``chosen``, the smallest id of its group and the digest of that text."""
    signed = written(band_keys(documents, key, text, counted), "near_text")
    # Equal texts: one number stands for all from here on. Ids would not do, as
    # unlike texts may share one.
    first = signed.where(F.col("id").isNotNull() & F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("id").alias("first"), F.min_by("bands", "id").alias("bands"))
    first = written(first.withColumn("node", F.monotonically_increasing_id()), "near_text")
    members = first.select(F.col("node").alias("id"), F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(members.join(crowded, "band"), "near_text")
    wanted = first.join(members.select(F.col("id").alias("node")).distinct(), "node", "left_semi").select("node", "first", "digest")
    texts = written(documents.select(F.col(key).alias("first"), _digest(text).alias("digest"), F.col(text).alias("text")).join(
        wanted, ["first", "digest"]).select(F.col("node").alias("id"), "text").dropDuplicates(["id"]), "near_text")
    # The text that shares its bands with most others is the most typical one.
    typical = members.groupBy("id").agg(F.sum("n").alias("near"))
    pivots = members.join(typical, "id").groupBy("band").agg(F.min_by("id", F.struct(-F.col("near"), F.col("id"))).alias("pivot"))
    pairs = members.join(pivots, "band").where("id != pivot").select(
        F.least("pivot", "id").alias("a"), F.greatest("pivot", "id").alias("b")).distinct()
    links = written(_verified(pairs, texts, least, counted), "near_text")

    def grouped(ids: DataFrame, groups: DataFrame) -> DataFrame:
        return ids.join(groups, ids["id"] == groups["node"], "left").select(*ids.columns, F.coalesce("root", "id").alias("group"))

    groups = connected_components(links)
    bands = grouped(members.where("n > 2").select("id", "band"), groups)
    unsettled = bands.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("band")
    crowd = written(bands.join(unsettled, "band").select("id", "group").distinct(), "near_text")
    if not crowd.isEmpty():
        more = written(_verified(_crowd_pairs(texts, crowd, least, counted), texts, least, counted), "near_text")
        if not more.isEmpty():
            groups = connected_components(links.union(more))
    alone = first.select("digest", "node", F.struct("first", "digest").alias("chosen"))
    rooted = alone.join(groups, "node", "left").select("digest", "chosen", F.coalesce("root", "node").alias("root"))
    chosen = rooted.groupBy("root").agg(F.min("chosen").alias("chosen"))
    return signed.select("id", "digest"), rooted.select("digest", "root").join(chosen, "root").select("digest", "chosen")


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          least: float = LEAST_SIMILARITY, counted: bool = False) -> DataFrame:
    """One row per document: ``id`` and ``group``, the smallest id of its group.

    Documents are linked if their texts are equal or the similarity of their
    shingles is ``least`` or more; groups are what links connect. Every distinct
    shingle weighs 1, since a line that is repeated more often makes no new text; with
    ``counted`` it weighs as often as it occurs. A text of fewer
    than five words is one shingle. Texts without words are linked only if equal,
    and a null text with nothing. Rows that repeat an id are grouped by their own
    texts; a null id stays alone with a null group.
    """
    known, grouped = _grouped_texts(documents, key, text, least, counted)
    return known.join(grouped, "digest", "left").select(
        "id", F.when(F.col("id").isNotNull(), F.coalesce("chosen.first", "id")).alias("group"))


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each near-duplicate group, unchanged.

    Of rows that repeat both id and text one stays; rows without an id all stay.
    """
    known, grouped = _grouped_texts(documents, key, text, LEAST_SIMILARITY, False)
    kept = grouped.select("chosen.*").distinct().union(known.where(F.col("id").isNotNull() & F.col("digest").isNull()))
    # Compared by position, so that no column of the documents clashes.
    rows = documents.select(F.struct(documents.columns).alias("row"), F.col(key).alias("id"), _digest(text).alias("text_digest"))
    kept = kept.toDF("kept_id", "kept_digest")
    same = (F.col("id") == F.col("kept_id")) & F.col("text_digest").eqNullSafe(F.col("kept_digest"))
    # Of rows equal in both, the least by its other columns stays.
    return rows.join(kept, same, "left_semi").groupBy("id", "text_digest").agg(F.min("row").alias("row")).select("row.*").union(
        documents.where(F.col(key).isNull()))


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """Per document: its group (the smallest doc_id in it) and whether it is kept."""
    groups = near_duplicate_groups(documents)
    return groups.select(F.col("id").alias("doc_id"), F.col("group").alias("group_id"), (F.col("id") == F.col("group")).alias("kept"))
