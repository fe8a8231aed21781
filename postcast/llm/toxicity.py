"""Scores texts for abuse by a learned lexicon, misspellings included.

Words and stems that mark labelled toxic texts form a trie. Intersecting it with
Levenshtein automata gives one deterministic automaton that tells for any word
how many edits it is from the lexicon; all words of a batch run through it side
by side. A hit counts as quoted if quotation marks enclose it within a few words.
What a hit is worth (exact or misspelled, quoted or not) is measured on labelled
texts that the lexicon was not learned from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.llm.language_id import held_out
from postcast.llm.storage import written
from postcast.llm.textscan import slices

# Labelled texts learned from, at most: a random choice that does not depend on
# the order of rows.
SAMPLE_ROWS = 10_000
SAMPLE_PARTS = 32

LEAST_SHARE = 0.9  # of a term's witnesses, toxic
CHANCE = 0.5  # expected number of terms that get into the lexicon by chance
STEM_LETTERS = (4, 8)
STEM_WORDS = 5  # distinct words in toxic texts from which a common stem is a term
FUZZY_LETTERS = 5  # shortest term that may be misspelled
CONTEXT = 60  # characters on either side of a hit searched for quotation marks
TOXIC_FROM = 0.7

_OPENING, _CLOSING = "\"“„«‘‚»", "\"”“»’‘«"
CLASSES = ("none", "misspelled, quoted", "exact, quoted", "misspelled", "exact")
_DEAD = 255


def term_contexts(sample: DataFrame) -> DataFrame:
    """``word``, ``next`` (the word that follows), ``toxic`` and ``witness``, the first
    text with this pair, from ``text`` and ``toxic``.

    A term's evidence is its number of distinct witnesses: a passage that many
    texts copy from each other, or a word that one text repeats, counts once.
    """
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    following = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    pairs = F.zip_with(words, following, lambda word, after: F.struct(word.alias("word"), after.alias("next")))
    return sample.select("toxic", F.xxhash64("text").alias("text"), F.inline(pairs)).where("word != ''").groupBy(
        "word", "next", "toxic").agg(F.min("text").alias("witness"))


def lexicon(contexts: DataFrame, toxic_share: float) -> tuple[list[str], list[str]]:
    """Words and stems whose presence marks a toxic text.

    A term needs so many witnesses that hardly any of all candidates would get
    there by chance. Of nested stems the shortest is kept. Words that begin with a
    stem stay, because only whole words are found misspelled.
    """
    if not 0 < toxic_share < 1:
        return [], []
    words = written(contexts.select("word", "toxic", "witness").distinct().groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")), "toxicity")
    support = math.ceil(math.log(max(words.count(), 2) * 2 / CHANCE) / -math.log(toxic_share))
    strong = (F.col("toxic") >= support) & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("clean")))
    low, high = STEM_LETTERS
    lengths = F.explode(F.sequence(F.lit(low), F.least(F.length("word"), F.lit(high)))).alias("n")
    stem = F.expr("substring(word, 1, n)").alias("stem")
    clean = words.where((F.length("word") >= low) & (F.col("clean") > 0)).select("word", "clean", lengths).groupBy(stem).agg(
        F.sum("clean").alias("clean"))
    toxic = contexts.where((F.length("word") >= low) & (F.col("toxic") == 1)).select("word", "witness", lengths).groupBy(stem).agg(
        F.count_distinct("witness").alias("toxic"), F.count_distinct("word").alias("words"))
    stems = toxic.where((F.col("toxic") >= support) & (F.col("words") >= STEM_WORDS)).join(clean, "stem", "left").fillna(0, ["clean"])
    shortest: list[str] = []
    for found in sorted(r.stem for r in stems.where(strong).select("stem").collect()):
        if not shortest or not found.startswith(shortest[-1]):
            shortest.append(found)
    return sorted(r.word for r in words.where(strong).select("word").collect()), shortest


class EditAutomaton:
    """A deterministic automaton over letters; ``edits[state]`` is the number of
    edits (0 or 1) between the word read and the closest term, or 255. A stem
    matches every word that begins with exactly its letters."""

    def __init__(self, words: list[str], stems: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.word_end, self.stem_end, self.fuzzy = {}, set(), {0}
        for term, whole in (*((w, True) for w in words), *((s, False) for s in stems)):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
                if whole and len(term) >= FUZZY_LETTERS:
                    self.fuzzy.add(node)
            if whole:
                self.word_end[node] = len(term)
            else:
                self.stem_end.add(node)
        letters = sorted({c for node in self.children for c in node})
        self.class_of = np.zeros(0x10000, np.uint8 if len(letters) < 255 else np.uint16)
        for k, letter in enumerate(letters):
            self.class_of[min(ord(letter), 0xFFFF)] = k + 1
        start = self._closed({(0, 0)})
        states, rows = {start: 0}, []
        queue = [start]
        for state in queue:
            row = []
            for letter in ("", *letters):
                reached = self._step(state, letter)
                if reached not in states:
                    states[reached] = len(states)
                    queue.append(reached)
                row.append(states[reached])
            rows.append(row)
        self.next = np.array(rows, np.int32)
        self.edits = np.array([self._result(s) for s in queue], np.uint8)
        self.dead = states.get(frozenset(), -1)

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Adds what a letter missing from the word leads to."""
        if any(e == 0 and (node < 0 or node in self.stem_end) for node, e in state):
            return frozenset({(-1, 0)})  # past a stem's end: any letters may follow
        more = {(child, 1) for node, e in state if e == 0 for child in self.children[node].values() if child in self.fuzzy}
        state = state | more
        return frozenset((n, e) for n, e in state if e == 0 or (n, 0) not in state)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, e in state:
            if node < 0:
                reached.add((node, e))
                continue
            child = self.children[node].get(letter)
            if child is not None and (e == 0 or child in self.fuzzy):
                reached.add((child, e))
            if e == 0 and node in self.fuzzy:
                reached.add((node, 1))
                reached |= {(c, 1) for c in self.children[node].values() if c in self.fuzzy}
        return self._closed(reached)

    def _result(self, state: frozenset) -> int:
        ends = [e for n, e in state if n < 0 or n in self.word_end and (e == 0 or self.word_end[n] >= FUZZY_LETTERS)]
        return min(ends, default=_DEAD)

    def run(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Edits of every word codes[start:end]."""
        result = np.full(len(start), _DEAD, np.uint8)
        classes = self.class_of[np.minimum(codes, 0xFFFF)]
        live, state, at = np.arange(len(start)), np.zeros(len(start), np.int32), 0
        while len(live):
            done = end[live] - start[live] == at
            result[live[done]] = self.edits[state[done]]
            live, state = live[~done], state[~done]
            state = self.next[state, classes[start[live] + at]]
            alive = state != self.dead
            live, state, at = live[alive], state[alive], at + 1
        return result


@dataclass
class ToxicityModel:
    terms: list[str]
    automaton: EditAutomaton
    known: frozenset[str]  # ordinary words that look like a misspelled term
    rates: dict[str, float]  # share of toxic texts by their strongest hit


def _hits(texts: list[str | None], automaton: EditAutomaton, word_letter: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Row, character range and edits of each word near the lexicon."""
    lowered = [(t or "").lower() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lowered])])
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "replace"), np.uint32)
    inside = np.concatenate([[False], word_letter[np.minimum(codes, 0x3FFFF)], [False]])
    start, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    edits = automaton.run(codes, start, end)
    for k in np.flatnonzero(edits != _DEAD).tolist():
        row = int(np.searchsorted(offsets, start[k], "right")) - 1
        yield row, int(start[k] - offsets[row]), int(end[k] - offsets[row]), int(edits[k])


def _quoted(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - CONTEXT): start], text[end: end + CONTEXT]
    return any(c in before for c in _OPENING) and any(c in after for c in _CLOSING)


def strongest_hits(documents: DataFrame, automaton: EditAutomaton, known: frozenset[str], carry: list[str], text: str = "text") -> DataFrame:
    """``row`` (a struct of the columns in ``carry``), ``hit`` (index into CLASSES of the
    strongest hit) and ``terms`` (character range and class of each hit)."""
    shared = documents.sparkSession.sparkContext.broadcast(cloudpickle.dumps((automaton, known)))
    rows = documents.select(F.struct(*carry).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, ordinary = cloudpickle.loads(shared.value)
        word_letter = np.fromiter((chr(i).isalnum() for i in range(0x40000)), bool, 0x40000)
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            terms: list[list[dict]] = [[] for _ in texts]
            for row, start, end, edits in _hits(texts, machine, word_letter):
                low = texts[row].lower()
                if edits and low[start:end] in ordinary:
                    continue
                terms[row].append({"start": start, "end": end, "hit": 4 - edits - 2 * _quoted(low, start, end)})
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array([max((t["hit"] for t in found), default=0) for found in terms], pa.int32()),
                pa.array(terms, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("hit", pa.int32())]))),
            ], ["row", "hit", "terms"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, hit int, terms array<struct<start:int,end:int,hit:int>>")


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learns from documents with a label ``toxic`` of 0 or 1 (at most ``sample_rows``).

    Three quarters of them give the lexicon, the others the worth of each class of hits.
    Repeated texts count once. Without labels every text gets a score of 0.5.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("draw")).orderBy("draw", "doc_id").limit(sample_rows)
    sample = documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(
        F.broadcast(chosen), "doc_id").dropDuplicates(["text"]).select("text", "toxic", (F.col("draw") % 4 != 0).alias("for_terms"))
    sample = written(sample.repartition(SAMPLE_PARTS), "toxicity")
    for_terms, for_rates = sample.where("for_terms"), sample.where("not for_terms")
    contexts = written(term_contexts(for_terms), "toxicity")
    share = for_terms.agg(F.avg("toxic")).first()[0] or 0.0
    words, stems = lexicon(contexts, share)
    automaton = EditAutomaton(words, stems)
    clean = contexts.where("toxic = 0").select("word").distinct()
    near = strongest_hits(clean.withColumnRenamed("word", "text"), automaton, frozenset(), ["text"])
    known = frozenset(r.text for r in near.where(F.col("hit") == CLASSES.index("misspelled")).select("row.text").collect())
    seen = {r.hit: (r.toxic, r.n) for r in strongest_hits(for_rates, automaton, known, ["toxic"]).groupBy("hit").agg(
        F.sum("row.toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()}
    rates = {name: (seen.get(k, (0, 0))[0] + 0.5) / (seen.get(k, (0, 0))[1] + 1) for k, name in enumerate(CLASSES)}
    return ToxicityModel([*words, *(f"{s}*" for s in stems)], automaton, known, rates)


def score_toxicity(documents: DataFrame, model: ToxicityModel, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """``row`` (a struct of the document's columns, or those in ``carry``), ``score`` (0 to 1)
    and ``terms`` (character range and class of each hit).

    The score is the share of toxic texts among labelled ones with the same kind of
    strongest hit. An empty or null text has no hit.
    """
    found = strongest_hits(documents, model.automaton, model.known, carry or documents.columns, text)
    rates = F.array(*[F.lit(model.rates[name]) for name in CLASSES])
    return found.select("row", F.element_at(rates, F.col("hit") + 1).alias("score"), "terms")


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of every document; two of three folds of the labels are
    learned from, ``held_out`` marks documents of the third."""
    model = learn_toxicity(documents, labels.where(~held_out("doc_id", 3, 1)))
    return score_toxicity(documents, model, ["doc_id"]).select(
        "row.doc_id", held_out("row.doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
