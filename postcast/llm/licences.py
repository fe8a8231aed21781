"""Finds licence notices and evaluates licence identifier tags in documents.

An Aho-Corasick automaton looks for all notice phrases and identifier tags in one
pass over a document's words. What follows a tag is read as a licence expression
by the shunting-yard method: identifiers joined by ``and``, ``or`` and ``with``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.llm.automaton import PatternAutomaton
from postcast.llm.textscan import ALPHANUMERIC, LOWER, slices

# Phrases by which a text announces its terms, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
MORE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "lesser general public license": "lgpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"

# How freely text under a label may be used, from 0 (not at all) to 1.
FREEDOM = {
    "cc-by": 0.9, "cc-by-sa": 0.7, "cc-by-nc": 0.3, "gpl": 0.5, "lgpl": 0.6, "mpl": 0.7, "apache": 0.95, "mit": 0.95,
    "bsd": 0.95, "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "isc": 0.95, "reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.5

# Characters after a tag in which its expression must lie: a tag ends with its line.
_EXPRESSION = re.compile(r"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDING = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """The label of a licence identifier: its name without version and variant."""
    name = identifier.lower().removesuffix("-only").removesuffix("-or-later").rstrip("+")
    name = re.sub(r"-\d[\d.]*(-clause)?$", "", name)
    return name if not name.startswith("bsd") else "bsd"


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """Freedom and licence labels of an expression, or None if it has none.

    ``and`` binds its user to both sides (the lower freedom), ``or`` leaves the
    choice (the higher one), ``with`` adds an exception to a licence and keeps its
    freedom. Reading ends where the text stops being an expression.
    """
    values: list[tuple[float, set[str]]] = []
    waiting: list[str] = []

    def apply() -> None:
        right, left, word = values.pop(), values.pop(), waiting.pop()
        if word == "with":
            values.append(left)
        else:
            values.append(((min if word == "and" else max)(left[0], right[0]), left[1] | right[1]))

    operand = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand and token == "(":
            waiting.append(token)
        elif operand and token != ")" and word not in _BINDING:
            label = family(token)
            values.append((FREEDOM.get(label, UNKNOWN_FREEDOM), {label}))
            operand = False
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand and word in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                apply()
            waiting.append(word)
            operand = True
        else:
            break
    if operand and waiting and waiting[-1] != "(":
        waiting.pop()  # an operator without a right side
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[-1] if values else None


def phrase_automaton() -> PatternAutomaton:
    """Recognises every phrase and the identifier tag as runs of words."""
    return PatternAutomaton(tuple(phrase.encode().split()) for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG))


_SPACED = bytes(int(LOWER[i]) if ALPHANUMERIC[LOWER[i]] else 32 for i in range(256))


def scan_text(text: str, automaton: PatternAutomaton) -> tuple[int, list[tuple[str, int]], set[str], float]:
    """Words, base notices (label, first word), all labels and freedom of a text."""
    words = text.encode("utf-8", "replace").translate(_SPACED).split()
    notices, labels, tagged = [], set(), False
    for word, found in automaton.find(words):
        phrase = b" ".join(found).decode()
        if phrase == TAG:
            tagged = True
            continue
        label = BASE_PHRASES.get(phrase)
        if label:
            notices.append((label, word))
        labels.add(label or MORE_PHRASES[phrase])
    freedom = [FREEDOM[label] for label in labels]
    if tagged:
        for match in _EXPRESSION.finditer(text):
            found = evaluate(match[1])
            if found:
                freedom.append(found[0])
                labels |= found[1]
    return len(words), sorted(notices, key=lambda n: n[1]), labels, min(freedom, default=1.0)


def scan_licences(documents: DataFrame, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """Each document with the licence notices it holds.

    Returns ``row`` (a struct of the document's columns, or those in ``carry``),
    ``n_words``, ``notices`` (label and first word of every base phrase, in order),
    ``labels`` (sorted, from all phrases and identifier tags) and ``score``: how far
    the notices restrict the use of the text, 0 if there are none and 1 if all
    rights are reserved. A null text counts as empty.
    """
    rows = documents.select(F.struct(*(carry or documents.columns)).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = phrase_automaton()
        for batch in slices(batches, "text"):
            found = [scan_text(t or "", automaton) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array([f[0] for f in found], pa.int64()),
                pa.array([[{"label": a, "word": b} for a, b in f[1]] for f in found],
                         pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                pa.array([sorted(f[2]) for f in found], pa.list_(pa.string())), pa.array([1.0 - f[3] for f in found], pa.float64()),
            ], ["row", "n_words", "notices", "labels", "score"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, n_words long, notices array<struct<label:string,word:long>>, labels array<string>, score double")


def licence_report(documents: DataFrame) -> DataFrame:
    """Per document: words, base notices (count, first and last place, labels),
    all labels and how far they restrict the text's use."""
    found = scan_licences(documents, ["doc_id"])
    base = F.array_sort(F.array_distinct("notices.label"))
    return found.select(
        "row.doc_id", "n_words", F.size("notices").cast("long").alias("n_base"), F.array_min("notices.word").alias("first_word"),
        F.array_max("notices.word").alias("last_word"), F.concat_ws(",", base).alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"), "score")
