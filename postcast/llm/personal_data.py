"""Finds personal data and the terms that give it away.

Addresses and numbers are found by their form. The same texts hold terms that may
reveal the same person: after Sanchez and Batet, a term discloses an entity by
their pointwise mutual information, and it must go if that reaches a set share
of the entity's own information content. Both are estimated from the corpus: in
how many texts a term occurs at all, and in how many together with the entity.

All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postcast.llm.storage import written

# Possessive repetition, and starts only where a run of characters starts, keep
# the search linear on very long runs; the matches are the same.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

DISCLOSED_SHARE = 0.8  # of an entity's information content

_TERM = r"(?<![\p{L}\p{N}])\p{L}{3,}+(?![\p{L}\p{N}])"
_SPANS = "array<struct<start:int,end:int,value:string>>"


def spans(text: Column, pattern: str, least: str | None = None, among: Column | None = None) -> Column:
    """Start, end (exclusive) and value of all matches; positions in code points.

    A text without a match of the simpler pattern ``least`` is not searched. With
    ``among``, only matches whose lower-cased value is in that array count.
    """
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda p: F.length(p)).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast(_SPANS)

    def add(found: Column, piece: Column) -> Column:
        start = found["at"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        passed = piece["value"].isNull() if among is None else ~F.coalesce(F.array_contains(among, F.lower(piece["value"])), F.lit(False))
        return F.struct(end.alias("at"), F.when(passed, found["spans"]).otherwise(
            F.concat(found["spans"], F.array(span))).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda x: x["spans"])
    return F.when(text.rlike(least or pattern), found).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The checksum of card numbers: from the right, every other digit is doubled."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, F.try_to_number(d, F.lit("9")).cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), F.try_to_number(d, F.lit("9")).cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Per kind the spans of personal data by form, from left to right without overlap."""
    small = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return {
        "email": spans(text, EMAIL, "@"),
        "ip": F.filter(spans(text, IP, r"[0-9]\.[0-9]"), lambda s: s["value"].rlike(rf"\A{small}(?:\.{small}){{3}}\z")),
        "card": F.filter(spans(text, CARD, r"[0-9][ -]?[0-9]"), lambda s: F.length(digits(s["value"])).between(13, 19) & passes_luhn(digits(s["value"]))),
        "phone": F.filter(spans(text, PHONE, r"\+[0-9]"), lambda s: F.length(digits(s["value"])).between(9, 15)),
    }


def _replaced(text: Column, marked: Column) -> Column:
    """``text`` with each span of ``marked`` (start, end, by) replaced by its ``by``."""
    def replace(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        fresh = span["start"] >= done["at"]  # a span inside the last one is gone with it
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], kept, F.when(fresh, span["by"]).otherwise("")).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(F.array_sort(marked), start, replace,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def _blanked(text: Column, found: Column) -> Column:
    """``text`` with blanks in place of the spans, so that all else keeps its place."""
    # A span that begins inside an earlier one only blanks what goes beyond it.
    def beyond(done: Column, span: Column) -> Column:
        start = F.greatest(span["start"], done["at"])
        part = F.struct(start.alias("start"), span["end"].alias("end"), F.repeat(F.lit(" "), span["end"] - start).alias("by"))
        return F.when(span["end"] <= done["at"], done).otherwise(
            F.struct(span["end"].alias("at"), F.concat(done["parts"], F.array(part)).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,by:string>>").alias("parts"))
    return _replaced(text, F.aggregate(F.array_sort(found), start, beyond, lambda done: done["parts"]))


def _telling_terms(found: DataFrame, documents: DataFrame, text: str, share: float) -> DataFrame:
    """``digest`` and ``telling``, the terms of that text that disclose an entity in it."""
    terms = F.array_distinct(F.transform(F.regexp_extract_all("rest", F.lit(_TERM), F.lit(0)), F.lower))
    once = written(found.where(F.col("digest").isNotNull()).select("digest", "entities", terms.alias("terms")).dropDuplicates(["digest"]), "personal_data")
    entities = once.select("digest", F.explode("entities").alias("entity"))
    alone = entities.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_texts"))
    words = F.array_distinct(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"))
    counts = documents.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_texts"))
    total = F.lit(float(max(documents.count(), 2)))
    content = F.log2(total / F.col("entity_texts"))

    def information(together: Column) -> Column:
        return F.log2(together * total / (F.col("entity_texts") * F.greatest("term_texts", together)))

    # A term too common to disclose the entity even if it stood in all its texts is
    # left out before pairs are counted.
    pairs = written(entities.join(alone.where(content > 0), "entity").join(
        once.select("digest", F.explode("terms").alias("term")).join(counts, "term"), "digest").where(
        information(F.col("entity_texts")) >= share * content), "personal_data")
    telling = pairs.groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("together"), F.first("entity_texts").alias("entity_texts"), F.first("term_texts").alias("term_texts")).where(
        information(F.col("together")) >= share * content).select("entity", "term")
    return pairs.select("digest", "entity", "term").join(telling, ["entity", "term"]).groupBy("digest").agg(F.collect_set("term").alias("telling"))


def find_personal_data(documents: DataFrame, carry: list[str] | None = None, text: str = "text",
                       share: float = DISCLOSED_SHARE) -> DataFrame:
    """``row`` (a struct of the document's columns, or those in ``carry``), the spans of
    each kind by form (``email``, ``ip``, ``card``, ``phone``) and ``term``, all places of
    terms that disclose such a value in the same text.

    A null or empty text has none. Spans of different kinds may overlap. Repeated
    rows are judged one by one, but equal texts count once as evidence.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.struct(*(carry or documents.columns)).alias("row"), whole.alias("text"))
    found = rows.select("row", "text", *[c.alias(kind) for kind, c in base_spans(F.col("text")).items()])
    everything = F.concat(*KINDS)
    holds = F.size(everything) > 0
    found = written(found.select(
        "row", *KINDS, F.when(holds, F.xxhash64("text")).alias("digest"),
        F.when(holds, F.array_distinct(F.transform(everything, lambda s: F.lower(s["value"])))).alias("entities"),
        F.when(holds, _blanked(F.col("text"), everything)).alias("rest")), "personal_data")
    telling = _telling_terms(found, documents, text, share)
    none = F.array().cast(_SPANS)
    # Texts without an entity stay out of the join, where their null keys would meet in one task.
    holding = found.where(F.col("digest").isNotNull()).join(telling, "digest", "left").select("row", *KINDS, F.when(
        F.col("telling").isNotNull(), spans(F.col("rest"), _TERM, among=F.col("telling"))).otherwise(none).alias("term"))
    return holding.union(found.where(F.col("digest").isNull()).select("row", *KINDS, none.alias("term")))


def sanitised(documents: DataFrame, text: str = "text", **thresholds) -> DataFrame:
    """The documents with personal data generalised to its kind (``[email]``) and
    telling terms removed; a null text stays null."""
    found = find_personal_data(documents, text=text, **thresholds)

    def marked(kind: str) -> Column:
        by = F.lit("" if kind == "term" else f"[{kind}]").alias("by")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), by))

    clean = _replaced(F.col(f"row.{text}"), F.concat(*map(marked, (*KINDS, "term"))))
    return found.select(*[clean.alias(c) if c == text else F.col(f"row.{c}") for c in documents.columns])


def _listed(kinds: tuple[str, ...]) -> Column:
    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(listed, kinds)), ",")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: the number of spans of each kind, a hash of them, and all spans."""
    found = find_personal_data(documents, ["doc_id"])
    return found.select(
        "row.doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed(KINDS), 256).alias("base_sha256"), _listed((*KINDS, "term")).alias("spans"))
