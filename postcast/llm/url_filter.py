"""Judges web addresses by rules for hosts and by a weighted vocabulary.

Rules name a host and a path prefix and decide for the addresses below them. All
other addresses are judged by their words: an Aho-Corasick automaton finds strict
and soft terms in one pass, and only terms that stand alone between other letters
count, so "casino" is found in ``casino-win.com`` and not in ``casinos.org``. One
strict term or several distinct soft terms reject an address.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postcast.llm.automaton import PatternAutomaton

# Terms of addresses that lead to no text worth keeping. A strict term is enough to
# reject an address; soft terms occur in good addresses too.
STRICT_TERMS = ("adult", "casino", "hentai", "jackpot", "porn", "porno", "spam", "viagra", "warez", "xxx")
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "click", "coupon", "crack", "dating", "deals", "discount", "escort", "farm",
    "free", "girls", "loan", "loans", "nude", "pills", "poker", "sex", "slots", "torrent", "track", "tracker", "win",
)
SOFT_TERMS_TO_REJECT = 2


class Rule(NamedTuple):
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address, without query and fragment; both are
    empty for a null or an address without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    # Only A-Z: lower() would also change letters beyond ASCII.
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


class UrlJudge:
    """Rules and vocabulary, ready for many addresses."""

    def __init__(self, rules: Iterable[Rule], strict: Iterable[str], soft: Iterable[str], soft_to_reject: int) -> None:
        self.rules: dict[str, list[Rule]] = {}
        # The longest rule comes first; of equally long ones, that of the longer host.
        for rule in sorted(rules, key=lambda r: (-len(r.host) - len(r.path), -len(r.host), r)):
            self.rules.setdefault(rule.host, []).append(rule)
        self.weight = dict.fromkeys(soft, 1) | dict.fromkeys(strict, soft_to_reject)
        self.limit = soft_to_reject
        self.terms = PatternAutomaton(self.weight)

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule for the host or a domain above it."""
        best, above = None, host
        while above:
            for rule in self.rules.get(above, ()):
                if path.startswith(rule.path):
                    if best is None or len(rule.host) + len(rule.path) > len(best.host) + len(best.path):
                        best = rule
                    break
            above = above.partition(".")[2]
        return best

    def found(self, url: str) -> set[str]:
        """The distinct terms that have no letter on either side."""
        line = url.lower()
        return {term for at, term in self.terms.find(line)
                if not line[at - 1: at].isalpha() and not line[at + len(term): at + len(term) + 1].isalpha()}

    def rejects(self, terms: set[str]) -> bool:
        return sum(self.weight[t] for t in terms) >= self.limit


def judged_urls(pages: DataFrame, carry: list[str] | None = None, url: str = "url", rules: Iterable[Rule] = RULES,
                strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS,
                soft_to_reject: int = SOFT_TERMS_TO_REJECT) -> DataFrame:
    """Each page with the verdict on its address.

    Returns ``row`` (a struct of the page's columns, or those in ``carry``), ``host``,
    ``path``, ``rule`` (host and path of the rule that decided, or null), ``terms``
    (the vocabulary found, sorted) and ``verdict`` ("allow" or "block"). Nothing
    speaks against a null or empty address. Repeated rows are judged alike.
    """
    rules, strict, soft = list(rules), list(strict), list(soft)
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.struct(*(carry or pages.columns)).alias("row"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = UrlJudge(rules, strict, soft, soft_to_reject)
        for batch in batches:
            ruled, found, verdicts = [], [], []
            for address, host, path in zip(*(batch.column(c).to_pylist() for c in ("url", "host", "path"))):
                rule, terms = judge.rule(host, path), judge.found(address or "")
                ruled.append(rule and rule.host + rule.path)
                found.append(sorted(terms))
                verdicts.append(rule.verdict if rule else "block" if judge.rejects(terms) else "allow")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "host", "path")), pa.array(ruled, pa.string()),
                 pa.array(found, pa.list_(pa.string())), pa.array(verdicts, pa.string())],
                ["row", "host", "path", "rule", "terms", "verdict"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, host string, path string, rule string, terms array<string>, verdict string")


def url_report(pages: DataFrame) -> DataFrame:
    """Per page: host, path, deciding rule, terms found and verdict."""
    return judged_urls(pages, ["page_id"]).select("row.page_id", "host", "path", "rule", "verdict", "terms")
