"""Samples of whole authors with coded ids, for sharing and for trial runs."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postcast.columns import CONTENT, MID, TARGETS, TIME, UID

DEFAULT_FRACTION = 0.1


def keyed_code(key: str, purpose: str, value: Column) -> Column:
    """HMAC-SHA256 of ``purpose``, a zero byte and ``value`` under ``key``, in hex; null stays null.

    Without the key nobody can tell which id a code stands for, not even by
    coding all ids that might be meant.
    """
    secret = key.encode()
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (bytes(b ^ pad for b in block) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(inner + purpose.encode() + b"\0"), value.cast("binary"))
    return F.sha2(F.concat(F.lit(outer), F.unhex(F.sha2(message, 256))), 256)


def author_sample(labelled: DataFrame, unlabelled: DataFrame, key: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """The raw posts of a share of all authors, from both tables, with ids replaced by codes.

    Whether an author stays depends on the id and the key alone, so an author comes with
    all posts or none, and the same key always gives the same sample. Posts without an
    author are left out. Unlabelled posts have null counts.
    """
    draw = F.conv(F.substring(keyed_code(key, "draw", F.col(UID)), 1, 13), 16, 10).cast("double") / float(1 << 52)

    def coded(posts: DataFrame, name: str, counts: list[Column]) -> DataFrame:
        return posts.where(draw < fraction).select(
            F.lit(name).alias("set"), *[keyed_code(key, c, F.col(c)).alias(c) for c in (UID, MID)], TIME, *counts, CONTENT)

    return coded(labelled, "labelled", [F.col(t) for t in TARGETS]).union(
        coded(unlabelled, "unlabelled", [F.lit(None).cast("int").alias(t) for t in TARGETS]))
