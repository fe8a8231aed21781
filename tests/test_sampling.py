"""Samples of authors: keyed codes, whole histories, and files that can be read again."""

import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F
from postcast.operators.sampling import author_sample, keyed_code
from postcast.sources.tables import read_table


@pytest.mark.parametrize("key", ["k", "a key of more than one block " * 4])
def test_codes_are_keyed_digests(spark, key):
    got = spark.createDataFrame([("ü1",), (None,)], "id string").select(keyed_code(key, "uid", F.col("id"))).collect()
    assert [r[0] for r in got] == [hmac.new(key.encode(), "uid\0ü1".encode(), hashlib.sha256).hexdigest(), None]


def test_authors_come_with_all_posts_or_none(spark, odd, sf001):
    for folder in (odd, sf001):
        tables = [read_table(spark, folder, t) for t in ("train_posts", "predict_posts")]
        got = author_sample(*tables, "k", 0.3).collect()
        code = {u: hmac.new(b"k", f"uid\0{u}".encode(), hashlib.sha256).hexdigest() for t in tables for u, in t.select("uid").distinct().collect() if u is not None}
        kept = {r.uid for r in got}
        share = 4 * (len(code) * 0.3 * 0.7) ** 0.5
        assert kept <= set(code.values()) and abs(len(kept) - 0.3 * len(code)) <= share
        for name, table in zip(("labelled", "unlabelled"), tables):
            posts = Counter((code.get(r.uid), r.time, r.content) for r in table.collect() if code.get(r.uid) in kept)
            assert posts == Counter((r.uid, r.time, r.content) for r in got if r.set == name)
