"""Hard negatives, collocations and address rules against brute force on made-up rows."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from postcast.llm import collocations, hard_negatives, url_filter
from postcast.llm.automaton import PatternAutomaton


def test_automaton_finds_every_occurrence():
    rng = np.random.default_rng(0)
    patterns = ["a", "ab", "bab", "abba", "bb", "ab", ""]
    for _ in range(50):
        text = "".join(rng.choice(list("abc"), 30))
        want = sorted((i, p) for p in set(patterns) - {""} for i in range(len(text)) if text.startswith(p, i))
        assert sorted(PatternAutomaton(patterns).find(text)) == want
    assert list(PatternAutomaton([("all", "rights")]).find(["all", "all", "rights"])) == [(1, ("all", "rights"))]


# Hard negatives ------------------------------------------------------------

def brute_negatives(rows, anchors, positives, negatives):
    good = sorted((i, lab, [int(np.floor(256 * x)) for x in v]) for i, v, lab in rows
                  if i is not None and lab is not None and v is not None and all(x is not None and np.isfinite(x) for x in v))
    out = []
    for a, label, v in good:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, lab) for i, lab, w in good if len(w) == len(v))
        for ps, p, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -ps <= 100 * -s[0] <= 100 * -ps][:negatives]
            out += [(a, p, k, n, -ps, -s) for k, (s, n, _) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    # Small blocks, so that several meet.
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0.1, 0.3, 12).round(2).tolist(), int(rng.integers(0, 3))) for i in range(300)]
    for i in range(60, 80):  # ties
        rows[i] = (i, rows[2][1], i % 3)
    odd = [(300, None, 1), (310, [0.1] * 12, None), (320, [0.1] * 11 + [None], 1), (330, [0.1] * 11 + [float("nan")], 1),
           (340, [float("inf")] * 12, 1), (350, [0.5, 0.5], 1), (351, [0.5, 0.4], 1), (352, [0.5, 0.45], 2), (360, [], 1), (None, [0.1] * 12, 1),
           (370, [0.0] * 12, 2), (380, [-5.0] * 12, 0), (390, [3e5] * 12, 0), (391, [3e5] * 12, 0), (392, [2.9e5] * 12, 1)]
    schema = "vec_id long, embedding array<double>, label int"
    frame = spark.createDataFrame(rows + odd, schema).withColumn("rank", F.lit("x")).withColumn("anchor_id", F.lit(0)).repartition(4)
    frame = frame.union(frame.where("vec_id = 5"))
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    want = brute_negatives(rows + odd, set(range(0, 400, 10)), 3, 4)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 200
    assert hard_negatives.hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0


# Collocations --------------------------------------------------------------

def brute_collocations(rows, least, best, longest):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^ \t]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    frequent = {k: a for k, a in f.items() if len(k) > 2 and a >= least}
    longer = Counter()
    for k, a in frequent.items():
        for size in range(2, len(k) - 1):
            for at in range(1, len(k) - size + 1):
                part = (k[0], *k[at:at + size])
                longer[part] = max(longer[part], a)
    out = []
    for k, a in frequent.items():
        if longer[k] and 100 * longer[k] >= 50 * a:
            continue
        score, _, left, right = min((10 ** 6 * a * a // (f[k[:c]] * f[k[0], *k[c:]]), c, f[k[:c]], f[k[0], *k[c:]]) for c in range(2, len(k)))
        out.append((k[0], -score, -a, " ".join(k[1:]).encode(), left, right))
    out.sort()
    place, ranked = Counter(), []
    for lang, score, a, phrase, left, right in out:
        place[lang] += 1
        if place[lang] <= best:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return ranked


def test_collocations(spark, monkeypatch):
    # Small shards, so that counts come from many.
    monkeypatch.setattr(collocations, "SHARD_WORDS", 300)
    rng = np.random.default_rng(2)
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "! "]

    def text(n):
        return "".join(f"{w}{m}" for w, m in zip(rng.choice(["Ab", "b", "é", "É", "c-d", "\x01", "e", "日本"], n, p=[.3, .2, .1, .1, .1, .05, .1, .05]), rng.choice(marks, n)))

    rows = [(text(int(n)), ["en", "fr", None][int(n) % 3]) for n in rng.integers(0, 90, 60)]
    rows += [(None, "en"), ("", "fr"), (" .\t", None), ("only once", "zz"), (text(2000), "en"), rows[0], rows[0]]
    schema = "text string, lang string"
    frame = spark.createDataFrame(rows, schema).withColumn("phrase", F.lit(1)).withColumn("n", F.lit("x")).repartition(3)
    for longest in (3, 4):
        got = collocations.collocations(frame, least=4, per_language=30, longest=longest)
        want = brute_collocations(rows, 4, 30, longest)
        assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 60
    assert collocations.collocation_report(spark.createDataFrame([], schema)).count() == 0


# Addresses -----------------------------------------------------------------

# Made-up addresses with host, path, deciding rule and verdict.
ADDRESSES = [
    ("HTTP://Www.Site.ORG/Path/a?q=1#x", "www.site.org", "/Path/a", "org/", "allow"),
    ("https://example.org/es/1", "example.org", "/es/1", "example.org/es/", "block"),
    ("https://m.example.org/en/17", "m.example.org", "/en/17", "example.org/en/1", "block"),
    ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("https://x.com/fr/casino", "x.com", "/fr/casino", "com/fr/", "allow"),
    ("https://x.com/FR/a", "x.com", "/FR/a", None, "allow"),
    ("https://casino.net", "casino.net", "", None, "block"),
    ("https://casinos.net/", "casinos.net", "/", None, "allow"),
    ("https://a.net/free-of-charge", "a.net", "/free-of-charge", None, "allow"),
    ("https://a.net/free/free", "a.net", "/free/free", None, "allow"),
    ("https://free-pills.net?x", "free-pills.net", "", None, "block"),
    ("example.org/es/", "", "", None, "allow"),
    ("a://b://c/d", "b:", "//c/d", None, "allow"),
    ("http://org.evil.com/de/", "org.evil.com", "/de/", "com/de/", "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_urls(spark):
    rows = [(i, a[0], "x") for i, a in enumerate(ADDRESSES)]
    frame = spark.createDataFrame(rows + rows[:2], "page_id long, url string, host string")
    got = url_filter.url_report(frame)
    want = [(i, *a[1:]) for i, a in enumerate(ADDRESSES)]
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(want + want[:2])
    assert url_filter.url_report(frame.limit(0)).count() == 0
    assert url_filter.judged_urls(frame).first()["row"]["host"] == "x"
