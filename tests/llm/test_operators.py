"""Corpus operators against brute force on small rows made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postcast.llm import (
    decontamination, language_id, language_model, licences, mixing, near_text, near_vectors, personal_data, shards, toxicity,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{i}x" for i in rng.integers(0, vocabulary, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, copies, near copies, nulls, blanks and a long word."""
    rng = np.random.default_rng(3)
    texts = [prose(rng, int(n)) for n in rng.integers(20, 200, 40)]
    near = texts[0].split()
    near[len(near) // 2] = "changed"
    texts += [texts[1], texts[1], " ".join(near), None, None, "", "", "   ", "!!!", "one two", "One, two.", "é" * 5000]
    return [(i, t, ["en", "fr", None][i % 3], ["a", "a", "a", None, "b"][i % 5], -1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns named like the operators' own results must do no harm.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long").repartition(3)


@pytest.fixture(scope="module")
def empty(spark, docs):
    return spark.createDataFrame([], docs.schema)


def test_near_duplicate_groups(docs, rows, empty):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a, *_ in rows:
        for j, b, *_ in rows:
            both = len(sets[i] & sets[j])
            if i < j and a is not None and b is not None and (a == b or both and both / len(sets[i] | sets[j]) >= 0.8):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = {r["id"]: r["group"] for r in near_text.near_duplicate_groups(docs).collect()}
    assert got == {i: find(i) for i in sets}
    kept = near_text.without_near_duplicates(docs.union(docs.where("doc_id = 3")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({find(i) for i in sets})
    assert near_text.near_duplicate_groups(empty).count() == 0


def test_unlike_texts_under_one_id_all_stay(spark):
    # Made-up texts: id 5 has a copy of text 1, and one of its own.
    rng = np.random.default_rng(7)
    a, b, c = (prose(rng, 50) for _ in range(3))
    frame = spark.createDataFrame([(1, a), (5, a + " more"), (5, b), (5, b), (7, c), (7, None)], "doc_id long, text string")
    kept = near_text.without_near_duplicates(frame).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([(1, a), (5, b), (7, c), (7, "")])


def test_near_copies_inside_a_crowd_just_under_the_threshold(spark):
    # Made-up texts that share a long passage: 0.77 alike, and 0.82 in each of 40 pairs.
    passage = " ".join(f"p{k}" for k in range(178))
    texts = []
    for i in range(400):
        own = [f"t{i}x{k}" for k in range(26)]
        if i % 10 == 1:
            own[:6] = [f"t{i - 1}x{k}" for k in range(6)]
        texts.append((i, f"{passage} {' '.join(own)}"))
    got = near_text.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["id"]: r["group"] for r in got} == {i: i - (i % 10 == 1) for i in range(400)}


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    keys = rng.integers(1, 2**62, 300).astype(np.uint64)
    a, b = rng.uniform(0.1, 9, 300), rng.uniform(0.1, 9, 300)
    signature = near_text.dart_signatures(np.repeat([0, 1], 300), np.tile(keys, 2), np.concatenate([a, b]), 2, 4096)
    assert (signature[0] == signature[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_benchmark_passages_in_one_and_in_several_passes(spark, docs, rows):
    long = rows[5][1].split()
    items = [("1", " ".join(long[2:18])), ("2", "ONE two"), ("3", None), ("4", "?!"), (None, rows[6][1]), ("2", "ONE two")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    patterns = {tuple(w[k:k + 13]): None for _, t in items if (w := words(t)) for k in range(max(1, len(w) - 12))}
    for block in (decontamination.BLOCK_BYTES, 10):
        found = decontamination.with_verdict(decontamination.find_passages(docs, benchmark, ["doc_id"], block_bytes=block))
        got = {r.row.doc_id: (r.n_words, r.n_hit) for r in found.collect()}
        for i, text, *_ in rows:
            w, hit = words(text), set()
            for p in patterns:
                for k in range(len(w) - len(p) + 1):
                    if tuple(w[k:k + len(p)]) == p:
                        hit |= set(range(k, k + len(p)))
            assert got[i] == (len(w), len(hit))
    assert decontamination.without_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_shards_have_equal_counts_and_the_corpus_mixture(spark, docs, rows, empty):
    got = shards.sharded(docs, ["doc_id", "source"], shards=5, slice_rows=7).collect()
    count = Counter(r.shard for r in got)
    assert max(count.values()) - min(count.values()) <= 1 and sum(count.values()) == len(rows)
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s, n in count.items() for k in range(n)}
    for source, total in Counter(r[3] for r in rows).items():
        per = Counter(r.shard for r in got if r.row.source == source)
        assert all(abs(per[s] - total / 5) <= 2 for s in range(5))
    assert shards.sharded_documents(docs.union(docs)).count() == 2 * len(rows)
    assert shards.sharded_documents(empty).count() == 0


def test_shards_spread_many_small_sources(spark):
    frame = spark.range(3000).selectExpr("id as doc_id", "if(id < 1500, 'big', concat('s', id)) as source")
    got = Counter(r.shard for r in shards.sharded(frame, ["doc_id"], shards=10).collect() if r.row.doc_id >= 1500)
    assert all(100 <= got[s] <= 200 for s in range(10))


def test_small_sources_with_long_documents_come_near_their_targets(spark):
    # Twelve sources of 15 documents; the longest holds about a third of its source.
    frame = spark.range(180).selectExpr("id as doc_id", "concat('s', id % 12) as source", "int(pow(1.5, id div 12)) * 10 + id as size")
    got = mixing.mixed(frame, ["doc_id", "source"]).toPandas()
    per = got.assign(source=[r["source"] for r in got.row], taken=got["size"] * got.copies).groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(per.taken / per.target - 1) < 0.15).all() and got.copies.between(0, 2).all()


def test_mixture_reaches_its_targets(spark, docs, empty):
    facts = spark.range(3000).selectExpr("id as doc_id", "case when id % 3 = 0 then 'b' when id < 2000 then 'a' end as source", "id % 50 as size")
    got = mixing.mixed(facts, ["doc_id", "source"], slice_rows=200).toPandas()
    per = got.assign(source=[r["source"] or "~" for r in got.row], taken=got["size"] * got.copies).groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert per.target.sum() == pytest.approx(1.5 * per["size"].sum())
    assert (abs(per.taken / per.target - 1) < 0.02).all() and got.copies.between(0, 2).all()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(empty).count() == 0


def test_personal_data_spans_and_sanitised_text(spark):
    # Invented addresses and numbers.
    text = "😀 Mail a.b@c.de, a@b.c_d@e.f; 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111 1111 1111 or 4111-1111-1111-1112, +1 (234) 567-8900."
    # The other texts make its words common, so that none of them discloses anything.
    others = [(k, "mail a card") for k in range(5, 45)]
    frame = spark.createDataFrame([(1, text), (2, None), (3, "a" * 200_000 + "@"), (4, ""), *others], "doc_id long, text string")
    got = {r.row.doc_id: r for r in personal_data.find_personal_data(frame).collect()}
    assert [s.value for s in got[1].email] == ["a.b@c.de", "a@b.c", "_d@e.f"]
    assert [s.value for s in got[1].ip] == ["1.2.3.4", "5.6.7.8"]
    assert [s.value for s in got[1].card] == ["4111 1111 1111 1111"] and [s.value for s in got[1].phone] == ["+1 (234) 567-8900"]
    assert all(text[s.start:s.end] == s.value for k in personal_data.KINDS for s in got[1][k])
    assert not got[2].email and not got[3].email
    clean = {r.doc_id: r.text for r in personal_data.sanitised(frame).collect()}
    assert clean[1].startswith("😀 Mail [email], [email][email]; [ip].[ip] 300.1.1.1 card [card] or") and clean[2] is None


def test_terms_that_stand_only_beside_an_address_are_found(spark):
    # Invented names and addresses.
    texts = [f"{k} call Zebulon now zeb@x.org at once" for k in range(3)] + [f"{k} call now at once please" for k in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {t.value.lower() for r in found for t in r.term} == {"zebulon"}


def test_terms_that_disclose_an_address_of_one_text_are_found_anywhere_in_it(spark):
    # Invented names and addresses.
    common = "please call now at once " * 4
    text = f"Zebulon zeb@x.org {common}and then Quillon, or again zebulon"
    rows = [(0, text), (1, text)] + [(k, f"{common}and then or again {k}") for k in range(2, 60)]
    found = {r.row.doc_id: r.term for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [t.value for t in found[0]] == ["Zebulon", "Quillon", "zebulon"] and found[0] == found[1] and not found[2]
    assert all(text[t.start:t.end] == t.value for t in found[0])


def test_language_model_scores_against_brute_force(docs, rows, empty):
    got = {r.row.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id % 2 = 0"), ["doc_id"]).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for i, t, *_ in rows}
    count = Counter(w for i, ws in tokens.items() if i % 2 == 0 for w in ws)
    after = Counter(p for i, ws in tokens.items() if i % 2 == 0 for p in zip(["\n", *ws], ws))
    followers = Counter(h for h, _ in after)
    n, v, d = sum(count.values()), len(count), language_model.DISCOUNT

    def probability(word, history):
        alone = max(count[word] - d, 0) / n + d * v / n / (v + 1)
        if history not in count:
            return alone
        return (max(after[history, word] - d, 0) + d * followers[history] * alone) / count[history]

    for history in [*list(count)[:20], "never read"]:
        assert sum(probability(w, history) for w in [*count, "never read"]) == pytest.approx(1)
    for i, ws in tokens.items():
        assert got[i].n_tokens == len(ws) and got[i].n_known == sum(count[w] > 0 for w in ws) and got[i].train_tokens == n
        assert got[i].base_score == pytest.approx(sum(np.log10((count[w] + 1) / (n + v + 1)) for w in ws))
        assert got[i].score == pytest.approx(sum(np.log10(probability(w, h)) for h, w in zip(["\n", *ws], ws)))
    assert {r.score for r in language_model.score_texts(docs, empty).collect()} == {0.0}


def test_licence_expressions_and_notices():
    assert licences.evaluate("MIT OR (Apache-2.0 AND GPL-3.0-only WITH Classpath-exception-2.0)") == (0.95, {"mit", "apache", "gpl"})
    assert licences.evaluate("MIT AND GPL-2.0")[0] == 0.5 and licences.evaluate("AND )") is None
    n, notices, labels, _ = licences.scan_text(
        "All rights reserved all rights reserved, cc-by. SPDX-License-Identifier: ISC", licences.phrase_automaton())
    assert n == 12 and notices == [("reserved", 0), ("reserved", 3), ("cc-by", 6)] and labels == {"reserved", "cc-by", "isc"}


def test_edit_automaton_agrees_with_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    terms = ["abcab", "bcabca", "caab"]
    automaton = toxicity.EditAutomaton(terms, [])
    rng = np.random.default_rng(1)
    for _ in range(2000):
        word = "".join(rng.choice(list("abcd"), rng.integers(1, 8)))
        best = min(distance(word, t) if len(t) >= toxicity.FUZZY_LETTERS or word == t else 9 for t in terms)
        codes = np.array([ord(c) for c in word], np.uint32)
        assert automaton.run(codes, np.array([0]), np.array([len(word)]))[0] == (best if best < 2 else 255)


def test_misspelled_words_are_found_beside_their_stem(spark):
    # Invented insults in made-up prose.
    rng = np.random.default_rng(8)
    forms = ["grobbel", "grobbels", "grobbelt", "grobbelig", "grobbelaar"]
    texts = [(prose(rng, 20) + (f" {forms[i % 5]} {prose(rng, 5)}" if i < 150 else ""), int(i < 150)) for i in range(300)]
    terms, stems = toxicity.lexicon(toxicity.term_contexts(spark.createDataFrame(texts, "text string, toxic int")), 0.5)
    assert terms == sorted(forms) and stems == ["grob"]
    automaton = toxicity.EditAutomaton(terms, stems)
    for word, edits in {"grobbel": 0, "grobian": 0, "qrobbel": 1, "gobbel": 1, "grrobbelig": 1, "qrobian": 255, "gro": 255}.items():
        assert automaton.run(np.array([ord(c) for c in word], np.uint32), np.array([0]), np.array([len(word)]))[0] == edits


def test_toxicity_is_learned_from_labels(spark):
    # Invented insults in made-up prose.
    rng = np.random.default_rng(2)
    texts = [(i, prose(rng, 40) + (" grobbel " + prose(rng, 5) if i % 4 == 0 else "")) for i in range(800)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_report(docs, labels).collect()}
    assert len(got) == 802 and all(got[i].predicted == int(i % 4 == 0) for i in range(800)) and got[900].predicted == 0


def test_languages(spark, docs, rows, empty):
    # Made-up languages with letters of their own.
    rng = np.random.default_rng(4)
    texts = [(i, " ".join("".join(rng.choice(list(abc), 5)) for _ in range(30)), lang) for i, (lang, abc) in
             enumerate([("x", "abcde"), ("y", "cdefg")] * 40)] + [(100, None, "x"), (101, "123 !", "x"), (102, "Ж" * 50, None)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.language_report(frame).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in texts[:80]) and got[100].lang_pred == got[101].lang_pred == "und"
    assert {r.doc_id for r in language_id.in_known_language(frame).collect()} == set(range(80))
    assert language_id.in_known_language(empty).count() == 0


def test_foreign_texts_in_the_same_script_are_rejected_and_short_ones_stay(spark):
    # Made-up languages: the foreign one shares letters and some syllables with the others.
    rng = np.random.default_rng(9)

    def speech(syllables, n):
        return " ".join("".join(rng.choice(syllables, 3)) for _ in range(n))

    known = {"x": ["ba", "do", "ke", "li", "mu"], "y": ["sa", "to", "re", "ni", "lu"]}
    rows = [(i, speech(known["xy"[i % 2]], 40), "xy"[i % 2]) for i in range(200)]
    rows += [(1000 + i, speech(["ab", "od", "ek", "il", "um", "ba", "to"], 30), None) for i in range(20)]
    rows += [(2000 + i, speech(known["xy"[i % 2]], 1)[: 2 + i % 3 * 2], None) for i in range(20)]
    kept = language_id.in_known_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in kept} == {*range(200), *range(2000, 2020)}


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 64))
    vectors = [centres[i % 20] + rng.normal(size=64) * 0.1 * (i % 3) for i in range(240)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(300, None, 0), (301, [0.0] * 64, 0), (302, [float("nan")] * 64, 0), (303, rows[0][1], None), (304, [None, 1.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(frame).collect()}
    unit = np.array([r[1] for r in rows[:240]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.arange(240) % 2
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    expected = close.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(240)])
    assert (found <= expected).all() and found.sum() >= 0.9 * expected.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(300, 305)) and len(got) == 245


def test_near_copies_in_crowds_of_any_size(spark):
    """Every link of made-up crowds, in sets and with counted shingles, against all pairs."""
    rng = np.random.default_rng(11)
    texts = []
    for crowd in range(3):
        base = [f"c{crowd}w{k}" for k in range(140)]
        for _ in range(70):
            text = list(base[: int(rng.integers(90, 141))])
            for at in rng.integers(0, len(text), int(rng.integers(0, 6))):
                text[at] = f"x{rng.integers(0, 40)}"
            texts.append(" ".join(text + text[:30] * int(rng.integers(0, 3))))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for counted in (False, True):
        bags = []
        for t in texts:
            w = t.split()
            bag = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
            bags.append(bag if counted else Counter(dict.fromkeys(bag, 1)))
        root = list(range(len(texts)))

        def find(i):
            return i if root[i] == i else find(root[i])

        for i, a in enumerate(bags):
            for j in range(i):
                if (a & bags[j]).total() >= 0.8 * (a | bags[j]).total():
                    low, high = sorted((find(i), find(j)))
                    root[high] = low
        got = {r["id"]: r["group"] for r in near_text.near_duplicate_groups(frame, counted=counted).collect()}
        assert got == {i: find(i) for i in range(len(texts))}


def test_extra_columns_keep_their_names_and_values(spark):
    rows = [(1, "one two three four five six", 7, 8, 9), (1, "one two three four five six", 6, 8, 9), (None, "x", 1, 2, 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept_id int, digest int, row int")
    assert sorted(map(tuple, near_text.without_near_duplicates(frame).collect()), key=str) == sorted([rows[1], rows[2]], key=str)
