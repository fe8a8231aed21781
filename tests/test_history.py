"""Corrected posts, deliveries in the forecast, drift between sets, posts that stream in."""

from collections import Counter

import numpy as np
import pytest

from postcast import reports
from postcast.columns import NUMERIC_FEATURES
from postcast.operators.corrections import merge_versions
from postcast.operators.drift import distribution_distances
from postcast.operators.features import feature_table
from postcast.operators.folds import fit_fold, validation_fold
from postcast.operators.loading import load_labelled, load_unlabelled
from postcast.plans.forecast import forecast_with_delivery, run_forecast
from postcast.sources.tables import read_table

POST = "uid string, mid string, time string, forward_count int, comment_count int, like_count int, content string"


def test_versions_of_a_post_become_one_row(spark):
    # Made-up posts.
    t = "2015-03-01 10:00:00"
    rows = [("u", "m", t, 1, 9, 0, "x"), ("u", "m", t, 5, 2, 0, "x"), ("u", "m", t, 1, 9, 0, "x"),
            ("u", "m", t, 1, 1, 1, "X"), (None, "m", t, 1, 1, 1, "x"), (None, "m", t, 0, 2, 1, "x"),
            ("u", None, t, 1, 1, 1, "x"), ("u", None, t, 1, 1, 1, "x")]
    merged = merge_versions(spark.createDataFrame(rows, POST)).collect()
    assert Counter(map(tuple, merged)) == Counter([
        ("u", "m", t, 5, 9, 0, "x", 3), ("u", "m", t, 1, 1, 1, "X", 1), (None, "m", t, 1, 2, 1, "x", 2),
        ("u", None, t, 1, 1, 1, "x", 1), ("u", None, t, 1, 1, 1, "x", 1)])


def test_merged_table_holds_every_row_once(spark, sf01, odd):
    for folder in (sf01, odd):
        rows = read_table(spark, folder, "train_posts").count() + reports.ingest_delivery(spark, folder).count()
        first = reports.merge_corrections(spark, folder)
        before = Counter(map(tuple, first.collect()))
        assert sum(key[-1] * n for key, n in before.items()) == rows
        assert Counter(map(tuple, reports.merge_corrections(spark, folder).collect())) == before


def test_delivery_changes_the_forecast(spark, sf01):
    posts = load_labelled(read_table(spark, sf01, "train_posts"))
    unlabelled = load_unlabelled(read_table(spark, sf01, "predict_posts"))
    delivered = reports.ingest_delivery(spark, sf01)
    columns = ["uid", "mid", "time", "forward_count", "comment_count", "like_count"]
    want = run_forecast(posts.select(columns).union(delivered.select(columns)), unlabelled)
    got = reports.delivery_forecast(spark, sf01)
    assert Counter(tuple(r)[:6] for r in got.collect()) == Counter(map(tuple, want.predictions.collect()))
    # Rows are alike in author and post id only if they are copies, so this pairs them up.
    old = {tuple(r)[:2]: tuple(r)[2:5] for r in run_forecast(posts, unlabelled).predictions.collect()}
    assert all(r.changed == (old[r.uid, r.mid] != tuple(r)[2:5]) for r in got.collect())
    assert got.where("changed").count() > 0
    nothing = forecast_with_delivery(posts, delivered.limit(0), unlabelled).predictions
    assert nothing.where("changed").count() == 0


def distance(a, b):
    at = np.union1d(a, b)
    return np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()


def test_distances_between_made_up_sets(spark):
    rng = np.random.default_rng(4)
    sets = {"fit": rng.normal(0, 50, 900).round(1), "near": rng.normal(3, 50, 700).round(1), "far": np.full(5, 1e6), "same": None}
    sets["same"] = np.repeat(sets["fit"], 3)
    rows = [(name, "f", float(v)) for name, values in sets.items() for v in values]
    got = {r.set: r for r in distribution_distances(spark.createDataFrame(rows, "set string, feature string, value float")).collect()}
    assert set(got) == {"near", "far", "same"} and got["same"].distance == 0 and got["far"].distance == 1
    assert got["near"].distance == pytest.approx(distance(sets["fit"].astype("f4"), sets["near"].astype("f4")), abs=1e-12)
    assert got["near"].fit_mean == pytest.approx(sets["fit"].mean(), abs=1e-5) and got["far"].set_mean == 1e6


def test_feature_drift(spark, sf01):
    posts = load_labelled(read_table(spark, sf01, "train_posts"))
    fit = fit_fold(posts)
    sets = {"fit": fit, "validation": validation_fold(posts), "unlabelled": load_unlabelled(read_table(spark, sf01, "predict_posts"))}
    tables = {name: feature_table(rows, fit).select(*NUMERIC_FEATURES).toPandas() for name, rows in sets.items()}
    got = reports.feature_drift(spark, sf01).collect()
    assert len(got) == 60
    for row in got:
        a, b = tables["fit"][row.feature], tables[row.set][row.feature]
        assert row.distance == pytest.approx(distance(a, b), abs=1e-9)
        assert (row.fit_mean, row.set_mean) == pytest.approx((a.astype(float).mean(), b.astype(float).mean()), rel=1e-9)
