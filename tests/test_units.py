"""Unit and property tests on small hand-made rows."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postcast.columns import MEAN_MODEL, QUANTILE_MODEL
from postcast.functions.counts import blend_counts, inverse_log_target, scale_count, to_count
from postcast.operators.baselines import with_mean_prediction, with_quantile_prediction
from postcast.operators.folds import check_folds, fit_fold, recent_history, time_split, validation_fold
from postcast.operators.features import hashed_bucket_collisions, hashed_text_vectors
from postcast.operators.loading import load_labelled
from postcast.operators.profiles import approx_user_quantiles, user_profile, user_quantiles
from postcast.operators.scoring import candidate_rows, leaderboard, score, select_model
from postcast.plans.forecast import pick_winner
from postcast.sources.tables import read_table

POSTS = "uid string, mid string, time string, forward_count int, comment_count int, like_count int, content string"


def posts(spark, rows):
    return load_labelled(spark.createDataFrame(rows, POSTS))


def test_precision_and_scores_on_fixture_rows(spark):
    rows = [
        ("a", "1", "2015-07-02 00:00:00", 0, 0, 0, "x", 0, 0, 0),
        ("a", "2", "2015-07-02 00:00:00", 0, 0, 0, "x", 2, 0, 0),
        ("a", "3", "2015-07-02 00:00:00", 0, 0, 0, "x", 1, 1, 1),
        ("a", "4", "2015-07-02 00:00:00", 5, 0, 0, "x", 4, 0, 0),
        ("a", "5", "2015-07-02 00:00:00", 195, 0, 0, "x", 0, 0, 0),
    ]
    df = spark.createDataFrame(rows, POSTS + ", pred_forward int, pred_comment int, pred_like int")
    indicator = score(df, "indicator").first()
    signed = score(df, "math_sign").first()
    deviation = score(df, "indicator", absolute=False).first()
    assert indicator["precision"] == 7 / 110 and indicator["passed_posts"] == 2 and indicator["total_posts"] == 5
    assert signed["precision"] == -95 / 110
    assert deviation["precision"] == 108 / 110
    with pytest.raises(ValueError):
        score(df, "other")


def test_count_rounding_scaling_and_blending(spark):
    df = spark.createDataFrame([(-1.2, 3, 10, 0), (0.5, 5, 0, 10), (2.5, 15, 10, 10), (3.5, 55, 0, 0)],
                               "x double, n int, l int, r int")
    rows = df.select(
        to_count(F.col("x")).alias("c"), scale_count(F.col("n"), 1.1).alias("f"), scale_count(F.col("n"), 0.8).alias("m"),
        blend_counts(F.col("l"), F.col("r"), 0.35).alias("b"), blend_counts(F.col("l"), F.col("r"), 0.0).alias("b0"),
        blend_counts(F.col("l"), F.col("r"), 1.0).alias("b1"),
    ).collect()
    assert [r.c for r in rows] == [0, 0, 2, 4]
    assert [r.f for r in rows] == [3, 6, 16, 61]
    assert [r.m for r in rows] == [2, 4, 12, 44]
    assert [r.b for r in rows][:2] == [6, 4]
    assert [r.b0 for r in rows] == [10, 0, 10, 0] and [r.b1 for r in rows] == [0, 10, 10, 0]
    capped = spark.createDataFrame([(-1.0,), (0.0,), (99.0,)], "v double")
    assert [r[0] for r in capped.select(to_count(inverse_log_target(F.col("v")))).collect()] == [0, 0, 50000]


def test_profile_quantile_and_baselines_for_one_author(spark):
    history = posts(spark, [("u", f"m{i}", "2015-06-20 10:00:00", v, 0, 0, "t") for i, v in enumerate((0, 2, 10))])
    prof = user_profile(history).first()
    assert prof["uid_forward_mean"] == 4 and prof["uid_forward_median"] == 2 and prof["uid_forward_max"] == 10
    assert prof["uid_nonzero_rate"] == pytest.approx(2 / 3)
    q = user_quantiles(history, 0.58).first()
    assert q["forward_q"] == pytest.approx(3.28)
    target = posts(spark, [("u", "v1", "2015-07-05 00:00:00", 0, 0, 0, "t"), (None, "v2", "2015-07-05 00:00:00", 0, 0, 0, "t")])
    pred = {r.mid: r for r in with_quantile_prediction(target, history, scales=None).collect()}
    assert pred["v1"].pred_forward == 3 and pred["v2"].pred_forward == 0


def test_old_history_gives_mean_but_no_recent_quantile(spark):
    history = posts(spark, [
        ("old", "a", "2015-03-01 00:00:00", 4, 4, 4, "t"),
        ("new", "b", "2015-06-30 12:00:00", 1, 1, 1, "t"),
    ])
    target = posts(spark, [("old", "x", "2015-07-03 00:00:00", 0, 0, 0, "t")])
    mean = with_mean_prediction(target, history).first()
    quant = with_quantile_prediction(target, history).first()
    assert (mean.pred_forward, mean.pred_comment, mean.pred_like) == (4, 4, 4)
    assert (quant.pred_forward, quant.pred_comment, quant.pred_like) == (0, 0, 0)


def test_recent_bound_is_inclusive_and_keeps_time_of_day(spark):
    history = posts(spark, [
        ("a", "1", "2015-06-30 12:00:00", 0, 0, 0, "t"),
        ("a", "2", "2015-05-31 12:00:00", 0, 0, 0, "t"),
        ("a", "3", "2015-05-31 11:59:59", 0, 0, 0, "t"),
    ])
    assert sorted(r.mid for r in recent_history(history).collect()) == ["1", "2"]


def test_cutoff_post_is_validation_and_empty_fold_fails(spark):
    rows = posts(spark, [("a", "1", "2015-07-01 00:00:00", 0, 0, 0, "t"), ("a", "2", "2015-06-30 23:59:59", 0, 0, 0, "t")])
    folds = {r.mid: r.fold for r in time_split(rows).collect()}
    assert folds == {"1": "validation", "2": "fit"}
    with pytest.raises(ValueError):
        time_split(fit_fold(rows))
    with pytest.raises(ValueError):
        check_folds(0, 3)


def test_calendar_of_a_sunday_and_bad_times(spark):
    row = posts(spark, [("a", "1", "2015-02-01", 0, 0, 0, None)]).first()
    assert row.time == dt.datetime(2015, 2, 1) and row.dayofweek == 6 and row.is_weekend == 1 and row.content == ""
    with pytest.raises(PySparkException):
        posts(spark, [("a", "1", "bad", 0, 0, 0, "t")]).collect()
    with pytest.raises(PySparkException):
        posts(spark, [("a", "1", "2015-02-30 10:00:00", 0, 0, 0, "t")]).collect()
    with pytest.raises(PySparkException):
        posts(spark, [("a", "1", "2015-02-03 10:00:00", None, 0, 0, "t")]).collect()


def test_missing_value_words_become_empty(spark):
    rows = posts(spark, [("a", str(i), "2015-02-01 00:00:00", 0, 0, 0, c) for i, c in
                         enumerate(["NA", "null", "#N/A", " NA", "na", ""])])
    assert sorted(r.content for r in rows.collect()) == ["", "", "", "", " NA", "na"]


def _murmur3_32(data: bytes, seed: int = 0) -> int:
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= len(data)
    for shift, mult in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        h = ((h ^ (h >> shift)) * mult) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_no_ngram_leaves_its_text_to_be_hashed(spark):
    # Made-up rows; arrays of n-grams are several times as large as the texts.
    df = spark.createDataFrame([("a😀股b",)], "content string")
    assert "zip_with" not in hashed_text_vectors(df)._jdf.queryExecution().toString()


def test_bucket_collisions_count_distinct_ngrams(spark):
    # Made-up texts: repeats count once, case and an emoji are told apart.
    texts = ["abab", "abab", "ABab", "a", "", "x  y", "😀a😀a"]
    rows = spark.createDataFrame([(t,) for t in texts], "content string").repartition(3)
    grams = {t[i: i + k] for t in (t.replace("  ", " ") for t in texts) for k in (2, 3) for i in range(len(t) - k + 1)}
    for buckets in (65536, 5):
        want = Counter(abs(_murmur3_32(g.encode("utf-8"))) % buckets for g in grams)
        assert {r.bucket: r.ngrams for r in hashed_bucket_collisions(rows, buckets).collect()} == want


def test_later_candidate_wins_ties():
    board = [{"model": MEAN_MODEL, "position": 1, "indicator_precision": 0.5},
             {"model": QUANTILE_MODEL, "position": 2, "indicator_precision": 0.5}]
    assert pick_winner(board)["model"] == QUANTILE_MODEL


def test_select_model_on_a_board(spark):
    board = spark.createDataFrame(
        [(MEAN_MODEL, 1, 0.5, 0.1), (QUANTILE_MODEL, 2, 0.5, 0.0)],
        "model string, position int, indicator_precision double, math_sign_precision double",
    )
    assert select_model(board).first().selected_model == QUANTILE_MODEL


def test_scores_do_not_depend_on_partitioning(spark, sf01):
    posts_ = load_labelled(read_table(spark, sf01, "train_posts"))
    fit, validation = fit_fold(posts_), validation_fold(posts_)
    a = sorted(tuple(r) for r in leaderboard(candidate_rows(validation, fit)).collect())
    b = sorted(tuple(r) for r in leaderboard(candidate_rows(validation.repartition(13), fit.repartition(3))).collect())
    assert a == b
    assert len(a) == 2


def test_signed_score_is_indicator_plus_ties(spark, sf01):
    posts_ = load_labelled(read_table(spark, sf01, "train_posts"))
    fit, validation = fit_fold(posts_), validation_fold(posts_)
    cands = candidate_rows(validation, fit)
    for row in leaderboard(cands).collect():
        ties = cands.where((F.col("model") == row.model) & (F.col("precision") == 0.8))
        tie_weight = ties.agg(F.sum("weight")).first()[0] or 0
        total = cands.where(F.col("model") == row.model).agg(F.sum("weight")).first()[0]
        assert row.math_sign_precision == pytest.approx(2 * row.indicator_precision - 1 + tie_weight / total, abs=1e-12)


def test_perfect_predictions_score_one(spark, sf01):
    v = validation_fold(load_labelled(read_table(spark, sf01, "train_posts")))
    perfect = v.withColumns({"pred_forward": F.col("forward_count"), "pred_comment": F.col("comment_count"),
                             "pred_like": F.col("like_count")})
    assert score(perfect, "indicator").first().precision == 1.0


def test_validation_labels_do_not_change_predictions(spark, sf01):
    posts_ = load_labelled(read_table(spark, sf01, "train_posts"))
    fit, validation = fit_fold(posts_), validation_fold(posts_)
    shuffled = validation.withColumn("forward_count", F.col("forward_count") + 7)
    def rows(frame):
        picked = candidate_rows(frame, fit).select("mid", "model", "pred_forward").collect()
        return sorted((tuple(r) for r in picked), key=lambda r: tuple("" if v is None else str(v) for v in r))

    assert rows(validation) == rows(shuffled)


def test_approximate_quantiles_respect_the_rank_bound(spark, sf01):
    fit = fit_fold(load_labelled(read_table(spark, sf01, "train_posts")))
    recent = recent_history(fit).where(F.col("uid").isNotNull())
    approx = {r.uid: r for r in approx_user_quantiles(recent, 0.58).collect()}
    values = {}
    for r in recent.select("uid", "forward_count").collect():
        values.setdefault(r.uid, []).append(r.forward_count)
    for uid, vals in values.items():
        vals.sort()
        n = len(vals)
        allowed = {vals[k] for k in range(n) if abs(k - 0.58 * (n - 1)) <= 1 + 0.01 * n}
        assert approx[uid].forward_q in allowed


def test_mean_baseline_plan_reads_no_text_and_has_no_python(spark, sf01):
    posts_ = load_labelled(read_table(spark, sf01, "train_posts"))
    plan = with_mean_prediction(validation_fold(posts_).select("uid", "mid"), fit_fold(posts_))._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_capped_loads_take_the_leading_rows(spark, sf01):
    import duckdb

    from postcast.sources.tables import first_rows, read_in_stored_order

    positioned = read_in_stored_order(spark, sf01, "train_posts")
    got = first_rows(positioned, 50).select("mid", "time", "content").collect()
    path = f"{sf01}/train_posts.parquet"
    want = duckdb.sql(f"SELECT mid, time, content FROM read_parquet('{path}') LIMIT 50").fetchall()

    def key(row):
        return tuple("" if v is None else str(v) for v in row)

    assert sorted(map(tuple, got), key=key) == sorted(map(tuple, want), key=key)


def test_limit_rows_keeps_delivery_order(spark, sf01):
    from postcast import reports

    full = reports.limit_rows(spark, sf01).collect()
    first = reports.limit_rows(spark, sf01, n=25).collect()
    order = sorted(full, key=lambda r: (r.file_name, r.line_no))
    assert [(r.file_name, r.line_no) for r in first] == [(r.file_name, r.line_no) for r in order[:25]]


def test_validation_report_agrees_with_the_leaderboard(spark, sf01):
    from postcast import reports

    report = reports.validation_report(spark, sf01).first()
    board = {r.model: r for r in reports.leaderboard(spark, sf01).collect()}
    sizes = reports.fold_sizes(spark, sf01).first()
    winner = board[report.selected_model]
    assert (report.train_rows, report.validation_rows, report.predict_rows) == tuple(sizes)
    assert report.validation_start == "2015-07-01"
    assert report.indicator_precision == pytest.approx(winner.indicator_precision, rel=1e-12)
    assert report.math_sign_passed_posts == report.indicator_passed_posts == winner.passed_posts
    for name, scores in report.candidate_metrics.items():
        assert scores["indicator_precision"] == pytest.approx(board[name].indicator_precision, rel=1e-12)
    best = max(board.values(), key=lambda r: (r.indicator_precision, r.position))
    assert report.selected_model == best.model


def test_sampled_score(spark, sf01):
    import os

    from postcast import reports

    exact = reports.score_indicator(spark, sf01).first()
    whole = reports.approx_validation_score(spark, sf01, fraction=1.0).first()
    assert whole.precision == exact.precision and whole.sampled_posts == exact.total_posts
    big = os.path.join(os.path.dirname(sf01), "sf0.1")
    truth = reports.score_indicator(spark, big).first().precision
    draws = [reports.approx_validation_score(spark, big, 0.1, seed).first() for seed in range(20)]
    mean = sum(d.precision for d in draws) / len(draws)
    assert abs(mean - truth) <= 0.05 * truth
    assert all(0 < d.sampled_posts < exact.total_posts * 20 for d in draws)
