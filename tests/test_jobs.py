"""Stored results, failure checks and plans of the jobs."""

import pytest
from pyspark.errors import PySparkException

from postcast import reports
from postcast.operators.baselines import with_mean_prediction
from postcast.operators.features import feature_table
from postcast.operators.loading import load_labelled, load_unlabelled
from postcast.plans.forecast import run_forecast

POST = "uid string, mid string, time string, forward_count int, comment_count int, like_count int, content string"
NEW_POST = "uid string, mid string, time string, content string"

# Posts made up for the tests: one author, one post in each fold.
POSTS = [("a", "1", "2015-06-01", 1, 0, 0, "x"), ("a", "2", "2015-07-02", 1, 0, 0, "y")]
NEW = [("a", "3", "2015-08-01", "z")]

RERUN = [
    reports.forecast,
    reports.ingest_delivery,
    reports.profile_refresh,
    reports.stream_user_profile,
    reports.stream_ingest_delivery,
    reports.stream_recent_quantiles,
]


def rows(frame):
    return sorted(frame.collect(), key=str)


@pytest.mark.parametrize("report", RERUN, ids=lambda r: r.__name__)
def test_a_rerun_changes_nothing(spark, sf001, report):
    first = rows(report(spark, sf001))
    assert first and rows(report(spark, sf001)) == first


def forecast(spark, posts, new):
    return run_forecast(load_labelled(spark.createDataFrame(posts, POST)), load_unlabelled(spark.createDataFrame(new, NEW_POST)))


def test_forecast_takes_sound_rows(spark):
    assert forecast(spark, POSTS, NEW).predictions.count() == 1


@pytest.mark.parametrize("posts, new", [
    (POSTS, [*NEW, ("a", "4", "bad", "z")]),
    ([*POSTS, (None, "5", "2015-06-01", None, 0, 0, "x")], NEW),
    ([*POSTS, ("a", "5", "2015-06-01\r", 0, 0, 0, "x")], NEW),
], ids=["new post's time", "null count without author", "time with a line break"])
def test_forecast_fails_on_bad_rows(spark, posts, new):
    with pytest.raises(PySparkException):
        forecast(spark, posts, new)


def final_plan(frame) -> str:
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString()


def test_heavy_author_is_split(spark, tmp_path):
    spark.range(200_000).selectExpr(
        "if(id % 10 < 8, 'heavy', concat('u', id % 5000)) as uid", "uuid() as mid", "int(id % 3) as forward_count",
        "0 as comment_count", "0 as like_count").repartition(8).write.parquet(f"{tmp_path}/posts")
    posts = spark.read.parquet(f"{tmp_path}/posts")
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        assert "skew=true" in final_plan(with_mean_prediction(posts.select("uid", "mid"), posts))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_texts_stay_where_they_are(spark, sf001):
    posts = reports.labelled(spark, sf001)
    for frame in (feature_table(posts, posts), reports.data_profile(spark, sf001)):
        node = frame._jdf.queryExecution().optimizedPlan()
        while node.nodeName() != "Join":
            node = node.children().apply(0)
        assert " content#" not in node.output().toString()
