"""Column names, schemas and default parameters shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

UID = "uid"
MID = "mid"
TIME = "time"
CONTENT = "content"

FORWARD = "forward_count"
COMMENT = "comment_count"
LIKE = "like_count"
TARGETS = (FORWARD, COMMENT, LIKE)
# Short target names used in per-target reports and model tables.
TARGET_NAMES = ("forward", "comment", "like")

# Prediction columns carried beside the true counts on the same row.
PRED_FORWARD = "pred_forward"
PRED_COMMENT = "pred_comment"
PRED_LIKE = "pred_like"
PREDICTIONS = (PRED_FORWARD, PRED_COMMENT, PRED_LIKE)

LABELLED_FIELDS = (UID, MID, TIME, FORWARD, COMMENT, LIKE, CONTENT)
UNLABELLED_FIELDS = (UID, MID, TIME, CONTENT)

# Fixed positional schemas of the raw text files (all fields read as text
# for the unlabelled file; counts are 32-bit integers in the labelled file).
LABELLED_SCHEMA = T.StructType(
    [
        T.StructField(UID, T.StringType()),
        T.StructField(MID, T.StringType()),
        T.StructField(TIME, T.StringType()),
        T.StructField(FORWARD, T.IntegerType()),
        T.StructField(COMMENT, T.IntegerType()),
        T.StructField(LIKE, T.IntegerType()),
        T.StructField(CONTENT, T.StringType()),
    ]
)
UNLABELLED_SCHEMA = T.StructType(
    [
        T.StructField(UID, T.StringType()),
        T.StructField(MID, T.StringType()),
        T.StructField(TIME, T.StringType()),
        T.StructField(CONTENT, T.StringType()),
    ]
)

CALENDAR_COLUMNS = ("hour", "day", "month", "dayofweek", "is_weekend")

TEXT_FEATURE_COLUMNS = (
    "content_len",
    "digit_count",
    "url_count",
    "mention_count",
    "hashtag_count",
    "bracket_emoji_count",
    "exclam_count",
    "question_count",
    "stock_tag_count",
    "contains_url",
    "contains_mention",
    "contains_hashtag",
)

PROFILE_COLUMNS = (
    "uid_post_count",
    "uid_forward_mean",
    "uid_comment_mean",
    "uid_like_mean",
    "uid_total_mean",
    "uid_forward_median",
    "uid_comment_median",
    "uid_like_median",
    "uid_total_median",
    "uid_forward_max",
    "uid_comment_max",
    "uid_like_max",
    "uid_nonzero_rate",
)

# The 30 numeric model features, in design-vector order.
NUMERIC_FEATURES = CALENDAR_COLUMNS + TEXT_FEATURE_COLUMNS + PROFILE_COLUMNS

# Default holdout cutoff: posts from this instant on form the validation fold.
DEFAULT_CUTOFF = "2015-07-01 00:00:00"
DEFAULT_VALIDATION_START = "2015-07-01"

# Candidate names, in tie-break order (a tie goes to the later one).
MEAN_MODEL = "user_history_mean"
QUANTILE_MODEL = "recent30_q58_result11"
TEXT_BLEND_MODEL = "history_plus_text_blend"

DEFAULT_QUANTILE = 0.58
DEFAULT_RECENT_DAYS = 30
# Calibration of the recent-quantile candidate: forwards, comments, likes.
DEFAULT_SCALES = (1.1, 0.8, 1.0)
DEFAULT_BLEND_WEIGHT = 0.35
DEFAULT_WEIGHT_CAP = 100
# Metric constants: smoothing added to the true count, per-target weights of
# the deviation, and the pass threshold.
DEFAULT_SMOOTHING = 5.0
DEFAULT_TARGET_WEIGHTS = (0.5, 0.25, 0.25)
DEFAULT_THRESHOLD = 0.8
# Largest count the text regression may predict.
DEFAULT_PREDICTION_CAP = 50000
