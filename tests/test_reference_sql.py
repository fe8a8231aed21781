"""Each report that has reference SQL returns the same rows as that SQL."""

import pytest

from postcast import reports
from postcast.sql_checks import reference_sql
from tests.compare import assert_same_rows, duck

# Report name -> function, for the reports whose SQL states the whole result.
REPORTS = {
    "load_labelled": reports.load_labelled,
    "load_unlabelled": reports.load_unlabelled,
    "time_split": reports.time_split,
    "fold_sizes": reports.fold_sizes,
    "recent_history": reports.recent_history,
    "user_profile": reports.user_profile,
    "user_recent_quantiles": reports.user_recent_quantiles,
    "mean_baseline": reports.mean_baseline,
    "recent_quantile_baseline": reports.recent_quantile_baseline,
    "scaled_quantile_baseline": reports.scaled_quantile_baseline,
    "blend_predictions": reports.blend_predictions,
    "final_mean_predictions": reports.final_mean_predictions,
    "final_quantile_predictions": reports.final_quantile_predictions,
    "engagement_weights": reports.engagement_weights,
    "post_precision": reports.post_precision_report,
    "score_indicator": reports.score_indicator,
    "score_math_sign": reports.score_math_sign,
    "score_signed_deviation": reports.score_signed_deviation,
    "leaderboard": reports.leaderboard,
    "select_model": reports.select_model,
    "candidate_predictions": reports.candidate_predictions,
    "tie_weight_share": reports.tie_weight_share,
    "score_by_user": reports.score_by_user,
    "score_by_calendar": reports.score_by_calendar,
    "deviation_breakdown": reports.deviation_breakdown,
    "cold_start_posts": reports.cold_start_posts,
    "text_features": reports.text_features,
    "calendar_features": reports.calendar_features,
    "feature_table": reports.feature_table,
    "char_ngrams": reports.char_ngrams,
    "parse_submission_lines": reports.parse_submission_lines,
    "validate_submissions": reports.validate_submissions,
    "score_submissions": reports.score_submissions,
    "submission_leaderboard": reports.submission_leaderboard,
    "data_profile": reports.data_profile,
    "post_key_audit": reports.post_key_audit,
    "engagement_by_hour": reports.engagement_by_hour,
    "top_engagement_users": reports.top_engagement_users,
    "backtest_cutoffs": reports.backtest_cutoffs,
    "recipe_grid": reports.recipe_grid,
    "scale_grid": reports.scale_grid,
    "blend_weight_grid": reports.blend_weight_grid,
    "forecast": reports.forecast,
    "submission_export": reports.submission_export,
    "smoke_forecast": reports.smoke_forecast,
    "profile_refresh": reports.profile_refresh,
    "ingest_delivery": reports.ingest_delivery,
    "delivery_rejects": reports.delivery_rejects,
    "resolve_parts": reports.resolve_parts,
    "limit_rows": reports.limit_rows,
    "stream_user_profile": reports.stream_user_profile,
    "stream_recent_quantiles": reports.stream_recent_quantiles,
    "stream_validation_score": reports.stream_validation_score,
    "stream_submission_scores": reports.stream_submission_scores,
    "stream_ingest_delivery": reports.stream_ingest_delivery,
    "stream_daily_engagement": reports.stream_daily_engagement,
    "export_posts_tsv": reports.export_posts_tsv,
    "cold_start_share": reports.cold_start_share,
    "best_triple_baseline": reports.best_triple_baseline,
    "template_text_share": reports.template_text_share,
    "stream_forecast": reports.stream_forecast,
    "compare_models": reports.compare_models,
    "text_signal_lift": reports.text_signal_lift,
}

SQL = reference_sql()


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(n for n in REPORTS if n in SQL))
def test_report_matches_reference_sql(spark, sf01, con, name):
    assert_same_rows(REPORTS[name](spark, sf01), con, SQL[name])


@pytest.mark.parametrize("name", sorted(n for n in REPORTS if n in SQL))
def test_report_matches_reference_sql_on_odd_rows(spark, odd, odd_con, name):
    assert_same_rows(REPORTS[name](spark, odd), odd_con, SQL[name])
