"""Every query that has a SQL statement of its result agrees with it on the small tables."""

import os

import pytest

from docpulse.plans import content, events, logs, ratings
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark

CASES = [
    (logs, name) for name in (
        "read_activity_log", "log_rejects", "filter_engagement_codes", "popular_content",
        "popular_sites", "site_active_users", "content_type_mix", "content_totals", "ranked_content", "monthly_top_content", "monthly_top_sites",
        "user_node_edges", "node_pair_counts", "co_visitors", "user_node_interest",
        "unseen_node_interest", "user_node_interest_all_time", "node_user_lists", "user_node_lists",
        "popular_content_messages", "stale_content", "user_retention",
    )
] + [
    (events, name) for name in (
        "repair_payloads", "decode_events", "resolve_node_ids", "normalize_activities", "event_rejects",
        "canonicalize_node_ids", "score_activities", "interesting_events", "content_updates",
        "bucket_by_month", "union_activities", "latest_activity", "event_user_node_edges",
        "related_nodes", "interesting_nodes", "merge_site_counts", "stored_site_counts",
        "decode_control_commands", "trending_content", "trending_content_daily",
        "trending_top_nodes", "trending_snapshots", "site_member_growth",
    )
] + [
    (ratings, name) for name in (
        "build_ratings", "graded_ratings", "select_ratings", "user_rating_history", "split_ratings",
        "baseline_report",
    )
] + [
    (content, name) for name in (
        "read_content_files", "latest_content_versions", "normalize_timestamps", "attach_content",
    )
]

EXTRA = [
    (logs, "site_totals_job", "SITE_TOTALS_SQL"),
    (logs, "log_duplicate_audit_job", "LOG_DUPLICATE_AUDIT_SQL"),
    (logs, "write_result_table", "POPULAR_CONTENT_SQL"),
    (logs, "monthly_log_analytics_job", "POPULAR_CONTENT_SQL"),
    (logs, "read_month", "READ_MONTH_SQL"),
    (logs, "read_site_month", "READ_SITE_MONTH_SQL"),
    (logs, "suggestion_backtest_job", "SUGGESTION_BACKTEST_SQL"),
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, root, module, name):
    got = rows_of_spark(getattr(module, name)(spark, root))
    want = rows_of_duckdb(duckdb_over(root), getattr(module, name.upper() + "_SQL"))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("module,name,sql", EXTRA, ids=[n for _, n, _ in EXTRA])
def test_job_matches_sql(spark, root, module, name, sql):
    got = rows_of_spark(getattr(module, name)(spark, root))
    want = rows_of_duckdb(duckdb_over(root), getattr(module, sql))
    assert got == want, diff(got, want)
