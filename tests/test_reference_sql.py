"""Every exact batch job against its reference SQL, on the stored tables and the odd copy.

The odd copy holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from clickpulse.plans import (analytics, analytics_sql, consumer, consumer_sql, feed, feed_sql,
                              producer, producer_sql, stores, stores_sql)
from tests.oracle import assert_same_rows

CASES = [
    (consumer.tumbling_click_counts, consumer_sql.TUMBLING_CLICK_COUNTS_SQL),
    (consumer.user_sessions, consumer_sql.USER_SESSIONS_SQL),
    (consumer.session_durations, consumer_sql.SESSION_DURATIONS_SQL),
    (consumer.classify_windows, consumer_sql.CLASSIFY_WINDOWS_SQL),
    (consumer.bot_windows, consumer_sql.BOT_WINDOWS_SQL),
    (consumer.latest_click_count, consumer_sql.LATEST_CLICK_COUNT_SQL),
    (consumer.latest_engagement, consumer_sql.LATEST_ENGAGEMENT_SQL),
    (consumer.bot_blocklist, consumer_sql.BOT_BLOCKLIST_SQL),
    (consumer.bot_last_seen, consumer_sql.BOT_LAST_SEEN_SQL),
    (consumer.top_engaged_users, consumer_sql.TOP_ENGAGED_USERS_SQL),
    (consumer.recent_bots, consumer_sql.RECENT_BOTS_SQL),
    (consumer.top_clickers, consumer_sql.TOP_CLICKERS_SQL),
    (consumer.final_board_state, consumer_sql.FINAL_BOARD_STATE_SQL),
    (consumer.click_board_expiry, consumer_sql.CLICK_BOARD_EXPIRY_SQL),
    (consumer.engagement_board_expiry, consumer_sql.ENGAGEMENT_BOARD_EXPIRY_SQL),
    (consumer.dashboard_boards, consumer_sql.DASHBOARD_BOARDS_SQL),
    (feed.click_topic_values, feed_sql.CLICK_TOPIC_VALUES_SQL),
    (feed.parse_click_lines, feed_sql.PARSE_CLICK_LINES_SQL),
    (feed.click_line_rejects, feed_sql.CLICK_LINE_REJECTS_SQL),
    (feed.click_topic_ingest, feed_sql.CLICK_TOPIC_INGEST_SQL),
    (feed.redelivered_messages, feed_sql.REDELIVERED_MESSAGES_SQL),
    (feed.ingest_quality_report, feed_sql.INGEST_QUALITY_REPORT_SQL),
    (feed.key_value_mismatch, feed_sql.KEY_VALUE_MISMATCH_SQL),
    (feed.user_partition_spread, feed_sql.USER_PARTITION_SPREAD_SQL),
    (feed.retry_duplicate_clicks, feed_sql.RETRY_DUPLICATE_CLICKS_SQL),
    (feed.ascending_time_violations, feed_sql.ASCENDING_TIME_VIOLATIONS_SQL),
    (feed.resume_from_committed_offsets, feed_sql.RESUME_FROM_COMMITTED_OFFSETS_SQL),
    (feed.consumer_group_lag, feed_sql.CONSUMER_GROUP_LAG_SQL),
    (analytics.visit_summary_per_user, analytics_sql.VISIT_SUMMARY_PER_USER_SQL),
    (analytics.sliding_click_counts, analytics_sql.SLIDING_CLICK_COUNTS_SQL),
    (analytics.daily_user_visits, analytics_sql.DAILY_USER_VISITS_SQL),
    (analytics.heaviest_users, analytics_sql.HEAVIEST_USERS_SQL),
    (analytics.late_arrivals_by_hour, analytics_sql.LATE_ARRIVALS_BY_HOUR_SQL),
    (analytics.daily_active_users, analytics_sql.DAILY_ACTIVE_USERS_SQL),
    (analytics.concurrent_viewers_per_minute, analytics_sql.CONCURRENT_VIEWERS_PER_MINUTE_SQL),
    (analytics.user_visit_profile, analytics_sql.USER_VISIT_PROFILE_SQL),
    (analytics.returning_users, analytics_sql.RETURNING_USERS_SQL),
    (analytics.session_length_histogram, analytics_sql.SESSION_LENGTH_HISTOGRAM_SQL),
    (producer.list_bots, producer_sql.LIST_BOTS_SQL),
    (producer.bot_lookup, producer_sql.BOT_LOOKUP_SQL),
    (producer.drop_flagged_clicks, producer_sql.DROP_FLAGGED_CLICKS_SQL),
    (producer.gate_clicks, producer_sql.GATE_CLICKS_SQL),
    (producer.bot_burst_episodes, producer_sql.BOT_BURST_EPISODES_SQL),
    (producer.bot_click_share_hourly, producer_sql.BOT_CLICK_SHARE_HOURLY_SQL),
    (producer.blocklist_audit, producer_sql.BLOCKLIST_AUDIT_SQL),
    (producer.encode_click_lines, producer_sql.ENCODE_CLICK_LINES_SQL),
    (stores.stored_board_top10, stores_sql.STORED_BOARD_TOP10_SQL),
    (stores.board_upsert_merge, stores_sql.BOARD_UPSERT_MERGE_SQL),
    (stores.spider_flag_merge, stores_sql.SPIDER_FLAG_MERGE_SQL),
    (stores.session_history_store, stores_sql.SESSION_HISTORY_STORE_SQL),
    (stores.session_history_lookup, stores_sql.SESSION_HISTORY_LOOKUP_SQL),
    (stores.incremental_daily_sessions, stores_sql.INCREMENTAL_DAILY_SESSIONS_SQL),
    (stores.live_store_dashboard, stores_sql.LIVE_STORE_DASHBOARD_SQL),
    (stores.board_store_compaction, stores_sql.BOARD_STORE_COMPACTION_SQL),
    (stores.late_click_restatement, stores_sql.LATE_CLICK_RESTATEMENT_SQL),
    (consumer.click_board_top10_after_expiry, consumer_sql.CLICK_BOARD_TOP10_AFTER_EXPIRY_SQL),
    (analytics.retention_by_first_day, analytics_sql.RETENTION_BY_FIRST_DAY_SQL),
    (producer.bot_threshold_sweep, producer_sql.BOT_THRESHOLD_SWEEP_SQL),
    (producer.bot_farms, producer_sql.BOT_FARMS_SQL),
    # Jobs that write their tables and return what they wrote.
    (feed.ingested_clicks, feed_sql.CLICK_TOPIC_INGEST_SQL),
    (feed.resumed_clicks, feed_sql.RESUME_FROM_COMMITTED_OFFSETS_SQL),
    (feed.session_recovery, feed_sql.SESSION_RECOVERY_SQL),
    (stores.stored_session_history, stores_sql.SESSION_HISTORY_STORE_SQL),
    (stores.stored_final_boards, consumer_sql.FINAL_BOARD_STATE_SQL),
    (stores.stored_board_merge, stores_sql.BOARD_UPSERT_MERGE_SQL),
    (stores.stored_flag_merge, stores_sql.SPIDER_FLAG_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base_dir), base_dir, sql)


@pytest.mark.parametrize("job,sql", [
    (consumer.user_sessions, consumer_sql.USER_SESSIONS_SQL),
    (consumer.final_board_state, consumer_sql.FINAL_BOARD_STATE_SQL),
    (producer.gate_clicks, producer_sql.GATE_CLICKS_SQL),
    (feed.ascending_time_violations, feed_sql.ASCENDING_TIME_VIOLATIONS_SQL),
], ids=["user_sessions", "final_board_state", "gate_clicks", "ascending_time_violations"])
def test_matches_reference_sql_at_larger_scale(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)
