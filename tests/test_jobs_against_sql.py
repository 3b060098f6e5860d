"""Every job with a DuckDB statement of its expected result must return the same multiset of
rows as DuckDB running that statement over the same Parquet feeds."""

import pytest

from tests.oracle_compare import compare
from tributary.plans import billing, contacts, election, posts, requests, scores, text

JOBS = {
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "running_word_count": (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    "hourly_word_counts": (text.hourly_word_counts, text.HOURLY_WORD_COUNTS_SQL),
    "token_count_sliding_time": (text.token_count_sliding_time, text.TOKEN_COUNT_SLIDING_TIME_SQL),
    "token_count_tumbling_time": (text.token_count_tumbling_time, text.TOKEN_COUNT_TUMBLING_TIME_SQL),
    "token_count_windows": (text.durable_token_count_window, text.TOKEN_COUNT_WINDOWS_SQL),
    "partitioned_batch_slice": (text.partitioned_batch_slice_job, text.PARTITIONED_BATCH_SLICE_SQL),
    "transactional_global_count": (text.transactional_global_count_job, text.TRANSACTIONAL_GLOBAL_COUNT_SQL),
    "transactional_word_counts": (text.transactional_word_counts, text.TRANSACTIONAL_WORD_COUNTS_SQL),
    "word_bucket_deltas": (text.word_bucket_deltas, text.WORD_BUCKET_DELTAS_SQL),
    "word_frequency_histogram": (text.word_frequency_histogram, text.WORD_FREQUENCY_HISTOGRAM_SQL),
    "fan_out_sentences": (text.fan_out_sentences, text.FAN_OUT_SENTENCES_SQL),
    "routed_sentences": (text.routed_sentences, text.ROUTED_SENTENCES_SQL),
    "reliable_word_lines": (text.reliable_word_lines, text.RELIABLE_WORD_LINES_SQL),
    "resumable_ingest": (text.resumable_ingest, text.RESUMABLE_INGEST_SQL),
    "word_count_kv_export": (text.word_count_kv_export, text.WORD_COUNT_KV_EXPORT_SQL),
    "word_count_wide_column_export": (text.word_count_wide_column_export, text.WORD_COUNT_WIDE_COLUMN_EXPORT_SQL),
    "word_count_query": (text.word_count_query, text.WORD_COUNT_QUERY_SQL),
    "word_lookup_present": (text.word_lookup_present, text.WORD_LOOKUP_PRESENT_SQL),
    "kv_multi_get": (text.kv_multi_get, text.KV_MULTI_GET_SQL),
    "word_state_lookup": (text.word_state_lookup, text.WORD_STATE_LOOKUP_SQL),
    "billing_totals": (billing.billing_totals, billing.BILLING_TOTALS_SQL),
    "billing_rejects": (billing.billing_rejects, billing.BILLING_REJECTS_SQL),
    "charge_totals_non_transactional": (billing.charge_totals_non_transactional, billing.CHARGE_TOTALS_NON_TRANSACTIONAL_SQL),
    "charge_totals_opaque": (billing.charge_totals_opaque, billing.CHARGE_TOTALS_OPAQUE_SQL),
    "tel_total_state_read": (billing.tel_total_state_read, billing.TEL_TOTAL_STATE_READ_SQL),
    "election": (election.election, election.ELECTION_SQL),
    "batch_constituency_tally": (election.batch_constituency_tally, election.BATCH_CONSTITUENCY_TALLY_SQL),
    "constituency_lookup": (election.constituency_lookup, election.CONSTITUENCY_LOOKUP_SQL),
    "leader_tally": (election.leader_tally, election.LEADER_TALLY_SQL),
    "leader_tally_by_batch": (election.leader_tally_by_batch, election.LEADER_TALLY_BY_BATCH_SQL),
    "hourly_party_votes": (election.hourly_party_votes, election.HOURLY_PARTY_VOTES_SQL),
    "contact_batch_join": (contacts.contact_batch_join, contacts.CONTACT_BATCH_JOIN_SQL),
    "contact_join": (contacts.contact_join, contacts.CONTACT_JOIN_SQL),
    "split_and_merge": (contacts.split_and_merge, contacts.SPLIT_AND_MERGE_SQL),
    "windowed_contact_join": (contacts.windowed_contact_join, contacts.WINDOWED_CONTACT_JOIN_SQL),
    "contact_window_left_join": (contacts.contact_window_left_join, contacts.CONTACT_WINDOW_LEFT_JOIN_SQL),
    "partition_value_counts": (contacts.partition_value_counts_job, contacts.PARTITION_VALUE_COUNTS_SQL),
    "name_totals": (contacts.name_totals, contacts.NAME_TOTALS_SQL),
    "topic_by_country": (posts.topic_by_country, posts.TOPIC_BY_COUNTRY_SQL),
    "topic_lookup": (posts.topic_lookup, posts.TOPIC_LOOKUP_SQL),
    "hourly_topic_counts": (posts.hourly_topic_counts, posts.HOURLY_TOPIC_COUNTS_SQL),
    "daily_billing_statement": (billing.daily_billing_statement, billing.DAILY_BILLING_STATEMENT_SQL),
    "constituency_lead_changes": (election.constituency_lead_changes, election.CONSTITUENCY_LEAD_CHANGES_SQL),
    "contact_profile": (contacts.contact_profile, contacts.CONTACT_PROFILE_SQL),
    "trending_hashtags": (posts.trending_hashtags, posts.TRENDING_HASHTAGS_SQL),
    "score_sessions": (scores.score_sessions, scores.SCORE_SESSIONS_SQL),
    "batch_slice": (scores.batch_slice, scores.BATCH_SLICE_SQL),
    "batch_group_sum": (scores.batch_group_sum, scores.BATCH_GROUP_SUM_SQL),
    "batch_sum": (scores.batch_sum, scores.BATCH_SUM_SQL),
    "batch_count": (scores.batch_count, scores.BATCH_COUNT_SQL),
    "partition_sum": (scores.partition_sum, scores.PARTITION_SUM_SQL),
    "partition_group_sum": (scores.partition_group_sum, scores.PARTITION_GROUP_SUM_SQL),
    "derive_score_total": (scores.derive_score_total, scores.DERIVE_SCORE_TOTAL_SQL),
    "project_columns": (scores.project_columns, scores.PROJECT_COLUMNS_SQL),
    "partition_profile": (scores.partition_profile, scores.PARTITION_PROFILE_SQL),
    "peek_passthrough": (scores.peek_passthrough, scores.PEEK_PASSTHROUGH_SQL),
    "sliding_window_sum": (scores.sliding_window_sum, scores.SLIDING_WINDOW_SUM_SQL),
    "tumbling_count_sum": (scores.tumbling_count_sum, scores.TUMBLING_COUNT_SUM_SQL),
    "sliding_count_sum": (scores.sliding_count_sum, scores.SLIDING_COUNT_SUM_SQL),
    "charge_commit_log": (billing.charge_commit_log, billing.CHARGE_COMMIT_LOG_SQL),
    "tel_balance_at_request": (billing.tel_balance_at_request, billing.TEL_BALANCE_AT_REQUEST_SQL),
    "late_sentences": (text.late_sentences, text.LATE_SENTENCES_SQL),
    "hourly_token_corrections": (text.hourly_token_corrections, text.HOURLY_TOKEN_CORRECTIONS_SQL),
    "contact_batch_reconciliation": (contacts.contact_batch_reconciliation, contacts.CONTACT_BATCH_RECONCILIATION_SQL),
    "vote_intake": (election.vote_intake, election.VOTE_INTAKE_SQL),
    "refund_allocation": (billing.refund_allocation, billing.REFUND_ALLOCATION_SQL),
    "charge_replay_audit": (billing.charge_replay_audit, billing.CHARGE_REPLAY_AUDIT_SQL),
    "contact_history": (contacts.contact_history, contacts.CONTACT_HISTORY_SQL),
    "score_leaderboard": (scores.score_leaderboard, scores.SCORE_LEADERBOARD_SQL),
    "user_score_totals": (scores.user_score_totals, scores.USER_SCORE_TOTALS_SQL),
    "request_echo": (requests.request_echo, requests.REQUEST_ECHO_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = JOBS[name]
    ok, message = compare(job(spark, odd_dir), sql, odd_dir)
    assert ok, message


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_at_small_scale(spark, sf001, name):
    job, sql = JOBS[name]
    ok, message = compare(job(spark, sf001), sql, sf001)
    assert ok, message
