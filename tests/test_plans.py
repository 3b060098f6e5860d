"""Plan checks: built-in jobs stay in the JVM, and filters reach the scan."""

import contextlib
import io

import pytest

from tributary.plans import billing, contacts, election, posts, requests, scores, text

PYTHON_NODES = ("PythonUDF", "MapInPandas", "ArrowEvalPython", "FlatMapGroupsInPandas", "BatchEvalPython")

JVM_JOBS = [
    text.running_word_count, text.hourly_word_counts, text.approx_distinct_words_daily,
    text.token_count_sliding_time, text.partitioned_batch_slice_job, text.word_bucket_deltas,
    text.fan_out_sentences, text.word_lookup_present, text.word_state_lookup,
    billing.billing_rejects, billing.charge_totals_opaque, billing.charge_totals_non_transactional,
    election.batch_constituency_tally, election.constituency_lookup, election.leader_tally,
    election.leader_tally_by_batch, election.hourly_party_votes,
    contacts.contact_batch_join, contacts.contact_join, contacts.split_and_merge, contacts.windowed_contact_join,
    contacts.contact_window_left_join, contacts.partition_value_counts_job,
    posts.topic_by_country, posts.hourly_topic_counts,
    scores.batch_slice, scores.batch_group_sum, scores.partition_sum, scores.partition_group_sum,
    scores.derive_score_total, scores.sliding_window_sum, scores.tumbling_count_sum, scores.sliding_count_sum,
    requests.request_echo,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JVM_JOBS, ids=lambda j: j.__name__)
def test_built_in_jobs_run_without_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(posts.topic_by_country(spark, sf001))
    assert "StringContains(text,#GoalRush)" in plan
    assert "ReadSchema: struct<batch_id:bigint,country:string,text:string>" in plan
    plan = plan_of(contacts.contact_join(spark, sf001))
    assert "StringStartsWith(tel,186)" in plan


def test_user_code_shows_up_as_python(spark, sf001):
    from tributary.plans import user_jobs

    plan = plan_of(user_jobs.user_flat_map(spark, sf001))
    assert any(node in plan for node in PYTHON_NODES)


def test_more_ballots_are_dealt_over_more_tasks(spark):
    votes = spark.range(9_500_000).selectExpr("id ballot_id", "1L batch_id", "cast(id % 5 as int) constituency_id", "'Azure' party")
    assert "REPARTITION_BY_NUM" in (plan := plan_of(election.counted_ballots(votes))) and ", 10)" in plan
