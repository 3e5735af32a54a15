"""Validate every job against its reference SQL or its guaranteed bounds."""

import math
import os
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from hoursift.jobs import estimates, estimates_sql, upkeep, upkeep_sql
from tests.comparing import assert_matches_sql, connect

MODULES = (
    "records indexing upkeep postings matching proximity scoring bulk_search exploration relevance"
    " streams"
).split()


def discover_jobs_with_sql():
    for name in MODULES:
        job_module, sql_module = (
            import_module(f"hoursift.jobs.{name}{suffix}") for suffix in ("", "_sql")
        )
        for attr_name, sql in vars(sql_module).items():
            job = getattr(job_module, attr_name.lower(), None)
            if attr_name.isupper() and callable(job):
                yield job, sql


SQL_STATEMENTS = dict(discover_jobs_with_sql())


def fetch_rows(sql, data_dir):
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each uses only one core on small tables.

    The "odd" dataset contains nulls, duplicate rows and duplicate keys.
    """
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if request.param == "odd" and not os.path.isdir(data_dir):
        pytest.skip("there are no odd tables")
    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    selected_jobs = [
        spec.params["job"] for spec in callspecs if spec and "job" in spec.params
    ]

    def compare(job):
        assert_matches_sql(job(spark, data_dir), SQL_STATEMENTS[job], data_dir)

    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


def assert_hour_contents(report_df, data_dir):
    sql = f"SELECT {', '.join(report_df.columns)} FROM ({upkeep_sql.HOUR_CONTENTS})"
    assert_matches_sql(report_df, sql, data_dir)


def test_index_stats(spark, small_tables):
    report_df = upkeep.index_stats(spark, small_tables)
    assert_hour_contents(report_df.drop("shards"), small_tables)
    assert all(1 <= row.shards <= row.docs for row in report_df.collect())


def test_index_rollover(spark, small_tables):
    report_df = upkeep.index_rollover(spark, small_tables, max_docs=40)
    assert_hour_contents(report_df.select("date", "docs"), small_tables)
    for row in report_df.collect():
        assert row.largest_shard <= 40
        assert row.shards <= row.docs <= row.shards * row.largest_shard


def test_index_compact(spark, small_tables):
    report_df = upkeep.index_compact(spark, small_tables, max_docs=40)
    assert_hour_contents(
        report_df.select("date", "docs", "distinct_posts"), small_tables
    )
    for row in report_df.collect():
        assert row.shards_before >= row.shards_after == math.ceil(row.docs / 40)


def test_vocabulary_estimates_are_within_five_percent(spark, medium_tables):
    exact = sorted(fetch_rows(estimates_sql.EXACT_VOCABULARY, medium_tables))
    estimated = sorted(estimates.approx_vocabulary(spark, medium_tables).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=3
    )


def test_frequent_terms_have_full_recall_and_bounded_count_error(spark, medium_tables):
    exact = dict(fetch_rows(estimates_sql.EXACT_TERM_COUNTS, medium_tables))
    total = sum(exact.values())
    estimated = estimates.approx_frequent_terms(spark, medium_tables).collect()
    assert {term for term in exact if exact[term] >= total / 1000} <= {
        row.term for row in estimated
    }
    for term, occurrences, total_tokens in estimated:
        assert total_tokens == total
        assert abs(occurrences - exact[term]) <= total / 2000 <= exact[term]


def test_sampled_hit_counts_are_within_five_standard_deviations(spark, medium_tables):
    exact = dict(fetch_rows(estimates_sql.EXACT_HIT_COUNTS, medium_tables))
    estimated = estimates.approx_hit_counts(spark, medium_tables).collect()
    assert sorted(row.search_id for row in estimated) == sorted(exact)
    for search_id, sample_hits, estimated_hits in estimated:
        exact_hits = exact[search_id]
        assert sample_hits <= exact_hits and estimated_hits == 10 * sample_hits
        assert abs(estimated_hits - exact_hits) <= 30 + 15 * math.sqrt(exact_hits)


def test_hour_pruning_has_no_false_negatives_and_few_false_positives(
    spark, medium_tables
):
    pairs = fetch_rows(estimates_sql.WATCHED_TERM_HOURS, medium_tables)
    positives = {(term, date) for term, date, is_present in pairs if is_present}
    candidates = [
        tuple(row)
        for row in estimates.approx_hour_pruning(spark, medium_tables).collect()
    ]
    assert positives <= set(candidates) and len(candidates) == len(set(candidates))
    assert len(candidates) - len(positives) <= 0.01 * (len(pairs) - len(positives))


def test_latency_percentiles_have_bounded_rank_error(spark, medium_tables):
    exact = dict(fetch_rows(estimates_sql.HIT_LATENCIES, medium_tables))
    summaries = estimates.approx_hit_latency(spark, medium_tables).collect()
    assert {row.service: row.hits for row in summaries} == {
        key: len(exact[key]) for key in exact
    }
    for service, hits, *values in summaries:
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            min_rank = bisect_left(exact[service], value) + 1
            max_rank = bisect_right(exact[service], value)
            tolerance = 1 + 0.005 * hits
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * hits <= max_rank + tolerance
            )
