"""Tests for the physical plan properties that jobs rely on to scale."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from hoursift import (
    Boolean,
    Collection,
    Fuzzy,
    Index,
    Phrase,
    Range,
    SpanNear,
    Term,
    keyword,
)
from hoursift.jobs import matching
from hoursift.jobs.tables import POSTS, QUERY_NODES, SAVED_SEARCHES
from hoursift.operators import ranking
from hoursift.operators.query_trees import search_query_trees
from hoursift.operators.saved_searches import SavedSearches
from hoursift.operators.spelling import suggest
from hoursift.operators.vocabulary import trending_terms
from hoursift.sources import scratch
from tests.building import indexed, record, records, table, make_text_collection
from tests.conftest import settings

STORM_QUERY = Term("text", "storm")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return get_physical_plan(df).count(" Exchange ")


@pytest.fixture
def posts(spark, small_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield Collection(POSTS.read(spark, small_tables), POSTS.fields)


def test_search_uses_single_scan_and_tokenises_once(posts):
    query = Boolean(
        filter=[Range("timestamp", lower=5), Term("lang", "en")],
        should=[
            Phrase("text", ["a", "b"], 1),
            Fuzzy("text", "harbor"),
            SpanNear([STORM_QUERY, STORM_QUERY]),
        ],
        min_should_match=1,
    )
    hits_df = posts.search(query).select("post_id")
    assert count_shuffles(hits_df) == 0 and "Python" not in get_physical_plan(hits_df)
    assert get_physical_plan(hits_df).count("lower(") == get_physical_plan(
        posts.tokens("text")
    ).count("lower(")
    assert "GreaterThanOrEqual(timestamp,5)" in get_physical_plan(
        hits_df
    ) and "EqualTo(lang,en)" in get_physical_plan(hits_df)
    assert (
        "struct<post_id:bigint,text:string,timestamp:bigint,lang:string>"
        in get_physical_plan(hits_df)
    )


@pytest.mark.parametrize(
    "search", [matching.query_numeric_range, matching.query_numeric_set]
)
def test_combined_numeric_filters_are_pushed_down(spark, small_tables, search):
    assert "PushedFilters: [Or(" in get_physical_plan(search(spark, small_tables))


def test_index_search_with_details_pushes_down_keyword_filter(spark, tmp_path):
    index = Index(spark, str(tmp_path), [keyword("text")])
    index.append(records(spark, [record(1, "storm")]))
    assert "EqualTo(text,storm)" in get_physical_plan(
        index.read().search(STORM_QUERY, details=True)
    )


def test_index_search_prunes_raw_text_column(spark, tmp_path):
    hits_df = (
        indexed(spark, tmp_path, [record(1, "storm")]).search(STORM_QUERY).select("id")
    )
    assert (
        count_shuffles(hits_df) == 0
        and "regexp" not in get_physical_plan(hits_df)
        and ",text:" not in get_physical_plan(hits_df)
    )


def test_small_search_tables_avoid_shuffle(spark, posts, small_tables):
    saved_searches = SavedSearches(SAVED_SEARCHES.read(spark, small_tables), "text")
    assert count_shuffles(saved_searches.hits(posts)) == 0
    assert (
        count_shuffles(
            search_query_trees(posts, "text", QUERY_NODES.read(spark, small_tables))
        )
        == 0
    )


def test_limits_are_applied_before_shuffles(posts):
    assert "TakeOrdered" in get_physical_plan(
        ranking.top_k(ranking.score(posts, STORM_QUERY), "post_id", 10)
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        trending_terms(posts, "text")
    )


def test_spelling_patterns_are_never_broadcast(spark):
    terms_df = table(spark, "term string", [("habror",)])
    plan_lines = get_physical_plan(
        suggest(make_text_collection(spark, ["north harbor"]), "text", terms_df)
    ).splitlines()
    joins = [line for line in plan_lines if "Join [pattern" in line]
    assert joins and all("SortMergeJoin" in join for join in joins)


@pytest.mark.parametrize(
    "limit", [scratch.MAX_BROADCAST_ROWS, scratch.MAX_BROADCAST_BYTES]
)
def test_broadcast_respects_size_thresholds(spark, limit):
    staged = scratch.stage_table(spark.range(100), "numbers")
    assert staged.count == 100 and staged.fits_broadcast()
    with settings(spark, {limit: "99"}):
        assert "Broadcast" not in get_physical_plan(
            spark.range(10**9).join(staged.for_lookup(), "id")
        )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR))
    outer_df = scratch.stage_table(spark.range(2), "outside").rows
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        files = scratch.stage_table(spark.range(1), "inside").rows.inputFiles()
        assert files and all(str(checkpoint_dir) in file for file in files)
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.create_scratch_dir(mock_spark, "refused")
