"""Plan shape: no Python UDFs, no cartesian products, pushdown at the scan."""

from __future__ import annotations

import pytest

from plexus.plans import friends, matrix, numbers, posts
from plexus.sources import feed as feed_source
from tests.conftest import data_dir

BATCH_JOBS = [friends.top_friend_pairs, friends.mutual_friend_lists, friends.triangle_count,
              friends.top_friends_per_user, friends.local_clustering_coefficient,
              numbers.number_min_max_median, numbers.min_max_median_by_batch,
              matrix.sparse_matrix_product, posts.sentiment_table, posts.post_map_grid,
              posts.feed_message_profile, posts.top_unscored_words, posts.hashtag_counts]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_processed_text_is_computed_once(spark):
    plan = _plan(posts.sentiment_table(spark, data_dir("sf0.001")))
    assert plan.count("regexp_extract_all") == 1


def test_feed_scan_reads_only_needed_columns(spark):
    plan = _plan(feed_source.feed_rejects(posts.feed(spark, data_dir("sf0.001"))))
    assert "ReadSchema: struct<feed_offset:bigint,payload:string>" in plan or "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]
