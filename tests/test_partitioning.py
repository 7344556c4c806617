"""No result depends on how the data is partitioned."""

from __future__ import annotations

import pytest

from plexus.plans import friends, matrix, numbers, posts
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

JOBS = [friends.mutual_friend_lists, friends.top_friend_pairs, friends.friend_recommendations,
        numbers.min_max_median_by_batch, numbers.merge_moments, matrix.sparse_matrix_product,
        posts.sentiment_table, posts.feed_message_profile]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_for_any_shuffle_partitioning(spark, job):
    results = []
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(spark_rows(job(spark, data_dir("odd"))))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert_same(results[0], results[1], digits=12)
