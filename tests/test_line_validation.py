"""Line endings and odd fields in number, matrix, friend and relay lines; all made up."""

from __future__ import annotations

import pytest

from plexus.plans import friends as friend_jobs
from plexus.plans import matrix as matrix_jobs
from plexus.plans import numbers as number_jobs
from plexus.plans import posts as post_jobs
from plexus.sources import friends, matrix, numbers
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir


def test_a_number_ends_at_its_last_character(spark):
    lines = spark.createDataFrame([("b", x) for x in ("7", " 7\t", "7\r", "7\n", "7\r\n")], "batch STRING, line STRING")
    assert [r.line for r in numbers.number_rejects(lines).collect()] == ["7\r", "7\n", "7\r\n"]
    entries = spark.createDataFrame([("A,1,2,3",), ("A,1,2,3\r",), ("A,1,2\n,3",)], "line STRING")
    assert [r.valid for r in matrix.check_lines(entries).collect()] == [True, False, False]


def test_only_trailing_tabs_are_removed_from_friend_lines(spark):
    lines = spark.createDataFrame([("3\t\r",), ("1\t2\t\t",), ("1\t2\t\r",), ("4\t5\n",)], "line STRING")
    assert [r.line for r in friends.line_rejects(lines).collect()] == ["1\t2\t\r"]


@pytest.mark.parametrize("job", [friend_jobs.friend_line_rejects, number_jobs.number_line_rejects, matrix_jobs.matrix_line_rejects,
                                 post_jobs.feed_rejects], ids=lambda job: job.__name__)
def test_rejects_are_written_to_quarantine(spark, tmp_out, job):
    found = job(spark, data_dir("odd"), f"{tmp_out}/rejects")
    assert found.count() > 0
    assert_same(spark_rows(found), spark_rows(spark.read.parquet(f"{tmp_out}/rejects")))
