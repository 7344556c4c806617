"""The command-line jobs: reports, tables, quarantine, exit codes and reruns."""

from __future__ import annotations

import os

import pytest

from plexus.plans.jobs import main

FRIENDS = ["1\t2,3,4", "2\t1,3", "3\t1,2", "4\t1\t\t", "no tab", "5\t6\t7"]
NUMBERS = ["1", " 2 ", "3.5", "abc"]
MATRIX = ["A, 0, 0, 2", "A, 0, 1, 3", "B, 0, 5, 10", "B, 1, 5, 1", "A, x, 0, 1"]

REPORTS = [
    ("top-friend-pairs", FRIENDS, True, [], ["1\t2\t1", "1\t3\t1", "2\t3\t1", "1\t4\t0"], FRIENDS[4:]),
    ("mutual-friends", FRIENDS, False, ["2", "1"], ["1\t2\t3"], FRIENDS[4:]),
    ("mutual-friends", FRIENDS, False, ["1", "4"], ["1\t4\tThey have no mutual/common friends!"], FRIENDS[4:]),
    ("mutual-friend-counts", FRIENDS, False, [], ["1\t2\t1", "1\t3\t1", "1\t4\t0", "2\t3\t1"], FRIENDS[4:]),
    ("mutual-friend-lists", FRIENDS, False, [],
     ["1\t2\t3", "1\t3\t2", "1\t4\tThey have no mutual/common friends!", "2\t3\t1"], FRIENDS[4:]),
    ("mean-variance", NUMBERS[:2] + NUMBERS[3:], False, [], ["Mean = 1.5\t\tVariance = 0.25"], ["abc"]),
    ("min-max-median", NUMBERS, False, [], ["Minimum = 1.0\tMaximum = 3.5\tMedian = 2.0"], ["abc"]),
    ("sparse-matrix-product", MATRIX, True, [], ["0,5\t23.0"], MATRIX[4:]),
    ("partial-products", MATRIX, False, [], ["0,5,20.0", "0,5,3.0"], MATRIX[4:]),
]


def arguments(tmp_path, job, lines, scratch, rest):
    source = tmp_path / "input"
    source.mkdir(exist_ok=True)
    (source / "lines.txt").write_text("\n".join(lines) + "\n")
    return [job, str(source), *([str(tmp_path / "scratch")] if scratch else []), str(tmp_path / "out"), *rest]


def rejects_folder(tmp_path, scratch):
    return str(tmp_path / "scratch" / "rejects" if scratch else tmp_path / "out.rejects")


@pytest.mark.parametrize("job, lines, scratch, rest, report, rejects", REPORTS)
def test_reports_and_quarantine(spark, tmp_path, job, lines, scratch, rest, report, rejects):
    args = arguments(tmp_path, job, lines, scratch, rest)
    assert main(args, spark) == 0
    found = [r.value for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert (found if job == "top-friend-pairs" else sorted(found)) == report
    quarantine = rejects_folder(tmp_path, scratch)
    assert sorted(r.line for r in spark.read.parquet(quarantine).collect()) == sorted(rejects)
    # A rerun into the same folders fails and leaves them as they are.
    assert main(args, spark) == 1
    assert spark.read.parquet(quarantine).count() == len(rejects)


@pytest.mark.parametrize("job, lines, table", [
    ("load-friend-lists", FRIENDS, [("1", ["2", "3", "4"]), ("2", ["1", "3"]), ("3", ["1", "2"]), ("4", ["1"])]),
    ("load-numbers", NUMBERS, [("lines.txt", 1.0), ("lines.txt", 2.0), ("lines.txt", 3.5)]),
    ("load-matrix-entries", MATRIX, [("A", 0, 0, 2.0), ("A", 0, 1, 3.0), ("B", 0, 5, 10.0), ("B", 1, 5, 1.0)]),
])
def test_tables(spark, tmp_path, capsys, job, lines, table):
    assert main(arguments(tmp_path, job, lines, False, []), spark) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()) == table
    assert capsys.readouterr().out.startswith(f"{2 if lines is FRIENDS else 1} invalid lines in ")


@pytest.mark.parametrize("job, lines, rest", [
    ("mutual-friends", FRIENDS, ["1", "2"]), ("mutual-friend-counts", FRIENDS, []), ("load-friend-lists", FRIENDS, []),
    ("mean-variance", NUMBERS, []), ("partial-products", MATRIX, [])])
def test_an_invalid_line_can_stop_the_job(spark, tmp_path, capsys, job, lines, rest):
    args = arguments(tmp_path, job, lines, False, [*rest, "--on-error", "fail"])
    assert main(args, spark) == 1
    assert "invalid" in capsys.readouterr().err
    assert not os.path.exists(tmp_path / "out.rejects")
    valid = [line for line in lines if line not in ("no tab", "5\t6\t7", "abc", "A, x, 0, 1")]
    args[2] = str(tmp_path / "second")
    args[1] = arguments(tmp_path, job, valid, False, [])[1]
    assert main(args, spark) == 0
