"""Benchmark leaks, whitening and clustering, against plain computations.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from plexus.llm import clustering, decontamination, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_leaks(text, items, window):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        length = min(window, len(item))
        cuts = {tuple(item[i:i + length]) for i in range(len(item) - length + 1)} if item else set()
        for start in range(len(own) - length + 1):
            if tuple(own[start:start + length]) in cuts:
                hit.update(range(start, start + length))
                found.add(item_id)
    return len(own), len(hit), sorted(i for i in found if i is not None)


def test_leaks_equal_a_search_for_every_window(spark):
    draw = random.Random(3)

    def text(n):
        return "".join(draw.choice(["a", "B", "Ça", "d1", "日本", "ee"]) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(draw.choice([1, 2, 3, 4, 7, 12]))) for i in range(12)] + [(3, text(5)), (None, "a d1 a B"), (90, None), (91, ""),
                                                                                (92, "!?")]
    docs = [(i, text(draw.randrange(60))) for i in range(150)] + [(None, items[4][1]), (7, None), (8, ""), (9, " .. ")]
    docs += [(10, "é" * 70 + " " + items[4][1] + "b" * 200), (11, "b" * 8 + " " + "b" * 9)]
    docs += [(i, "x " + items[5][1] + " y") for i in range(200, 260)] + [(7, docs[3][1])] * 2
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id BIGINT, text STRING, key INT")
    for window in (4, 10):
        found = decontamination.contaminated(frame, spark.createDataFrame(items, "item_id BIGINT, text STRING"), window).collect()
        expected = [(i, *plain_leaks(t, items, window)) for i, t in docs]
        assert sorted([(r.doc_id, r.n_words, r.n_hit, sorted(r.item_ids)) for r in found], key=repr) == sorted(expected, key=repr)


def test_leaks_across_the_parts_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_BYTES", 40)
    text = " ".join(f"w{i}" for i in range(500))
    parts = list(decontamination.word_parts(text, 20))
    assert len(parts) > 10 and all(part[0:] == [f"w{i}" for i in range(first, first + len(part))] for first, part in parts)
    assert parts[-1][0] + len(parts[-1][1]) == 500


def test_leaks_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(1, "a b c")], "item_id BIGINT, text STRING")
    assert decontamination.contaminated(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in decontamination.contaminated(docs, items.limit(0)).collect()] == [(1, 3, 0, [])]


def test_whitening_equals_one_covariance_of_all_rows(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 100 + 100_000).astype(np.int64)
    rows[100:230] = rows[7]
    table = [(i, row.tolist()) for i, row in enumerate(rows)]
    odd = [(900, None), (901, []), (902, [1, None, 2, 3, 4, 5]), (903, [4, 4]), (904, [4, 4])]
    frame = spark.createDataFrame([(*r, 0) for r in table + odd], "vec_id BIGINT, vector ARRAY<BIGINT>, copies INT")
    for by_copies in (True, False):
        fitted = rows if by_copies else np.unique(rows, axis=0)
        values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
        found = {r.vec_id: r for r in whitening.whiten(frame, 4, by_copies).collect()}
        assert sorted(found) == [*range(400), 903, 904] and found[903].whitened == []
        n, sums = len(fitted), fitted.sum(axis=0)
        for i, row in enumerate(rows):
            expected = (row - fitted.mean(axis=0)) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
            assert np.allclose(np.abs(found[i].whitened), np.abs(expected), atol=1e-8)
            assert found[i].n == n and found[i].deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums))
            assert np.allclose(found[i].explained, values[:-5:-1] / values.sum()) and found[i].identity_error < 1e-9
    assert whitening.whiten(frame.limit(0)).count() == 0


def plain_clusters(rows, k, rounds):
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [rows[i] for i in order[:k]]

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(row, c)) for c in centroids] for row in rows]
        return [min((d, c) for c, d in enumerate(own)) for own in apart]

    for _ in range(rounds):
        found = assign()
        for c in range(k):
            own = [row for row, (_, cluster) in zip(rows, found) if cluster == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    return assign(), centroids


def test_clusters_equal_plain_distances(spark):
    rng = np.random.default_rng(6)
    rows = rng.integers(-3, 4, size=(300, 8)).tolist()  # many ties
    rows[50:150] = [rows[3]] * 100
    odd = [(900, None), (901, [1] * 7), (902, [None] * 8), (903, [1 << 40] * 8)]
    frame = spark.createDataFrame([(i, row, "x") for i, row in enumerate(rows)] + [(*r, "x") for r in odd],
                                  "vec_id BIGINT, vector ARRAY<BIGINT>, cluster STRING")
    found = clustering.clusters(frame, size=8, k=7, rounds=3).collect()
    expected, centroids = plain_clusters(rows, 7, 3)
    assert sorted((r.vec_id, r.distance, r.cluster, r.centroid) for r in found) == [
        (i, d, c, centroids[c]) for i, (d, c) in enumerate(expected)]
    assert {r.inertia for r in found} == {sum(d for d, _ in expected)}
    assert {(r.cluster, r.cluster_inertia) for r in found} == {
        (c, sum(d for d, own in expected if own == c)) for c in {c for _, c in expected}}
    assert clustering.clusters(frame.limit(0), size=8).count() == 0
    assert clustering.clusters(frame.where("vec_id < 3"), size=8).count() == 3


def test_coefficients_keep_vectors_and_distances():
    rows = np.random.default_rng(7).integers(-50, 50, size=(40, 64))
    coefficients = clustering.transform(rows)
    assert (clustering.restore(coefficients) == rows).all()
    assert (np.square(coefficients[1:] - coefficients[0]).sum(axis=1) == 64 * np.square(rows[1:] - rows[0]).sum(axis=1)).all()
