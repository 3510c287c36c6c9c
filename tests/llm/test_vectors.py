"""Whitening and nearest neighbours of vectors against numpy.  All vectors are made up for the tests."""

import numpy as np
import pytest

from murmur.llm import neighbours
from murmur.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(count: int = 300, width: int = 20, seed: int = 1) -> list[tuple]:
    rng = np.random.default_rng(seed)
    found = (rng.normal(size=(count, width)) @ rng.normal(size=(width, width)) * 0.2).astype(np.float32)
    found[5:40] = found[4]
    rows = [(3 * i, v.tolist(), 0) for i, v in enumerate(found)]
    odd = [None, [], [1.0], [float("nan")] + [0.0] * (width - 1), [None] + [0.1] * (width - 1), [float("inf")] * width]
    return rows + [(10_000 + i, v, None) for i, v in enumerate(odd)]


def test_whitened_vectors_are_uncorrelated(spark):
    rows = vectors()
    found = {}
    for r in whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    x = {i: np.floor(64 * np.array(v, np.float64)).astype(np.int64) + 1_000_000 for i, v, label in rows if label == 0}
    assert found.keys() == x.keys()
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    spread, directions = np.linalg.eigh(centred.T @ centred / n)
    for i, row in found.items():
        assert sorted(row) == list(range(1, 17))
        for k, r in row.items():
            expected = (x[i] - sums / n) @ directions[:, -k] / np.sqrt(spread[-k])
            assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-7)
            assert (r.n, r.deviation) == (n, int(((n * x[i] - sums) ** 2).sum()))
            assert r.explained == pytest.approx(spread[-k] / spread.sum())
            assert r.identity_error < 1e-8
    own = np.array([[found[i][k].whitened for k in range(1, 17)] for i in x])
    first = np.unique(np.stack(list(x.values())), axis=0, return_index=True)[1]
    assert np.allclose(own[first].T @ own[first] / n, np.eye(16), atol=1e-8)


def test_vectors_without_spread_have_no_components(spark):
    one = spark.createDataFrame([(1, [0.5, 0.5], 0), (2, [0.5, 0.5], 0), (3, None, 0)], SCHEMA)
    assert whiten(one).count() == whiten(one.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [i / 4, -i / 4], 0) for i in range(5)], SCHEMA)
    assert {r.component for r in whiten(line).collect()} == {1}


def nearest(rows, queries, results):
    """By brute force: for each query the (score, id) of its nearest rows."""
    ids, stack = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(np.float64)
    found = {}
    for i in queries:
        scores = stack @ stack[ids == i][0]
        found[i] = [(scores[k], ids[k]) for k in np.lexsort((ids, -scores)) if ids[k] != i][:results]
    return found


@pytest.mark.parametrize("shard", [10_000, 700])
def test_neighbours_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", shard)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 40)
    rows = vectors(2000)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(6)
    usable = neighbours.usable_vectors(frame)
    found = {}
    for r in neighbours.search_index(neighbours.build_index(usable), usable.where("id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id, r.rank))
    sound = [(i, v) for i, v, label in rows if label == 0]
    expected = nearest(sound, [i for i, _ in sound if i % 20 == 0], 20)
    assert found.keys() == expected.keys()
    hits = 0
    for i, best in expected.items():
        assert [rank for _, _, rank in found[i]] == list(range(1, 21))
        assert found[i] == sorted(found[i], key=lambda r: (-r[0], r[1]))
        assert i not in {r[1] for r in found[i]}
        hits += sum(any(r[1] == other and r[0] == pytest.approx(score) for r in found[i]) for score, other in best)
    assert hits > 0.95 * 20 * len(expected)


def test_few_or_no_neighbours(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [2.0, 1.0], 0), (3, [0.0, 0.0], 0), (20, None, 0)]
    usable = neighbours.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    found = neighbours.search_index(neighbours.build_index(usable), usable.where("id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 2.0), (1, 1.0)]
    empty = neighbours.usable_vectors(spark.createDataFrame([], SCHEMA))
    assert neighbours.search_index(neighbours.build_index(empty), empty).count() == 0
