"""Operators on embeddings against plain numpy versions, on random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import embedding_dedup
from marketlens.llm.embedding_dedup import near_duplicate_vectors
from marketlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n_links string, n int"


def rows() -> list[tuple]:
    """Random directions, a large group of near copies, chains of links, exact copies, and unusable vectors."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(900, 24))
    copies = base[0] + 0.05 * rng.normal(size=(500, 24))
    chain = [base[1]]
    for _ in range(40):
        chain.append(chain[-1] + 0.25 * np.linalg.norm(chain[-1]) * rng.normal(size=24) / np.sqrt(24))
    real = np.concatenate([base, copies, chain, np.repeat(base[5:6], 60, axis=0), 3 * base[7:9]]).astype(np.float32)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None] * 12, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    vectors = [*real.tolist(), *odd]
    ids = rng.permutation(5 * len(vectors))[: len(vectors)].tolist()
    return [(i, v, "x", 1) for i, v in zip(ids, vectors)]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(4).cache()


def usable() -> tuple[np.ndarray, np.ndarray]:
    """Ids and values of finite vectors of the common length."""
    own = [(i, v) for i, v, *_ in rows() if v and len(v) == 24 and None not in v and np.isfinite(v).all()]
    return np.array([i for i, _ in own]), np.array([v for _, v in own], dtype=np.float32).astype(float)


def test_links_and_components_match_brute_force(vectors, monkeypatch):
    # Small parts, so that cells overlap, are split and send searches on.
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 150)
    ids, values = usable()
    ids, values = ids[(real := values.any(axis=1))], values[real]
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    least = ids.copy()
    while (new := np.minimum(least, np.where(linked, least, least.max()).min(axis=1))).tolist() != least.tolist():
        least = new
    want = {i: (0, i, True) for i, *_ in rows()}
    want |= {i: (n, c, i == c) for i, n, c in zip(ids.tolist(), linked.sum(axis=1).tolist(), least.tolist())}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(vectors).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(g[0] for g in got.values()) >= 0.98 * sum(w[0] for w in want.values())
    assert sum(got[i][1:] == want[i][1:] for i in want) >= 0.995 * len(want)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(None, [1.0, 0.0], "", 1), (4, [2.0, 0.0], "", 1), (4, [2.0, 0.1], "", 1), (6, None, "", 1)], SCHEMA)
    got = sorted(near_duplicate_vectors(one).collect(), key=str)
    assert [tuple(r) for r in got if r.vec_id is None] == [(None, 0, None, False)]
    assert {(r.vec_id, r.component_id, r.kept) for r in got if r.vec_id} == {(4, 4, True), (6, 6, True)}
    assert near_duplicate_vectors(one.limit(0)).count() == 0
    assert near_duplicate_vectors(one.where("vec_id = 6")).count() == 1
    assert whiten(one.limit(0)).count() == whiten(one.where("vec_id = 6")).count() == 0


def test_whitening_matches_numpy(vectors):
    ids, values = usable()
    x = np.floor(64 * values).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    want = np.cov(x.T, bias=True)
    e, axes = np.linalg.eigh(want)
    got = {r.vec_id: r for r in whiten(vectors, components=10).collect()}
    assert set(got) == set(ids.tolist())
    white = np.array([got[i].whitened for i in ids.tolist()])
    assert white.shape == (n, 10)
    assert np.abs(np.cov(white.T, bias=True) - np.eye(10)).max() < 1e-9
    plain = (x - total / n) @ axes[:, ::-1][:, :10] / np.sqrt(e[::-1][:10])
    assert np.allclose(np.abs(white), np.abs(plain), atol=1e-6)
    first = got[int(ids[0])]
    assert first.n == n and first.identity_error < 1e-9
    assert np.allclose(first.explained, e[::-1][:10] / np.trace(want))
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, total)) for row in x]
    assert [got[i].deviation for i in ids.tolist()] == exact


def test_large_entries_stay_exact(spark):
    rows = [(k, [float(v), float(-v), 1.0]) for k, v in enumerate([3e7, 5e7, 9e7, 2e12])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    x = [[64 * int(v) + 1_000_000 for v in r] for _, r in rows]
    total = [sum(c) for c in zip(*x)]
    exact = [sum((4 * v - s) ** 2 for v, s in zip(r, total)) for r in x]
    assert {r.vec_id: r.deviation for r in got} == {k: d if d < 2**63 else None for k, d in enumerate(exact)}
    assert len(got[0].whitened) <= 2
