"""A robust-pruned neighbour graph over some thousand unit vectors, and range search on it."""

from __future__ import annotations

import numpy as np

#: Nearest and random candidates for a vector's neighbours, neighbours that are kept, and how strictly they are pruned.
NEAREST, RANDOM, DEGREE, SLACK = 48, 12, 24, 1.2
#: Vectors that a search keeps in view, and how many it follows at a time.
BEAM, STEP = 32, 4
_PAIRS = 1 << 16


def cosines(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The products of rows ``a[i]`` and ``b[j]``."""
    out = np.empty(len(i))
    for at in range(0, len(i), _PAIRS):
        part = slice(at, at + _PAIRS)
        out[part] = np.einsum("nd,nd->n", a[i[part]], b[j[part]])
    return out


def pruned_neighbours(vectors: np.ndarray) -> list[np.ndarray]:
    """For each vector the places of its neighbours.

    Candidates are taken nearest first; one is dropped if a neighbour that is already kept lies much nearer to it than
    the vector itself. That leaves short links to close vectors and long ones in all directions.
    """
    n = len(vectors)
    if n < 2:
        return [np.zeros(0, np.int64)] * n
    near = vectors @ vectors.T
    np.fill_diagonal(near, -2)
    k = min(NEAREST, n - 1)
    candidates = np.argpartition(-near, k - 1, axis=1)[:, :k]
    far = np.random.default_rng(n).integers(0, n, (n, RANDOM))
    candidates = np.concatenate([candidates, far], axis=1)
    near_own = np.take_along_axis(near, candidates, axis=1)
    order = np.argsort(-near_own, axis=1, kind="stable")
    candidates, apart = np.take_along_axis(candidates, order, axis=1), 1 - np.take_along_axis(near_own, order, axis=1)
    kept = np.zeros(candidates.shape, dtype=bool)
    for c in range(candidates.shape[1]):
        between = 1 - near[candidates[:, :c], candidates[:, c : c + 1]]
        shadowed = (kept[:, :c] & (SLACK * between < apart[:, c : c + 1])).any(axis=1)
        again = (candidates[:, :c] == candidates[:, c : c + 1]).any(axis=1)
        kept[:, c] = ~shadowed & ~again & (apart[:, c] < 3) & (kept[:, :c].sum(axis=1) < DEGREE)
    return [row[keep] for row, keep in zip(candidates, kept)]


def range_search(
    vectors: np.ndarray, linked: np.ndarray, queries: np.ndarray, own: np.ndarray, threshold: float
) -> np.ndarray:
    """Which ``vectors`` each query finds at a cosine of ``threshold`` or more.

    ``linked`` marks the graph's edges, ``own`` the place of a query that is itself in the graph, or -1. The search
    starts at the medoid and follows the best vectors in view until none of them is new; then it spreads to the
    neighbours of all that lie in range, as long as that finds more.
    """
    n, m = len(vectors), len(queries)
    seen, followed, near = np.zeros((m, n), bool), np.zeros((m, n), bool), np.full((m, n), -2.0)

    def look(new: np.ndarray) -> None:
        i, j = np.nonzero(new)
        near[i, j] = cosines(queries, vectors, i, j)
        seen[i, j] = True

    start = np.zeros((m, n), bool)
    start[:, int(np.argmax(vectors @ vectors.sum(axis=0)))] = True
    start[(own >= 0).nonzero()[0], own[own >= 0]] = True
    look(start)
    edges = linked.astype(np.float32)
    reached = lambda rows, source: (source.astype(np.float32) @ edges > 0) & ~seen[rows]
    rows = np.arange(m)
    while len(rows):
        view = np.argpartition(-near[rows], min(BEAM, n) - 1, axis=1)[:, :BEAM]
        score = np.take_along_axis(np.where(followed[rows] | ~seen[rows], -3.0, near[rows]), view, axis=1)
        best = np.argsort(-score, axis=1)[:, :STEP]
        going = np.take_along_axis(score, best, axis=1) > -3
        source = np.zeros((len(rows), n), bool)
        r, c = np.nonzero(going)
        source[r, view[r, best[r, c]]] = True
        followed[rows] |= source
        new = np.zeros((m, n), bool)
        new[rows] = reached(rows, source)
        look(new)
        rows = rows[going.any(axis=1)]
    rows = np.arange(m)
    while len(rows):
        source = (near[rows] >= threshold) & ~followed[rows]
        rows, source = rows[source.any(axis=1)], source[source.any(axis=1)]
        followed[rows] |= source
        new = np.zeros((m, n), bool)
        new[rows] = reached(rows, source)
        look(new)
    return near >= threshold


def least_labels(found: np.ndarray, asking: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each query and each member reaches over the pairs marked in ``found``."""
    top = np.iinfo(np.int64).max
    while True:
        left = np.minimum(asking, np.where(found, members, top).min(axis=1, initial=top))
        right = np.minimum(members, np.where(found, left[:, None], top).min(axis=0, initial=top))
        if (left == asking).all() and (right == members).all():
            return left, right
        asking, members = left, right
