"""A flat proximity graph over unit vectors, and range search on it.

Plain arrays in, plain arrays out: the distributed job hands each call a bounded group of vectors.
"""

from __future__ import annotations

import numpy as np

#: Nodes that are pruned, and queries that are searched, at once.
BLOCK = 256


def build(vectors: np.ndarray, degree: int = 24, nearest: int = 40, far: int = 24, slack: float = 1.2) -> np.ndarray:
    """Neighbours of each node, `degree` columns, -1 where there are fewer.

    Candidates are the `nearest` nodes and `far` others picked at random. Going outwards, a
    candidate is dropped when a neighbour already taken is clearly nearer to it (by the factor
    `slack`) than the node is, so that edges point in different directions.
    """
    n = len(vectors)
    adjacency = np.full((n, degree), -1, np.int64)
    if n < 2:
        return adjacency
    random, nearest = np.random.default_rng(n), min(nearest, n - 1)
    for lo in range(0, n, BLOCK):
        own = np.arange(lo, min(lo + BLOCK, n))
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        picked = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest]
        picked = np.concatenate([picked, random.integers(0, n, (len(own), far))], axis=1)
        to_node = np.take_along_axis(near, picked, 1)
        order = np.argsort(-to_node, axis=1, kind="stable")
        picked, to_node = np.take_along_axis(picked, order, 1), np.take_along_axis(to_node, order, 1)
        among = vectors[picked] @ vectors[picked].transpose(0, 2, 1)
        alive, rows = np.isfinite(to_node), np.arange(len(own))
        for d in range(degree):
            first = alive.argmax(1)
            some = alive[rows, first]
            adjacency[own[some], d] = picked[rows, first][some]
            # Squared distances of unit vectors are 2 - 2 * cosine.
            alive &= slack**2 * (1 - among[rows, first]) > 1 - to_node
            alive[rows, first] = False
    return adjacency


def search(vectors: np.ndarray, adjacency: np.ndarray, least: float, beam: int, margin: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) of different nodes with a cosine of about `least` or more.

    Every node is a query. The search walks greedily from the medoid with `beam` candidates in hand;
    from where it ends it follows the edges on through all nodes within the range and its `margin`.
    """
    n = len(vectors)
    medoid = int((vectors @ vectors.mean(0)).argmax())
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for lo in range(0, n, BLOCK):
        queries = vectors[lo:lo + BLOCK]
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), n + 1), bool)  # the last column stands for missing neighbours
        seen[:, [medoid, n]] = True
        ids = np.full((len(queries), beam), n)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        ids[:, 0], near[:, 0] = medoid, queries @ vectors[medoid]
        opened = near == -np.inf
        hit_q, hit_i = [rows], [ids[:, 0]]
        hit_s = [near[:, 0].copy()]
        active = rows
        while len(active):
            at = np.where(opened[active], -np.inf, near[active]).argmax(1)
            opened[active, at] = True
            following = adjacency[ids[active, at]]
            following = np.where(following < 0, n, following)
            q, c = np.nonzero(~seen[active[:, None], following])
            q_of, node = active[q], following[q, c]
            seen[q_of, node] = True
            cosine = np.full(following.shape, -np.inf, np.float32)
            cosine[q, c] = np.einsum("ij,ij->i", queries[q_of], vectors[node])
            close = cosine[q, c] >= least - margin
            hit_q.append(q_of[close])
            hit_i.append(node[close])
            hit_s.append(cosine[q, c][close])
            all_near = np.concatenate([near[active], cosine], 1)
            all_ids = np.concatenate([ids[active], following], 1)
            all_open = np.concatenate([opened[active], cosine == -np.inf], 1)
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active], ids[active] = np.take_along_axis(all_near, best, 1), np.take_along_axis(all_ids, best, 1)
            opened[active] = np.take_along_axis(all_open, best, 1)
            active = active[~opened[active].all(1)]
        q, i, s = (np.concatenate(x) for x in (hit_q, hit_i, hit_s))
        inside = s >= least - margin
        q, i = q[inside], i[inside]
        while len(q):
            found.append((q + lo, i))
            pairs = []
            for part in range(0, len(q), 1 << 16):  # bounds the memory of a dense range
                a, following = q[part:part + (1 << 16)], adjacency[i[part:part + (1 << 16)]]
                a, node = np.repeat(a, following.shape[1]), np.where(following < 0, n, following).ravel()
                fresh = ~seen[a, node]
                key = np.unique(a[fresh] * (n + 1) + node[fresh])
                a, node = key // (n + 1), key % (n + 1)
                seen[a, node] = True
                close = np.concatenate([np.zeros(0, bool), *(
                    np.einsum("ij,ij->i", queries[a[k:k + (1 << 16)]], vectors[node[k:k + (1 << 16)]]) >= least - margin
                    for k in range(0, len(a), 1 << 16))])
                pairs.append((a[close], node[close]))
            q, i = (np.concatenate(x) for x in zip(*pairs))
    q, i = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    return q[q != i], i[q != i]
