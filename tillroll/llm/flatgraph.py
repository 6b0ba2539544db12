"""A flat proximity graph of unit vectors, searched by similarity range.

The vectors are clustered into overlapping shards. In each shard every vector
gets a short list of neighbours by robust pruning: a candidate is dropped if a
neighbour already chosen is clearly nearer to it. The lists of all shards are
united. A search walks greedily from the shards' medoids to a query's
surroundings and then expands through everything within the range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Members of a shard, about; neighbours kept per shard; how much nearer a
#: chosen neighbour must be to a candidate to rule it out.
SHARD, DEGREE, ALPHA = 1000, 16, 1.2
#: Queries searched together.
BLOCK = 512


class FlatGraph:
    def __init__(self, unit: np.ndarray, seed: int = 0):
        self.unit = np.ascontiguousarray(unit, np.float32)
        n = len(unit)
        rng = np.random.default_rng(seed)
        sources, targets, medoids = [], [], []
        for members in self._shards(rng):
            near = self.unit[members] @ self.unit[members].T
            medoids.append(members[int(np.argmax(near.mean(axis=1)))])
            a, b = self._pruned(near, rng)
            sources += [members[a], members[b]]  # links serve both ways
            targets += [members[b], members[a]]
        edges = np.unique(np.concatenate(sources) * n + np.concatenate(targets))
        self.targets = edges % n
        self.offsets = np.searchsorted(edges, np.arange(n + 1) * n)
        self.medoids = np.unique(medoids)

    def _shards(self, rng: np.random.Generator) -> Iterator[np.ndarray]:
        """Clusters around a few rounds of means; each vector is in its two nearest."""
        n = len(self.unit)
        k = -(-2 * n // SHARD)
        if k <= 2:
            yield np.arange(n)
            return
        centres = self.unit[rng.choice(n, k, replace=False)]
        for _ in range(4):
            home = np.argmax(self.unit @ centres.T, axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, home, self.unit)
            norm = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(norm > 0, sums / np.maximum(norm, 1e-9), centres)
        two = np.argpartition(-(self.unit @ centres.T), 1, axis=1)[:, :2]
        for c in range(k):
            members = np.flatnonzero((two == c).any(axis=1))
            for part in np.array_split(members, max(1, len(members) // (4 * SHARD))):
                if len(part):
                    yield part

    def _pruned(self, near: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Robust pruning of each row's nearest and a few random candidates."""
        m = len(near)
        if m < 2:
            return np.empty(0, int), np.empty(0, int)
        np.fill_diagonal(near, -2)
        k = min(m - 1, 3 * DEGREE)
        picks = np.concatenate([np.argpartition(-near, k - 1, axis=1)[:, :k], rng.integers(0, m, (m, 8))], axis=1)
        away = 1 - np.take_along_axis(near, picks, axis=1)
        away[picks == np.arange(m)[:, None]] = np.inf
        rows, found = np.arange(m), []
        for _ in range(DEGREE):
            best = np.argmin(away, axis=1)
            chosen, open_ = picks[rows, best], np.isfinite(away[rows, best])
            found.append((rows[open_], chosen[open_]))
            ruled_out = ALPHA * (1 - near[chosen[:, None], picks]) <= away
            away[ruled_out] = np.inf
            away[rows, best] = np.inf
        return tuple(np.concatenate(x) for x in zip(*found))

    def _around(self, who: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every neighbour of ``nodes[i]``, with ``who[i]``."""
        size = self.offsets[nodes + 1] - self.offsets[nodes]
        skip = np.repeat(np.cumsum(size) - size - self.offsets[nodes], size)
        return np.repeat(who, size), self.targets[np.arange(size.sum()) - skip]

    def within(self, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of vectors found with a similarity of ``least`` or more, each
        vector being a query once; ``beam`` is the width of the greedy walk."""
        n = len(self.unit)
        for lo in range(0, n, BLOCK):
            queries = self.unit[lo : lo + BLOCK]
            q = len(queries)
            seen = np.zeros((q, n), bool)
            seen[:, self.medoids] = True
            width = max(beam, len(self.medoids))
            pool, score = np.zeros((q, width), np.int64), np.full((q, width), -2.0, np.float32)
            pool[:, : len(self.medoids)] = self.medoids
            score[:, : len(self.medoids)] = queries @ self.unit[self.medoids].T
            done = score < -1.5
            hits = [np.empty(0, np.int64)]
            who, at = np.nonzero(score >= least)
            hits.append(who * n + pool[who, at])
            while True:
                # The best few open entries of each query's pool are expanded.
                rank = np.argsort(np.where(done, 2.0, -score), axis=1, kind="stable")[:, :4]
                limit = -np.partition(-score, beam - 1, axis=1)[:, beam - 1 : beam] if width > beam else -2.0
                open_ = ~np.take_along_axis(done, rank, 1) & (np.take_along_axis(score, rank, 1) >= limit)
                who, slot = np.nonzero(open_)
                if not len(who):
                    break
                at = rank[who, slot]
                done[who, at] = True
                who, to, close = self._visit(seen, queries, who, pool[who, at])
                hits.append((who * n + to)[close >= least])
                # Newcomers join the pool; the weakest leave it.
                order = np.lexsort((-close, who))
                who, to, close = who[order], to[order], close[order]
                place = np.arange(len(who)) - np.searchsorted(who, who)
                keep = place < 32
                extra = np.full((q, 32), -2.0, np.float32)
                extra_to = np.zeros((q, 32), np.int64)
                extra[who[keep], place[keep]], extra_to[who[keep], place[keep]] = close[keep], to[keep]
                score, pool = np.concatenate([score, extra], 1), np.concatenate([pool, extra_to], 1)
                done = np.concatenate([done, extra < -1.5], 1)
                best = np.argpartition(-score, width - 1, axis=1)[:, :width]
                score, pool, done = (np.take_along_axis(x, best, 1) for x in (score, pool, done))
            frontier = np.concatenate(hits)
            while len(frontier):
                who, to, close = self._visit(seen, queries, frontier // n, frontier % n)
                frontier = (who * n + to)[close >= least]
                hits.append(frontier)
            found = np.unique(np.concatenate(hits))
            yield found // n + lo, found % n

    def _visit(self, seen: np.ndarray, queries: np.ndarray, who: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Unseen neighbours of ``nodes`` and their similarity to the query."""
        who, to = self._around(who, nodes)
        fresh = ~seen[who, to]
        pairs = np.unique(who[fresh] * len(self.unit) + to[fresh])
        who, to = pairs // len(self.unit), pairs % len(self.unit)
        seen[who, to] = True
        close = np.empty(len(who), np.float32)
        for i in range(0, len(who), 1 << 17):
            part = slice(i, i + (1 << 17))
            close[part] = np.einsum("ij,ij->i", queries[who[part]], self.unit[to[part]])
        return who, to, close
