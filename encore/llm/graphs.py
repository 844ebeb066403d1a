"""Hierarchical navigable small-world graphs over unit vectors, in NumPy.

Points are in random order. The levels of the hierarchy are the graph as it was with the
first few points, with the first ``STEP`` times as many, and so on up to all of them. Many
searches go on at the same time, one beam each.
"""

from __future__ import annotations

import numpy as np

#: Links of a point: those it gets when it is added, and the most it may have.
LINKS, MOST_LINKS = 16, 32
#: Sizes of neighbouring levels differ by this factor.
STEP = 16
#: Points that are linked with all others before the graph is searched.
FIRST = 256
#: Beam for finding the neighbours of new points.
BUILD_WIDTH = 48
#: Points added, and searches that go on, at the same time.
TOGETHER = 512


def level_sizes(n: int) -> list[int]:
    """Points of each level for ``n`` points in all, largest first."""
    sizes = [n]
    while sizes[-1] > FIRST:
        sizes.append(max(FIRST, -(-sizes[-1] // STEP)))
    return sizes


class Graph:
    def __init__(self, points: np.ndarray, levels: list[np.ndarray] | None = None):
        """``levels`` are the links of an earlier graph of the same ``points``, largest first."""
        self.points = np.ascontiguousarray(points, np.float32)
        self.levels = levels or []
        if levels is None:
            self._build()

    def _build(self) -> None:
        n, sizes = len(self.points), level_sizes(len(self.points))
        links = np.full((n, MOST_LINKS), -1, np.int32)
        done = 0
        for size in reversed(sizes):
            while done < size:
                stop = min(size, done + (FIRST if done == 0 else min(TOGETHER, done)))
                self._add(links, done, stop)
                done = stop
            self.levels.insert(0, links[:size].copy() if size < n else links)

    def _add(self, links: np.ndarray, start: int, stop: int) -> None:
        new = np.arange(start, stop)
        alike = self.points[new] @ self.points[new].T
        np.fill_diagonal(alike, -2)
        k = min(BUILD_WIDTH // 2, len(new))
        ids = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        alike, ids = np.take_along_axis(alike, ids, axis=1), ids + start
        if start:
            found, near = self.search(self.points[new], BUILD_WIDTH, links[:start])
            ids, alike = np.hstack([ids, found]), np.hstack([alike, near])
        ids = np.where(alike > -2, ids, -1)
        chosen = self._spread(ids, alike, LINKS)
        links[new, : chosen.shape[1]] = chosen
        # and back: each chosen point gets a link to the new one
        new, old = np.repeat(new, chosen.shape[1])[chosen.ravel() >= 0], chosen[chosen >= 0]
        order = np.argsort(old, kind="stable")
        new, old = new[order], old[order]
        target, first, count = np.unique(old, return_index=True, return_counts=True)
        both = np.full((len(target), MOST_LINKS + int(count.max(initial=0))), -1, np.int32)
        both[:, :MOST_LINKS] = links[target]
        place = np.arange(len(old)) - np.repeat(first, count)
        both[np.repeat(np.arange(len(target)), count), MOST_LINKS + place] = new
        both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)  # gaps last
        full = both[:, MOST_LINKS:].max(axis=1, initial=-1) >= 0
        links[target[~full]] = both[~full, :MOST_LINKS]
        for part in np.array_split(np.flatnonzero(full), full.sum() // TOGETHER + 1):
            near = np.einsum("ijk,ik->ij", self.points[both[part]], self.points[target[part]])
            near[both[part] < 0] = -2
            kept = self._spread(both[part], near, (LINKS + MOST_LINKS) // 2)
            links[target[part]] = -1
            links[target[part], : kept.shape[1]] = kept

    def _spread(self, ids: np.ndarray, alike: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of ``ids`` for each row: first those that are less like any chosen
        one than like the row's own point, then the most alike of the rest."""
        order = np.argsort(-alike, axis=1, kind="stable")[:, : MOST_LINKS + LINKS]
        ids, alike = np.take_along_axis(ids, order, axis=1), np.take_along_axis(alike, order, axis=1)
        vectors = self.points[ids]
        closer = np.matmul(vectors, vectors.transpose(0, 2, 1)) > alike[:, :, None]
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            chosen[:, k] = (ids[:, k] >= 0) & ~(closer[:, k] & chosen).any(axis=1)
        order = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :most]
        return np.take_along_axis(ids, order, axis=1)

    def search(self, queries: np.ndarray, width: int, links: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` most similar points found for each query, -1 where there are fewer,
        and their cosines. ``links`` is the graph so far, while it is built."""
        levels = self.levels if links is None else [links, *self.levels]
        near = queries @ self.points[: min(FIRST, len(levels[-1]))].T
        ids = near.argmax(axis=1)[:, None]
        near = np.take_along_axis(near, ids, axis=1)
        for level in reversed(levels[1:]):
            ids, near = self._beam(level, queries, ids, near, 4)
        return self._beam(levels[0], queries, ids, near, width)

    def _beam(self, links: np.ndarray, queries: np.ndarray, ids: np.ndarray, near: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        found, cosine = np.full((len(queries), width), -1, np.int64), np.full((len(queries), width), -2, np.float32)
        for start in range(0, len(queries), TOGETHER):
            part = slice(start, start + TOGETHER)
            found[part], cosine[part] = self._beams(links, queries[part], ids[part], near[part], width)
        return found, cosine

    def _beams(self, links: np.ndarray, queries: np.ndarray, ids: np.ndarray, near: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        n, at_once = len(links), max(1, width // 12)
        seen = np.zeros((len(queries), n), bool)
        beam, cosine = np.full((len(queries), width), -1, np.int64), np.full((len(queries), width), -2, np.float32)
        beam[:, : ids.shape[1]], cosine[:, : ids.shape[1]] = ids[:, :width], near[:, :width]
        np.put_along_axis(seen, np.maximum(ids, 0), True, axis=1)
        unread = beam >= 0
        going = np.arange(len(queries))
        while len(going):
            # read the links of each beam's most similar points
            rank = np.where(unread[going], -cosine[going], 3)
            best = np.argpartition(rank, at_once - 1, axis=1)[:, :at_once] if at_once < width else np.tile(np.arange(width), (len(going), 1))
            row, col = np.nonzero(np.take_along_axis(rank, best, axis=1) < 3)
            col = best[row, col]
            unread[going[row], col] = False
            next_ = links[beam[going[row], col]]
            row = np.repeat(row, next_.shape[1])[next_.ravel() >= 0]
            next_ = next_[next_ >= 0]
            fresh = ~seen[going[row], next_]
            key = np.sort(row[fresh] * n + next_[fresh])
            row, next_ = np.divmod(key[np.r_[True, key[1:] != key[:-1]]] if len(key) else key, n)
            seen[going[row], next_] = True
            near = np.einsum("ij,ij->i", self.points[next_], queries[going[row]])
            better = near > cosine[going].min(axis=1)[row]
            row, next_, near = row[better], next_[better], near[better]
            # put them into the beams, which keep the most similar
            count = np.bincount(row, minlength=len(going))
            if len(row):
                place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                size = width + int(count.max())
                all_ids, all_near, all_unread = np.full((len(going), size), -1, np.int64), np.full((len(going), size), -2, np.float32), np.zeros((len(going), size), bool)
                all_ids[:, :width], all_near[:, :width], all_unread[:, :width] = beam[going], cosine[going], unread[going]
                all_ids[row, width + place], all_near[row, width + place], all_unread[row, width + place] = next_, near, True
                keep = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
                beam[going], cosine[going], unread[going] = (np.take_along_axis(x, keep, axis=1) for x in (all_ids, all_near, all_unread))
            going = going[unread[going].any(axis=1)]
        return beam, cosine

    def within(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and point with a cosine of at least ``least``. A beam that holds
        nothing less similar is widened until it does."""
        pairs, left = [], np.arange(len(queries))
        while len(left):
            if width >= len(self.points):
                row, point = np.nonzero(queries[left] @ self.points.T >= least)
                pairs.append((left[row], point))
                break
            ids, near = self.search(queries[left], width)
            more = near.min(axis=1) >= least
            row, col = np.nonzero((near >= least) & ~more[:, None])
            pairs.append((left[row], ids[row, col]))
            left, width = left[more], 4 * width
        return np.concatenate([a for a, _ in pairs] or [left]), np.concatenate([b for _, b in pairs] or [left])
