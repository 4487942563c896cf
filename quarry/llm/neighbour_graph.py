"""Hierarchical navigable small-world graphs searched for many queries at a time.

Every vector is linked with near and mutually different vectors. Upper levels hold ever fewer
vectors, so a search descends from a far start to the right region and widens there into a beam.
Queries advance together, so each step is a few array operations.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 48
BATCH = 256


class NeighbourGraph:
    """A graph over unit vectors (rows of ``vectors``); similarity is the cosine."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(vectors)
        heights = np.random.default_rng(seed).exponential(1 / np.log(LINKS), n).astype(int)
        self._order = np.argsort(-heights, kind="stable")
        self.top = int(heights.max(initial=0))
        self._entry = int(self._order[0]) if n else -1
        # Own links, then links from later vectors; the latter make way for nearer ones.
        self._links = [np.full((n, 3 * LINKS), -1, np.int32) for _ in range(self.top + 1)]
        self._similar = [np.full((n, 3 * LINKS), -2, np.float32) for _ in range(self.top + 1)]
        done = 0
        while done < n:
            # Vectors of one batch see those before them and each other.
            batch = self._order[done : done + min(BATCH, max(1, done))]
            level = int(heights[batch[0]])
            batch = batch[heights[batch] == level]
            self._insert(batch, level, done > 0)
            done += len(batch)

    def _insert(self, batch: np.ndarray, level: int, searchable: bool) -> None:
        queries = self.vectors[batch]
        among = queries @ queries.T
        np.fill_diagonal(among, -2)
        near = np.argsort(-among, axis=1)[:, : LINKS * 2]
        near_similar = np.take_along_axis(among, near, 1)
        starts = np.full((len(batch), 1), self._entry)
        for at in range(self.top, -1, -1):
            if not searchable:
                found = np.full((len(batch), 1), -1)
                similar = np.full((len(batch), 1), -2, np.float32)
            else:
                beam = BUILD_BEAM if at <= level else 1
                found, similar = self._search_level(queries, starts, beam, at)
                starts = found
            if at <= level:
                candidates = np.concatenate([found, batch[near]], axis=1)
                self._link(batch, candidates, np.concatenate([similar, near_similar], axis=1), at)

    def _link(self, batch: np.ndarray, candidates: np.ndarray, similar: np.ndarray, level: int) -> None:
        """Link each vector with candidates that are nearer to it than to a chosen one."""
        order = np.argsort(-similar, axis=1)[:, :BUILD_BEAM]
        candidates = np.take_along_axis(candidates, order, 1)
        similar = np.take_along_axis(similar, order, 1)
        points = self.vectors[candidates]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(candidates.shape, bool)
        for i in range(candidates.shape[1]):
            covered = (between[:, i] > similar[:, i, None]) & chosen
            chosen[:, i] = ~covered.any(axis=1) & (similar[:, i] > -2)
        # Free places go to the nearest of the others.
        rank = np.argsort(np.argsort(np.where(chosen, 0, 1), axis=1, kind="stable"), axis=1)
        take = (rank < LINKS) & (similar > -2)
        rows, columns = np.nonzero(take)
        places = rank[rows, columns]
        self._links[level][batch[rows], places] = candidates[rows, columns]
        self._similar[level][batch[rows], places] = similar[rows, columns]
        back = candidates[rows, columns]
        for target, source, s in zip(back.tolist(), batch[rows].tolist(), similar[rows, columns].tolist()):
            later = self._similar[level][target, LINKS:]
            place = int(later.argmin())
            if s > later[place]:
                later[place] = s
                self._links[level][target, LINKS + place] = source

    def _search_level(
        self, queries: np.ndarray, starts: np.ndarray, beam: int, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` most similar vectors found from ``starts`` (-1: none), and similarities."""
        links, n = self._links[level], len(queries)
        seen = np.zeros((n, len(self.vectors)), bool)
        ids = np.full((n, beam), -1, np.int64)
        similar = np.full((n, beam), -2, np.float32)
        open_ = np.zeros((n, beam), bool)
        rows, new = np.arange(n), starts
        while True:
            # Score what was not seen before and keep the best.
            owner = np.broadcast_to(rows[:, None], new.shape)
            fresh = new >= 0
            fresh[fresh] = ~seen[owner[fresh], new[fresh]]
            flat = np.unique(owner[fresh] * len(self.vectors) + new[fresh])
            who, what = flat // len(self.vectors), flat % len(self.vectors)
            seen[who, what] = True
            score = np.einsum("ij,ij->i", self.vectors[what], queries[who])
            counts = np.bincount(who, minlength=n)
            place = np.arange(len(who)) - np.repeat(np.cumsum(counts) - counts, counts)
            width = int(counts.max(initial=0))
            if width:
                more_ids = np.full((n, width), -1, np.int64)
                more = np.full((n, width), -2, np.float32)
                more_ids[who, place], more[who, place] = what, score
                touched = np.flatnonzero(counts)
                all_similar = np.concatenate([similar[touched], more[touched]], axis=1)
                best = np.argpartition(-all_similar, beam - 1, axis=1)[:, :beam]
                pick = lambda old, added: np.take_along_axis(
                    np.concatenate([old[touched], added[touched]], axis=1), best, 1
                )
                ids[touched], open_[touched] = pick(ids, more_ids), pick(open_, more_ids >= 0)
                similar[touched] = np.take_along_axis(all_similar, best, 1)
            rows = np.flatnonzero(open_.any(axis=1))
            if not len(rows):
                order = np.argsort(-similar, axis=1)
                return np.take_along_axis(ids, order, 1), np.take_along_axis(similar, order, 1)
            step = max(1, beam // 16)
            waiting = np.where(open_[rows], similar[rows], -3)
            ahead = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
            valid = np.take_along_axis(waiting, ahead, 1) > -3
            nodes = np.where(valid, np.take_along_axis(ids[rows], ahead, 1), 0)
            open_[rows[:, None], ahead] = False
            new = np.where(valid[:, :, None], links[nodes], -1).reshape(len(rows), -1)

    def search(
        self, queries: np.ndarray, beam: int, own: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of the nearest vectors; ``own`` names queries that are members."""
        starts = np.full((len(queries), 1), self._entry)
        for level in range(self.top, 0, -1):
            starts = self._search_level(queries, starts, 1, level)[0]
        if own is not None:
            starts = np.concatenate([starts, own[:, None]], axis=1)
        return self._search_level(queries, starts, min(beam, len(self.vectors)), 0)
