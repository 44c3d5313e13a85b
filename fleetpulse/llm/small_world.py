"""Hierarchical navigable small-world graph over unit vectors, built and searched in batches."""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 48
BATCH = 256


class SmallWorld:
    """Vectors are sorted so that those of higher levels come first; level ``l`` holds the first ``heights[l]``.

    ``links[l]`` lists the neighbours of each vector on a level, -1 where it has fewer.
    """

    def __init__(self, vectors: np.ndarray, heights: list[int], links: list[np.ndarray]):
        self.vectors, self.heights, self.links = vectors, heights, links

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        """Add the vectors in growing batches, each linked to what a beam search finds and to its own batch.

        The order of the rows decides their levels, so it should be random.
        """
        heights = [len(vectors)]
        while heights[-1] > 4 * LINKS:
            heights.append(heights[-1] // LINKS)
        graph = cls(vectors, heights, [np.full((n, 2 * LINKS), -1, np.int32) for n in heights])
        done = 0
        while done < len(vectors):
            end = min(len(vectors), done + min(BATCH, max(LINKS, done)))
            new = np.arange(done, end)
            for level in range(len(heights) - 1, -1, -1):
                here = new[new < heights[level]]
                if len(here):
                    near = graph._search(vectors[here], BUILD_BEAM, level, done)[0] if done else np.empty((len(here), 0), np.int64)
                    own = np.broadcast_to(here, (len(here), len(here)))
                    graph._connect(level, here, np.concatenate([near, np.where(own == here[:, None], -1, own)], 1))
            done = end
        return graph

    def _spread(self, nodes: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
        """Choose up to ``count`` neighbours, nearest first, leaving out those nearer to a chosen one than to the node."""
        sims = np.where(near >= 0, np.einsum("nd,ncd->nc", self.vectors[nodes], self.vectors[near]), -2)
        order = np.argsort(-sims, 1)[:, : 3 * LINKS]
        near, sims = np.take_along_axis(near, order, 1), np.take_along_axis(sims, order, 1)
        points = self.vectors[near]
        among = points @ points.transpose(0, 2, 1)
        open_, chosen = sims > -2, np.zeros(near.shape, bool)
        for at in range(near.shape[1]):
            take = open_[:, at] & (chosen.sum(1) < count)
            chosen[:, at] = take
            open_ &= ~(take[:, None] & (among[:, at] > sims))
        spare = np.cumsum((sims > -2) & ~chosen, 1) <= (count - chosen.sum(1))[:, None]    # fill up with the nearest others
        chosen |= (sims > -2) & spare
        first = np.argsort(~chosen, 1, kind="stable")[:, :count]
        return np.where(np.take_along_axis(chosen, first, 1), np.take_along_axis(near, first, 1), -1)

    def _connect(self, level: int, nodes: np.ndarray, near: np.ndarray) -> None:
        chosen = self._spread(nodes, near, LINKS)
        links = self.links[level]
        links[nodes, : chosen.shape[1]] = chosen
        back, source = chosen.ravel(), np.repeat(nodes, chosen.shape[1])
        order = np.argsort(back, kind="stable")
        order = order[back[order] >= 0]
        targets, starts, counts = np.unique(back[order], return_index=True, return_counts=True)
        if not len(targets):
            return
        fresh = np.full((len(targets), int(counts.max())), -1, np.int64)
        fresh[np.repeat(np.arange(len(targets)), counts), np.arange(len(order)) - np.repeat(starts, counts)] = source[order]
        for at in range(0, len(targets), BATCH):
            part = slice(at, at + BATCH)
            kept = self._spread(targets[part], np.concatenate([links[targets[part]], fresh[part]], 1), 2 * LINKS)
            links[targets[part]] = -1
            links[targets[part], : kept.shape[1]] = kept

    def _search(self, queries: np.ndarray, beam: int, to_level: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search down to a level among the first ``limit`` vectors: ids and similarities, best first."""
        rows = np.arange(len(queries))[:, None]
        found = np.zeros((len(queries), 1), np.int64)
        sims = (queries @ self.vectors[0])[:, None]
        for level in range(len(self.heights) - 1, to_level - 1, -1):
            width = beam if level == to_level else LINKS
            seen = np.zeros((len(queries), min(limit, self.heights[level]) + 1), bool)
            seen[:, -1] = True                       # the place of missing neighbours
            seen[rows, found] = True
            fresh = sims > -2
            while fresh.any():
                ahead = np.argsort(~fresh, 1, kind="stable")[:, :4]     # the best four not yet followed
                follow = np.take_along_axis(fresh, ahead, 1)
                np.put_along_axis(fresh, ahead, False, 1)
                near = np.where(follow[:, :, None], self.links[level][np.take_along_axis(found, ahead, 1)], -1).reshape(len(queries), -1)
                near = np.sort(np.where(near < seen.shape[1] - 1, near, -1), 1)
                near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
                near[seen[rows, near]] = -1
                seen[rows, near] = True
                scores = np.full(near.shape, -2.0, np.float32)
                at = np.nonzero(near >= 0)
                scores[at] = np.einsum("nd,nd->n", queries[at[0]], self.vectors[near[at]])
                found, sims = np.concatenate([found, np.maximum(near, 0)], 1), np.concatenate([sims, scores], 1)
                fresh = np.concatenate([fresh, near >= 0], 1)
                best = np.argsort(-sims, 1, kind="stable")[:, :width]
                found, sims, fresh = (np.take_along_axis(x, best, 1) for x in (found, sims, fresh))
        return np.where(sims > -2, found, -1), sims

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and vector with at least this similarity.

        While the last place of a beam is still similar enough, more may follow: those
        queries run again with a beam four times as wide.
        """
        pairs = []
        open_ = np.arange(len(queries))
        while len(open_):
            wide = []
            step = max(1, min(BATCH, 2**25 // len(self.vectors), 2**19 // beam))
            for at in range(0, len(open_), step):
                part = open_[at: at + step]
                found, sims = self._search(queries[part], min(beam, len(self.vectors)), 0, len(self.vectors))
                full = (sims[:, -1] >= least) & (found.shape[1] < len(self.vectors))
                who, place = np.nonzero((sims >= least) & ~full[:, None])
                pairs.append((part[who], found[who, place]))
                wide.append(part[full])
            open_, beam = np.concatenate(wide), 4 * beam
        return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (np.empty(0, int), np.empty(0, int))

    def audited_beam(self, queries: np.ndarray, own: np.ndarray, least: float, recall: float, enough: int = 400) -> int:
        """Smallest beam, doubling from 16, that finds this share of the links of sampled queries.

        ``own`` is the place of each query in the graph, -1 for one from elsewhere; no vector
        counts as a match of itself. Queries are compared with all vectors, in order, until
        ``enough`` of them have links, and each of these weighs the same. When too few have
        any, beams below 128 are not trusted.
        """
        asked, links = [], []
        step = max(1, 2**24 // len(self.vectors))
        for at in range(0, len(queries), step):
            close = queries[at: at + step] @ self.vectors.T >= least
            inside = np.flatnonzero(own[at: at + step] >= 0)
            close[inside, own[at + inside]] = False
            counts = close.sum(1)
            asked.extend(at + np.flatnonzero(counts))
            links.extend(counts[counts > 0])
            if len(asked) >= enough:
                break
        beam = 16 if len(asked) >= enough else 128
        while asked and beam < len(self.vectors):
            who, found = self.within(queries[asked], least, beam)
            hits = np.bincount(who[found != own[asked][who]], minlength=len(asked))
            if np.minimum(1, hits / links).mean() >= recall:
                break
            beam *= 2
        return beam
