"""A robust-pruned directed graph over vectors, searched by a beam (in numpy, many queries at once).

Nodes are inserted in batches. A greedy beam search over the graph so far proposes neighbours
for each new node; pruning then keeps a near one and drops those that are nearer to it, by a
relaxed factor, than to the node. What stays points in different directions, so a search
reaches any region in few steps.

Nearness is the inner product. Each vector gets one more component that makes all lengths
equal, after which the largest inner product is the smallest distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 32
BEAM = 64
RELAXED = 1.2  # factor on distances; pruning compares squared ones
_EXPANDED = 4
_ROWS = 1024


@dataclass
class Graph:
    """``edges`` has a row of node numbers per node, -1 where it has fewer."""

    points: np.ndarray
    edges: np.ndarray

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, scores) of the best ``beam`` found per query, best first; -1 where there are fewer."""
        parts = [self._search(queries[i : i + _ROWS], beam) for i in range(0, len(queries), _ROWS)]
        if not parts:
            return np.zeros((0, beam), np.int64), np.zeros((0, beam), np.float32)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        nodes = np.full((n, beam), -1, dtype=np.int64)
        scores = np.full((n, beam), -np.inf, dtype=np.float32)
        waiting = np.zeros((n, beam), dtype=bool)
        seen = np.zeros((n, len(self.points) + 1), dtype=bool)  # the last column is for -1
        seen[:, [0, -1]] = True
        nodes[:, 0], waiting[:, 0] = 0, True
        scores[:, 0] = queries @ self.points[0]
        rows = np.arange(n)
        while len(rows):
            best = np.argpartition(np.where(waiting[rows], -scores[rows], np.inf), _EXPANDED, axis=1)[:, :_EXPANDED]
            at = rows[:, None]
            from_nodes = np.where(waiting[at, best], nodes[at, best], -1)
            waiting[at, best] = False
            near = np.where(from_nodes[:, :, None] >= 0, self.edges[from_nodes], -1).reshape(len(rows), -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[at, near]] = -1
            seen[at, near] = True
            score = np.einsum("bd,bkd->bk", queries[rows], self.points[near])
            score[near < 0] = -np.inf
            all_scores = np.concatenate([scores[rows], score], axis=1)
            all_nodes = np.concatenate([nodes[rows], near], axis=1)
            all_waiting = np.concatenate([waiting[rows], near >= 0], axis=1)
            keep = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
            scores[rows] = np.take_along_axis(all_scores, keep, 1)
            nodes[rows] = np.take_along_axis(all_nodes, keep, 1)
            waiting[rows] = np.take_along_axis(all_waiting, keep, 1)
            rows = rows[waiting[rows].any(axis=1)]
        order = np.argsort(-scores, axis=1, kind="stable")
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def level(vectors: np.ndarray) -> np.ndarray:
    """Vectors in single precision with a further component that makes all equally long."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    rest = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
    points = np.column_stack([vectors, rest])
    return (points / max(np.sqrt(squares.max(initial=0)), 1e-300)).astype(np.float32)


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """``degree`` diverse neighbours for each node out of its row of candidates (-1: none)."""
    kept = np.full((len(nodes), degree), -1, dtype=np.int64)
    for start in range(0, len(nodes), 256):
        own = nodes[start : start + 256]
        near = np.sort(candidates[start : start + 256], axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == own[:, None]] = -1
        distance = 1 - np.einsum("bd,bkd->bk", points[own], points[near])
        distance[near < 0] = np.inf
        order = np.argsort(distance, axis=1)
        near, distance = np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)
        among = points[near]
        between = 1 - among @ among.transpose(0, 2, 1)
        alive = near >= 0
        rows = np.arange(len(own))
        for k in range(degree):
            first = alive.argmax(axis=1)
            found = alive[rows, first]
            if not found.any():
                break
            kept[start + rows[found], k] = near[rows[found], first[found]]
            alive &= RELAXED**2 * between[rows, first] > distance
            alive[rows, first] = False
    return kept


def build(vectors: np.ndarray, seed: int = 1) -> Graph:
    """Graph over distinct vectors. Every node can be reached: a ring of edges joins them all."""
    points, n = level(vectors), len(vectors)
    edges = np.full((n, DEGREE + 1), -1, dtype=np.int64)
    edges[:, DEGREE] = (np.arange(n) + 1) % n
    graph = Graph(points, edges)
    order = np.concatenate([[0], 1 + np.random.default_rng(seed).permutation(n - 1)]) if n else np.zeros(0, np.int64)
    done, size = 0, 256
    while done < n:
        batch = order[done : done + size]
        scores = points[batch] @ points[batch].T
        peers = batch[np.argpartition(-scores, min(DEGREE, len(batch) - 1), axis=1)[:, : DEGREE + 1]]
        found = [peers]
        if done:
            found.append(graph.search(points[batch], BEAM)[0])
        edges[batch, :DEGREE] = prune(points, batch, np.concatenate(found, axis=1), DEGREE)
        _link_back(graph, batch)
        done += len(batch)
        size = min(2 * size, 2048)
    return graph


def _link_back(graph: Graph, batch: np.ndarray) -> None:
    """Offer each new node to the neighbours it chose; those that have too many are pruned."""
    to = graph.edges[batch, :DEGREE].reshape(-1)
    new = np.repeat(batch, DEGREE)[to >= 0]
    to = to[to >= 0]
    order = np.lexsort((-np.einsum("ij,ij->i", graph.points[to], graph.points[new]), to))
    to, new = to[order], new[order]
    nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
    place = np.arange(len(to)) - np.repeat(first, counts)
    offered = np.full((len(nodes), 2 * DEGREE), -1, dtype=np.int64)  # the nearest are enough to choose from
    near = place < 2 * DEGREE
    offered[np.repeat(np.arange(len(nodes)), counts)[near], place[near]] = new[near]
    graph.edges[nodes, :DEGREE] = prune(
        graph.points, nodes, np.concatenate([graph.edges[nodes, :DEGREE], offered], axis=1), DEGREE
    )
