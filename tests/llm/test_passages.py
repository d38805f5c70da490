"""Every passage of 51 words holds a chunk that is the same in all texts around it."""

from __future__ import annotations

import numpy as np

from copiste.llm.passages import MIN_WORDS, WINDOW, chunk_digests
from copiste.llm.words import mix


def inner_chunks(before: np.ndarray, passage: np.ndarray, after: np.ndarray) -> set[int]:
    first, end, digest = chunk_digests(np.concatenate([before, passage, after]), MIN_WORDS)
    inside = (first >= len(before)) & (end <= len(before) + len(passage))
    return set(digest[inside].tolist())


def test_no_passage_is_missed():
    r = np.random.default_rng(3)
    words = mix(np.arange(1, 5001, dtype=np.uint64))
    size = MIN_WORDS + 2 * WINDOW + 2
    assert size == 51
    some = lambda n: r.choice(words, n)
    for turn in range(6000):
        # Made-up passages: plain ones, and ones that repeat a few words or a single one.
        repeated = (size, 1, 2, 5, 10, 20)[turn % 6]
        passage = np.resize(some(repeated), size)
        around = [(some(r.integers(0, 40)), some(r.integers(0, 40))) for _ in range(2)]
        if turn % 4 == 0:
            around[0] = (np.resize(passage, 7), passage[:9])  # a text that goes on in the same way
        found = [inner_chunks(before, passage, after) for before, after in around]
        assert found[0] & found[1], (turn, repeated)
