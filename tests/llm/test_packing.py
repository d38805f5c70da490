"""Packing is valid, gapless and, on small cases, as good as an exhaustive search."""

from __future__ import annotations

from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from copiste.llm import packing


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    @cache
    def search(rest: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not rest:
            return 0
        best = 1 + search(rest[1:], tuple(sorted([*rooms, capacity - rest[0]])))
        for i, room in enumerate(rooms):
            if room >= rest[0]:
                best = min(best, search(rest[1:], tuple(sorted([*rooms[:i], room - rest[0], *rooms[i + 1 :]]))))
        return best

    return search(tuple(sorted(lengths, reverse=True)), ())


def check(lengths: np.ndarray, capacity: int) -> int:
    number, offset = packing.pack_lengths(lengths, capacity)
    assert sorted(set(number.tolist())) == list(range(len(set(number.tolist()))))
    for b in set(number.tolist()):
        inside = sorted(zip(offset[number == b].tolist(), lengths[number == b].tolist()))
        at = 0
        for start, length in inside:
            assert start == at
            at += length
        assert at <= capacity
    return len(set(number.tolist()))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_as_few_bins_as_exhaustive_search(lengths):
    found = check(np.array(lengths, dtype=np.int64), 20)
    assert found == fewest(tuple(lengths), 20)
    assert packing.fewest_bins(np.array(lengths, dtype=np.int64), 20) <= found


def test_many_pieces_waste_almost_nothing():
    lengths = np.random.default_rng(5).lognormal(6.3, 1.0, 20_000).astype(np.int64).clip(1, 4096)
    found = check(lengths[:3000], 4096)
    assert found <= packing.fewest_bins(lengths[:3000], 4096) + 1


def test_sequences_of_a_thousand_short_pieces():
    assert check(np.full(4096, 3), 4096) == 4
    assert check(np.tile([2, 3], 3000), 4096) == packing.fewest_bins(np.tile([2, 3], 3000), 4096)
    assert check(np.ones(10_000, np.int64), 4096) == 3
