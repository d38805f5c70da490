"""Word hashes agree with words found by a regular expression."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from copiste.llm import words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbÉz \n\t\x0b,\x00", max_size=40)), max_size=8)


def expected(text: str | None) -> list[str]:
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))


@settings(deadline=None, max_examples=200)
@given(TEXTS, st.integers(1, 30))
def test_words_and_shingles_of_any_text(texts, segment):
    before = words.SEGMENT_BYTES
    words.SEGMENT_BYTES = segment
    try:
        data, offsets = words.text_bytes(pa.array(texts, pa.string()))
        found = words.find_words(data, offsets)
    finally:
        words.SEGMENT_BYTES = before
    names: dict[int, str] = {}
    for i, text in enumerate(texts):
        hashes = found.hashes[found.bounds[i] : found.bounds[i + 1]].tolist()
        want = expected(text)
        assert len(hashes) == len(want)
        for h, w in zip(hashes, want):
            assert names.setdefault(h, w) == w
    assert len(set(names.values())) == len(names)
    got, bounds = words.shingles(found, 3)
    seen: dict[int, tuple] = {}
    for i, text in enumerate(texts):
        w = expected(text)
        want = [tuple(w[k : k + 3]) for k in range(max(len(w) - 2, min(len(w), 1)))]
        mine = got[bounds[i] : bounds[i + 1]].tolist()
        assert len(mine) == len(want)
        for h, s in zip(mine, want):
            assert seen.setdefault(h, s) == s
    assert len(set(seen.values())) == len(seen)


def test_chunks_cover_all_texts_once():
    texts = pa.array(["a" * n for n in (0, 5, 50, 3, 0, 7)])
    rows = [(a, b) for a, b, _, _ in words.chunks(texts, 10)]
    assert rows[0][0] == 0 and rows[-1][1] == 6
    assert all(x[1] == y[0] for x, y in zip(rows, rows[1:]))
    joined = np.concatenate([d for _, _, d, _ in words.chunks(texts, 10)])
    assert len(joined) == 65
