"""Encoding holds little about the texts at once, however many come in one batch."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa
import pytest

from copiste.llm.tokens import END_ID, WordEncoder
from samples import prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer files")
def test_memory_does_not_grow_with_the_batch():
    encoder = WordEncoder(TOKENIZER, END_ID)
    texts = pa.array([prose(i, 20_000) for i in range(10)] * 10)
    tracemalloc.start()
    try:
        ended = sum(len(bounds) - 1 for _, _, bounds in encoder.encode_column(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ended == len(texts)
    assert peak < 6 * texts.nbytes
