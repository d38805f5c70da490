"""Aligned tokens against a plain walk over both tokenizers' own results."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from copiste.llm import alignment, queries
from samples import odd_documents, prose

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts: list) -> list[tuple]:
    """n_a, n_b, n_groups, n_links, n_best, count_sum and groups of every text."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a_tokens = Tokenizer.from_file(FILES[0])
    a_tokens.encode_special_tokens = True
    b_tokens = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = {c: b for c, b in alignment._byte_letters().items()}
    assert ByteLevel().decode(["".join(letters)[:94]]) == bytes(range(0x21, 0x7F)).decode()
    out, links = [], []
    for text in texts:
        a = a_tokens.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_tokens.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a_tokens.id_to_token(i)) for i in a]
        pieces = [b_tokens.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a = b = a_bytes = b_bytes = []
        ends_a, ends_b = (np.cumsum([len(x) for x in side], dtype=int).tolist() for side in (a_bytes, b_bytes))
        groups, i, j, linked = [], 0, 0, []
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            linked.append((a[x - 1], b[y - 1]))
            i, j = x, y
        links.append(linked)
        out.append((len(a), len(b), len(groups), len(linked), ";".join(groups)))
    counts = Counter(pair for linked in links for pair in linked)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    scores = [(sum(counts[p] == best[p[1]] for p in linked), sum(counts[p] for p in linked)) for linked in links]
    return [(*o[:4], *s, o[4]) for o, s in zip(out, scores)]


TEXTS = [r[1] for r in odd_documents() if len(r[1] or "") < 10_000] + [
    "<|endoftext|> and </s> <s>", " leading  and   trailing \t ", "▁ is a piece's own mark", "日本語のテキスト, ﬁ é é 🙂🙂", "0123 45.678\r\n\r\n",
    "don't we'll I'm", "a" * 3000, prose(5, 800), "x y z",
]


def test_equals_a_plain_walk(spark, monkeypatch):
    rows = spark.createDataFrame([(i, t, "n") for i, t in enumerate(TEXTS)], "doc_id int, text string, links string")
    expected = plain(TEXTS)
    assert sum(e[0] == 0 for e in expected) == sum(not t or "▁" in t for t in TEXTS)
    aligned = alignment.align_tokens(rows, *FILES).persist()
    n_pieces = len(alignment.Tokenizers.load(*FILES).b_size)
    for listed in (1_000_000, 40, 0):
        monkeypatch.setattr(alignment, "LISTED_PAIRS", listed)
        got = alignment.usual_links(aligned, n_pieces).collect()
        columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
        assert {r.doc_id: tuple(r[c] for c in columns) for r in got} == dict(enumerate(expected))
    aligned.unpersist()
    assert alignment.usual_links(alignment.align_tokens(rows.limit(0), *FILES), n_pieces).count() == 0


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 4), max_size=200), st.lists(st.integers(1, 4), max_size=200))
def test_groups_end_where_both_sides_do(a, b):
    short = abs(sum(a) - sum(b))
    (a if sum(a) < sum(b) else b).extend([1] * short)
    ends = [np.cumsum(x, dtype=np.int64) for x in (a, b)]
    sizes = alignment.group_sizes(*ends)
    common = sorted(set(ends[0].tolist()) & set(ends[1].tolist()))
    for end, size in zip(ends, sizes):
        assert end[np.cumsum(size) - 1].tolist() == common if len(end) else not common


def test_query_columns(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    got = {r.doc_id: r for r in queries.aligned_tokenizers(spark, sf0001).collect()}
    assert len(got) == len(documents)
    for r, expected in zip(documents, plain([r.text for r in documents])):
        digest = sha256(expected[6].encode()).hexdigest() if expected[6] else ""
        assert tuple(got[r.doc_id])[1:] == (*expected[:6], digest)
