"""Which tokens of one tokenizer stand where those of another do, and which pairs are usual in a corpus.

Both tokenizers cut the same bytes. Where tokens of both end together, a group ends. Most groups are
one token of each, so the ends of both sides mostly agree at a constant shift between their indexes:
a comparison of ever longer stretches at that shift jumps over them. Where it fails, the side that
is behind moves on until both ends meet again, which gives an irregular group and a new shift.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copiste.llm.frequent import most_frequent
from copiste.llm.words import TEXT_BATCHES
from copiste.session import land

CHUNK_CHARS = 1_000_000
# Linked pairs whose counts every task holds, 16 bytes each. Rarer pairs are joined to theirs.
LISTED_PAIRS = 1_000_000
_FIRST_PROBE = 16

# How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself where it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers of this Python worker, and the bytes that their tokens stand for."""

    _loaded: dict[tuple[str, str], Tokenizers] = {}

    def __init__(self, byte_bpe: str, piece_model: str):
        import sentencepiece
        import tiktoken

        with open(byte_bpe, encoding="utf-8") as f:
            held = json.load(f)
        added = {t["content"] for t in held["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in added}
        merged = [held["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in held["model"]["merges"]]
        if merged != sorted(merged):  # the encoder takes the id of a token as the rank of its merge
            raise ValueError(f"the ids of {byte_bpe} do not follow its merges")
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = [len(token) for token in ranks]
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.b_size = np.array([len(p) for p in self.b_bytes])

    @classmethod
    def load(cls, byte_bpe: str, piece_model: str) -> Tokenizers:
        if (byte_bpe, piece_model) not in cls._loaded:
            cls._loaded[byte_bpe, piece_model] = cls(byte_bpe, piece_model)
        return cls._loaded[byte_bpe, piece_model]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by both; none for texts that are empty or that the second does not give back."""
        a, b = [], []
        for text, pieces in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            whole = " " + (text or "")
            if not text or b"".join(map(self.b_bytes.__getitem__, pieces)) != whole.encode():
                pieces, whole = [], ""
            a.append(self.a.encode_to_numpy(whole, disallowed_special=()).astype(np.int64))
            b.append(np.array(pieces, np.int64))
        return a, b


def group_sizes(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each side per group, from the byte offsets at which their tokens end; the last ends are equal."""
    a, b = memoryview(ends_a), memoryview(ends_b)
    n_a, n_b, i, j, groups = len(a), len(b), 0, 0, 0
    at, of_a, of_b = [], [], []
    while i < n_a:
        probe = _FIRST_PROBE
        while i < n_a:
            probe = min(probe, n_a - i, n_b - j)
            same = ends_a[i : i + probe] == ends_b[j : j + probe]
            run = int(same.argmin())
            whole = bool(same[run])
            run = probe if whole else run
            i, j, groups = i + run, j + run, groups + run
            if not whole:
                break
            probe *= 2
        if i == n_a:
            break
        first_a, first_b = i, j
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
        at.append(groups)
        of_a.append(i - first_a)
        of_b.append(j - first_b)
        groups += 1
    sizes_a, sizes_b = np.ones(groups, np.int64), np.ones(groups, np.int64)
    sizes_a[at], sizes_b[at] = of_a, of_b
    return sizes_a, sizes_b


def _digits(ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ASCII text of the ids, each followed by its mark, and the length of each with its mark."""
    width = len(str(ids.max(initial=0)))
    powers = 10 ** np.arange(width - 1, -1, -1)
    text = np.concatenate([(ids[:, None] // powers % 10 + 48).astype(np.uint8), marks[:, None]], axis=1)
    length = np.searchsorted(10 ** np.arange(1, width), ids, side="right") + 2
    return text[np.arange(width + 1) > width - length[:, None]], length


def _group_texts(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Groups as 'a1,a2|b1;a3|b2,b3'; those of text i are at bounds[i]:bounds[i + 1]."""
    last_a, last_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    place_a = np.arange(len(a)) + np.repeat(last_b - sizes_b, sizes_a)
    place_b = np.arange(len(b)) + np.repeat(last_a, sizes_b)
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    marks[place_a[last_a - 1]], marks[place_b[last_b - 1]] = ord("|"), ord(";")
    text, length = _digits(ids, marks)
    ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], last_a + last_b])[bounds]]
    held = memoryview(text.tobytes())
    return pa.array([bytes(held[x : max(x, y - 1)]) for x, y in zip(ends[:-1], ends[1:])], pa.binary()).cast(pa.string())


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= CHUNK_CHARS or i == len(texts) - 1:
            yield first, held
            first, size, held = i + 1, 0, []


def align_tokens(
    documents: DataFrame, byte_bpe: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row: id, n_a, n_b, n_groups, groups, links and times.

    ``byte_bpe`` is the file of a byte-level BPE tokenizer (a) and ``piece_model`` that of a
    sentencepiece model (b) which puts a space before a text; a gets the same space. ``groups``
    is written 'a1,a2|b1;a3|b2,b3' with decimal ids. Where a group ends, its last tokens are
    linked: ``links`` holds each such pair once, as a * (vocabulary size of b) + b, and ``times``
    how often it occurs in the text. Marks of special tokens are plain text. Null and empty texts,
    and texts that b does not give back byte by byte, have no tokens. Rows may repeat, and other
    columns are ignored. A task holds about 30 times the bytes of its longest text. Both files must
    be at these paths on every executor.
    """
    counts = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups")]
    links = [T.StructField("links", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))]
    schema = T.StructType([documents.schema[id_col], *counts, T.StructField("groups", T.StringType()), *links])
    names = schema.names

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers.load(byte_bpe, piece_model)
        pairs = len(both.a_size) * len(both.b_size)
        for batch in batches:
            for first, texts in _chunks(batch.column(1)):
                by_a, by_b = both.encode(texts)
                n_a, n_b = np.array([len(x) for x in by_a]), np.array([len(x) for x in by_b])
                a, b = np.concatenate(by_a), np.concatenate(by_b)
                sizes_a, sizes_b = group_sizes(np.cumsum(both.a_size[a]), np.cumsum(both.b_size[b]))
                last_a, last_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
                bounds = np.searchsorted(last_a, np.concatenate([[0], np.cumsum(n_a)]), side="right")
                text = np.repeat(np.arange(len(texts)), np.diff(bounds))
                linked = text * pairs + a[last_a - 1] * len(both.b_size) + b[last_b - 1]
                linked, times = np.unique(linked, return_counts=True)
                held = np.searchsorted(linked, np.arange(len(texts) + 1) * pairs)
                columns = [
                    batch.column(0).slice(first, len(texts)),
                    *[pa.array(n, pa.int64()) for n in (n_a, n_b, np.diff(bounds))],
                    _group_texts(a, b, sizes_a, sizes_b, bounds),
                    _lists(linked % pairs, held),
                    _lists(times.astype(np.int64), held),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return documents.select(id_col, text_col).mapInArrow(align, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(key, n): how often each linked pair occurs in all texts."""
    each = aligned.select(F.explode_outer(F.arrays_zip("links", "times")).alias("link")).filter("link IS NOT NULL")
    return each.groupBy(F.col("link.links").alias("key")).agg(F.sum("link.times").alias("n"))


def usual_links(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """The rows of ``align_tokens`` with how usual their links are, in place of links and times.

    Adds n_links, n_best (links whose pair is the most frequent of its b token in all texts, or one
    of them) and count_sum (the counts of all links' pairs). ``n_pieces`` is the vocabulary size of b.
    ``aligned`` is read several times, so it should be a written table.
    """
    spark = aligned.sparkSession
    counts = land(link_counts(aligned), "link-counts")
    most = counts.groupBy((F.col("key") % n_pieces).cast("int").alias("b")).agg(F.max("n").alias("most"))
    best = np.zeros(n_pieces, np.int64)
    for b, n in most.collect():  # one row per token of the vocabulary at most
        best[b] = n
    listed = most_frequent(counts, LISTED_PAIRS)
    known = spark.sparkContext.broadcast((listed["key"].to_numpy(np.int64), listed["n"].to_numpy(np.int64), best))
    kept = [c for c in aligned.columns if c not in ("links", "times", "n_links", "n_best", "count_sum")]
    sums = [T.StructField(c, T.LongType()) for c in ("n_links", "n_best", "count_sum")]
    row = T.StructField("row", T.LongType())
    schema = T.StructType([*[aligned.schema[c] for c in kept], row, *sums, aligned.schema["links"], aligned.schema["times"]])
    names = schema.names

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = known.value
        for batch in batches:
            links, times = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("links", "times"))
            sizes = batch["links"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(keys, links), max(len(keys) - 1, 0))
            found = keys[at] == links if len(keys) else np.zeros(len(links), bool)
            counted = np.where(found, n[at], 0) if len(keys) else np.zeros(len(links), np.int64)
            is_best = found & (counted == best[links % n_pieces])

            def per_text(values: np.ndarray) -> pa.Array:
                ends = np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(sizes)])]
                return pa.array(np.diff(ends), pa.int64())

            rest = np.concatenate([[0], np.cumsum(np.bincount(text[~found], minlength=len(sizes)))])
            columns = [batch[c] for c in [*kept, "row"]]
            columns += [per_text(times), per_text(times * is_best), per_text(times * counted)]
            yield pa.RecordBatch.from_arrays([*columns, _lists(links[~found], rest), _lists(times[~found], rest)], names=names)

    rows = aligned.withColumn("row", F.monotonically_increasing_id()).select(*kept, "row", "links", "times")
    rows = land(rows.mapInArrow(count, schema), "usual-links", TEXT_BATCHES)
    rare = rows.filter(F.size("links") > 0).select("row", F.explode_outer(F.arrays_zip("links", "times")).alias("link"))
    rare = rare.select("row", F.col("link.links").alias("key"), F.col("link.times").alias("times")).join(counts, "key")
    rare = rare.withColumn("b", (F.col("key") % n_pieces).cast("int")).join(F.broadcast(most), "b")
    more = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("n") * F.col("times")).alias("more_sum"),
    )

    def total(c: str, more: str) -> Column:
        return (F.col(c) + F.coalesce(more, F.lit(0))).alias(c)

    return rows.join(more, "row", "left").select(*kept, "n_links", total("n_best", "more_best"), total("count_sum", "more_sum"))
