"""Token ids of documents, cut into pieces that fit a training sequence.

The tokenizer drops white space, so the ids of a text are those of its words one after the
other. Each distinct word is encoded once and remembered by its 64-bit hash; the ids of a
text are then gathered from that memory in numpy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from copiste.llm.words import chunks, find_words

REMEMBERED_WORDS = 400_000
END_ID = 1

# Marks that the tokenizer never joins to a letter or digit before them. Taken off such words,
# they leave far fewer distinct words to encode. Special tokens hold none of them.
_MARKS = b".,;:!?*$%&#"
_JOINED = 1000

# Numbers about words take some twenty times the bytes of their text, so little text is encoded at once.
_TEXT_AT_ONCE = 1 << 20


class WordEncoder:
    """Ids of words by a tokenizer file whose pre-tokenizer never joins text across white space."""

    _loaded: dict[str, WordEncoder] = {}

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.forget()

    @classmethod
    def load(cls, path: str, end_id: int) -> WordEncoder:
        """The encoder of this Python worker. The tokenizer stays from task to task, its words do not."""
        key = f"{path}:{end_id}"
        if key not in cls._loaded:
            cls._loaded[key] = cls(path, end_id)
        return cls._loaded[key]

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.array([self.end_id], dtype=np.uint32)  # entry 0 ends a document
        self.first, self.count = np.zeros(1, np.int64), np.ones(1, np.int64)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter((i for ids in encoded for i in ids), np.uint32, int(count.sum())), count

    def _encode_letters(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number per text, for texts of letters only, by encoding many as one text."""
        joined = [" ".join(texts[i : i + _JOINED]) for i in range(0, len(texts), _JOINED)]
        ids, _ = self._encode_each(joined)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(texts):  # lower-casing made something other than letters of a text
            return self._encode_each(texts)
        return ids, np.diff(ends, prepend=0)

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        for letters, encode in ((True, self._encode_letters), (False, self._encode_each)):
            at = [i for i, text in enumerate(texts) if text.isalpha() == letters]
            if not at:
                continue
            flat, count = encode([texts[i] for i in at])
            self.known.update(zip([hashes[i] for i in at], range(len(self.first), len(self.first) + len(at))))
            self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
            self.count = np.concatenate([self.count, count])
            self.ids = np.concatenate([self.ids, flat])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by the end id, and their bounds by text."""
        words = find_words(data, offsets, _MARKS)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        distinct, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [i for i, h in enumerate(keys) if h not in self.known]
        if new:
            raw = data.tobytes()
            spans = zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist())
            self._learn([keys[i] for i in new], [raw[s:e].decode("utf-8", "replace") for s, e in spans])
        entry = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[inverse]
        entry = np.insert(entry, words.bounds[1:], 0)
        count = self.count[entry]
        ends = np.cumsum(count)
        where = np.repeat(self.first[entry] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)
        bounds = np.concatenate([[0], ends])[words.bounds + np.arange(len(words.bounds))]
        return self.ids[where], bounds

    def encode_column(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first text, ids, bounds) of one run of texts after the other, so that memory does not grow with the column."""
        for first, _, data, offsets in chunks(texts, _TEXT_AT_ONCE):
            yield first, *self.encode(data, offsets)


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 4096,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of at most ``max_tokens`` ids: id, piece, start, length, ids.

    A document is the ids of its text, without special tokens, and then ``end_id``; null and
    empty texts are the end id alone. Only longer documents are cut, and only their last
    piece is shorter. ``start`` counts the document's ids before the piece, and ``ids`` holds
    little-endian unsigned 32-bit numbers. ``tokenizer_path`` must exist on every executor.
    """
    id_type = documents.schema[id_col]
    schema = T.StructType(
        [
            T.StructField(id_col, id_type.dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.load(tokenizer_path, end_id)
        for batch in batches:
            for first, ids, bounds in encoder.encode_column(batch.column(1)):
                sizes = np.diff(bounds)
                pieces = -(-sizes // max_tokens)
                text = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * max_tokens
                length = np.minimum(sizes[text] - start, max_tokens)
                edges = (np.concatenate([[0], np.cumsum(length)]) * 4).astype(np.int32)
                held = pa.BinaryArray.from_buffers(
                    pa.binary(), len(text), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text + first)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start.astype(np.int64)),
                        pa.array(length.astype(np.int64)),
                        held,
                    ],
                    names=schema.names,
                )
        encoder.forget()

    return documents.select(id_col, text_col).mapInArrow(cut, schema)
