"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the words of a text; where its top bits are zero, the text is cut. Cuts
depend on the last few words only, so text inserted before a passage does not move the cuts
inside it. A chunk runs from a cut to the first cut at least ``min_words`` later. Chunks of
equal words have equal digests, and those found in several documents mark repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copiste.llm.words import BASE, BASE_INVERSE, TEXT_BATCHES, chunks, find_words, mix, power_table
from copiste.session import land

MIN_WORDS = 25
CUT_BITS = 2  # a cut every four words on average
WINDOW = 12
_GEAR_WORDS = 4
_WINDOWS_AT_ONCE = 1 << 16


def cuts(hashes: np.ndarray) -> np.ndarray:
    """Words after which the text is cut: the gear hash of the last words has zeros on top.

    Where ``WINDOW`` words in a row have no such place, the text is cut at the smallest hash among
    them, the last one if several are.
    """
    gear = np.zeros(len(hashes), dtype=np.uint64)
    for back in range(_GEAR_WORDS):
        gear[back:] += (hashes[: len(hashes) - back] >> np.uint64(32)) << np.uint64(back)
    spread = mix(gear)
    cut = spread >> np.uint64(64 - CUT_BITS) == 0
    before = np.concatenate([[0], np.cumsum(cut)])
    bare = np.flatnonzero(before[WINDOW:] == before[:-WINDOW])
    backwards = np.arange(WINDOW - 1, -1, -1)
    for first in range(0, len(bare), _WINDOWS_AT_ONCE):
        windows = bare[first : first + _WINDOWS_AT_ONCE]
        cut[windows + backwards[spread[windows[:, None] + backwards].argmin(axis=1)]] = True
    return np.flatnonzero(cut)


def chunk_digests(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, end word, digest) of every chunk of one text."""
    edges = cuts(hashes) + 1
    until = np.searchsorted(edges, edges + min_words)
    first = edges[until < len(edges)]
    end = edges[until[until < len(edges)]]
    # Sums of word hashes times rising powers; the inverse power takes out where the chunk lies.
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * power_table(BASE, len(hashes))[: len(hashes)], out=sums[1:])
    return first, end, mix((sums[end] - sums[first]) * power_table(BASE_INVERSE, len(hashes) + 1)[first])


def _chunks_of(documents: DataFrame, id_col: str, text_col: str, min_words: int, places: bool) -> DataFrame:
    fields = [T.StructField("digest", T.LongType()), T.StructField("id", documents.schema[id_col].dataType)]
    if places:
        fields += [T.StructField(c, T.IntegerType()) for c in ("first_byte", "end_byte")]
    schema = T.StructType(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, data, offsets in chunks(batch.column(1)):
                words = find_words(data, offsets)
                text, first_byte, end_byte, digest = [], [], [], []
                for i in np.flatnonzero(np.diff(words.bounds) >= min_words).tolist():
                    a, b = words.bounds[i], words.bounds[i + 1]
                    first, end, digests = chunk_digests(words.hashes[a:b], min_words)
                    text.append(np.full(len(first), start + i))
                    digest.append(digests)
                    if places:
                        first_byte.append(words.starts[a + first] - offsets[i])
                        end_byte.append(words.ends[a + end - 1] - offsets[i])
                if not text:
                    continue
                columns = [pa.array(np.concatenate(digest).view(np.int64)), batch.column(0).take(pa.array(np.concatenate(text)))]
                if places:
                    columns += [pa.array(np.concatenate(x).astype(np.int32)) for x in (first_byte, end_byte)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.select(id_col, text_col).mapInArrow(cut, schema)


def repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per repeated passage and document: id, first_byte, end_byte, first_id, kept.

    The bytes are places in the document's UTF-8 text. ``first_id`` is the smallest id that
    holds a part of the passage; there the passage is ``kept``. Passages of ``min_words`` words
    or fewer are never reported, and those of ``min_words + 2 * WINDOW + 2`` (51) or more always
    are: they hold a whole chunk wherever they stand. Up to a dozen words at either end of a
    passage may lie outside its row. Null texts hold nothing. Case and the kind of white space do not
    count. Ids must be unique and not null.
    """
    found = _chunks_of(documents, id_col, text_col, min_words, places=False)
    shared = found.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    shared = land(shared.filter("first_id <> last_id").select("digest", "first_id"), "passages-shared", TEXT_BATCHES)
    chunk = _chunks_of(documents, id_col, text_col, min_words, places=True).join(shared, "digest")
    before = Window.partitionBy("id").orderBy("first_byte", "end_byte")
    new = F.coalesce(F.col("first_byte") > F.max("end_byte").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    runs = chunk.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(before))
    return runs.groupBy("id", "run").agg(
        F.min("first_byte").alias("first_byte"), F.max("end_byte").alias("end_byte"), F.min("first_id").alias("first_id")
    ).select(F.col("id").alias(id_col), "first_byte", "end_byte", "first_id", (F.col("id") == F.col("first_id")).alias("kept"))
