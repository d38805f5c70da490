"""Hashed features of successive words, as many as the training text repeats.

A pair of words seen at least ``SEEN`` times raises the probability of its second word after its
first; what all pairs of a first word take is scaled away from every other word after it. With
n the count of the pair, t that of the first word, and k the sum of n - DISCOUNT over its pairs:

    P(word | before) = (1 - k / t) * model(word) + (n - DISCOUNT) / t

Both parts are factors on the model's probability, so a text needs one sum of logarithms. The
features stay a table. The most frequent ones are sent to every task. For the others, tasks know
from a bitmap of fixed size which are surely absent, and look up the rest by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copiste.llm.frequent import frequent_rows
from copiste.session import FREE_SHUFFLES, land

SEEN, DISCOUNT = 2, 1.0
SENT_FEATURES = 1_000_000
SENT_WORDS = 300_000
SLOT_BITS = 21  # the bitmap has 2**21 slots of 64 bits
_HALF = 32
_ANY = 1  # stands for the second word in the key of a first word's own feature


def pair_keys(tokens: np.ndarray, bounds: np.ndarray, end: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Keys of (word before, word) and of the word before alone, for each token; ``end`` stands before a text."""
    before = np.concatenate([[end], tokens[:-1]]).astype(np.uint64)
    before[bounds[:-1]] = end
    before = before >> np.uint64(_HALF) << np.uint64(_HALF)
    return (before | tokens >> np.uint64(_HALF)).view(np.int64), (before | np.uint64(_ANY)).view(np.int64)


def count_pairs(token_chunks: Iterator[tuple[np.ndarray, np.ndarray]], end: np.uint64) -> Iterator[pa.RecordBatch]:
    """(key, n) of the pairs in each chunk of tokens."""
    for tokens, bounds in token_chunks:
        found, n = np.unique(pair_keys(tokens, bounds, end)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["key", "n"])


def pair_features(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Features (key, n, value) from counted pairs and words (key, n).

    A feature multiplies a probability p by 1 + value / p. For a pair, p is the model's
    probability of the word divided by the word's smoothed count; for a word before, p is 1.
    """
    repeated = land(pairs.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= SEEN), "word-pairs", FREE_SHUFFLES)
    before, word = F.shiftrightunsigned("key", _HALF), F.col("key").bitwiseAND((1 << _HALF) - 1)
    totals = words.groupBy(before.alias("half")).agg(F.sum("n").alias("n"))
    taken = repeated.groupBy(before.alias("half")).agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))
    halves = land(totals.join(taken, "half", "left"), "paired-words", FREE_SHUFFLES)

    def with_counts(pairs: DataFrame, halves: DataFrame, how: str) -> DataFrame:
        first = halves.select(F.col("half").alias("before"), (F.col("n") - F.col("taken")).alias("left_over"))
        second = halves.select(F.col("half").alias("word"), (F.col("n") + 0.5).alias("smoothed"))
        return pairs.join(first, before == F.col("before"), how).join(second, word == F.col("word"), how)

    # Frequent words have most of the pairs; their counts go to the pairs, not the pairs to them.
    counted = with_counts(repeated, F.broadcast(frequent_rows(halves, SENT_WORDS)), "left")
    rest = counted.filter("left_over IS NULL OR smoothed IS NULL").select("key", "n")
    counted = counted.filter("left_over IS NOT NULL AND smoothed IS NOT NULL")
    counted = counted.unionByName(with_counts(rest, halves, "inner"))
    value = (F.col("n") - DISCOUNT) / F.col("left_over") / F.col("smoothed")
    own_key = F.shiftleft("half", _HALF).bitwiseOR(F.lit(_ANY))
    firsts = halves.filter("taken > 0").select(own_key.alias("key"), "n", (-F.col("taken") / F.col("n")).alias("value"))
    return land(counted.select("key", "n", value.alias("value")).unionAll(firsts), "pair-features", FREE_SHUFFLES)


def _folded(key: Column) -> Column:
    return key.bitwiseXOR(F.shiftrightunsigned(key, 29))


@dataclass
class SentFeatures:
    """The most frequent features, and a bitmap of all."""

    keys: np.ndarray  # sorted
    values: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def of(cls, features: DataFrame) -> SentFeatures:
        sent = frequent_rows(features, SENT_FEATURES).select("key", "value").toArrow().sort_by("key")
        slot = _folded(F.col("key")).bitwiseAND((1 << SLOT_BITS) - 1).cast("int")
        place = F.shiftrightunsigned(_folded(F.col("key")), SLOT_BITS).bitwiseAND(63).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
        filled = features.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
        bitmap = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        bitmap[filled["slot"].to_numpy()] = filled["bits"].to_numpy()
        return cls(sent["key"].to_numpy(), sent["value"].to_numpy(), bitmap.view(np.uint64))

    def apply(self, keys: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 of each key's factor on ``p``, whether the key must be looked up in the table instead)."""
        distinct, inverse = np.unique(keys, return_inverse=True)
        value, known = np.zeros(len(distinct)), np.zeros(len(distinct), dtype=bool)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
            known = self.keys[at] == distinct
            value[known] = self.values[at[known]]
        folded = distinct.view(np.uint64)
        folded = folded ^ (folded >> np.uint64(29))
        slot, place = folded & np.uint64((1 << SLOT_BITS) - 1), (folded >> np.uint64(SLOT_BITS)) & np.uint64(63)
        unsure = ~known & (self.bitmap[slot.astype(np.int64)] >> place & np.uint64(1)).astype(bool)
        return np.log10(1 + value[inverse] / p), unsure[inverse]
