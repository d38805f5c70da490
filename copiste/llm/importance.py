"""Quality filter by importance resampling.

Two generative models of hashed byte n-grams are counted: one over documents labelled good
(the target), one over the whole corpus (the raw text). A word that repeats the one before it
counts as an n-gram of its own kind. A document's mean is the log ratio of its probability
under both models, per n-gram.

A few insults hardly move the mean of a long text. Whole words are therefore also counted, by
the labelled documents that hold them, and a document is as bad as its worst stretch of
words that good documents avoid. Its weight is the smaller of what the mean and the worst
stretch leave above their cuts. Documents are then drawn without replacement in proportion to
their weights, by Gumbel top-k: a Gumbel-distributed number is added to each log weight, and
the k largest sums stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copiste.llm.words import TEXT_BATCHES, Words, chunks, find_words
from copiste.session import land

N_BYTES = 4
BUCKET_BITS = 16
N_BUCKETS = 1 << BUCKET_BITS
REPEATED, NOTHING = N_BUCKETS, N_BUCKETS + 1  # further buckets
WORD_BITS = 18
N_WORDS = 1 << WORD_BITS
STRETCH_WORDS = 64
PRIOR_DOCUMENTS = 3  # with an average share of good ones, added to the documents that hold a word
WEAK_RATIO = -0.5  # words nearer to 0 say nothing against a text
MAX_LABELLED = 50_000
SHARPNESS = 400.0
# Bad documents kept that are as harmful as one good document lost, by mean and by worst stretch.
MEAN_GOOD_COST, WORST_GOOD_COST = 20, 5


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """Bucket of the n-gram that ends at each byte; ``NOTHING`` where a text has none yet."""
    grams = np.zeros(len(data), dtype=np.uint32)
    for k in range(N_BYTES):
        grams[N_BYTES - 1 :] = (grams[N_BYTES - 1 :] << np.uint32(8)) | data[k : len(data) - N_BYTES + 1 + k]
    grams *= np.uint32(0x9E3779B1)
    buckets = (grams >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
    for k in range(N_BYTES - 1):
        early = offsets[:-1] + k
        buckets[early[early < offsets[1:]]] = NOTHING
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    again = again[~np.isin(again, words.bounds)]
    buckets[words.ends[again] - 1] = REPEATED
    return buckets


def word_buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def worst_stretches(ratios: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Least sum of the ratios below ``WEAK_RATIO`` of ``STRETCH_WORDS`` successive words of each text, per word."""
    sums = np.concatenate([[0.0], np.cumsum(np.where(ratios < WEAK_RATIO, ratios, 0))])
    sizes = np.diff(bounds)
    first = np.arange(len(ratios))
    stretches = sums[np.minimum(first + STRETCH_WORDS, np.repeat(bounds[1:], sizes))] - sums[first]
    worst = np.zeros(len(sizes))
    full = np.flatnonzero(sizes)
    if len(full):
        worst[full] = np.minimum.reduceat(stretches, bounds[:-1][full]) / STRETCH_WORDS
    return worst


def _count_models(documents: DataFrame, id_col: str, text_col: str, labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts of n-grams, and of the labelled documents that hold each word.

    Row 0 of both covers the good documents. Row 1 covers all documents for n-grams and all
    labelled ones for words, whose last column counts the documents themselves.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((2, N_BUCKETS + 2), dtype=np.int64)
        holders = np.zeros((2, N_WORDS + 1), dtype=np.int64)
        for batch in batches:
            target = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            known = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            for first, end, data, offsets in chunks(batch.column(0)):
                words = find_words(data, offsets)
                buckets = ngram_buckets(data, offsets, words)
                grams[1] += np.bincount(buckets, minlength=N_BUCKETS + 2)
                grams[0] += np.bincount(buckets[np.repeat(target[first:end], np.diff(offsets))], minlength=N_BUCKETS + 2)
                buckets = word_buckets(words)
                for i in np.flatnonzero(known[first:end]).tolist():
                    held = np.append(np.unique(buckets[words.bounds[i] : words.bounds[i + 1]]), N_WORDS)
                    holders[1, held] += 1
                    holders[0, held] += target[first + i]
        counts = np.concatenate([grams[:, :NOTHING], holders], axis=1)
        full = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(full), *(pa.array(c[full]) for c in counts)], ["bucket", "target", "raw"])

    marked = documents.select(id_col, text_col).join(F.broadcast(labelled), id_col, "left").select(text_col, "good")
    counted = marked.mapInArrow(count, "bucket long, target long, raw long")
    counted = counted.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
    total = land(counted, "ngram-counts", TEXT_BATCHES).toPandas()
    counts = np.zeros((2, NOTHING + N_WORDS + 1))
    counts[:, total["bucket"]] = total[["target", "raw"]].to_numpy().T
    return counts[:, :NOTHING], counts[:, NOTHING:]


def _word_ratios(holders: np.ndarray) -> np.ndarray:
    """Log ratio of the share of good documents among those that hold a word to their share among all."""
    good, labelled = holders[:, -1]
    if not good:
        return np.zeros(N_WORDS)
    share = good / labelled
    return np.log((holders[0, :-1] + PRIOR_DOCUMENTS * share) / (holders[1, :-1] + PRIOR_DOCUMENTS) / share)


def _weights(documents: DataFrame, ratios: np.ndarray, word_ratios: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """(id, mean, worst): log ratios of the document's n-grams and of its worst stretch; 0 if it has none."""
    shared = documents.sparkSession.sparkContext.broadcast((ratios, word_ratios))
    schema = T.StructType([documents.schema[id_col], *(T.StructField(c, T.DoubleType()) for c in ("mean", "worst"))])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, word_ratios = shared.value
        for batch in batches:
            mean, worst = np.zeros((2, batch.num_rows))
            for first, end, data, offsets in chunks(batch.column(1)):
                words = find_words(data, offsets)
                sums = np.concatenate([[0.0], np.cumsum(ratios[ngram_buckets(data, offsets, words)])])[offsets]
                mean[first:end] = np.diff(sums) / np.maximum(np.diff(offsets) - N_BYTES + 1, 1)
                worst[first:end] = worst_stretches(word_ratios[word_buckets(words)], words.bounds)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(mean), pa.array(worst)], names=schema.names)

    return documents.select(id_col, text_col).mapInArrow(weigh, schema)


def _cut(values: np.ndarray, is_good: np.ndarray, good_cost: int) -> float:
    """Value that parts the good labelled documents from the bad ones at the least cost.

    It lies midway between the nearest documents on both sides, and below all values if no
    bad document is worth a cut.
    """
    good, bad = np.sort(values[is_good]), np.sort(values[~is_good])
    if not len(good):
        return float("-inf")
    cuts = np.concatenate([good, bad])
    cost = good_cost * np.searchsorted(good, cuts) + len(bad) - np.searchsorted(bad, cuts)
    least = cuts[cost == cost.min()].min()
    if not len(bad) or bad[0] >= least:
        return float("-inf")
    return float(least + cuts[cuts < least].max()) / 2


def _above(column: str, cut: float) -> Column:
    return F.col(column) - cut if np.isfinite(cut) else F.lit(0.0)


def kth_largest(values: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th largest value of a column of finite doubles, found by counting ever smaller ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0
    while True:
        width = (high - low) / 256
        inside = values.filter(F.col(column).between(low, high))
        if width == 0 or low + width == low:
            return low
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(255)).alias("part")
        counts = dict(inside.select(part).groupBy("part").count().collect())
        if sum(counts.values()) <= few:
            found = sorted((v for (v,) in inside.select(column).collect()), reverse=True)
            return found[k - above - 1]
        for number in sorted(counts, reverse=True):
            if above + counts[number] >= k:
                break
            above += counts[number]
        bounds = inside.filter(part == number).agg(F.min(column), F.max(column)).first()
        low, high = bounds


def _gumbel(seed: int, id_col: str) -> Column:
    """A Gumbel-distributed number that depends on the seed and the id alone."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def resample(
    documents: DataFrame,
    labels: DataFrame,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """The documents that stay: id, log_weight and sampling_key.

    ``labels`` has the id and a boolean ``good``. Of it, at most ``max_labelled`` rows are used,
    chosen by a hash of the id; everything else covers all documents. One half of them trains
    the models. The other half sets the cuts that part good documents from bad ones, first by
    the mean and then, among those it lets through, by the worst stretch. ``log_weight`` is
    what a document has above the nearer cut, and k is the number of all documents where it is
    not negative. ``SHARPNESS`` n-grams count for each document, whatever its length, so that
    long documents have no advantage. Without good labels every document stays. Null and empty
    texts have a mean and a worst stretch of 0. Ids must be unique and not null; labels that
    are null or name no document are ignored.
    """
    labels = labels.select(id_col, "good").filter(F.col("good").isNotNull()).dropDuplicates([id_col])
    sample = land(labels.orderBy(F.xxhash64(id_col), id_col).limit(max_labelled), "labelled")
    trains = F.pmod(F.xxhash64(F.lit("half"), id_col), F.lit(2)) == 0
    (target, raw), holders = _count_models(documents, id_col, text_col, sample.filter(trains))
    ratios = np.log((target + 0.5) / (target.sum() + 0.5 * NOTHING)) - np.log((raw + 0.5) / (raw.sum() + 0.5 * NOTHING))
    if not target.sum():
        ratios[:] = 0
    weighed = _weights(documents, np.append(ratios, 0.0), _word_ratios(holders), id_col, text_col)
    weighed = land(weighed, "weights", TEXT_BATCHES)
    held_out = weighed.join(F.broadcast(sample.filter(~trains)), id_col).select("mean", "worst", "good").toPandas()
    mean, worst, is_good = (held_out[c].to_numpy(t) for c, t in (("mean", float), ("worst", float), ("good", bool)))
    mean_cut = _cut(mean, is_good, MEAN_GOOD_COST)
    passed = mean >= mean_cut
    worst_cut = _cut(worst[passed], is_good[passed], WORST_GOOD_COST)
    weighed = weighed.select(id_col, F.least(_above("mean", mean_cut), _above("worst", worst_cut)).alias("log_weight"))
    weighed = weighed.withColumn("sampling_key", F.col("log_weight") * SHARPNESS + _gumbel(seed, id_col))
    k = weighed.filter("log_weight >= 0").count()
    if k == 0:
        return weighed.limit(0)
    return weighed.filter(F.col("sampling_key") >= kth_largest(weighed, "sampling_key", k))
