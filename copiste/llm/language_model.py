"""Log probabilities of texts under a hashed maximum-entropy model of words.

The next word is predicted in two steps: first its class, then the word within the class. Each
step is a softmax over weights of the active features of the context: the word before (n-gram
feature), the class of the word before that (skip feature), and both classes together. Feature
names are hashed to rows of one weight table of fixed size.

The most frequent words have classes of ``MEMBERS`` words each. All other words fall into
classes by their form (their last two letters), within which they are as likely as their
smoothed counts say. The probabilities of all known words and of one unknown word per form
add up to one. On top of this come features of pairs of successive words, for every pair that
the training text repeats (``word_pairs``), so what the model knows grows with the text.

Training covers every token of the training documents: they are counted by context, and
each gradient step is computed over these counts by Spark tasks and applied to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copiste.llm.frequent import most_frequent
from copiste.llm.word_pairs import SentFeatures, count_pairs, pair_features, pair_keys
from copiste.llm.words import TEXT_BATCHES, chunks, find_words
from copiste.session import FREE_SHUFFLES, conf_override, land

WORD_CLASSES, MEMBERS, FORMS = 16, 64, 48
CLASSES = WORD_CLASSES + FORMS
LISTED = WORD_CLASSES * MEMBERS
SYMBOLS = LISTED + FORMS
ROW_BITS = 14
ROWS = 1 << ROW_BITS
REMEMBERED = 500_000
STEPS = 12
# Pairs looked up by joins are the largest shuffle. They are joined in shares, one after the other, to need less disk.
PAIR_SHARES = 3
_FORM_BITS = np.uint64(63)
_END = np.uint64(63)  # the token that ends a text; no word has this form
_WORD_CELLS = SYMBOLS * CLASSES * CLASSES

_LETTER = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def text_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts, each closed by the end token, and their bounds by text.

    A token is a 64-bit hash of the word whose lowest six bits give the word's form.
    """
    words = find_words(data, offsets)
    last = words.ends - 1
    last = last - (~_LETTER[data[last]] & (last > words.starts)) if len(last) else last
    pair = (data[last].astype(np.uint64) | 32) * np.uint64(31)
    pair += np.where(last > words.starts, data[np.maximum(last - 1, 0)] | 32, 0).astype(np.uint64)
    form = (pair * np.uint64(2654435761) >> np.uint64(7)) % np.uint64(FORMS)
    tokens = np.insert((words.hashes & ~_FORM_BITS) | form, words.bounds[1:], _END)
    return tokens, words.bounds + np.arange(len(words.bounds))


@dataclass
class Vocabulary:
    """What is known of words: counts of the frequent ones, totals of all."""

    tokens: np.ndarray  # sorted
    counts: np.ndarray
    symbols: np.ndarray  # place among the listed words, or LISTED + form
    total: int
    distinct: int
    form_totals: np.ndarray  # log10 of the smoothed total of each form

    @classmethod
    def of(cls, counted: DataFrame) -> Vocabulary:
        rows = most_frequent(counted, REMEMBERED)
        tokens = rows["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(tokens)
        tokens, counts = tokens[order], rows["n"].to_numpy(np.int64)[order]
        symbols = LISTED + (tokens & _FORM_BITS).astype(np.int64)
        ranked = np.lexsort((tokens, -counts, tokens != _END))[:LISTED]  # the end token comes first
        symbols[ranked] = np.arange(len(ranked))
        form = F.col("key").bitwiseAND(63)
        totals = counted.groupBy(form.alias("form")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
        n, v = np.zeros(64), np.zeros(64)
        n[totals["form"]], v[totals["form"]] = totals["n"], totals["v"]
        np.subtract.at(n, (tokens[ranked] & _FORM_BITS).astype(np.int64), counts[ranked])
        np.subtract.at(v, (tokens[ranked] & _FORM_BITS).astype(np.int64), 1)
        smoothed = np.log10(n + 0.5 * (v + 1))[:FORMS]
        return cls(tokens, counts, symbols, int(totals["n"].sum()), int(totals["v"].sum()), smoothed)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(symbol, count) of each token; the count is -1 for a word that is not remembered."""
        distinct, inverse = np.unique(tokens, return_inverse=True)
        symbol = LISTED + (distinct & _FORM_BITS).astype(np.int64)
        symbol[distinct == _END] = 0
        count = np.full(len(distinct), -1, dtype=np.int64)
        if len(self.tokens):
            at = np.minimum(np.searchsorted(self.tokens, distinct), len(self.tokens) - 1)
            known = self.tokens[at] == distinct
            symbol[known], count[known] = self.symbols[at[known]], self.counts[at[known]]
        return symbol[inverse], count[inverse]


def class_of(symbol: np.ndarray) -> np.ndarray:
    return np.where(symbol < LISTED, symbol // MEMBERS, symbol - LISTED + WORD_CLASSES)


def contexts(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbol one back, class two back) of each token; before a text stand end tokens."""
    back = np.concatenate([[0], symbols[:-1]])
    skip = np.concatenate([[0, 0], class_of(symbols[:-2])])[: len(symbols)]
    skip[bounds[:-1]] = 0
    return back, skip


def feature_rows(template: int, value: np.ndarray) -> np.ndarray:
    """Row of the weight table for a feature value."""
    h = (value.astype(np.uint64) + np.uint64(template << 24)) * np.uint64(0x9E3779B97F4A7C15)
    return (h >> np.uint64(64 - ROW_BITS)).astype(np.int64)


def _features(symbol: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Weight rows for the class step (by class two back) and the word step (by word class)."""
    skip, own = np.arange(CLASSES), int(class_of(np.array([symbol]))[0])
    word_class = np.arange(WORD_CLASSES)
    class_step = [
        feature_rows(0, np.zeros(CLASSES)),
        feature_rows(1, np.full(CLASSES, symbol)),
        feature_rows(2, skip),
        feature_rows(3, own * CLASSES + skip),
    ]
    word_step = [
        feature_rows(4, word_class),
        feature_rows(5, word_class * SYMBOLS + symbol),
        feature_rows(6, word_class * CLASSES + own),
    ]
    return class_step, word_step


def _log_softmax(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    scores = sum(weights[r] for r in rows)
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _count_contexts(documents: DataFrame, vocabulary) -> DataFrame:
    """One row per symbol before: counts of (class two back, class) and of listed words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(_WORD_CELLS + SYMBOLS * LISTED, dtype=np.int32)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                tokens, bounds = text_tokens(data, offsets)
                symbol, _ = vocabulary.value.look_up(tokens)
                back, skip = contexts(symbol, bounds)
                listed = symbol < LISTED
                for cell in (
                    (back * CLASSES + skip) * CLASSES + class_of(symbol),
                    _WORD_CELLS + back[listed] * LISTED + symbol[listed],
                ):
                    found, n = np.unique(cell, return_counts=True)
                    cells[found] += n.astype(np.int32)
        found = np.flatnonzero(cells)
        for i in range(0, len(found), 100_000):
            part = found[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(cells[part].astype(np.int64))], ["cell", "n"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        cell, n = rows["cell"].to_numpy(), rows["n"].to_numpy()
        of_class = cell < _WORD_CELLS
        classes = np.bincount(cell[of_class] % CLASSES**2, n[of_class], CLASSES**2)
        words = np.bincount((cell[~of_class] - _WORD_CELLS) % LISTED, n[~of_class], LISTED)
        return pd.DataFrame({"symbol": [rows["symbol"].iloc[0]], "classes": [classes.tobytes()], "words": [words.tobytes()]})

    cells = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    symbol = F.when(F.col("cell") < _WORD_CELLS, F.floor(F.col("cell") / CLASSES**2)).otherwise(
        F.floor((F.col("cell") - _WORD_CELLS) / LISTED)
    )
    by_symbol = cells.withColumn("symbol", symbol).groupBy("symbol")
    return by_symbol.applyInPandas(gather, "symbol long, classes binary, words binary").repartition(4, "symbol")


def _feature_sums(counted: DataFrame, weights: np.ndarray | None) -> np.ndarray:
    """Per weight, how often its feature and outcome met: as seen, or as ``weights`` expect."""
    # Half precision is enough for a step, and each executor keeps a copy of every step's weights for a while.
    shared = counted.sparkSession.sparkContext.broadcast(None if weights is None else weights.astype(np.float16))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = None if shared.value is None else shared.value.astype(np.float32)
        sums = np.zeros((ROWS, CLASSES), dtype=np.float64)
        for batch in batches:
            for symbol, classes, words in zip(*(c.to_pylist() for c in batch.columns)):
                steps = (np.frombuffer(classes).reshape(CLASSES, CLASSES), np.frombuffer(words).reshape(WORD_CLASSES, MEMBERS))
                for rows, seen in zip(_features(symbol), steps):
                    if weights is not None:
                        seen = seen.sum(axis=1, keepdims=True) * np.exp(_log_softmax(weights, rows))
                    for r in rows:
                        np.add.at(sums, r, seen)
        used = np.flatnonzero(sums.any(axis=1))
        vectors = [row.tobytes() for row in sums[used].astype(np.float32)]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(vectors, pa.binary())], ["row", "sums"])

    total = np.zeros((ROWS, CLASSES))
    for row, sums in counted.mapInArrow(add_up, "row long, sums binary").toPandas().itertuples(index=False):
        total[row] += np.frombuffer(sums, dtype=np.float32)
    shared.destroy()
    return total


def train(counted: DataFrame, steps: int = STEPS, rate: float = 0.6, prior: float = 3.0) -> np.ndarray:
    """Weights after ``steps`` gradient steps, each scaled by how often a feature is seen."""
    weights = np.zeros((ROWS, CLASSES), dtype=np.float32)
    seen = _feature_sums(counted, None)
    for _ in range(steps):
        expected = _feature_sums(counted, weights)
        weights += (rate * (seen - expected) / (np.maximum(seen, expected) + prior)).astype(np.float32)
    return weights


def probability_tables(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 P(class | symbol before, class two back) and log10 P(listed word | its class, symbol before)."""
    classes = np.empty((SYMBOLS, CLASSES, CLASSES), dtype=np.float32)
    words = np.empty((SYMBOLS, LISTED), dtype=np.float32)
    for symbol in range(SYMBOLS):
        class_step, word_step = _features(symbol)
        classes[symbol] = _log_softmax(weights, class_step) / np.log(10)
        words[symbol] = _log_softmax(weights, word_step).reshape(-1) / np.log(10)
    return classes, words


def score_texts(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the documents for which ``held_out`` is false. Tokens are the words of
    the text (A-Z as a-z) and one end token; null texts are the end token alone. ``n_known``
    counts tokens that the training documents hold, ``train_tokens`` all of theirs.
    ``base_score`` is the log10 probability by smoothed counts of single words, ``score`` that
    of the model. Words are compared by 58-bit hashes and their form. Ids must be unique and
    not null; a null ``held_out`` counts as true.
    """
    held_out = F.coalesce(held_out, F.lit(True))
    documents = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    training = documents.filter(~F.col("held_out"))
    context = documents.sparkSession.sparkContext

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                found, n = np.unique(text_tokens(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    counted = training.select("text").mapInArrow(count_words, "key long, n long")
    counted = land(counted.groupBy("key").agg(F.sum("n").alias("n")), "word-counts", TEXT_BATCHES | FREE_SHUFFLES)
    vocabulary = Vocabulary.of(counted)
    known = context.broadcast(vocabulary)
    weights = context.broadcast(train(land(_count_contexts(training, known), "word-contexts", TEXT_BATCHES | FREE_SHUFFLES)))

    def count_successive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (chunk for batch in batches for chunk in chunks(batch.column(0)))
        return count_pairs((text_tokens(data, offsets) for _, _, data, offsets in texts), _END)

    with conf_override(documents.sparkSession, TEXT_BATCHES | FREE_SHUFFLES):
        features = pair_features(training.select("text").mapInArrow(count_successive, "key long, n long"), counted)
        sent = context.broadcast(SentFeatures.of(features))
    base_total = float(np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))

    fields = [documents.schema["id"], T.StructField("held_out", T.BooleanType())]
    fields += [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known")]
    fields += [T.StructField(c, T.DoubleType()) for c in ("base_score", "score")]
    open_feature = T.StructType([T.StructField("key", T.LongType()), T.StructField("p", T.FloatType())])
    fields += [T.StructField("others", T.ArrayType(T.LongType())), T.StructField("open", T.ArrayType(open_feature))]
    schema = T.StructType(fields)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, (classes, words) = known.value, probability_tables(weights.value)
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column(1)):
                tokens, bounds = text_tokens(data, offsets)
                symbol, count = vocabulary.look_up(tokens)
                back, skip = contexts(symbol, bounds)
                counted = np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.5), 0.0)
                listed = symbol < LISTED
                by_model = classes[back, skip, class_of(symbol)].astype(np.float64)
                by_model[listed] += words[back[listed], symbol[listed]]
                by_model[~listed] += counted[~listed] - vocabulary.form_totals[symbol[~listed] - LISTED]
                # Features of the pair and of the word before, next to each other for each token.
                keys = np.column_stack(pair_keys(tokens, bounds, _END)).reshape(-1)
                p = np.column_stack([10 ** (by_model - counted), np.ones(len(tokens))]).reshape(-1)
                factors, unsure = sent.value.apply(keys, p)
                by_model += factors.reshape(-1, 2).sum(axis=1)
                open_ends = np.concatenate([[0], np.cumsum(unsure)])[2 * bounds].astype(np.int32)
                open_features = pa.StructArray.from_arrays([pa.array(keys[unsure]), pa.array(p[unsure].astype(np.float32))], ["key", "p"])
                others = np.concatenate([[0], np.cumsum(count < 0)])[bounds].astype(np.int32)
                columns = [
                    batch.column(0).slice(first, end - first),
                    batch.column(2).slice(first, end - first),
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), bounds[:-1])),
                    pa.array(np.add.reduceat(counted - base_total, bounds[:-1])),
                    pa.array(np.add.reduceat(by_model, bounds[:-1])),
                    pa.ListArray.from_arrays(pa.array(others), pa.array(tokens[count < 0].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(open_ends), open_features),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    scored = land(documents.select("id", "text", "held_out").mapInArrow(score, schema), "scores", TEXT_BATCHES)
    # Words and pairs too rare to be remembered by every task are looked up by joins.
    smoothed = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rare = scored.select("id", F.explode("others").alias("key")).join(counted, "key", "left")
    rare = rare.select("id", smoothed.alias("word"), F.col("n").isNotNull().cast("long").alias("known"), F.lit(0.0).alias("pair"))
    for share in range(PAIR_SHARES):
        in_share = F.pmod(F.xxhash64("key"), F.lit(PAIR_SHARES)) == share
        pairs = scored.select("id", F.inline("open")).filter(in_share).join(features.filter(in_share), "key")
        pairs = pairs.groupBy("id").agg(F.sum(F.log10(1 + F.col("value") / F.col("p"))).alias("pair"))
        pairs = land(pairs, "pair-sums", FREE_SHUFFLES)
        rare = rare.unionAll(pairs.select("id", F.lit(0.0), F.lit(0).cast("long"), "pair"))
    more = rare.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("word", "known", "pair")])
    word, known_too, pair = (F.coalesce(c, F.lit(0)) for c in ("word", "known", "pair"))
    return scored.join(more, "id", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_known") + known_too).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + word).alias("base_score"),
        (F.col("score") + word + pair).alias("score"),
    )
