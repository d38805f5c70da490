"""Features of word pairs: the stated formula, and the same scores by list and by join."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from copiste.llm import language_model, word_pairs

END = np.uint64(63)


def made_up_texts(seed: int, n: int) -> list[tuple[int, str]]:
    """Texts in which each word has a few usual successors."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        word, text = int(rng.integers(300)), []
        for _ in range(60):
            text.append(f"w{word}")
            word = (word * 7 + int(rng.integers(4))) % 300 if rng.random() < 0.8 else int(rng.integers(300))
        rows.append((i, " ".join(text)))
    return rows


def test_pairs_share_the_probability_as_stated(spark):
    rng = np.random.default_rng(1)
    words = np.append(rng.integers(0, 2**63, 20).astype(np.uint64), END)
    texts = [np.append(rng.choice(words[:-1], 30), END) for _ in range(40)]
    n, after = Counter(), Counter()
    for text in texts:
        for before, word in zip([END, *text[:-1]], text):
            n[before, word] += 1
            after[before] += 1
    tokens, bounds = np.concatenate(texts), np.arange(0, 31 * 40 + 1, 31)
    keys = word_pairs.pair_keys(tokens, bounds, END)[0]
    counted = [Counter(keys.tolist()), Counter(tokens.view(np.int64).tolist())]
    tables = [spark.createDataFrame(list(c.items()), "key bigint, n bigint") for c in counted]
    sent = word_pairs.SentFeatures.of(word_pairs.pair_features(*tables))
    model = rng.dirichlet(np.ones(len(words)))
    smoothed = np.array([counted[1][int(w)] for w in words.view(np.int64)]) + 0.5
    for before in words:
        follow = np.column_stack([np.full(len(words), before), words]).reshape(-1)
        pair, own = (k[1::2] for k in word_pairs.pair_keys(follow, np.arange(0, len(follow) + 1, 2), END))
        factors = sent.apply(pair, model / smoothed)[0] + sent.apply(own, np.ones(len(words)))[0]
        taken = np.array([max(n[before, w] - 1, 0) for w in words]) / after[before]
        assert np.allclose(model * 10**factors, (1 - taken.sum()) * model + taken)
        assert (model * 10**factors).sum() == pytest.approx(1)


def test_scores_do_not_depend_on_which_features_are_sent(spark, monkeypatch):
    docs = spark.createDataFrame([*made_up_texts(2, 60), (900, None), (901, "new"), (902, "w1 new w2")], "doc_id bigint, text string")
    score = lambda: language_model.score_texts(docs, F.col("doc_id") % 5 == 1).toPandas().set_index("doc_id").sort_index()
    listed = score()
    monkeypatch.setattr(word_pairs, "SENT_FEATURES", 0)
    monkeypatch.setattr(word_pairs, "SENT_WORDS", 100)
    looked_up = score()
    assert np.allclose(listed["score"], looked_up["score"])
    assert listed.drop(columns="score").equals(looked_up.drop(columns="score"))


def test_more_training_text_gives_better_scores(spark):
    held_out = [(10_000 + i, text) for i, text in made_up_texts(3, 40)]
    means = []
    for n in (40, 800):
        docs = spark.createDataFrame(made_up_texts(4, n) + held_out, "doc_id bigint, text string")
        got = language_model.score_texts(docs, F.col("doc_id") >= 10_000).filter("held_out")
        means.append(got.agg(F.sum("score") / F.sum("n_tokens")).first()[0])
    assert means[1] > means[0] + 0.1


def shuffle_bytes(spark) -> dict[str, int]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
    sizes = {}
    while files.hasNext():
        file = files.next()
        if file.getName().startswith("shuffle_"):
            sizes[file.getName()] = file.length()
    return sizes


def test_counted_pairs_leave_no_shuffle_files(spark):
    keys = F.pmod(F.xxhash64("id"), F.lit(5000))
    pairs = spark.range(20_000).select(F.shiftleft(keys, 32).bitwiseOR(keys).alias("key"), F.lit(1).cast("long").alias("n"))
    words = spark.range(5000).select(F.shiftleft("id", 32).alias("key"), F.lit(99).cast("long").alias("n"))
    before = shuffle_bytes(spark)
    assert word_pairs.pair_features(pairs, words).count() > 0
    until, most = time.monotonic() + 20, 10_000  # histograms of counts may stay a while; the pairs take far more
    while (left := sum(n for name, n in shuffle_bytes(spark).items() if name not in before)) > most and time.monotonic() < until:
        time.sleep(0.2)
    assert left <= most
