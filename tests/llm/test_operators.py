"""Operators on odd documents against plain statements of their rules, and on empty tables."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from copiste.llm import copies, importance, language_model, lines, mixing, neighbours, packing, passages, sharding, similarity, tokens
from samples import FOLD, frame, odd_documents, prose, words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = {r[0]: r[1] for r in odd_documents()}


def found(df, key: str, *columns: str) -> dict:
    rows = df.select(key, *columns).collect()
    out = {r[0]: tuple(r[1:]) for r in rows}
    assert len(out) == len(rows)
    return out


def test_exact_copies(spark):
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert found(copies.exact_copies(frame(spark)), "doc_id", "keep_id", "group_size", "kept") == expected
    left = copies.drop_exact_copies(frame(spark))
    assert {r.doc_id for r in left.collect()} == {min(g) for g in groups.values()} and left.columns == frame(spark).columns


def test_lines_of_two_documents_are_dropped(spark):
    keys = lambda text: [x.strip(" \t\n\x0b\f\r").translate(FOLD) for x in (text or "").split("\n")]
    n = Counter(k for t in TEXTS.values() for k in set(keys(t)) if k)
    expected = {}
    for i, text in TEXTS.items():
        kept = [x for x, k in zip((text or "").split("\n"), keys(text)) if n[k] < 2]
        dropped = len(keys(text)) - len(kept)
        expected[i] = (text if not dropped else "\n".join(kept), len(keys(text)), dropped)
    got = lines.drop_frequent_lines(frame(spark), min_documents=2)
    assert found(got, "doc_id", "text", "n_lines", "n_dropped") == expected


def test_documents_of_very_many_lines(spark):
    # Made-up documents of 100,000 lines, half of which both have.
    rows = [(i, "\n".join(f"{i if n % 2 else 'both'} {n}" for n in range(100_000))) for i in (1, 2)]
    got = lines.drop_frequent_lines(spark.createDataFrame(rows, "doc_id int, text string"), min_documents=2).collect()
    assert {(r.doc_id, r.text) for r in got} == {(i, "\n".join(f"{i} {n}" for n in range(1, 100_000, 2))) for i in (1, 2)}
    assert [(r.n_lines, r.n_dropped) for r in got] == [(100_000, 50_000)] * 2
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_shards_hold_every_row_once_and_are_equally_long(spark, tmp_path):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit(3).alias("slot"))
    written = [sharding.write_shards(docs, f"{tmp_path}/{i}", 7, bucket_bytes=5_000).collect() for i in (0, 1)]
    assert sorted(written[0]) == sorted(written[1])  # the same seed gives the same order
    shards = defaultdict(dict)
    for r in written[0]:
        shards[r.shard][r.slot] = r.doc_id
    assert sorted(x for s in shards.values() for x in s.values()) == list(range(1000))
    assert {len(s) for s in shards.values()} <= {142, 143} and all(set(s) == set(range(len(s))) for s in shards.values())
    order = [shards[s][i] for s in range(7) for i in range(len(shards[s]))]
    assert abs(np.corrcoef(order, range(1000))[0, 1]) < 0.1


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    packed = packing.pack_pieces(tokens.token_pieces(frame(spark), TOKENIZER, 512), 512).toPandas()
    for i, rows in packed.sort_values("piece").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in rows["ids"]]).tolist()
        assert ids == [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 1]
        assert (rows["length"].iloc[:-1] == 512).all() and rows["start"].tolist() == [512 * k for k in range(len(rows))]
    assert set(packed["doc_id"]) == set(TEXTS)
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist() and rows["length"].sum() <= 512


def test_repeated_passages_are_found_and_clean_documents_left_alone(spark):
    passage = prose(100, 60)
    rows = [(i, f"{prose(i, 90 + i)} {passage if i % 4 == 0 else ''}\n{prose(50 + i, 40)}") for i in range(24)]
    rows.append((99, None))
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in got} == {0, 4, 8, 12, 16, 20} and {r.doc_id for r in got if r.kept} == {0}
    texts = dict(rows)
    for r in got:
        part = texts[r.doc_id].encode()[r.first_byte : r.end_byte].decode()
        assert part in passage and len(part.split()) >= 40


def test_resampling_keeps_good_documents_and_rejects_junk(spark):
    junk = lambda i: prose(i, 80).upper().replace(" ", "!! ")
    rows = [(i, junk(i) if i % 5 == 0 else prose(i, 30 + i % 200)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id bigint, text string").withColumn("good", F.lit(1))
    labels = [(i, i % 5 != 0) for i in range(0, 600, 2)] + [(5000, True), (1, None)]
    kept = {r.doc_id for r in importance.resample(docs, spark.createDataFrame(labels, "doc_id bigint, good boolean")).collect()}
    held_out = range(1, 600, 2)
    assert not [i for i in held_out if i % 5 == 0 and i in kept]
    assert sum(i in kept for i in held_out if i % 5) >= 0.98 * sum(1 for i in held_out if i % 5)


def test_resampling_rejects_a_few_insults_in_a_long_text(spark):
    # Made-up insults, three in one place of every fifth text.
    rows = [(i, f"{prose(i, 300)} {'you grobnik mean old snarvel and vile plonker' if i % 5 == 0 else ''} {prose(900 + i, 300)}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 5 != 0) for i in range(0, 600, 2)], "doc_id bigint, good boolean")
    kept = {r.doc_id for r in importance.resample(docs, labels).collect()}
    held_out = range(1, 600, 2)
    assert not [i for i in held_out if i % 5 == 0 and i in kept]
    assert sum(i in kept for i in held_out if i % 5) >= 0.98 * sum(1 for i in held_out if i % 5)


def test_kth_largest_with_ties(spark):
    values = spark.range(5000).select((F.col("id") % 50).cast("double").alias("v"))
    assert [importance.kth_largest(values, "v", k, few=10) for k in (1, 100, 101, 5000)] == [49.0, 49.0, 48.0, 0.0]


def near_copies() -> dict[int, str]:
    """A chain of texts, each changed a little more, a group around one text, and unrelated ones."""
    texts, chain = {}, prose(7, 150).split()
    for i in range(12):
        texts[i] = " ".join(chain)
        chain[i * 9] = f"changed{i}"
    middle = prose(8, 100).split()
    for i in range(40):
        copy = list(middle)
        for k in range(i % 7):
            copy[(i * 13 + k * 17) % 100] = f"other{i}x{k}"
        texts[20 + i] = " ".join(copy)
    texts |= {100 + i: prose(200 + i, 5 + i) for i in range(20)}
    return texts | TEXTS_BY_HIGH_ID


TEXTS_BY_HIGH_ID = {1000 + i: t for i, t in TEXTS.items()}


@pytest.mark.parametrize("width, percent, most_common", [(4, 85, 200_000), (5, 80, 3)])
def test_components_equal_those_of_all_pairs(spark, width, percent, most_common):
    texts = near_copies()
    sets = {}
    for i, text in texts.items():
        w = words(text)
        sets[i] = {tuple(w[k : k + width]) for k in range(max(len(w) - width + 1, min(len(w), 1)))}
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            union = len(sets[a] | sets[b])
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * union:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = similarity.similar_documents(docs, width, percent, most_common=most_common)
    assert found(got, "doc_id", "n_shingles", "component_id") == {i: (len(sets[i]), component[i]) for i in texts}


def test_texts_are_linked_past_an_unlike_one_with_the_same_first_shingles(spark):
    rows = []
    for i in range(0, 120, 3):
        text = [f"t{i}w{k}" for k in range(16)]
        rows += [(i, " ".join([text[0], "other", *text[2:]])), (i + 1, " ".join(text)), (i + 2, " ".join([*text[:-1], "last"]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = found(similarity.similar_documents(docs, 3, 80, most_common=1), "doc_id", "component_id")
    assert got == {i: (i - (i % 3 == 2),) for i in range(120)}


def test_model_is_a_distribution_and_beats_word_counts_on_held_out_text(spark):
    rng = np.random.default_rng(3)
    # Made-up text in two "languages" whose words follow each other.
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.integers(40)}" for _ in range(80))) for i in range(300)] + [(900, None), (901, "new")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = language_model.score_texts(docs, F.col("doc_id") % 5 == 1).toPandas().set_index("doc_id")
    train = Counter(w for i, t in rows if i % 5 != 1 for w in [*words(t), None])
    total, distinct = sum(train.values()), len(train)
    for i, text in rows:
        w = [*words(text), None]
        base = sum(np.log10((train[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in w)
        row = got.loc[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(w), sum(train[x] > 0 for x in w), total)
        assert row.base_score == pytest.approx(base)
    held = got[got["held_out"]]
    assert held["score"].sum() > held["base_score"].sum() + 0.15 * held["n_tokens"].sum()
    weights = rng.normal(size=(language_model.ROWS, language_model.CLASSES)).astype(np.float32)
    by_class, by_word = language_model.probability_tables(weights)
    assert np.allclose((10 ** by_class.astype(float)).sum(axis=2), 1, atol=1e-4)
    in_class = (10 ** by_word.astype(float)).reshape(-1, language_model.WORD_CLASSES, language_model.MEMBERS)
    assert np.allclose(in_class.sum(axis=2), 1, atol=1e-4)


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, size=(900, 1))
    vectors[100:160] = vectors[5]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    asked = table.filter("vec_id % 20 = 0")
    got = neighbours.nearest_neighbours(table, asked, k=10, beam=40, shard_nodes=300, block_queries=20).toPandas()
    hits = []
    for q in range(0, 900, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -np.round(scores, 9))) if i != q][:10]
        mine = got[got["query_id"] == q].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11))
        assert np.allclose(mine["score"], scores[mine["vec_id"]])
        hits.append(len(set(best) & set(mine["vec_id"])) / 10)
        if q in range(100, 160):
            assert mine["vec_id"].tolist() == best
    assert np.mean(hits) >= 0.9 and set(got["query_id"]) == set(range(0, 900, 20))


def test_mix_reads_every_document_and_keeps_the_limit(spark):
    rows = [(i, "a b c d", "large") for i in range(800)] + [(1000 + i, "a b", "small") for i in range(100)]
    rows += [(2000, None, "none"), (2001, "a b c", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    uses = mixing.mix_sources(docs, max_repetitions=3.0).toPandas()
    assert set(uses["doc_id"]) == {r[0] for r in rows}
    read = uses.groupby(uses["source"].fillna("null"))["n_tokens"].sum()
    assert read["large"] == 3200 and 200 < read["small"] < 600 and read["null"] == 9
    assert not uses.duplicated(["doc_id", "epoch"]).any() and not uses.duplicated(["source", "epoch", "block", "place"]).any()
    half = mixing.mix_sources(docs, max_repetitions=0.5, budget_tokens=1704).toPandas()
    assert abs(half["n_tokens"].sum() - 1704) <= 12


def test_mix_meets_an_entropy(spark):
    rows = [(w, s) for s, n in (("a", 70), ("b", 20), ("c", 10)) for w in [10] * n]
    plan = mixing.source_weights(spark.createDataFrame(rows, "n_tokens bigint, source string"), entropy=1.0).toPandas()
    assert -(plan["weight"] * np.log(plan["weight"])).sum() == pytest.approx(1.0, abs=1e-4)
    assert plan["epochs"].min() == pytest.approx(1.0)


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = frame(spark, [])
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    for result in (
        copies.exact_copies(docs),
        lines.drop_frequent_lines(docs),
        sharding.write_shards(docs, f"{tmp_path}/none"),
        packing.pack_pieces(tokens.token_pieces(docs, TOKENIZER)),
        passages.repeated_passages(docs),
        importance.resample(docs, docs.select("doc_id", "good")),
        similarity.similar_documents(docs),
        language_model.score_texts(docs, F.lit(False)),
        neighbours.nearest_neighbours(vectors, vectors),
        mixing.mix_sources(docs),
    ):
        assert result.collect() == []
