"""Benchmark passages in documents against a plain search, and their removal."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from copiste.llm import decontamination, queries
from samples import FOLD, frame, odd_documents, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def plain(documents: dict, items: list[tuple], width: int) -> dict:
    """n_words, n_hit and items of each document, by looking at every place."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + width]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in documents.items():
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (key := tuple(w[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[key]
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def made_up(seed: int) -> tuple[dict, list[tuple]]:
    """Few distinct words, so that windows of all lengths overlap, repeat and miss by a word."""
    r = random.Random(seed)
    some = lambda n: [r.choice("a b c é1".split()) for _ in range(n)]
    items = [(i, " ".join(some(r.choice([0, 1, 3, 7, 9, 12, 15, 30])))) for i in range(12)] + [(20, None), (3, "A, b; C!"), (3, "A, b; C!")]
    texts = {i: "-".join(some(r.randrange(60))).upper() for i in range(40)}
    for i, (_, text) in enumerate(items):
        texts[100 + i] = f"{prose(i, 20)}.\n{text}?{prose(i + 50, 30)}"
    return texts, items


def test_equals_a_search_at_every_place(spark, monkeypatch):
    for seed, width, seeds_per_pass in ((1, 10, 2_000_000), (2, 6, 40), (3, 1, 5)):
        monkeypatch.setattr(decontamination, "SEEDS_PER_PASS", seeds_per_pass)
        texts, items = made_up(seed)
        documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
        benchmark = spark.createDataFrame(items, "item_id bigint, text string")
        got = decontamination.contamination(documents, benchmark, width).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == plain(texts, items, width)


def test_odd_rows_and_empty_tables(spark):
    texts = {r[0]: r[1] for r in odd_documents()}
    items = [(1, "shared line"), (2, prose(1, 120)), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    twice = frame(spark).unionAll(frame(spark))
    got = decontamination.contamination(twice, benchmark).collect()
    expected = {d: (n, hit, [i for i in found if i]) for d, (n, hit, found) in plain(texts, [(i or 0, t) for i, t in items], 10).items()}
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected and len(got) == len(texts)
    none = decontamination.contamination(frame(spark), benchmark.limit(0)).collect()
    assert len(none) == len(texts) and not any(r.n_hit for r in none)
    assert decontamination.contamination(frame(spark, []), benchmark).count() == 0


def test_removal_of_spans_and_of_documents(spark):
    item = prose(9, 14)
    rows = [(1, f"«Before, it» ({item})! after: it", "x"), (2, "clean text", "y"), (3, item, "x"), (None, item, "z"), (4, None, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    benchmark = spark.createDataFrame([(7, item)], "item_id int, text string")
    report = decontamination.contamination(documents, benchmark)
    cut = decontamination.remove_contamination(documents, report)
    assert cut.columns == documents.columns
    assert {(r.doc_id, r.text) for r in cut.collect()} == {(1, "«Before, it» (after: it"), (2, "clean text"), (3, ""), (None, item), (4, None)}
    whole = decontamination.remove_contamination(documents, report, whole_documents=True)
    assert {r.doc_id for r in whole.collect()} == {2, 4, None}


def test_query_columns(spark, sf0001):
    got = {r.doc_id: r for r in queries.benchmark_contamination(spark, sf0001).collect()}
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    expected = plain(documents, items, 10)
    assert any(hit for _, hit, _ in expected.values()) and set(got) == set(expected)
    for doc, (n, hit, found) in expected.items():
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        r = got[doc]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n, hit, len(found), digest, hit > 0)
