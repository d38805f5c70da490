"""Benchmark items inside training documents, found by word windows, and their removal.

Every ``width`` consecutive words of an item are a window. Any occurrence of a window of L words
holds exactly one of every ``L - k + 1`` consecutive places of a document, so only the k words at
those places are looked up, in a broadcast set of seeds. A window has a seed for each of its
possible places. What the seeds find is checked by a hash of the whole window while the words are at
hand, and then word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copiste.session import join_per_file, land

# Seeds that one pass over the documents looks for, about 64 bytes each when broadcast. More
# windows than these take further passes.
SEEDS_PER_PASS = 2_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Everything in ASCII that is neither a letter nor a digit.
_OTHER = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_WORD_AND_REST = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
_BEFORE_WORDS = r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words(text: str) -> Column:
    """Lower-cased runs of ASCII letters and digits and of all other characters beyond ASCII; none for null."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER + _OTHER, _UPPER.lower() + " " * len(_OTHER))
    return F.array_remove(F.split(plain, " "), "")


def _part(words: str, first: Column, length: Column | int) -> Column:
    return F.xxhash64(F.slice(words, first, length))


def _seed(words: str, first: Column, length: int | Column, window: int | Column) -> Column:
    """Key of ``length`` words as part of a window of ``window`` words."""
    window = F.lit(window) if isinstance(window, int) else window
    return F.xxhash64(_part(words, first, length), window.cast("int"))


def benchmark_windows(benchmark: DataFrame, width: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item_id, length, window): every ``width`` consecutive words of each item, joined by spaces.

    An item of fewer words is one window; one without words has none.
    """
    items = benchmark.select(F.col(id_col).alias("item_id"), words(text_col).alias("w")).filter(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(width))
    starts = items.select("item_id", "w", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("w") - length + 1)).alias("at"))
    return starts.select("item_id", "length", F.array_join(F.slice("w", F.col("at"), F.col("length")), " ").alias("window")).distinct()


def _seeds(windows: DataFrame) -> DataFrame:
    """(seed, shift, whole): for each place that a window can have, its key and hash."""
    size = F.col("length")
    seed_size = F.ceil(size / 2).cast("int")
    placed = windows.select(
        F.split("window", " ").alias("w"), "length", seed_size.alias("k"), F.explode(F.sequence(F.lit(0), size - seed_size)).alias("shift")
    )
    return placed.select(
        _seed("w", F.col("shift") + 1, F.col("k"), F.col("length")).alias("seed"), "shift", _part("w", F.lit(1), F.col("length")).alias("whole")
    )


def _lookups(lengths: list[int]) -> Column:
    """Places of a document's words that are looked up, and one more entry that tells how many words there are."""
    n = F.size("w")

    def places(size: int) -> Column:
        k = -(-size // 2)
        at = F.sequence(F.lit(1), n - k + 1, F.lit(size - k + 1))
        found = F.transform(at, lambda p: F.struct(p.alias("at"), F.lit(size).alias("length"), _seed("w", p, k, size).alias("seed")))
        return F.when(n >= size, found).otherwise(F.array().cast("array<struct<at:int,length:int,seed:bigint>>"))

    count = F.array(F.struct(n.alias("at"), F.lit(0).alias("length"), F.lit(0).cast("long").alias("seed")))
    return F.flatten(F.array(count, *[places(size) for size in lengths]))


def find_windows(documents: DataFrame, windows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, at, length, window): where windows of ``benchmark_windows`` stand, ``at`` counting words from 1.

    Each document also has a row of length 0 whose ``at`` is its number of words.
    """
    texts = land(windows.select("length", "window").distinct(), "benchmark-windows")
    sizes = {r["length"]: r["count"] for r in texts.groupBy("length").count().collect()}
    lengths = sorted(sizes)
    passes = max(1, -(-sum(n * (size - -(-size // 2) + 1) for size, n in sizes.items()) // SEEDS_PER_PASS))
    w = documents.select(F.col(id_col).alias("id"), words(text_col).alias("w"))
    # An outer explode, since Spark would compute the array once more to filter empty ones.
    places = w.select("id", "w", F.explode_outer(_lookups(lengths)).alias("p")).select("id", "w", "p.*")
    spark = documents.sparkSession
    count_row = spark.range(1).select(F.lit(0).cast("long").alias("seed"), F.lit(0).alias("shift"), F.lit(0).cast("long").alias("whole"))
    found = []
    for turn in range(passes):
        seeds = _seeds(texts.filter(F.pmod(F.xxhash64("window"), F.lit(passes)) == turn))
        seeds = seeds.unionByName(count_row) if turn == 0 else seeds
        first = F.greatest(F.col("at") - F.col("shift"), F.lit(1))
        is_count = F.col("length") == 0
        same = (F.col("at") > F.col("shift")) & (_part("w", first, F.col("length")) == F.col("whole"))
        found.append(
            places.join(F.broadcast(seeds), "seed").filter(is_count | same).select(
                "id",
                F.when(is_count, F.col("at")).otherwise(first).alias("at"),
                "length",
                F.array_join(F.slice("w", first, F.col("length")), " ").alias("window"),
            )
        )
    found = land(reduce(DataFrame.unionByName, found), "benchmark-hits")
    real = join_per_file(found.filter("length > 0"), texts, ["length", "window"], "left_semi", sum(sizes.values()), row_bytes=512)
    return found.filter("length = 0").unionByName(real.select(found.columns))


def _merged(spans: str) -> Column:
    """Sorted (at, length) spans as disjoint (first, end) ones; words are counted from 1, ``end`` is not included."""
    none = F.array().cast("array<struct<first:int,end:int>>")

    def add(done: Column, x: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        own = F.struct(x["at"].alias("first"), (x["at"] + x["length"]).alias("end"))
        longer = F.struct(last["first"].alias("first"), F.greatest(last["end"], own["end"]).alias("end"))
        touches = F.coalesce(own["first"] <= last["end"], F.lit(False))
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(own)))

    return F.aggregate(spans, none, add)


def contamination(
    documents: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, n_words, n_hit, spans and items.

    A word is hit when it lies in an occurrence of ``width`` consecutive words of an item (all
    words of a shorter item). ``spans`` are the hit stretches, as first word (from 1) and the word
    after the last; ``items`` the sorted distinct items found. Null and empty texts have no words.
    Rows that repeat an id are one document, with what any of them holds; so are rows without an
    id. ``benchmark`` has item_id and text, may repeat rows and may be empty; an item without an id
    marks words but is not listed.
    """
    windows = land(benchmark_windows(benchmark, width), "benchmark-items")
    found = land(find_windows(documents, windows, id_col, text_col), "benchmark-found")
    place = F.when(F.col("length") > 0, F.struct("at", "length"))
    counted = found.groupBy("id").agg(
        F.max(F.when(F.col("length") == 0, F.col("at"))).cast("long").alias("n_words"),
        _merged(F.array_sort(F.collect_set(place))).alias("spans"),
    )
    hits = found.filter("length > 0").select("id", "window").distinct()
    items = hits.join(windows.select("window", "item_id"), "window").groupBy("id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    total = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    joined = counted.join(items.withColumnRenamed("id", "hit_id"), F.col("id").eqNullSafe(F.col("hit_id")), "left")
    none = F.array().cast(items.schema["items"].dataType)
    return joined.select(F.col("id").alias(id_col), "n_words", total.alias("n_hit"), "spans", F.coalesce("items", none).alias("items"))


def remove_contamination(
    documents: DataFrame, report: DataFrame, whole_documents: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without the spans that ``contamination`` reports, or without the documents that hold any.

    A removed word takes the characters up to the next word with it. All columns and all other
    rows stay as they are, rows without an id too.
    """
    hit = land(report.filter(F.col(id_col).isNotNull() & (F.col("n_hit") > 0)).select(id_col, "spans"), "contaminated")
    clean = join_per_file(documents, hit.select(id_col), id_col, "left_anti", row_bytes=16).select(documents.columns)
    if whole_documents:
        return clean
    rest = join_per_file(documents, hit.select(id_col), id_col, "left_semi", row_bytes=16)
    rest = rest.join(hit.withColumnsRenamed({id_col: "_hit_id", "spans": "_spans"}), F.col(id_col) == F.col("_hit_id"))
    rest = rest.withColumn("_parts", F.regexp_extract_all(text_col, F.lit(_WORD_AND_REST), F.lit(0)))
    bound = lambda at: F.array(F.struct(at.alias("first"), at.alias("end")))
    spans = F.concat(bound(F.lit(1)), F.col("_spans"), bound(F.size("_parts") + 1))
    between = F.transform(
        F.sequence(F.lit(0), F.size("_spans")),
        lambda i: F.array_join(F.slice("_parts", F.get(spans, i)["end"], F.get(spans, i + 1)["first"] - F.get(spans, i)["end"]), ""),
    )
    text = F.concat(F.regexp_extract(text_col, _BEFORE_WORDS, 0), F.array_join(between, ""))
    kept = rest.select(*[text.alias(c) if c == text_col else F.col(c) for c in documents.columns])
    return clean.unionByName(kept)
