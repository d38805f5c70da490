"""Documents linked by the Jaccard similarity of their word shingles: a grouped prefix join.

Two sets as similar as asked must share one of their first shingles in any common order.
Shingles known to be common come last in that order, so texts that merely share a much-used
passage rarely meet. Documents with the same first shingles (their prefix) and set size
form one group, and groups are joined by the shingles of their prefixes.

Only components are asked for, so not every link is needed. The groups that share a shingle
are first compared with one of them, their hub, and the members of a group with the first of
them. What that leaves in different components is then compared pair by pair; members of one
group meet there by the shingles that follow their common prefix. Thousands of
near copies thus cost thousands of comparisons, not millions, and no link between
components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copiste.llm.components import connected_components
from copiste.llm.frequent import most_frequent
from copiste.llm.words import TEXT_BATCHES, chunks, find_words, mix, shingles
from copiste.session import BROADCAST_BUDGET_BYTES, join_per_file, land

MAX_COMMON = 1_000_000
# Documents whose first shingles must hold a shingle for it to come later.
SHARED_FIRST = 4


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Distinct shingles of each text, sorted."""
    hashes, bounds = shingles(find_words(data, offsets), width)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _digest(shingle_set: np.ndarray) -> int:
    return int(mix(np.array([mix(shingle_set).sum(dtype=np.uint64)]))[0])


def common_shingles(documents: DataFrame, width: int, most: int = MAX_COMMON) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, counts): at most ``most`` of those found most often, sorted by shingle.

    Every document is counted, but a shingle counts only where it is in two different texts
    of one chunk of about 4 MB. The list sets the order of shingles: any list gives right
    links, a good one gives few candidates.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                different = {_digest(s): s for s in shingle_sets(data, offsets, width)}
                found, n = np.unique(np.concatenate(list(different.values())), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], ["key", "n"])

    counted = documents.select("text").mapInArrow(count, "key long, n long")
    rows = most_frequent(land(counted.groupBy("key").agg(F.sum("n").alias("n")), "common-shingles", TEXT_BATCHES), most)
    found = rows["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(found)
    return found[order], rows["n"].to_numpy(np.int64)[order]


def prefix_length(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1


def prefix(shingle_set: np.ndarray, percent: int, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first shingles of a set: two sets as similar as ``percent`` share one of them."""
    return _first_shingles(shingle_set, prefix_length(len(shingle_set), percent), common, counts)


def _first_shingles(shingle_set: np.ndarray, length: int, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    if len(common):
        at = np.minimum(np.searchsorted(common, shingle_set), len(common) - 1)
        known = common[at] == shingle_set
        rare = shingle_set[~known]
        if len(rare) < length:
            order = np.argsort(counts[at[known]], kind="stable")
            rare = np.concatenate([rare, shingle_set[known][order]])
        return rare[:length]
    return shingle_set[:length]


def _signatures(documents: DataFrame, width: int, percent: int, shared: Broadcast) -> DataFrame:
    """(id, size, digest, prefix) of every document; equal sets have equal sizes and digests."""
    fields = [documents.schema["id"], T.StructField("size", T.LongType()), T.StructField("digest", T.LongType())]
    schema = T.StructType([*fields, T.StructField("prefix", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = shared.value
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                prefixes = [prefix(s, percent, common, counts) if len(s) else s for s in sets]
                lengths = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
                columns = [
                    batch.column(0).slice(first, end - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([_digest(s) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(prefixes).view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.select("id", "text").mapInArrow(sign, schema)


def _with_shared_first(
    documents: DataFrame, width: int, percent: int, known: tuple[np.ndarray, np.ndarray], most: int
) -> tuple[np.ndarray, np.ndarray]:
    """``known`` common shingles and those that the first shingles of several documents have in common.

    A passage that is spread thinly over the whole table is never twice in one chunk, so it shows
    only here. Its shingles, too, then come last.
    """
    order = documents.sparkSession.sparkContext.broadcast(known)
    signed = _signatures(documents, width, percent, order).select("digest", F.explode_outer("prefix").alias("key"))
    counted = signed.groupBy("key").agg(F.count("*").alias("n")).filter(f"key IS NOT NULL AND n >= {SHARED_FIRST}")
    rows = most_frequent(land(counted, "shared-first", TEXT_BATCHES), most)
    shingles = np.concatenate([known[0], rows["key"].to_numpy(np.int64).view(np.uint64)])
    counts = np.concatenate([known[1], rows["n"].to_numpy(np.int64)])
    shingles, at, inverse = np.unique(shingles, return_index=True, return_inverse=True)
    largest = np.zeros(len(shingles), np.int64)
    np.maximum.at(largest, inverse, counts)
    return shingles, largest


def _followers(documents: DataFrame, classes: DataFrame, width: int, percent: int, shared: Broadcast) -> DataFrame:
    """(id, shingle): what follows the prefix, as many as it has, for classes whose group has several components.

    Linked sets of equal size and prefix share one of these shingles, unless the prefix alone
    links them; then all of the group are linked to its first member.
    """
    mixed = land(classes.groupBy("group_id").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high"), "mixed-groups")
    members = land(classes.join(mixed, "group_id", "left_semi").select("id"), "mixed-members")
    schema = T.StructType([documents.schema["id"], T.StructField("shingle", T.ArrayType(T.LongType()))])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = shared.value
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column(1)):
                found = []
                for s in shingle_sets(data, offsets, width):
                    length = prefix_length(len(s), percent)
                    found.append(_first_shingles(s, 2 * length, common, counts)[length:].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(found, pa.list_(pa.int64()))], names=schema.names
                )

    texts = join_per_file(documents, members, "id", "inner", row_bytes=16).select("id", "text")
    return land(texts.mapInArrow(follow, schema).select("id", F.explode("shingle").alias("shingle")), "followers", TEXT_BATCHES)


def _pairs_in_groups(followers: DataFrame, classes: DataFrame, with_hub: bool) -> DataFrame:
    """Pairs of a group's classes in different components that share a follower: all, or those with its hub."""
    key = ["group_id", "shingle"]
    placed = followers.join(classes.select("id", "group_id", "component"), "id")
    hubs = placed.groupBy(key).agg(
        F.min(F.struct("id", "component")).alias("hub"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    placed = land(placed.join(hubs.filter("low <> high").select(*key, "hub"), key), "open-followers")
    apart = placed.filter("component <> hub.component")
    if with_hub:
        pairs = apart.select("id", F.col("hub.id").alias("other"))
    else:
        others = placed.select(*key, F.col("id").alias("other"), F.col("component").alias("other_component"))
        pairs = apart.join(others, key).filter("component <> other_component")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _may_link(percent: int) -> Column:
    """Whether sizes, and places of a shared shingle, allow the similarity (columns l.* and r.*)."""
    l_size, r_size = F.col("l.size"), F.col("r.size")
    rest = F.least(l_size - F.col("l.place"), r_size - F.col("r.place"))
    return (
        (l_size * 100 >= r_size * percent)
        & (r_size * 100 >= l_size * percent)
        & (rest * (100 + percent) >= (l_size + r_size) * percent)
    )


def _few_of(table: DataFrame, column: str, pairs: DataFrame) -> DataFrame:
    """The rows of ``table`` that some pair (a, b) names; they are not shuffled if the pairs are few."""
    ids = land(pairs.select(F.col("a").alias(column)).unionAll(pairs.select(F.col("b").alias(column))).distinct(), "pair-ids")
    if ids.count() * 16 <= BROADCAST_BUDGET_BYTES:
        ids = F.broadcast(ids)
    return table.join(ids, column, "left_semi")


def _plausible(groups: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of groups whose prefixes share enough shingles for a link.

    All that two sets share is in both prefixes or beyond the prefix that ends first.
    """
    prefixes = _few_of(groups.select("group_id", "size", "prefix"), "group_id", pairs)
    of_a = prefixes.select(F.col("group_id").alias("a"), F.col("size").alias("size_a"), F.col("prefix").alias("prefix_a"))
    of_b = prefixes.select(F.col("group_id").alias("b"), F.col("size").alias("size_b"), F.col("prefix").alias("prefix_b"))
    beyond = F.greatest(F.col("size_a") - F.size("prefix_a"), F.col("size_b") - F.size("prefix_b"))
    most = F.size(F.array_intersect("prefix_a", "prefix_b")) + beyond
    enough = most * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    return land(pairs.join(of_a, "a").join(of_b, "b").filter(enough).select("a", "b"), "plausible-pairs")


def _linked(documents: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose whole texts are as similar as ``percent``."""
    texts = _few_of(documents.select("id", "text"), "id", pairs)
    of_a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    of_b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    id_type = documents.schema["id"].dataType
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = np.zeros(batch.num_rows, dtype=bool)
            for first, end, data, offsets in chunks(batch.column(2)):
                left = shingle_sets(data, offsets, width)
                at = first
                for _, _, data, offsets in chunks(batch.column(3).slice(first, end - first)):
                    for right in shingle_sets(data, offsets, width):
                        union = len(np.union1d(left[at - first], right))
                        both = len(left[at - first]) + len(right) - union
                        similar[at] = 100 * both >= percent * union
                        at += 1
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(similar))

    return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, schema)


def similar_documents(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_common: int = MAX_COMMON,
) -> DataFrame:
    """One row per document: id, n_shingles and component_id.

    A document's set is its distinct runs of ``width`` words (A-Z as a-z); with fewer words, all
    of them as one; without words it is empty and linked to nothing. Two documents are linked
    when their sets' intersection is at least ``percent`` hundredths of their union.
    ``component_id`` is the smallest id that links lead to, the document's own included.
    Equal sets are always linked. Shingles are 64-bit hashes. Ids must be unique and not null;
    other columns are ignored.
    """
    documents = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    common = _with_shared_first(documents, width, percent, common_shingles(documents, width, most_common), most_common)
    shared_order = documents.sparkSession.sparkContext.broadcast(common)
    signed = land(_signatures(documents, width, percent, shared_order).withColumn("prefix_key", F.xxhash64("prefix")), "signatures", TEXT_BATCHES)
    with_words = signed.filter("size > 0")

    # A class holds the documents of one set, and is named by its smallest id; a group holds classes.
    groups = with_words.groupBy("size", "prefix_key").agg(F.min("id").alias("group_id"), F.any_value("prefix").alias("prefix"))
    groups = land(groups, "prefix-groups")
    classes = with_words.groupBy("size", "prefix_key", "digest").agg(F.min("id").alias("id"))
    classes = land(classes.join(groups.drop("prefix"), ["size", "prefix_key"]), "set-classes")

    postings = groups.select("group_id", "size", F.posexplode("prefix").alias("place", "shingle"))
    shared = land(postings.groupBy("shingle").count().filter("count > 1").select("shingle"), "shared-shingles")
    postings = land(postings.join(shared, "shingle"), "postings")

    hubs = postings.groupBy("shingle").agg(F.min(F.struct("place", "group_id", "size")).alias("hub"))
    hubs = land(hubs.select("shingle", "hub.*"), "hubs")
    to_hub = postings.alias("l").join(hubs.alias("r"), F.col("l.shingle") == F.col("r.shingle"))
    to_hub = to_hub.filter(_may_link(percent) & (F.col("l.group_id") != F.col("r.group_id")))
    to_hub = to_hub.select(F.least("l.group_id", "r.group_id").alias("a"), F.greatest("l.group_id", "r.group_id").alias("b"))
    to_hub = _plausible(groups, land(to_hub.distinct(), "hub-pairs"), percent)
    to_first = classes.filter("id <> group_id").select(F.col("group_id").alias("a"), F.col("id").alias("b"))
    pairs = land(to_hub.unionAll(to_first).distinct(), "first-pairs")
    links = land(_linked(documents, pairs, width, percent), "hub-links", TEXT_BATCHES)
    classes = land(_with_component(classes, links), "set-components")

    followers = _followers(documents, classes, width, percent, shared_order)
    pairs = land(_pairs_in_groups(followers, classes, with_hub=True), "group-hub-pairs")
    if not pairs.isEmpty():
        links = links.unionAll(land(_linked(documents, pairs, width, percent), "group-hub-links", TEXT_BATCHES))
        classes = land(_with_component(classes.drop("component"), links), "set-components")

    pairs = _pairs_left(postings, groups, classes, percent).unionAll(_pairs_in_groups(followers, classes, with_hub=False))
    pairs = land(pairs.distinct(), "pairs-left")
    if not pairs.isEmpty():
        more = land(_linked(documents, pairs, width, percent), "links-left", TEXT_BATCHES)
        classes = land(_with_component(classes.drop("component"), links.unionAll(more)), "set-components")

    found = signed.select("id", "size", "prefix_key", "digest").join(
        classes.select("size", "prefix_key", "digest", "component"), ["size", "prefix_key", "digest"], "left"
    )
    return found.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _with_component(classes: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links)
    return classes.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _pairs_left(postings: DataFrame, groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes in different components and groups whose prefixes and sizes allow a link."""
    whole = classes.groupBy("group_id").agg(F.min("component").alias("component"), F.max("component").alias("last"))
    whole = whole.select("group_id", F.when(F.col("component") == F.col("last"), F.col("component")).alias("component"))
    postings = postings.join(whole, "group_id")
    # Of any two components under a shingle, one at least is not the hub's.
    hub = postings.groupBy("shingle").agg(
        F.min(F.struct("place", "group_id", "component")).alias("hub"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.count(F.when(F.col("component").isNull(), 1)).alias("mixed"),
    )
    hub = land(hub.filter("mixed > 0 OR low <> high").select("shingle", F.col("hub.component").alias("hub_component")), "open-shingles")
    open_postings = land(postings.join(hub, "shingle"), "open-postings")
    apart = open_postings.filter("component IS NULL OR hub_component IS NULL OR component <> hub_component")
    same = F.coalesce(F.col("l.component") == F.col("r.component"), F.lit(False)) | (F.col("l.group_id") == F.col("r.group_id"))
    met = apart.alias("l").join(open_postings.alias("r"), (F.col("l.shingle") == F.col("r.shingle")) & ~same & _may_link(percent))
    met = met.select(F.least("l.group_id", "r.group_id").alias("a"), F.greatest("l.group_id", "r.group_id").alias("b")).distinct()
    met = _plausible(groups, land(met, "open-pairs"), percent).toDF("g", "h")
    left = classes.select(F.col("group_id").alias("g"), F.col("id").alias("a"), F.col("component").alias("component_a"))
    right = classes.select(F.col("group_id").alias("h"), F.col("id").alias("b"), F.col("component").alias("component_b"))
    pairs = met.join(left, "g").join(right, "h").filter("component_a <> component_b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
