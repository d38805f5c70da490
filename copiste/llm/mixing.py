"""Mixing text sources by temperature, with as many repetitions as a limit allows.

Each source's share of the tokens is raised to an exponent between 0 (all sources alike) and 1
(as they are). The exponent is found by bisection: the flattest mix that keeps a limit on
repetitions, or the one with a given entropy. The normalised weights are then realised within
a token budget: every source is read in random permutations, one per epoch and dealt out in
blocks, and its last epoch ends where its budget does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copiste.session import join_per_file, land

BLOCK_ROWS = 10_000
_STEPS_AT_ONCE = 5  # bisection steps answered by one pass over the sources


def _weight(exponent: float) -> Column:
    return F.pow("share", F.lit(exponent))


def _entropy(exponent: float) -> Column:
    """Entropy of the normalised weights, in nats."""
    total = F.sum(_weight(exponent))
    return F.log(total) - exponent * F.sum(_weight(exponent) * F.log("share")) / total


def _repetitions(exponent: float, budget: float | None) -> Column:
    """How often the most repeated source is read, in epochs."""
    ratio = F.max(_weight(exponent) / F.col("share"))
    if budget is None:
        return ratio / F.min(_weight(exponent) / F.col("share"))
    return ratio / F.sum(_weight(exponent)) * F.lit(budget) / F.first("total")


def _bisect(sources: DataFrame, holds: Callable[[float], Column]) -> float:
    """Smallest exponent from 0 to 1 for which ``holds``, which stays true once it is."""
    low, width = 0.0, 1.0
    if sources.agg(holds(0.0)).first()[0]:
        return 0.0
    parts = 1 << _STEPS_AT_ONCE
    for _ in range(5):
        inner = [low + width * i / parts for i in range(1, parts)]
        held = sources.agg(*[holds(x).alias(f"x{i}") for i, x in enumerate(inner)]).first()
        width /= parts
        low += width * sum(1 for x in held if not x)
    return low + width


def source_weights(
    documents: DataFrame,
    max_repetitions: float | None = 2.0,
    entropy: float | None = None,
    budget_tokens: int | None = None,
    source_col: str = "source",
) -> DataFrame:
    """One row per source: source, tokens, n_rows, weight and epochs (how often it is to be read).

    ``documents`` has ``source_col`` and n_tokens. Give either ``max_repetitions`` or
    ``entropy`` (in nats); what cannot be met gives the nearest mix between the flattest and
    the natural one. Without ``budget_tokens`` the budget is the least that reads every source
    once. A null source is a source of its own; sources without tokens are read once.
    """
    sources = documents.groupBy(F.col(source_col).alias("source")).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_rows"))
    sources = land(sources, "sources")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    shares = sources.filter("tokens > 0").withColumn("total", F.lit(float(total))).withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    if not total:
        exponent, scale = 1.0, 1.0
    else:
        if entropy is not None:
            exponent = _bisect(shares, lambda x: _entropy(x) <= entropy)
        else:
            exponent = _bisect(shares, lambda x: _repetitions(x, budget_tokens) <= max_repetitions)
        norm, least = shares.agg(F.sum(_weight(exponent)), F.min(_weight(exponent) / F.col("share"))).first()
        scale = 1 / least if budget_tokens is None else budget_tokens / total / norm
    share = F.col("tokens") / F.lit(float(total or 1))
    weight = F.when(F.col("tokens") > 0, F.pow(share, F.lit(exponent)))
    normalised = F.coalesce(weight / F.lit(float(norm if total else 1)), F.lit(0.0))
    epochs = F.coalesce(F.round(weight / share * F.lit(float(scale)), 9), F.lit(1.0))
    return sources.select("source", "tokens", "n_rows", normalised.alias("weight"), epochs.alias("epochs"))


def mix_sources(
    documents: DataFrame,
    max_repetitions: float | None = 2.0,
    entropy: float | None = None,
    budget_tokens: int | None = None,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per use of a document: id, source, epoch, block, place and n_tokens.

    Reading a source's rows by epoch, block and place gives a new random permutation in each
    epoch. Tokens are words; see ``source_weights`` for the other arguments. With no budget
    given, every document is used at least once. A source's last epoch ends with the document
    that reaches its budget. Null texts have no tokens and go with their source. Ids must be
    unique and not null.
    """
    n_tokens = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), n_tokens.cast("long").alias("n_tokens"))
    rows = land(rows, "mix-rows")
    sources = land(source_weights(rows, max_repetitions, entropy, budget_tokens, "source"), "source-weights")
    # Null sources need a key that joins.
    key = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col("source").cast("string")))
    plan = sources.select(
        key.alias("key"), "tokens", "epochs", F.ceil(F.col("n_rows") / BLOCK_ROWS).alias("blocks")
    )
    uses = join_per_file(rows.withColumn("key", key), plan, "key", "inner").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("epochs").cast("int") - 1, F.lit(0))))
    )
    order = F.xxhash64(F.lit(seed), "epoch", "id")
    uses = uses.withColumn("order", order).withColumn("block", F.pmod(F.xxhash64(F.lit(seed + 1), "epoch", "id"), "blocks"))
    block = ["key", "epoch", "block"]
    in_block = Window.partitionBy(*block).orderBy("order", "id")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    placed = uses.select("*", F.row_number().over(in_block).alias("place"), F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("read"))
    earlier = Window.partitionBy("key", "epoch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = uses.groupBy(*block).agg(F.sum("n_tokens").alias("size"))  # one row per block
    starts = sizes.select(*block, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    share = F.col("epochs") - F.col("epoch")  # of the epoch's tokens that the budget covers
    kept = placed.join(starts, block).filter((share >= 1) | (F.col("start") + F.col("read") < share * F.col("tokens")))
    return kept.select(F.col("id").alias(id_col), "source", "epoch", "block", "place", "n_tokens")
