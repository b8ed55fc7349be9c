"""Mix sources to target word budgets by whole documents.

Each source's budget is met exactly where its document lengths allow: documents
are counted by exact length, a proportional share of each length is taken, and a
bounded-knapsack search over the lengths fills what is left.  Seeded hashes then
pick the documents of each length.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.stored import stored
from cadence.sources.tables import read_table

WEIGHTS = (3, 1, 2)  # for the sources in code-point order, repeating; null comes last
SHARE, MOST = 1.5, 2.0  # of all words, and of one source's words
SLOTS = 4096  # into which the documents of one length are dealt, so that no length is ranked in one piece

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: Iterable[str | None]) -> dict[str | None, float]:
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: WEIGHTS[k % len(WEIGHTS)] for k, source in enumerate(ordered)}


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float], share: float = SHARE, most: float = MOST) -> dict[str | None, float]:
    """Share out words by weight; what exceeds ``most`` times a source goes to the others by weight."""
    targets: dict[str | None, float] = {}
    left, total = set(sizes), share * sum(sizes.values())
    while left:
        budget, weight = total - sum(targets.values()), sum(weights[s] for s in left)
        shares = {s: budget * weights[s] / weight for s in left}
        over = {s for s in left if shares[s] > most * sizes[s]}
        if not over:
            return targets | shares
        targets |= {s: most * sizes[s] for s in over}
        left -= over
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``, or as near below as can be.

    A share of every length is taken first.  The rest, about two of the longest
    documents, is a bounded knapsack: sums reachable with the lengths seen so far
    are the bits of one integer, and the search ends once the budget is among them.
    """
    total = int((sizes * counts).sum())
    if budget <= 0 or not total:
        return np.zeros_like(counts)
    if budget >= total:
        return counts.copy()
    share = max(0.0, (budget - 2 * int(sizes.max())) / total)
    take = np.diff(np.floor(np.concatenate(([0], np.cumsum(counts))) * share)).astype(counts.dtype)
    take = np.minimum(take, counts)
    rest = budget - int((take * sizes).sum())
    while rest < 0:
        k = int(np.flatnonzero(take)[-1])
        take[k] -= 1
        rest += int(sizes[k])
    order = [k for k in range(len(sizes)) if 0 < sizes[k] <= rest and counts[k] > take[k]]
    random.Random(seed).shuffle(order)
    reachable, mask, steps = 1, (1 << (rest + 1)) - 1, []
    for k in order:
        size, spare, bundle = int(sizes[k]), int(min(counts[k] - take[k], rest // sizes[k])), 1
        while spare and not reachable >> rest & 1:
            bundle = min(bundle, spare)
            steps.append((reachable, k, bundle))
            reachable |= reachable << size * bundle & mask
            spare, bundle = spare - bundle, bundle * 2
        if reachable >> rest & 1:
            break
    at = reachable.bit_length() - 1
    for before, k, bundle in reversed(steps):
        if not before >> at & 1:
            take[k] += bundle
            at -= int(sizes[k]) * bundle
    return take


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")
    rows["take"] = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), int(rows["budget"].iloc[0]))
    return rows[["source", "size", "take"]]


def plan_mix(documents: DataFrame, weigh: Callable = repeating_weights, share: float = SHARE, most: float = MOST, seed: int = 17) -> DataFrame:
    """Per row: ``doc_id``, ``size`` in words, ``source_size``, the source's ``target`` and ``copies`` to take.

    ``weigh`` gives the weights of the listed sources; there is one driver-side
    entry per source.  Null texts have no words; null is a source of its own.
    Repeated rows are documents of their own.  The same seed gives the same mix.
    """
    spark = documents.sparkSession
    slot = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLOTS))
    sized = stored(documents.select("doc_id", "source", word_count().alias("size"), slot.alias("slot")), "sizes")
    sizes = {r.source: r.size_ for r in sized.groupBy("source").agg(F.sum("size").alias("size_")).collect()}
    targets = source_targets(sizes, weigh(sizes), share, most)
    rows = []
    for source, size in sizes.items():
        passes = int(targets[source] // size) if size else 0
        rows.append((source, size, float(targets[source]), passes, round(targets[source]) - passes * size))
    plan = F.broadcast(spark.createDataFrame(rows, "of string, source_size long, target double, passes long, budget long"))
    sized = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    cells = sized.groupBy("source", "size", "slot", "budget").agg(F.count("*").alias("n"))
    lengths = cells.groupBy("source", "size", "budget").agg(F.sum("n").alias("n"))
    takes = lengths.groupBy("source").applyInPandas(_fit, "source string, size long, take long").where("take > 0")
    takes = takes.select(F.col("source").alias("s"), F.col("size").alias("l"), "take")
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("slot")) - F.col("n")
    cells = cells.withColumn("before", before).join(takes, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l")))
    cells = cells.where("take > before").select("s", "l", F.col("slot").alias("c"), (F.col("take") - F.col("before")).alias("extra"))
    place = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id"))
    picked = sized.withColumn("place", place).join(
        cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l")) & (F.col("slot") == F.col("c")), "left")
    extra = F.when(F.col("place") <= F.col("extra"), 1).otherwise(0)
    return picked.select("doc_id", "size", "source_size", "target", (F.col("passes") + extra).alias("copies"))


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each chosen document once per copy, numbered in ``mix_copy``."""
    copies = plan_mix(documents, **options).groupBy(F.col("doc_id").alias("_chosen")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return documents.join(copies, F.col("doc_id") == F.col("_chosen")).select(
        *documents.columns, F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("mix_copy"))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    return plan_mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
