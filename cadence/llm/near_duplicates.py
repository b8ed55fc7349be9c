"""Group documents whose word-shingle sets have a Jaccard similarity of 0.8 or more.

MinHash with tensored banding: two small collections of sub-keys, each made from
three minhashes, are combined pairwise into table keys.  12 + 12 sub-keys (72
minhashes) stand for 144 tables, which would take 864 minhashes one by one.  Documents that
share a key are candidates; links are confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.llm.stored import stored
from cadence.llm.text_arrays import Words, chunks, mix, pair_hashes, words
from cadence.sources.tables import read_table

SIMILAR = (80, 100)  # intersection over union
SUB_KEYS, MINHASHES = 12, 3  # in each of the two collections, and in each sub-key
BLOCK_SHINGLES = 2_000_000  # compared in one task at a time

_FACTORS = np.random.default_rng(11).integers(1, 2**62, 2 * SUB_KEYS * MINHASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURES = "doc_id long, n_shingles long, set_hash binary, first array<long>, second array<long>"


def shingle_sets(found: Words, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles; a shorter text is one shingle."""
    hashes, runs = found.hashes, found.hashes
    for k in range(1, size):
        runs = pair_hashes(runs[:-1], hashes[k:])
    sets = []
    for start, end in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if end - start >= size:
            own = np.sort(runs[start : end - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            whole = hashes[start : min(start + 1, end)]
            for k in range(start + 1, end):
                whole = pair_hashes(whole, hashes[k : k + 1])
            sets.append(whole)
    return sets


def _set_hash(shingles: np.ndarray) -> bytes:
    return np.array([len(shingles), shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)], np.uint64).tobytes()


def _sub_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 2 * SUB_KEYS keys for each non-empty set."""
    lengths = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    every = np.concatenate(sets)
    least = np.stack([np.minimum.reduceat((every * factor) >> np.uint64(32), starts) for factor in _FACTORS])
    keys = least[::MINHASHES]
    for k in range(1, MINHASHES):
        keys = pair_hashes(keys, least[k::MINHASHES])
    return mix(keys + np.arange(len(keys), dtype=np.uint64)[:, None]).T.view(np.int64)


def _signatures(size: int):
    def sign(batches):
        for batch in chunks(batches, "text"):
            sets = shingle_sets(words(batch.column("text")), size)
            filled = [k for k, s in enumerate(sets) if len(s)]
            first: list = [[]] * len(sets)
            second: list = [[]] * len(sets)
            if filled:
                for k, row in zip(filled, _sub_keys([sets[k] for k in filled])):
                    first[k], second[k] = row[:SUB_KEYS], row[SUB_KEYS:]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_hash": pa.array([_set_hash(s) for s in sets], pa.binary()),
                "first": pa.array(first, pa.list_(pa.int64())), "second": pa.array(second, pa.list_(pa.int64())),
            })

    return sign


def linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join similar sets into the same components as all their links would.

    Each set reached is compared with those not reached yet, so a group of near
    copies takes far fewer comparisons than it has pairs.
    """
    least, whole = SIMILAR
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(codes.max() + 1, bool)
    ends = np.cumsum(sizes)
    own = [codes[end - size : end] for end, size in zip(ends, sizes)]
    left, links, queue = np.arange(len(sets)), [], []
    left_codes, left_starts = codes, ends - sizes
    while len(left):
        if queue:
            at = queue.pop()
        else:
            at, left = int(left[0]), left[1:]
            left_codes, left_starts = left_codes[sizes[at] :], left_starts[1:] - sizes[at]
            if not len(left):
                break
        marked[own[at]] = True
        common = np.add.reduceat(marked[left_codes], left_starts, dtype=np.int64)
        marked[own[at]] = False
        near = whole * common >= least * (sizes[at] + sizes[left] - common)
        if near.any():
            reached = left[near].tolist()
            links += [(at, k) for k in reached]
            queue += reached
            left_codes = left_codes[np.repeat(~near, sizes[left])]
            left = left[~near]
            left_starts = np.cumsum(sizes[left]) - sizes[left]
    return links


def _confirm(size: int):
    """Rows arrive sorted by task; each task's sets are compared as a whole."""
    def solve(nodes, sets):
        pairs = linked(sets) if len(sets) > 1 else []
        return pa.RecordBatch.from_pydict({"a": pa.array([nodes[a] for a, _ in pairs], pa.int64()), "b": pa.array([nodes[b] for _, b in pairs], pa.int64())})

    def confirm(batches):
        task, nodes, sets = None, [], []
        for batch in chunks(batches, "text"):
            found = shingle_sets(words(batch.column("text")), size)
            for key, node, expected, own in zip(batch.column("task").to_pylist(), batch.column("node").to_pylist(), batch.column("set_hash").to_pylist(), found):
                if key != task:
                    if len(nodes) > 1:
                        yield solve(nodes, sets)
                    task, nodes, sets = key, [], []
                if _set_hash(own) == expected:
                    nodes.append(node)
                    sets.append(own)
        if len(nodes) > 1:
            yield solve(nodes, sets)

    return confirm


def duplicate_groups(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links, the document's
    own included.  Equal sets are one node from the start, so exact copies cost a
    sum, not comparisons.  Documents without words (null, empty or blank text)
    have an empty set and are linked with nothing.  Documents of one candidate
    group are compared in blocks of bounded size, every block with every other.
    """
    signed = stored(documents.select("doc_id", "text").mapInArrow(_signatures(shingle_words), _SIGNATURES), "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("set_hash").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("first").alias("first"), F.first("second").alias("second"))
    nodes = stored(nodes.where("node is not null"), "shingle-sets")
    keys = nodes.select("node", "second", F.explode("first").alias("x")).select("node", "x", F.explode("second").alias("y")).select("node", F.xxhash64("x", "y").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub != other").select("key", "hub")
    candidates = connected_components(keys.join(hubs, "key").where("node != hub").select("node", "hub"))

    grouped = candidates.union(candidates.select("component", "component").distinct().toDF("node", "component"))
    grouped = grouped.join(nodes.select("node", "n_shingles", "set_hash"), "node")
    blocks = grouped.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    tasks = grouped.join(blocks, "component").withColumn("own", own).select(
        "node", "set_hash", "component", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("blocks") - 1, F.lit(0)))).alias("other"),
        "blocks").where("blocks = 1 or own != other")
    tasks = tasks.select("node", "set_hash", F.struct("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("task"))
    texts = documents.select(F.col("doc_id").alias("node"), "text")
    placed = tasks.join(texts, "node").withColumn("task", F.xxhash64("task")).repartition("task").sortWithinPartitions("task")
    links = placed.select("task", "node", "set_hash", "text").mapInArrow(_confirm(shingle_words), "a long, b long")
    merged = connected_components(stored(links, "links"))

    named = nodes.select("set_hash", "node").join(merged, "node", "left").select("set_hash", F.coalesce("component", "node").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Documents less those near a document with a smaller doc_id; columns stay as they are."""
    dropped = duplicate_groups(documents, shingle_words).where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and which one of each group to keep."""
    groups = duplicate_groups(read_table(spark, folder, "documents"), 2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
