"""Group documents whose SimHash fingerprints differ in few bits.

Search by the general pigeonhole principle: the 64 bits are dealt into parts, and each
part gets a radius.  If the radii plus one add up to more than the bits that may differ,
two such fingerprints are within the radius in some part.  Bits that go together share a
part, which keeps the other parts evenly spread, and the radii are those with the least
expected work by a dynamic programme; a part with radius -1 is not searched.

A fingerprint is filed under its part with up to radius set bits cleared, so two within
the radius meet where the bits that only one has are cleared.  Fingerprints that meet are
compared in full.
"""

from __future__ import annotations

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.llm.text_arrays import NOT_SPACE
from cadence.llm.word_lists import word_lists, word_table
from cadence.sources.stored import stored
from cadence.sources.tables import read_table

SHINGLE_WORDS, HASH_SEED = 3, 42
MOST_DIFFERENT = 3  # bits
BLOCK = 8192  # fingerprints compared with each other in one go, at most twice as many
PAIRS_PER_KEY = 200  # comparisons that take as long as sending one key

_TABLE = word_table(NOT_SPACE)
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """Bit k is set if it is in over half of the text's ``size``-word shingles, repeats included.

    A shorter text is one shingle; a text without words has no bit set.
    """
    total, counts, words = 0, np.zeros(64, np.int64), []
    for _, words in word_lists(text, _TABLE, overlap=size - 1):
        shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        total += len(hashes)
        counts += np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    if words and not total:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int(_BITS[2 * counts > total].sum(dtype=np.uint64))


def _fingerprints(batches):
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])


def _unsigned(batch: pa.RecordBatch, name: str = "bits") -> np.ndarray:
    return batch.column(name).to_numpy().view(np.uint64)


def _set_together(batches):
    """For each pair of bits, how many fingerprints have both."""
    counts = np.zeros((64, 64))
    for batch in batches:
        is_set = ((_unsigned(batch)[:, None] & _BITS) > 0).astype(np.float32)
        counts += is_set.T @ is_set
    yield pa.RecordBatch.from_pydict({"pair": pa.array(np.arange(64 * 64)), "n": pa.array(counts.ravel().astype(np.int64))})


def correlated_parts(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, each grown from one bit by those that go with it most."""
    share = together.diagonal() / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    ties = np.abs(together / total - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(ties, 0)
    left, dealt = list(range(64)), []
    for k in range(parts, 0, -1):
        part = [max(left, key=lambda bit: (ties[bit, left].sum(), -bit))]
        left.remove(part[0])
        while len(part) < (len(left) + len(part)) / k:
            part.append(max(left, key=lambda bit: (ties[bit, part].sum(), -bit)))
            left.remove(part[-1])
        dealt.append(sorted(part))
    return dealt


def _costs(part: list[int], share: np.ndarray, total: int, equal: float | None = None) -> list[float]:
    """Expected work of searching the part with radius -1, 0, 1 ...; ``equal`` is the measured share of equal pairs."""
    differ = 2 * share[part] * (1 - share[part])
    chances = np.zeros(2 * MOST_DIFFERENT + 1)  # that two fingerprints differ in so many bits of the part
    chances[0] = 1
    for d in differ:
        chances[1:] = chances[1:] * (1 - d) + chances[:-1] * d
        chances[0] *= 1 - d
    if equal is not None:
        chances *= equal / chances[0]
    costs = [0.0]
    for radius in range(MOST_DIFFERENT + 1):
        keys = sum(math.comb(max(1, int(share[part].sum())), k) for k in range(radius + 1))
        costs.append(total * keys + total**2 * min(1.0, chances[: 2 * radius + 1].sum()) / PAIRS_PER_KEY)
    return costs


def allot_radii(costs: list[list[float]], most: int = MOST_DIFFERENT) -> tuple[float, list[int]]:
    """The cheapest radius per part such that the radii plus one add up to ``most`` + 1."""
    best = {0: (0.0, [])}
    for part in costs:
        step: dict = {}
        for used, (cost, radii) in best.items():
            for extra in range(min(most + 1 - used, len(part) - 1) + 1):
                new = (cost + part[extra], [*radii, extra - 1])
                if used + extra not in step or new < step[used + extra]:
                    step[used + extra] = new
        best = step
    return best[most + 1]


def plan_search(nodes: DataFrame) -> list[tuple[list[int], int]]:
    """Parts of the 64 bits and their radii, from statistics of all fingerprints."""
    found = nodes.select("bits").mapInArrow(_set_together, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    together = np.zeros(64 * 64)
    for row in found.collect():
        together[row.pair] = row.n
    together, total = together.reshape(64, 64), nodes.count()
    share = together.diagonal() / max(total, 1)
    choices = [correlated_parts(together, max(total, 1), n) for n in range(2, MOST_DIFFERENT + 2)]
    parts = min(choices, key=lambda parts: allot_radii([_costs(p, share, total) for p in parts])[0])
    masks = [int(_BITS[p].sum(dtype=np.uint64).view(np.int64)) for p in parts]
    values = nodes.select(F.posexplode(F.array(*(F.col("bits").bitwiseAND(m) for m in masks))).alias("part", "value"))
    sizes = values.groupBy("part", "value").count().groupBy("part").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs"))
    equal = {row.part: row.pairs / total**2 for row in sizes.collect()}
    radii = allot_radii([_costs(p, share, total, equal.get(k)) for k, p in enumerate(parts)])[1]
    return list(zip(parts, radii))


def _keys(plan: list[tuple[list[int], int]]):
    """File each fingerprint under its parts with up to radius set bits cleared."""
    cleared = [(_BITS[part].sum(dtype=np.uint64), np.array([sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(part, k)], np.uint64)) for part, radius in plan if radius >= 0]

    def file(batches):
        for batch in batches:
            bits = _unsigned(batch)
            for mask, choices in cleared:
                for choice in choices:
                    own = bits[(bits & choice) == choice]
                    yield pa.RecordBatch.from_pydict({"key": pa.array((own & mask & ~choice).view(np.int64)), "bits": pa.array(own.view(np.int64))})

    return file


def linked(bits: np.ndarray, most: int = MOST_DIFFERENT) -> list[tuple[np.uint64, np.ndarray]]:
    """Fingerprints, each with near ones, that join the same groups as all links between near ones would."""
    left, links, queue = bits, [], []
    while len(left):
        if queue:
            at = queue.pop()
        else:
            at, left = left[0], left[1:]
        near = np.bitwise_count(left ^ at) <= most
        if near.any():
            reached = left[near]
            links.append((at, reached))
            queue.extend(reached)
            left = left[~near]
    return links


def _compare(batches):
    """Rows arrive sorted by task; the fingerprints of one task are compared with each other."""
    links: list = []

    def sent():
        ends = np.repeat(np.array([at for at, _ in links], np.uint64), [len(near) for _, near in links])
        return pa.RecordBatch.from_pydict({"a": pa.array(ends.view(np.int64)), "b": pa.array(np.concatenate([near for _, near in links]).view(np.int64))})

    task, held = None, []
    for batch in batches:
        tasks, bits = batch.column("task").to_numpy(), _unsigned(batch)
        cuts = np.flatnonzero(np.diff(tasks, prepend=tasks[:1] - 1)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(tasks)]):
            if tasks[start] != task:
                if held:
                    links += linked(np.unique(np.concatenate(held)))
                task, held = tasks[start], []
            held.append(bits[start:end])
        if links:
            yield sent()
            links.clear()
    if held:
        links += linked(np.unique(np.concatenate(held)))
        if links:
            yield sent()


def near_fingerprints(nodes: DataFrame, plan: list[tuple[list[int], int]], block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints in column ``bits`` that join all near ones.

    Where more than ``block`` fingerprints meet, they are compared in blocks, every block with every other.
    """
    keys = stored(nodes.select("bits").mapInArrow(_keys(plan), "key long, bits long"), "fingerprint-keys")
    meetings = keys.groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("bits"), "blocks")
    tasks = keys.join(meetings, "key").withColumn("own", own).select(
        "key", "bits", "blocks", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).where("blocks = 1 or own != other")
    task = F.when(F.col("blocks") == 1, F.xxhash64("key")).otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    placed = tasks.select(task.alias("task"), "bits").repartition("task").sortWithinPartitions("task")
    return placed.mapInArrow(_compare, "a long, b long")


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in at
    most MOST_DIFFERENT bits, the document's own included.  Null and empty texts have
    fingerprint zero and are linked like others.  Rows without doc_id link others, but name no group.
    """
    signed = stored(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    nodes = stored(signed.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    merged = connected_components(stored(near_fingerprints(nodes, plan_search(nodes)), "links"))
    named = stored(nodes.join(merged.withColumnRenamed("node", "bits"), "bits", "left").select("bits", "least", F.coalesce("component", "bits").alias("component")), "components")
    first = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(first, "component").select("bits", "component_id")
    return signed.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """Documents less those near a document with a smaller doc_id; columns stay as they are."""
    dropped = fingerprint_groups(documents).where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints nearly agree."""
    return fingerprint_groups(read_table(spark, folder, "documents"))
