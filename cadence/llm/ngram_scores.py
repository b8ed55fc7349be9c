"""Score texts with a bigram model kept in a log-frequency Bloom filter.

A bigram counted c times enters the filter once for each level 1..1 + log2(c).
Probing level after level until one is missing gives the quantised count back.
The filter is built in sections, each by one task from all partial counts of its
range of hashes.  Word counts are exact: the commonest words are a table of
bounded size that every worker holds, and all others are joined.  Every bigram
counts.  One that begins with a rarer word lies in that word's section of the filter,
next to how often the word has a successor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.stored import stored
from cadence.llm.text_arrays import Words, chunks, mix, pair_hashes, words
from cadence.sources.tables import read_table

COMMON_WORDS = 1 << 18  # words whose counts every worker holds
FILTER_BYTES = 256 << 20  # of the filter that workers hold at a time; more means more passes
SECTION_TOKENS = 1 << 21  # bigram occurrences behind one section
FLUSH = 1 << 21  # hashes gathered in a task before they are summed and sent on
BITS_PER_ENTRY, PROBES = 8, 3
BIGRAM_WEIGHT = 0.1  # of the bigram estimate against the word's own frequency

_START, _END = np.uint64(0xA5A5F00D), np.uint64(0x5A5AE0D1)  # stand before and after each text
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _tokens(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and one end per text, the bigram ending at each, and where texts start."""
    tokens = np.insert(found.hashes, found.bounds[1:], _END)
    starts = found.bounds[:-1] + np.arange(len(found.bounds) - 1)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[starts] = _START
    return tokens, before, starts


def _beside(first: np.ndarray, hashes: np.ndarray, shift: np.uint64) -> np.ndarray:
    """The hashes, moved to the sections of the words ``first``."""
    low = (np.uint64(1) << shift) - np.uint64(1)
    return first & ~low | hashes & low


def _as_first(first: np.ndarray, shift: np.uint64) -> np.ndarray:
    """Under which hashes the filter counts the bigrams that begin with these rarer words."""
    return _beside(first, mix(first + _ODD[0]), shift)


def _bigrams(before: np.ndarray, tokens: np.ndarray, rarer: np.ndarray, shift: np.uint64) -> np.ndarray:
    """Hashes of the bigrams in the filter; ``rarer`` marks those that begin with a rarer word."""
    pairs = pair_hashes(before, tokens)
    pairs[rarer] = _beside(before[rarer], pairs[rarer], shift)
    return pairs


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return hashes[starts], np.add.reduceat(counts, starts, dtype=np.int64)


def _partial_counts(batches, values):
    """Summed (hash, count) arrays of at most about FLUSH entries."""
    parts, held = [], 0
    for batch in chunks(batches, "text"):
        hashes, counts = np.unique(values(words(batch.column("text"))), return_counts=True)
        if len(hashes):
            parts.append((hashes, counts))
        held += len(hashes)
        if held >= FLUSH:
            parts = [_summed(parts)]
            held = len(parts[0][0])
            if held >= FLUSH // 2:
                yield parts.pop()
                held = 0
    if parts:
        yield _summed(parts)


def _count_words(batches):
    for hashes, counts in _partial_counts(batches, lambda found: _tokens(found)[0]):
        yield pa.RecordBatch.from_pydict({"word": pa.array(hashes.view(np.int64)), "n": pa.array(counts.astype(np.int64))})


def _send_bigrams(section_bits: int, common):
    shift = np.uint64(64 - section_bits)

    def pairs(found: Words) -> np.ndarray:
        tokens, before, starts = _tokens(found)
        rarer = _contexts(_look_up(*common.value, tokens), starts, common.value) == 0
        return np.concatenate((_bigrams(before, tokens, rarer, shift), _as_first(before[rarer], shift)))

    def send(batches):
        for hashes, counts in _partial_counts(batches, pairs):
            cuts = np.searchsorted(hashes >> np.uint64(64 - section_bits), np.arange((1 << section_bits) + 1)).tolist()
            counts = counts.astype(np.uint32)
            for section, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                if end > start:
                    yield pa.RecordBatch.from_pydict({
                        "section": pa.array([section]), "hashes": pa.array([hashes[start:end].tobytes()], pa.binary()),
                        "counts": pa.array([counts[start:end].tobytes()], pa.binary())})

    return send


def _places(hashes: np.ndarray, level: int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    spread = (hashes + np.uint64(level)) * _ODD[probe]
    return (spread ^ spread >> np.uint64(29)) * _ODD[(probe + 1) % PROBES] % bits


def _build(section: int, parts: list) -> pa.RecordBatch:
    hashes, counts = _summed(parts)
    levels = 1 + np.log2(counts).astype(np.int64)
    size = -(-int(levels.sum()) * BITS_PER_ENTRY // 8)
    marked = np.zeros(size * 8, bool)
    for level in range(1, int(levels.max()) + 1):
        own = hashes[levels >= level]
        for probe in range(PROBES):
            marked[_places(own, level, probe, np.uint64(size * 8))] = True
    return pa.RecordBatch.from_pydict({"section": pa.array([section]), "bytes": pa.array([size]), "bits": pa.array([np.packbits(marked, bitorder="little").tobytes()], pa.binary())})


def _build_sections(batches):
    """Rows arrive sorted by section."""
    current, parts = None, []
    for batch in batches:
        for section, hashes, counts in zip(batch.column("section").to_pylist(), batch.column("hashes"), batch.column("counts")):
            if section != current:
                if parts:
                    yield _build(current, parts)
                current, parts = section, []
            parts.append((np.frombuffer(hashes.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.uint32)))
    if parts:
        yield _build(current, parts)


class FrequencyFilter:
    """Some sections of the filter, held by a worker."""

    def __init__(self, section_bits: int, sections: list[tuple[int, bytes]]):
        self.shift = np.uint64(64 - section_bits)
        self.offsets, self.sizes = (np.zeros(1 << section_bits, np.uint64) for _ in range(2))
        at = 0
        for section, bits in sections:
            self.offsets[section], self.sizes[section] = at * 8, len(bits) * 8
            at += len(bits)
        self.bits = np.frombuffer(b"".join(bits for _, bits in sections), np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return self.sizes[hashes >> self.shift] > 0

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Quantised counts: the middle of the level reached, 0 if the first is missing."""
        levels = np.zeros(len(hashes), np.int64)
        left, level = np.arange(len(hashes)), 1
        while len(left):
            for probe in range(PROBES):
                section = hashes[left] >> self.shift
                at = self.offsets[section] + _places(hashes[left], level, probe, self.sizes[section])
                left = left[(self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
            levels[left] = level
            level += 1
        return np.where(levels > 0, 2.0 ** (levels - 1) * np.where(levels > 1, 1.4, 1.0), 0.0)


def _look_up(table: np.ndarray, counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Counts of the hashes, 0 where the table lacks them."""
    if not len(table):
        return np.zeros(len(hashes), np.int64)
    unique, inverse = np.unique(hashes, return_inverse=True)
    at = np.minimum(np.searchsorted(table, unique), len(table) - 1)
    return np.where(table[at] == unique, counts[at], 0)[inverse]


def _contexts(known: np.ndarray, starts: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The counts of what stands before each token: 0 for rarer words; a text begins as often as one ends."""
    context = np.append(0, known[:-1])
    context[starts] = _look_up(*common, np.array([_END]))[0]
    return context


def _lists(chosen: np.ndarray, starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """The chosen tokens' values, one list per text."""
    ends = np.add.accumulate(np.add.reduceat(chosen, starts, dtype=np.int64))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values[chosen]))


def _scorer(model, first: bool, last: bool, keep: list[str]):
    """Scores of one pass: bigrams are scored where their section is held, all other tokens in the first pass."""
    def score(batches):
        common, bigrams, in_filter, floor, whole = model.value
        for batch in chunks(batches, "text"):
            tokens, before, starts = _tokens(words(batch.column("text")))
            known = _look_up(*common, tokens)
            context = _contexts(known, starts, common)
            rarer = context == 0
            pairs = _bigrams(before, tokens, rarer, bigrams.shift)
            # Training texts lack what a whole table lacks, and its bigrams.
            paired = in_filter[pairs >> bigrams.shift] & ~(whole & (rarer | (known == 0)))
            own = np.flatnonzero(paired & bigrams.holds(pairs))
            context = context.astype(float)
            few = own[rarer[own]]
            context[few] = bigrams.counts(_as_first(before[few], bigrams.shift))
            together = np.zeros(len(tokens))
            together[own] = np.where(context[own] > 0, np.minimum(1.0, bigrams.counts(pairs[own]) / np.maximum(context[own], 1.0)), 0.0)
            now = ~paired if first else np.zeros(len(tokens), bool)
            now[own] = True
            now[known == 0] = first
            logs = np.where(now, np.log10(BIGRAM_WEIGHT * np.where(known > 0, together, 0.0) + (1 - BIGRAM_WEIGHT) * (known + 0.5) / floor), 0.0)
            columns = {name: batch.column(name) for name in keep + ([] if last else ["text"])}
            columns["score"] = pa.array(np.add.reduceat(logs, starts) + batch.column("score").to_numpy())
            if first:
                columns |= {
                    "n_tokens": pa.array(np.diff(np.append(starts, len(tokens)))), "n_known": pa.array(np.add.reduceat(known > 0, starts, dtype=np.int64)),
                    "base_score": pa.array(np.add.reduceat(np.log10((known + 0.5) / floor), starts)), "rest": _lists(known == 0, starts, tokens.view(np.int64)),
                    "together": _lists(known == 0, starts, together)}
            else:
                found = together[known == 0] + batch.column("together").flatten().to_numpy()
                together[known == 0] = found
                columns["together"] = _lists(known == 0, starts, together)
            yield pa.RecordBatch.from_pydict(columns)

    return score


def score_texts(documents: DataFrame, training: DataFrame, common_words: int = COMMON_WORDS, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, token counts, ``base_score`` and ``score``.

    Tokens are words without white space, A-Z lower-cased, and one end per text;
    a null text is an empty one.  ``base_score`` sums log10 of the words' smoothed
    frequencies in ``training``; ``score`` is the model's log10 probability.
    """
    spark = documents.sparkSession
    counted = stored(training.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    step = F.floor(F.log2("n") * 16).cast("int")
    steps = counted.groupBy(step.alias("step")).agg(F.count("*").alias("distinct"), F.sum("n").alias("n")).orderBy(F.desc("step")).collect()
    total, distinct = sum(r.n for r in steps), sum(r.distinct for r in steps)
    held, lowest = 0, 1 << 30
    for row in steps:
        if held + row.distinct > common_words:
            break
        held, lowest = held + row.distinct, row.step
    found = counted.where(step >= lowest).toArrow()
    table, counts = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(table)
    common = table[order], counts[order]

    section_bits = max(1, (total // SECTION_TOKENS).bit_length())
    sent = training.select("text").mapInArrow(_send_bigrams(section_bits, spark.sparkContext.broadcast(common)), "section long, hashes binary, counts binary")
    built = stored(sent.repartition(1 << section_bits, "section").sortWithinPartitions("section").mapInArrow(_build_sections, "section long, bytes long, bits binary"), "bigram-filter")
    groups: list[list[int]] = [[]]
    room = filter_bytes
    for row in built.select("section", "bytes").orderBy("section").collect():
        if row.bytes > room and groups[-1]:
            groups.append([])
            room = filter_bytes
        groups[-1].append(row.section)
        room -= row.bytes
    in_filter = np.isin(np.arange(1 << section_bits), sum(groups, []))

    floor = total + 0.5 * (distinct + 1)
    scored = documents.select("doc_id", "text", F.lit(0.0).alias("score"))
    fields = {"doc_id": documents.schema["doc_id"].dataType.simpleString()}
    sums = {"n_tokens": "long", "n_known": "long", "base_score": "double", "rest": "array<long>", "together": "array<double>"}
    for k, group in enumerate(groups):
        sections = [(r.section, bytes(r.bits)) for r in built.where(F.col("section").isin(group)).select("section", "bits").collect()] if group else []
        model = spark.sparkContext.broadcast((common, FrequencyFilter(section_bits, sections), in_filter, floor, held == distinct))
        last = k == len(groups) - 1
        new = {} if k else sums
        schema = fields | ({} if last else {"text": "string"}) | {"score": "double"} | new
        scored = scored.mapInArrow(_scorer(model, not k, last, list(fields)), ", ".join(f"{n} {t}" for n, t in schema.items()))
        fields |= new
    if held < distinct:
        scored = _add_rarer_words(stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores"), counted.where(step < lowest), floor)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def _add_rarer_words(scored: DataFrame, rarer: DataFrame, floor: float) -> DataFrame:
    """Complete counts and scores, in which words beyond the table count as unseen so far."""
    chance = BIGRAM_WEIGHT * F.col("together") + (1 - BIGRAM_WEIGHT) * (F.col("n") + 0.5) / floor
    known = scored.select("row", F.inline(F.arrays_zip("rest", "together"))).join(rarer.withColumnRenamed("word", "rest"), "rest")
    known = known.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(2 * F.col("n") + 1)).alias("more"),
                                     F.sum(F.log10(chance / ((1 - BIGRAM_WEIGHT) * 0.5 / floor))).alias("more_score"))
    more = {"n_known": "more_known", "base_score": "more", "score": "more_score"}
    return scored.drop("rest", "together").join(known, "row", "left").withColumns({c: F.col(c) + F.coalesce(m, F.lit(0)) for c, m in more.items()})


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learnt from four fifths of them."""
    part = F.crc32(F.col("doc_id").cast("string")) % 5
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = score_texts(documents, documents.where(part != 1))
    return scores.select("doc_id", (part == 1).alias("held_out"), *scores.columns[1:])
