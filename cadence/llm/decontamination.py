"""Find and remove benchmark passages in training documents.

A generalised suffix automaton holds the word sequences of all benchmark items.
Document words stream through it; at each word it knows the longest match that
ends there.  A match as long as a window (``window`` words, or a whole shorter
item) is a hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.text_arrays import LETTER_OR_DIGIT, chunks, pair_hashes, words
from cadence.sources.tables import read_table

WINDOW = 10
BLOCK_CHARS = 4_000_000  # benchmark text held by one automaton

_SEEN = 1 << 22  # slots of the filters that find stretches worth streaming
_FOUND = T.StructType([
    T.StructField("_n_words", T.LongType()),
    T.StructField("_spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("_items", T.ArrayType(T.StringType())),
])


class PassageAutomaton:
    """Suffix automaton of the items' words, with the items that own each window."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int):
        items = [(name, [int(h) for h in hashes]) for name, hashes in items if len(hashes)]
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, sequence in items:
            state = 0
            for word in sequence:
                state = self._extend(state, word)
        self.windows = sorted({min(len(sequence), window) for _, sequence in items}, reverse=True)
        owners: dict[tuple[int, int], set[str]] = defaultdict(set)
        for name, sequence in items:
            size = min(len(sequence), window)
            for end, state, length in self.stream(sequence):
                if length >= size:
                    owners[self._suffix(state, size), size].add(name)
        self.owners = dict(owners)
        self.known, self.known_pairs = np.zeros(_SEEN, bool), np.zeros(_SEEN, bool)
        for _, sequence in items:
            hashes = np.array(sequence, np.uint64)
            self.known[hashes % _SEEN] = True
            self.known_pairs[pair_hashes(hashes[:-1], hashes[1:]) % _SEEN] = True

    def _new(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached from ``state``, cut off so that it is exactly one word longer."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def stream(self, sequence: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: the position after it, and state and length of the longest match ending there."""
        state = length = 0
        for end, word in enumerate(sequence, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            yield end, state, length

    def hits(self, sequence: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and owning items of each window in the sequence."""
        for end, state, length in self.stream(sequence):
            for size in self.windows:
                if length >= size:
                    state = self._suffix(state, size)
                    if found := self.owners.get((state, size)):
                        yield end - size, end, found

    def stretches(self, hashes: np.ndarray, same_text: np.ndarray) -> Iterator[tuple[int, int]]:
        """Runs of words in which every word and neighbouring pair may be an item's; no window lies outside."""
        if not self.windows or not len(hashes):
            return
        known = self.known[hashes % _SEEN]
        joined = np.zeros(len(hashes) + 1, bool)
        both = np.flatnonzero(known[:-1] & known[1:] & same_text)
        joined[both + 1] = self.known_pairs[pair_hashes(hashes[both], hashes[both + 1]) % _SEEN]
        starts, ends = np.flatnonzero(known & ~joined[:-1]), np.flatnonzero(known & ~joined[1:]) + 1
        long_enough = ends - starts >= self.windows[-1]
        yield from zip(starts[long_enough].tolist(), ends[long_enough].tolist())


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _without(text: bytes, starts: np.ndarray, ends: np.ndarray, spans: list[list[int]]) -> str:
    """The text less its hit words and what stands between them."""
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : starts[start]])
        at = ends[end - 1]
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


def _scanner(automaton, carry: list[str], cut: float | None):
    def scan(batches):
        for batch in chunks(batches, "text"):
            texts = batch.column("text")
            found = words(texts, LETTER_OR_DIGIT)
            spans, items = batch.column("_spans").to_pylist(), batch.column("_items").to_pylist()
            touched = set()
            for start, end in automaton.value.stretches(found.hashes, found.same_text_as_next()):
                row = int(np.searchsorted(found.bounds, start, "right")) - 1
                first = start - int(found.bounds[row])
                for a, b, names in automaton.value.hits(found.hashes[start:end].tolist()):
                    spans[row].append([first + a, first + b])
                    items[row] = list({*items[row], *names})
                    touched.add(row)
            for row in touched:
                spans[row] = _merged(spans[row])
            columns = {name: batch.column(name) for name in carry}
            if cut is not None:
                new = texts.to_pylist()
                for row, hit in enumerate(spans):
                    if hit and sum(b - a for a, b in hit) <= cut * found.counts[row]:
                        low, high = found.bounds[row], found.bounds[row + 1]
                        base = found.offsets[row]
                        new[row] = _without(found.data[base : found.offsets[row + 1]].tobytes(), found.starts[low:high] - base, found.ends[low:high] - base, hit)
                columns["text"] = pa.array(new, pa.string())
            columns |= {"_n_words": pa.array(found.counts, pa.int64()), "_spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))), "_items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict(columns)

    return scan


def _hit_words() -> Column:
    return F.aggregate("_spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, carry: list[str] | None = None,
                  cut_below: float | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document: ``_n_words``, merged hit ``_spans`` (word positions) and the ``_items`` found.

    ``carry`` names the document columns to return (default: all but text).
    With ``cut_below``, ``text`` comes back without its hit words where they are
    at most that share of the document.  Null and empty texts have no words and
    no hits; items without words match nothing; repeated rows stay.

    The benchmark is split into blocks of about ``block_chars`` characters.  One
    automaton per block is broadcast, and documents pass through all of them in
    turn without a shuffle.
    """
    spark = documents.sparkSession
    carry = [c for c in documents.columns if c != "text"] if carry is None else carry
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null and item_id is not null")
    blocks = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    columns = list(dict.fromkeys([*carry, "text"]))
    out = documents.select(*columns, F.lit(0).cast("long").alias("_n_words"), *(F.array().cast(_FOUND[c].dataType).alias(c) for c in ("_spans", "_items")))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        automaton = PassageAutomaton(((r.item, words(pa.array([r.text]), LETTER_OR_DIGIT).hashes) for r in rows), window)
        last = block == blocks - 1
        kept = [c for c in (carry if last else columns) if c != "text" or cut_below is None or not last]
        cut = cut_below if last else None
        fields = [documents.schema[c] for c in kept] + [documents.schema["text"]] * (cut is not None)
        out = out.mapInArrow(_scanner(spark.sparkContext.broadcast(automaton), kept, cut), T.StructType([*fields, *_FOUND.fields]))
    return out


def remove_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_coverage: float = 0.5) -> DataFrame:
    """Documents less their benchmark passages; those covered beyond ``most_coverage`` go altogether.

    Clean documents come back unchanged, null texts included.
    """
    found = find_passages(documents, benchmark, window, documents.columns, most_coverage)
    return found.where(_hit_words() <= most_coverage * F.col("_n_words")).select(*documents.columns)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words lie in benchmark passages, and a digest of the items found."""
    found = find_passages(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("_n_words").alias("n_words"), _hit_words().alias("n_hit"), F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("_items"), ","), 256).alias("items_sha256"), (_hit_words() > 0).alias("contaminated"),
    )
