"""Find each song's chorus: the longest block of lines that it repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import is_valid_lyric_line, strip_whitespace
from cadence.operators.lines import with_lines

LEAST_LINES = 3


def longest_repeat(lines: list[str], least: int = LEAST_LINES) -> tuple[int, int, int] | None:
    """Start, length and number of occurrences of the longest block that comes again after its end.

    Blocks of 1, 2, 4 ... lines get numbers that are equal where the blocks are, and a
    block of any length is known by the two such blocks that cover it.  If a block
    comes again, so does its beginning, hence the greatest length is found by bisection.
    """
    known: dict = {}
    numbers = [np.array([known.setdefault(line, len(known)) for line in lines], np.int64)]
    while len(numbers[-1]) > 1 << len(numbers) - 1:
        half = 1 << len(numbers) - 1
        pairs = numbers[-1][:-half] * len(lines) + numbers[-1][half:]
        numbers.append(np.unique(pairs, return_inverse=True)[1])

    def repeat(size: int) -> tuple[int, np.ndarray] | None:
        level = size.bit_length() - 1
        own = numbers[level]
        blocks = own[: len(lines) - size + 1] * len(lines) + own[size - (1 << level) :][: len(lines) - size + 1]
        _, first, of = np.unique(blocks, return_index=True, return_inverse=True)
        again = np.arange(len(blocks)) - first[of] >= size
        return (int(first[of[again]].min()), blocks) if again.any() else None

    low, high = least - 1, len(lines) // 2
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if repeat(middle) else (low, middle - 1)
    if low < least:
        return None
    start, blocks = repeat(low)
    times, end = 0, start
    for at in np.flatnonzero(blocks == blocks[start]).tolist():
        if at >= end:
            times, end = times + 1, at + low
    return start, low, times


def _find(batches):
    for batch in batches:
        rows = []
        for path, lines, keys in zip(*(batch.column(c) for c in ("path", "lines", "keys"))):
            found = longest_repeat(keys.as_py())
            if found:
                start, size, times = found
                rows.append((path.as_py(), size, times, "\n".join(lines.as_py()[start : start + size])))
        if rows:
            columns = zip(("path", "lines", "times", "chorus"), zip(*rows), (pa.string(), pa.int32(), pa.int32(), pa.string()))
            yield pa.RecordBatch.from_pydict({name: pa.array(values, kind) for name, values, kind in columns})


def find_choruses(corpus: DataFrame) -> DataFrame:
    """Per song with a repeated block: its ``lines``, how many ``times`` it comes, and the ``chorus`` itself.

    Only lines worth analysing count, without empty ones; case and surrounding white space do not matter.
    """
    kept = with_lines(corpus).select("path", F.filter("lines", lambda line: (line != "") & is_valid_lyric_line(line)).alias("lines"))
    keyed = kept.withColumn("keys", F.transform("lines", lambda line: F.lower(strip_whitespace(line))))
    return keyed.mapInArrow(_find, "path string, lines int, times int, chorus string")
