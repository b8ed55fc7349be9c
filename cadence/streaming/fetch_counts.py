"""Counts of catalog fetches per artist and day, kept current from a stream.

Spark keeps, per song, the fetches seen so far.  A new one changes the counts of its
artist and day, and takes the mark "new song" from a later day if it comes late.  Only
these changes are written; the counts are their sums.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cadence.streaming.running_sums import add_changes, current_sums

_DAY_MICROS = 86_400_000_000
_KEYS = ["artist_name", "day"]
_COUNTS = "artist_name string, day int, fetches long, songs long, new_songs long"


def count_changes(seen: list, fetches: list) -> Counter:
    """Changes of counts by (artist, day, count) as a song's ``fetches`` join those ``seen``, in place.

    A fetch is a time in microseconds and an artist; the same time again is a copy.
    """
    changes: Counter = Counter()
    times = {at for at, _ in seen}
    for at, artist in fetches:
        if at in times:
            continue
        row = (artist, at // _DAY_MICROS)
        changes[*row, "fetches"] += 1
        changes[*row, "songs"] += all((a, t // _DAY_MICROS) != row for t, a in seen)
        if not seen or at < seen[0][0]:
            if seen:
                changes[seen[0][1], seen[0][0] // _DAY_MICROS, "new_songs"] -= 1
            changes[*row, "new_songs"] += 1
            seen.insert(0, [at, artist])
        else:
            seen.append([at, artist])
        times.add(at)
    return changes


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = json.loads(state.get[0]) if state.exists else []
    changes: Counter = Counter()
    for batch in batches:
        changes.update(count_changes(seen, list(zip(batch["at"].tolist(), batch["artist_name"].tolist()))))
    state.update((json.dumps(seen),))
    rows = [(artist, day, *(n if count == name else 0 for name in ("fetches", "songs", "new_songs"))) for (artist, day, count), n in changes.items() if n]
    if rows:
        yield pd.DataFrame(rows, columns=["artist_name", "day", "fetches", "songs", "new_songs"])


def count_fetches(fetches: DataFrame, out: str, checkpoint: str):
    """Keep the counts under ``out`` current; progress and the fetches seen are in ``checkpoint``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        add_changes(batch, _KEYS, out, batch_id)

    keyed = fetches.select("song_id", "artist_name", F.unix_micros("fetched_at").alias("at")).groupBy("song_id")
    changes = keyed.applyInPandasWithState(_update, _COUNTS, "seen string", "update", GroupStateTimeout.NoTimeout)
    return changes.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per ``artist_name`` and UTC ``day``: distinct ``fetches`` and ``songs``, and songs first fetched then."""
    return current_sums(spark, _KEYS, out, _COUNTS).withColumn("day", F.date_from_unix_date("day"))
