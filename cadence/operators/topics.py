"""Find the themes of a group's songs as weighted words, by non-negative factorization.

Every song is a row of word frequencies, and a group's topics are the few
non-negative rows that its songs are best mixed from.  Several random starts are
fitted side by side on a bounded number of songs per group, as the result depends on
the start.  The best one is then carried on over all songs: Spark sums what each song
has in common with the topics, then what each word has in common with the songs, and
each sum leads to a least-squares problem of one row.  Nothing but matrices of topics
by topics reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import hash_uniform
from cadence.operators.features import term_counts
from cadence.sources.stored import stored

TOPICS = 10
STARTS, START_SONGS = 10, 1000  # per group; START_SONGS is about how many songs a start is fitted on
LEAST_GAIN, MAX_ROUNDS = 1e-4, 100  # a round over all songs that lowers the error by a smaller part is the last
START_GAIN, START_ROUNDS = 1e-5, 500
SWEEPS = 100


def improve(factors: np.ndarray, products: np.ndarray, gram: np.ndarray, sweeps: int) -> None:
    """Lower the squared error of every row of ``factors`` in place, one topic at a time.

    ``products`` holds each row's inner products with the other side's topics, and
    ``gram`` those of the topics with each other.  A topic of length 0 is left as it is.
    """
    for _ in range(sweeps):
        for topic in np.flatnonzero(gram.diagonal() > 0):
            step = (products[:, topic] - factors @ gram[:, topic]) / gram[topic, topic]
            factors[:, topic] = np.maximum(0, factors[:, topic] + step)


def spread(products: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Factors to begin with, shared evenly among equal topics so that none of them falls idle."""
    return products / np.maximum(gram.sum(axis=1), 1e-300)


def fit_start(x: np.ndarray, topics: int, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """Topics (words x topics) of the rows of ``x`` from one random start, and their squared error.

    A start takes random songs as topics, different ones first, so that no more
    different songs than topics leave no error.
    """
    topics = min(topics, len(x))
    different = np.unique((x @ rng.random(x.shape[1])).round(12), return_index=True)[1]
    chosen = rng.permutation(different)[:topics]
    words = x[np.append(chosen, rng.choice(len(x), topics - len(chosen)))].T.copy()
    songs = spread(x @ words, words.T @ words)
    square = error = float((x * x).sum())
    for _ in range(START_ROUNDS):
        improve(songs, x @ words, words.T @ words, 5)
        products, gram = x.T @ songs, songs.T @ songs
        improve(words, products, gram, 5)
        before, error = error, square - 2 * float((words * products).sum()) + float(((words @ gram) * words).sum())
        if before - error <= START_GAIN * before:
            break
    return words, error


def _best_starts(entries: DataFrame, topics: int, seed: int, start_songs: int) -> DataFrame:
    """``group, word, factors`` of the best start of each group."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["song_id", "word"])
        song, word = pd.factorize(rows["song_id"])[0], pd.factorize(rows["word"], sort=True)
        x = np.zeros((song.max() + 1, len(word[1])))
        x[song, word[0]] = rows["x"]
        group, start = int(rows["group"].iloc[0]), int(rows["start"].iloc[0])
        factors, error = fit_start(x, topics, np.random.default_rng([seed, start]))
        factors = np.pad(factors, ((0, 0), (0, topics - factors.shape[1])))
        return pd.DataFrame({"group": group, "start": start, "error": error, "word": word[1], "factors": list(factors)})

    sizes = entries.groupBy("group").agg(F.count_distinct("song_id").alias("songs"))
    sample = entries.join(F.broadcast(sizes), "group").where(hash_uniform(seed, F.col("song_id")) * F.col("songs") < start_songs).drop("songs")
    starts = sample.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1))))
    fitted = stored(starts.groupBy("group", "start").applyInPandas(fit, "group int, start int, error double, word string, factors array<double>"), "topic-starts")
    best = fitted.groupBy("group").agg(F.min_by("start", F.struct("error", "start")).alias("start"))
    return stored(fitted.join(F.broadcast(best), ["group", "start"], "left_semi").select("group", "word", "factors"), "topics")


def _grams(factors: DataFrame, topics: int) -> dict[int, np.ndarray]:
    """Per group, the inner products of its topics with each other."""

    def partial(batches):
        for batch in batches:
            for group, rows in batch.groupby("group"):
                block = np.stack(rows["factors"].to_list())
                yield pd.DataFrame({"group": [group], "gram": [(block.T @ block).ravel()]})

    cells = factors.select("group", "factors").mapInPandas(partial, "group int, gram array<double>").select("group", F.posexplode("gram"))
    grams: dict[int, np.ndarray] = {}
    for row in cells.groupBy("group", "pos").agg(F.sum("col").alias("value")).collect():
        grams.setdefault(row.group, np.zeros(topics * topics))[row.pos] = row.value
    return {group: gram.reshape(topics, topics) for group, gram in grams.items()}


def _fit_other_side(entries: DataFrame, factors: DataFrame, given: str, sought: str, topics: int) -> DataFrame:
    """Best factors of every ``sought`` (song or word) for the factors of the ``given`` side, with the squared error left."""
    grams = _grams(factors, topics)

    def solve(batches):
        for batch in batches:
            for group, rows in batch.groupby("group"):
                products, gram = np.stack(rows["products"].to_list()), grams[group]
                found = spread(products, gram)
                improve(found, products, gram, SWEEPS)
                error = rows["square"] - 2 * (found * products).sum(axis=1) + ((found @ gram) * found).sum(axis=1)
                yield pd.DataFrame({"group": group, sought: rows[sought], "factors": list(found), "error": error})

    sums = [F.sum(F.col("x") * F.col("factors")[topic]) for topic in range(topics)]
    joined = entries.join(factors.select("group", given, "factors"), ["group", given], "left")
    products = joined.groupBy("group", sought).agg(F.array(*[F.coalesce(s, F.lit(0.0)) for s in sums]).alias("products"), F.sum(F.col("x") * F.col("x")).alias("square"))
    kind = dict(entries.dtypes)[sought]
    return stored(products.mapInPandas(solve, f"group int, {sought} {kind}, factors array<double>, error double"), f"topic-{sought}")


def _errors(factors: DataFrame) -> dict[int, float]:
    return {r.group: r.error for r in factors.groupBy("group").agg(F.sum("error").alias("error")).collect()}


def lyrics_topics(songs: DataFrame, topics: int = TOPICS, seed: int = 42, start_songs: int = START_SONGS) -> DataFrame:
    """Words and their ``weight`` above 0 in each ``topic`` (from 1) of every ``group``; a topic's weights sum to 1.

    ``songs`` holds ``song_id, group, cleaned_lyrics``.  Songs without a group or without
    words don't count.  A group of fewer songs than ``topics`` has one topic a song.
    """
    counts = term_counts(songs.where(F.col("group").isNotNull()), carry=("group",)).where(~F.col("term").contains(" "))
    length = F.sqrt(F.sum(F.col("n") * F.col("n")).over(Window.partitionBy("group", "song_id")))
    entries = stored(counts.select("group", "song_id", F.col("term").alias("word"), (F.col("n") / length).alias("x")), "song-words")
    words, before = _best_starts(entries, topics, seed, start_songs), None
    for _ in range(MAX_ROUNDS):
        mixes = _fit_other_side(entries, words, "word", "song_id", topics)
        before = _errors(mixes) if before is None else before
        words = _fit_other_side(entries, mixes, "song_id", "word", topics)
        after = _errors(words)
        if all(before[group] - error <= LEAST_GAIN * before[group] for group, error in after.items()):
            break
        before = after
    weights = words.select("group", "word", F.posexplode("factors").alias("topic", "weight")).where("weight > 0")
    totals = weights.groupBy("group", "topic").agg(F.sum("weight").alias("total"))
    return weights.join(F.broadcast(totals), ["group", "topic"]).select(
        "group", (F.col("topic") + 1).alias("topic"), "word", (F.col("weight") / F.col("total")).alias("weight"))
