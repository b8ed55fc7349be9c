"""Join genres step by step by how many words their songs share."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.features import term_counts
from cadence.sources.stored import stored

TIE = 1e-9


def join_alike(sizes: dict[str, int], shared: dict[tuple[str, str], int]) -> list[tuple[int, list[str], list[str], float]]:
    """Steps (number, left genres, right genres, likeness) until one cluster is left.

    ``sizes`` holds songs per genre and ``shared`` the words that songs of two genres
    share, summed over all pairs of different songs.  Sums of clusters follow from these.
    """
    clusters = {(genre,): n for genre, n in sizes.items()}
    common = {((a,), (b,)): n for (a, b), n in shared.items()}

    def mean(a: tuple, b: tuple) -> float:
        return common.get((a, b), 0) / (clusters[a] * (clusters[b] - (a == b)))

    def likeness(a: tuple, b: tuple) -> float:
        within = mean(a, a) + mean(b, b)
        return 2 * mean(a, b) / within if within else 0.0

    steps = []
    while len(clusters) > 1:
        pairs = [(likeness(a, b), a, b) for a, b in combinations(sorted(clusters), 2)]
        best = max(pairs)[0]
        value, a, b = min((p for p in pairs if p[0] >= best - TIE), key=lambda p: p[1:])
        steps.append((len(steps) + 1, list(a), list(b), value))
        both = tuple(sorted(a + b))
        own = sum(common.pop(pair, 0) for pair in ((a, a), (b, b), (a, b), (b, a)))
        size = clusters.pop(a) + clusters.pop(b)
        for other in clusters:
            common[both, other] = common[other, both] = common.pop((a, other), 0) + common.pop((b, other), 0)
            common.pop((other, a), None)
            common.pop((other, b), None)
        clusters[both], common[both, both] = size, own
    return steps


def genre_tree(songs: DataFrame) -> DataFrame:
    """One row per ``step``: the genres of the two clusters joined and their ``likeness``.

    Each song counts as the set of its words.  Genres with fewer than two songs with
    words are left out; two are the least for a step.
    """
    words = stored(term_counts(songs, carry=("genre",)).where(~F.col("term").contains(" ")).select("song_id", "genre", "term"), "song-words")
    sizes = {r.genre: r.n for r in words.groupBy("genre").agg(F.count_distinct("song_id").alias("n")).where("n > 1").collect()}
    n = words.where(F.col("genre").isin(*sizes)).groupBy("genre", "term").agg(F.count("*").alias("n"))
    n = stored(n, "genre-words")
    product = F.col("n").cast("decimal(19,0)") * (F.col("m") - (F.col("genre") == F.col("other")).cast("long")).cast("decimal(19,0)")
    pairs = n.join(n.select("term", F.col("genre").alias("other"), F.col("n").alias("m")), "term").groupBy("genre", "other").agg(F.sum(product).alias("shared"))
    shared = {(r.genre, r.other): int(r.shared) for r in pairs.collect()}
    return songs.sparkSession.createDataFrame(join_alike(sizes, shared), "step int, left_genres array<string>, right_genres array<string>, likeness double")
