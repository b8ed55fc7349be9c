"""Topics of groups against planted themes and a plain factorization (all songs made up for the tests)."""

import random
from collections import Counter, defaultdict

import numpy as np

from cadence.operators.topics import improve, lyrics_topics, spread

SONG = "song_id long, group int, cleaned_lyrics string"
THEMES = [["night", "dance", "light"], ["road", "truck", "home"], ["love", "heart", "tears"]]


def _topics(rows):
    found = defaultdict(dict)
    for r in rows:
        assert r.weight > 0 and r.word not in found[r.group, r.topic]
        found[r.group, r.topic][r.word] = r.weight
    assert all(abs(sum(words.values()) - 1) < 1e-9 for words in found.values())
    return found


def _matrix(texts):
    column = {word: k for k, word in enumerate(sorted({w for t in texts for w in t.split()}))}
    x = np.zeros((len(texts), len(column)))
    for row, text in zip(x, texts):
        for word, n in Counter(text.split()).items():
            row[column[word]] = n
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True)), column


def _error(x, h):
    """Smallest squared error of x as non-negative mixes of the rows of h."""
    w = spread(x @ h.T, h @ h.T)
    improve(w, x @ h.T, h @ h.T, 2000)
    return ((x - w @ h) ** 2).sum()


def _plain(x, topics, rng):
    """Error of multiplicative updates from a random start."""
    w, h, before = rng.random((len(x), topics)), rng.random((topics, x.shape[1])), np.inf
    while (error := ((x - w @ h) ** 2).sum()) < before * (1 - 1e-4):
        before = error
        w *= (x @ h.T) / (w @ (h @ h.T) + 1e-12)
        h *= (w.T @ x) / ((w.T @ w) @ h + 1e-12)
    return error


def test_planted_themes_and_odd_songs(spark):
    rng = random.Random(1)
    rows = [(k, 1, " ".join(rng.choices(THEMES[k % 3], k=12))) for k in range(90)]
    rows += [(100, 2, "same same words"), (101, 2, "same same words"), (102, 2, "other"), (103, 2, ""), (104, 2, None), (105, None, "no group"), (106, 3, None)]
    found = _topics(lyrics_topics(spark.createDataFrame(rows, SONG), topics=3).collect())
    assert set(found) == {(group, topic) for group in (1, 2) for topic in (1, 2, 3)}
    best = {frozenset(word for word, weight in words.items() if weight > 0.1) for (group, _), words in found.items() if group == 1}
    assert best == {frozenset(theme) for theme in THEMES}
    x, column = _matrix(["same same words", "other"])
    h = np.array([[found[2, t].get(word, 0) for word in column] for t in (1, 2, 3)])
    assert _error(x, h) < 1e-6
    assert lyrics_topics(spark.createDataFrame([], SONG)).count() == 0


def test_error_is_near_the_best_of_ten_plain_starts(spark):
    rng = random.Random(2)
    vocabulary = [f"w{k:02}" for k in range(60)]
    tastes = [[rng.random() ** 6 for _ in vocabulary] for _ in range(8)]
    texts = [" ".join(rng.choices(vocabulary, [a + b for a, b in zip(*rng.sample(tastes, 2))], k=40)) for _ in range(240)]
    songs = spark.createDataFrame([(k, 7, text) for k, text in enumerate(texts)], SONG)
    x, column = _matrix(texts)
    best = min(_plain(x, 5, np.random.default_rng(seed)) for seed in range(10))
    for start_songs in (1000, 120):  # all songs, and about half of them
        found = _topics(lyrics_topics(songs, topics=5, start_songs=start_songs).collect())
        h = np.array([[found[7, t].get(word, 0) for word in column] for t in range(1, 6)])
        assert _error(x, h) <= 1.02 * best
