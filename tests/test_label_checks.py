"""Judgements of labels, probabilities, artists and genres against plain versions (all rows made up for the tests)."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cadence.operators.genre_tree import genre_tree
from cadence.operators.intervals import report_intervals
from cadence.plans.label_checks import audit_genre_labels, fit_isotonic, genre_probabilities, held_out_scores, place_unlisted_artists

SONG = "song_id long, genre string, group int, isTraining int, cleaned_lyrics string"


def _rows(seed, n=60):
    rng = random.Random(seed)
    words = {1: ["aa", "bb", "cc"], 2: ["cc", "dd", "ee"], 3: ["ee", "ff", "gg", "aa"]}
    rows = []
    for k in range(n):
        group = rng.choice([1, 1, 2, 3])
        text = " ".join(rng.choice(words[group] if rng.random() < 0.6 else [f"w{k}" for k in range(12)]) for _ in range(rng.randint(1, 12)))
        rows.append((k, f"g{group}", group, int(k % 4 > 0), text))
    return rows + [(100, "g1", 1, 1, ""), (101, "g1", 1, 1, None), (102, "x", None, 1, "aa bb"), (103, "g6", 6, 0, "hh hh"), (104, "g6", 6, 1, "aa hh")]


def _terms(text):
    words = text.split()
    return Counter(words + [" ".join(pair) for pair in zip(words, words[1:])])


def _judge(training, text):
    """Scores of each class in training rows (group, terms), by the multinomial rule; None if no term is known."""
    df = Counter(t for _, terms in training for t in terms)
    vocabulary = {t for t, n in df.items() if n <= len(training) / 2}

    def weights(terms):
        known = {t: n for t, n in terms.items() if t in vocabulary}
        norm = math.sqrt(sum(n * n for n in known.values()))
        return {t: n / norm for t, n in known.items()}

    sums = {c: defaultdict(float) for c, _ in training}
    for c, terms in training:
        for t, x in weights(terms).items():
            sums[c][t] += x
    own = weights(_terms(text))
    total = {c: sum(s.values()) + 0.02864 * len(vocabulary) for c, s in sums.items()}
    return {c: sum(x * math.log((s[t] + 0.02864) / total[c]) for t, x in own.items()) for c, s in sorted(sums.items())}, bool(own)


def _held_out(rows):
    """Judgement of each (id, group, text) by the other four folds."""
    folds = {}
    for group in {r[1] for r in rows}:
        ids = sorted(r[0] for r in rows if r[1] == group)
        folds |= {i: k for k, block in enumerate(np.array_split(ids, 5)) for i in block}
    return {i: _judge([(g, _terms(t)) for j, g, t in rows if folds[j] != folds[i]], text) for i, _, text in rows}


def test_doubtful_labels_are_judged_without_the_song(spark):
    rows = [(*r[:2], 1 + r[2] % 3, *r[3:]) if r[2] and r[0] % 5 == 0 else r for r in _rows(1)]
    model = [(r[0], r[2], r[4]) for r in rows if r[2] and r[4] is not None]
    expected = {}
    for (i, group, _), (scores, known) in zip(model, _held_out(model).values()):
        best = max(scores.values())
        if known and (group not in scores or scores[group] < best - 1e-9 * abs(best)):
            expected[i] = next(c for c, s in scores.items() if s >= best - 1e-9 * abs(best)), scores.get(group) and best - scores[group]
    found = {r.song_id: r for r in audit_genre_labels(spark.createDataFrame(rows, SONG)).collect()}
    assert {i: r.prediction for i, r in found.items()} == {i: c for i, (c, _) in expected.items()} and len(expected) > 5
    assert all(found[i].margin == pytest.approx(margin) for i, (_, margin) in expected.items())


def test_more_folds_take_no_more_jobs(spark):
    rows = spark.createDataFrame([(r[0], r[2], r[4]) for r in _rows(3) if r[2] and r[4] is not None], "song_id long, label int, cleaned_lyrics string")
    context, jobs = spark.sparkContext, {}
    for folds in (2, 6):
        context.setJobGroup(f"held-out-{folds}", "judge songs by the other folds")
        assert held_out_scores(rows, folds).count() == rows.count()
        jobs[folds] = len(context.statusTracker().getJobIdsForGroup(f"held-out-{folds}"))
        context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[6] <= jobs[2] + 3, jobs


def test_probabilities_match_a_plain_fit(spark):
    rows = _rows(2)
    model = [r for r in rows if r[2] and r[4] is not None]
    training = [(r[0], r[2], r[4]) for r in model if r[3]]
    classes = sorted({g for _, g, _ in training})

    def shares(scores):
        top = max(scores.values())
        powers = {c: math.exp(s - top) for c, s in scores.items()}
        return {c: round(powers.get(c, 0) / sum(powers.values()), 6) for c in classes}

    held = {i: shares(scores) for i, (scores, _) in _held_out(training).items()}
    expected = {}
    for song in (r for r in model if not r[3]):
        raw, fitted = shares(_judge([(g, _terms(t)) for _, g, t in training], song[4])[0]), {}
        for c in classes:
            xs = sorted({s[c] for s in held.values()})
            hits = [[g == c for i, g, _ in training if held[i][c] == x] for x in xs]
            # The closest non-decreasing values, by their formula as greatest least means.
            ys = [max(min(np.mean(sum(hits[a : b + 1], [])) for b in range(k, len(xs))) for a in range(k + 1)) for k in range(len(xs))]
            fitted[c] = np.interp(raw[c], xs, ys)
        expected |= {(song[0], c): y / sum(fitted.values()) if sum(fitted.values()) else 1 / len(classes) for c, y in fitted.items()}
    found = {(r.song_id, r.group): r.probability for r in genre_probabilities(spark.createDataFrame(rows, SONG)).collect()}
    assert found == pytest.approx(expected, abs=1e-5)


def test_isotonic_fit_pools_what_would_decrease():
    x, y = fit_isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([1, 1, 2, 1]), np.array([0, 1, 1, 1]))
    assert x.tolist() == [0.1, 0.1, 0.2, 0.3, 0.4, 0.4] and y == pytest.approx([0, 0, 2 / 3, 2 / 3, 1, 1])


def test_unlisted_artists_go_where_most_of_their_songs_do(spark):
    training = spark.createDataFrame([(k, "g", 1 + k % 2, 1, ("aa bb w%d" if k % 2 else "dd ee w%d") % k) for k in range(10)], SONG)
    latest = spark.createDataFrame([(1, "New-One"), (2, "new one"), (3, "NewOne"), (4, "Listed"), (5, "newone "), (6, "Mute"), (7, "'-"), (8, "Even"), (9, "even")], "song_id long, artist_name string")
    texts = {1: "dd", 2: "aa bb", 3: "dd ee", 4: "aa", 5: "ee aa ee", 6: "zz", 7: "aa", 8: "aa", 9: "dd"}
    songs = spark.createDataFrame(list(texts.items()), "song_id long, cleaned_lyrics string")
    artists = spark.createDataFrame([("rock", " listed ")], "genre string, artist string")
    found = {tuple(r) for r in place_unlisted_artists(artists, latest, songs, training).collect()}
    assert found == {("newone", 3, 1, 1.0), ("new one", 1, 2, 1.0), ("even", 2, 1, 0.5)}


def test_genres_join_by_shared_words(spark):
    rng = random.Random(3)
    genres = {"a": "pq", "b": "pr", "c": "stu", "d": "qs", "single": "pp", "mute": ""}
    rows = [(k, g, 1, 1, " ".join(2 * rng.choice(letters) for _ in range(rng.randint(1, 5))) if letters else "") for k, (g, letters) in enumerate(x for x in genres.items() for _ in range(1 if x[0] == "single" else 7))]
    clusters = [([g], [set(r[4].split()) for r in rows if r[1] == g]) for g in "abcd"]

    def mean(pairs):
        common = [len(x & y) for x, y in pairs]
        return sum(common) / len(common)

    def likeness(a, b):
        within = mean(combinations(a, 2)) + mean(combinations(b, 2))
        return 2 * mean((x, y) for x in a for y in b) / within if within else 0

    expected = []
    while len(clusters) > 1:
        pairs = [(likeness(a[1], b[1]), a, b) for a, b in combinations(sorted(clusters, key=lambda c: c[0]), 2)]
        top = max(p[0] for p in pairs)
        value, a, b = min((p for p in pairs if p[0] >= top - 1e-9), key=lambda p: (p[1][0], p[2][0]))
        expected.append((len(expected) + 1, a[0], b[0], pytest.approx(value)))
        clusters = [c for c in clusters if c not in (a, b)] + [(sorted(a[0] + b[0]), a[1] + b[1])]
    assert sorted(map(tuple, genre_tree(spark.createDataFrame(rows, SONG)).collect())) == expected


def test_intervals_cover_what_drawing_songs_anew_gives(spark):
    rng = np.random.default_rng(5)
    label = rng.integers(1, 4, 300)
    guess = np.where(rng.random(300) < 0.7, label, rng.integers(1, 4, 300))
    cells = [("m", a, f"g{a}" if a < 3 else None, b, int(((label == a) & (guess == b)).sum())) for a in (1, 2, 3) for b in (1, 2, 3)]
    cells += [("right", a, "x" if a == 1 else "y", b, 5 * (a == b)) for a in (1, 2) for b in (1, 2)]
    names = [("m", n) for n in ("g1", "g2", "3", "accuracy", "macro avg", "weighted avg")] + [("right", "accuracy")]
    reports = spark.createDataFrame([(m, n, None, None, 0.5, 1) for m, n in names], "model string, row_name string, precision double, recall double, f1 double, support long")
    frame = spark.createDataFrame(cells, "model string, label int, label_name string, prediction int, n long")
    found = {(r.model, r.row_name): (r.low, r.high) for r in report_intervals(reports, frame, 1).collect()}
    assert found["right", "accuracy"] == (1, 1) and found == {(r.model, r.row_name): (r.low, r.high) for r in report_intervals(reports, frame.orderBy("n"), 1).collect()}
    drawn = []
    for _ in range(4000):
        at = rng.integers(0, 300, 300)
        own, other = label[at], guess[at]
        f1 = [2 * ((own == c) & (other == c)).sum() / ((own == c).sum() + (other == c).sum()) for c in (1, 2, 3)]
        drawn.append([*f1, (own == other).mean(), np.mean(f1), sum(f * (own == c).mean() for f, c in zip(f1, (1, 2, 3)))])
    for name, (low, high) in zip(names, np.percentile(drawn, (2.5, 97.5), axis=0).T):
        assert found[name] == pytest.approx((low, high), abs=0.1 * (high - low))
