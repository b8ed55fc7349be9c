"""Song collection, lookups of any size and model explanations (inputs made up for the tests)."""

import math

import pytest
from pyspark.sql import functions as F

from cadence.operators import cleaning
from cadence.operators.linear import coefficients
from cadence.operators.naive_bayes import distinctive_terms, fit_bernoulli_nb
from cadence.operators.scoring import LinearModel
from cadence.operators.tuning import grid_search_bernoulli
from cadence.plans import songs

FETCH = "song_id long, artist_name string, title string, full_title string, is_song boolean, popularity long, lyrics string, fetched_at int"


@pytest.fixture(scope="module")
def listed(spark):
    return spark.createDataFrame([("rock", "ann"), ("rock", "nobody"), ("country", "ann"), ("country", "bo")], "genre string, artist string")


@pytest.fixture(scope="module")
def fetches(spark):
    def song(key, artist, title, lyrics, at=1, popularity=5):
        return (key, artist, title, f'"{title}" by {artist}' if title else artist, True, popularity, lyrics, at)

    return spark.createDataFrame([
        song(1, "Ann", "One", "old words"), song(1, "Ann", "One", "new words", at=2), song(1, "Ann", "One", "new words", at=2),
        song(2, "Ann", "Two (Live)", "la"), song(3, "Ann", "Three", None),
        song(4, "Bo", "One", "other words"), song(5, "Bo", "Five", "five"), song(6, "Cy", "Six", "six"),
    ], FETCH)


def test_collected_songs_keep_the_latest_lyrics_and_the_last_saved_title(listed, fetches):
    corpus, unstored = songs.collect_songs(listed, fetches)
    got = {(r.genre, r.file_title): (r.song_id, r.lyrics) for r in corpus.collect()}
    assert got == {("rock", "One"): (1, "new words"), ("country", "One"): (4, "other words"), ("country", "Five"): (5, "five")}
    assert sorted((r.genre, r.song_id) for r in unstored.collect()) == [("country", 3), ("rock", 3)]


def test_collection_report_accounts_for_every_song(listed, fetches):
    got = {r.genre: tuple(r)[1:] for r in songs.collection_report(listed, fetches).collect()}
    assert got == {"rock": (2, 1, 3, 2, 1, 0, 1), "country": (2, 0, 5, 4, 1, 1, 2)}


def test_label_conflicts_compare_groups_not_genres(spark):
    corpus = spark.createDataFrame(
        [(1, "a", "x", "rock"), (1, "a", "x", "punk"), (2, "b", "y", "rock"), (2, "b", "y", "country"), (2, "b", "y", "trap")],
        "song_id long, artist_name string, file_title string, genre string")
    genre_map = spark.createDataFrame([("rock", 2), ("punk", 2), ("country", 6)], "genre string, group int")
    assert [tuple(r) for r in songs.label_conflicts(corpus, genre_map).collect()] == [(2, "b", "y", ["country", "rock"])]


def test_truncate_to_a_given_length(spark):
    df = spark.createDataFrame([("abcdef",), ("ab",), ("",)], "cleaned_lyrics string")
    assert [r[0] for r in cleaning.truncate_to(df, F.lit(3)).collect()] == ["abc", "ab", ""]
    assert [r[0] for r in cleaning.truncate_to(df, F.lit(None).cast("int")).collect()] == ["abcdef", "ab", ""]


def test_distinctive_terms_tie_by_term(spark):
    weights = spark.createDataFrame([("b", [-1.0, -3.0]), ("a", [-1.0, -3.0 + 1e-13]), ("c", [-2.0, -1.0])], "term string, w array<double>")
    got = [(r.group, r.rank, r.term) for r in distinctive_terms(LinearModel([1, 2], [0.0, 0.0], weights), 2).orderBy("group", "rank").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 2, "a")]
    assert distinctive_terms(LinearModel([1], [0.0], weights)).count() == 0


def test_coefficients_of_two_classes_show_one_model(spark):
    weights = spark.createDataFrame([("b", [0.0, 0.5])], "term string, w array<double>")
    got = {tuple(r) for r in coefficients(LinearModel([1, 2], [0.0, 0.25], weights)).collect()}
    assert got == {(2, "b", 0.5), (2, "", 0.25)}


def test_bernoulli_weights_and_intercepts(spark):
    presence = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "label int, term string")
    model = fit_bernoulli_nb(presence, {1: 2, 2: 2}, alpha=1.0)
    logit = {r.term: r.w for r in model.weights.collect()}
    assert logit["a"] == pytest.approx([math.log(3), math.log(1 / 3)]) and logit["b"] == pytest.approx([math.log(1 / 3), 0.0])
    assert model.intercepts == pytest.approx([math.log(1 / 4) + math.log(3 / 4), math.log(3 / 4) + math.log(1 / 2)])


def test_grid_search_matches_a_plain_cross_validation(spark):
    docs = {i: (i % 2, (i // 2) % 3, {f"t{(i * k) % 7}" for k in (1, 3, 5)} | {f"c{i % 2 if i % 5 else 0}"}) for i in range(24)}
    frame = spark.createDataFrame([(i, label, fold) for i, (label, fold, _) in docs.items()], "song_id long, label int, fold int")
    terms = spark.createDataFrame([(i, label, fold, t) for i, (label, fold, ts) in docs.items() for t in ts],
                                  "song_id long, label int, fold int, term string")
    alphas = [0.01, 1.0]

    def accuracy(alpha):
        shares = []
        for held in range(3):
            train = [(label, ts) for label, fold, ts in docs.values() if fold != held]
            df = {t: sum(t in ts for _, ts in train) for t in set().union(*(ts for _, ts in train))}
            vocabulary = [t for t, n in df.items() if n <= len(train) / 2]
            right = []
            for label, fold, ts in docs.values():
                if fold == held:
                    scores = []
                    for c in (0, 1):
                        own = [s for lab, s in train if lab == c]
                        p = {t: (sum(t in s for s in own) + alpha) / (len(own) + 2 * alpha) for t in vocabulary}
                        scores.append(sum(math.log(p[t] if t in ts else 1 - p[t]) for t in vocabulary))
                    right.append((0 if scores[0] >= scores[1] - 1e-9 * abs(scores[1]) else 1) == label)
            shares.append(sum(right) / len(right))
        return sum(shares) / 3

    got = {r.alpha: r.mean_accuracy for r in grid_search_bernoulli(frame, terms, alphas, folds=3).collect()}
    assert got == pytest.approx({a: accuracy(a) for a in alphas})
