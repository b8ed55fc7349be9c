"""Classifier, vote and report checks on small hand-made inputs."""

import math

import numpy as np
from pyspark.sql import functions as F

from cadence.operators.evaluation import classification_report, confusion_matrix
from cadence.operators.features import fit_vocabulary, term_counts, term_frequencies
from cadence.operators.linear import _multiplier, _search, _solve, balanced_class_weights, fit_huber_linear
from cadence.operators.naive_bayes import fit_multinomial_nb
from cadence.operators.scoring import predict
from cadence.operators.voting import hard_vote

GENRE_MAP = [("blues", 1, "Blues"), ("rock", 2, "Rock"), ("rap", 3, "Rap"), ("country", 6, "Country")]


def test_vocabulary_and_unit_weights(spark):
    docs = spark.createDataFrame([(1, "aa bb"), (2, "aa bb"), (3, "aa cc"), (4, "dd"), (5, "aa bb zz")],
                                 "song_id long, cleaned_lyrics string")
    counts = term_counts(docs)
    train = counts.where("song_id < 5")
    vocab = {r.term for r in fit_vocabulary(train, 4).collect()}
    assert vocab == {"bb", "cc", "dd", "aa bb", "aa cc"}
    weights = {r.term: r.weight for r in term_frequencies(counts, fit_vocabulary(train, 4)).where("song_id = 5").collect()}
    assert weights.keys() == {"bb", "aa bb"}
    assert all(abs(w - 1 / math.sqrt(2)) < 1e-12 for w in weights.values())


def test_multinomial_uses_a_uniform_prior(spark):
    rows = [(0, "a", 0.6), (0, "b", 0.8), (0, "a", 0.8), (0, "b", 0.6), (0, "a", 0.6), (0, "b", 0.8), (1, "a", 1.0)]
    weights = spark.createDataFrame(rows, "label int, term string, weight double")
    model = fit_multinomial_nb(weights, [0, 1], 2)
    test = spark.createDataFrame([(9, "a", 1.0)], "song_id long, term string, x double")
    docs = spark.createDataFrame([(9,), (10,)], "song_id long")
    got = {r.song_id: r.prediction for r in predict(model, test, docs).collect()}
    assert got == {9: 1, 10: 0}


def test_balanced_class_weights(spark):
    labels = spark.createDataFrame([(1,), (1,), (1,), (2,)], "label int")
    got = {r.label: r.weight for r in balanced_class_weights(labels).collect()}
    assert abs(got[1] - 2 / 3) < 1e-12 and abs(got[2] - 2.0) < 1e-12


def test_hard_vote(spark):
    def frame(preds):
        return spark.createDataFrame([(i, 0, p) for i, p in enumerate(preds)], "song_id long, label int, prediction int")
    got = hard_vote([frame([2, 6]), frame([6, 3]), frame([6, 2])]).orderBy("song_id").collect()
    assert [r.prediction for r in got] == [6, 2]


def test_report_and_confusion(spark):
    preds = spark.createDataFrame(list(zip([1, 1, 2, 2, 3, 6], [1, 2, 2, 2, 3, 3])), "label int, prediction int")
    genre_map = spark.createDataFrame(GENRE_MAP, "genre string, group int, group_name string")
    cells = confusion_matrix(preds, genre_map).collect()
    assert len(cells) == 16 and sum(r.n for r in cells) == 6
    report = {r.row_name: r for r in classification_report(preds, genre_map).collect()}
    assert abs(report["accuracy"].f1 - 2 / 3) < 1e-12
    assert abs(report["macro avg"].f1 - 8 / 15) < 1e-12
    assert abs(report["weighted avg"].f1 - 0.6) < 1e-12
    assert report["Country"].f1 == 0.0


def _objective(W, b, X, y, s_weights, alpha):
    total = 0.0
    for k in range(W.shape[0]):
        yk = np.where(y == k, 1.0, -1.0)
        sk = np.where(y == k, s_weights[k], 1.0)
        z = yk * (X @ W[k] + b[k])
        loss = np.where(z >= 1, 0.0, np.where(z >= -1, (1 - z) ** 2, -4 * z))
        total += np.sum(sk * loss) / len(y) + 0.5 * alpha * np.sum(W[k] ** 2)
    return total


def test_huber_reaches_the_minimum(spark):
    rng = np.random.default_rng(0)
    n, v, k = 60, 12, 3
    X = rng.random((n, v)) * (rng.random((n, v)) < 0.4)
    X /= np.maximum(np.linalg.norm(X, axis=1, keepdims=True), 1e-12)
    y = rng.integers(0, k, n)
    rows = [(i, f"t{j}", float(X[i, j])) for i in range(n) for j in range(v) if X[i, j] > 0]
    weights = spark.createDataFrame(rows, "song_id long, term string, weight double")
    labels = spark.createDataFrame([(i, int(y[i])) for i in range(n)], "song_id long, label int")
    alpha = 1e-2
    model = fit_huber_linear(weights, labels, alpha=alpha)
    table = {r.term: r.w for r in model.weights.collect()}
    W = np.array([[table[f"t{j}"][c] for j in range(v)] for c in range(k)])
    b = np.array(model.intercepts)
    counts = np.bincount(y, minlength=k)
    s_weights = n / (k * counts)
    fitted = _objective(W, b, X, y, s_weights, alpha)
    # Brute force: plain full-batch gradient descent run far past convergence.
    Wg, bg = np.zeros((k, v)), np.zeros(k)
    for _ in range(20000):
        for c in range(k):
            yk = np.where(y == c, 1.0, -1.0)
            sk = np.where(y == c, s_weights[c], 1.0)
            z = yk * (X @ Wg[c] + bg[c])
            slope = np.where(z >= 1, 0.0, np.where(z >= -1, -2 * (1 - z), -4.0))
            g = sk * yk * slope / n
            Wg[c] -= 0.2 * (X.T @ g + alpha * Wg[c])
            bg[c] -= 0.2 * g.sum()
    assert fitted <= _objective(Wg, bg, X, y, s_weights, alpha) + 1e-6


def test_huber_with_two_classes_on_a_bounded_sample(spark):
    rows = [(i, "up" if i % 2 else "down", 1.0) for i in range(40)]
    weights = spark.createDataFrame(rows, "song_id long, term string, weight double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "song_id long, label int")
    for fit_rows in (40, 20):
        model = fit_huber_linear(weights, labels, fit_rows=fit_rows)
        test = spark.createDataFrame([(1, "up", 1.0), (2, "down", 1.0)], "song_id long, term string, x double")
        got = {r.song_id: r.prediction for r in predict(model, test, test.select("song_id")).collect()}
        assert got == {1: 1, 2: 0}


def test_huber_minimizes_over_all_rows_whatever_gives_the_start(spark):
    rng = np.random.default_rng(3)
    rows = [(i, f"t{j}", float(rng.random() + (j == i % 2))) for i in range(30) for j in range(2)] + [(7, "once", 1.0)]
    weights = spark.createDataFrame(rows, "song_id long, term string, weight double")
    labels = spark.createDataFrame([(i, i % 2 if i % 7 else 0) for i in range(30)], "song_id long, label int")
    whole, started = (fit_huber_linear(weights, labels, alpha=0.05, fit_rows=size) for size in (30, 15))
    want, got = ({r.term: r.w for r in model.weights.collect()} for model in (whole, started))
    assert want.keys() == got.keys() == {"t0", "t1", "once"}
    assert all(np.allclose(got[term], want[term], rtol=0.01, atol=1e-5) for term in want)
    assert np.allclose(started.intercepts, whole.intercepts, rtol=0.01, atol=1e-5)


def test_huber_beyond_held_rows_takes_few_jobs(spark):
    rng = np.random.default_rng(5)
    rows = [(i, f"t{j}", float(0.2 + rng.random() + (j == i % 3))) for i in range(60) for j in rng.choice(12, 5, replace=False)]
    weights = spark.createDataFrame(rows, "song_id long, term string, weight double")
    labels = spark.createDataFrame([(i, i % 3) for i in range(60)], "song_id long, label int")
    exact = fit_huber_linear(weights, labels, alpha=0.01)
    context = spark.sparkContext
    context.setJobGroup("beyond-held-rows", "fit without all inner products at once")
    model = fit_huber_linear(weights, labels, alpha=0.01, fit_rows=20)
    jobs = len(context.statusTracker().getJobIdsForGroup("beyond-held-rows"))
    context.setLocalProperty("spark.jobGroup.id", None)
    want, got = ({r.term: r.w for r in m.weights.collect()} for m in (exact, model))
    assert want.keys() == got.keys()
    assert all(np.allclose(got[term], want[term], rtol=0.01, atol=1e-5) for term in want)
    assert np.allclose(model.intercepts, exact.intercepts, rtol=0.01, atol=1e-5)
    assert jobs < 400, jobs


def test_huber_products_read_held_term_weights(spark):
    x = np.random.default_rng(6).random((50, 7)).round(3)
    entries = spark.createDataFrame([(i, j, float(x[i, j])) for i in range(50) for j in range(7)], "row long, term long, x double")
    held = spark.sparkContext._jsc.getPersistentRDDs
    before = held().size()
    multiply, let_go = _multiplier(entries, 50)
    vectors = np.random.default_rng(7).random((50, 3))
    assert np.allclose(multiply(vectors), x @ x.T @ vectors)
    assert held().size() == before + 1
    let_go()
    assert held().size() == before


def test_huber_search_ends_when_one_class_is_easier_than_the_others():
    for seed in range(8):
        rng = np.random.default_rng(seed)
        x, label = rng.random((300, 40)) * (rng.random((300, 40)) < 0.3), rng.integers(0, 3, 300)
        x[label == 0, 0] += 3
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        gram, products = x @ x.T, []

        def multiply(vectors):
            products.append(vectors.shape)
            assert len(products) <= 300, seed
            return gram @ vectors

        y = np.column_stack([np.where(label == c, 1.0, -1.0) for c in range(3)])
        a, b = _search(multiply, y, np.ones(y.shape), 1e-4)
        for k in range(3):
            own, level = _solve(gram, y[:, k], np.ones(300), 1e-4)
            assert np.allclose(x.T @ a[:, k], x.T @ own, rtol=0.01, atol=1e-5) and abs(b[k] - level) < 1e-4
