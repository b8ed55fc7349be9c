"""One-vs-rest linear classifier with modified Huber loss, L2 penalty and class weights.

For each class c (with three or more classes) the job minimizes

    (1/n) * sum_i s_i * L(y_i * (w . x_i + b)) + (alpha / 2) * |w|^2

with y = +1 on the class's rows and -1 elsewhere, s_i the balanced weight of
c on positive rows and 1 on negative rows, b unpenalized, and the modified
Huber loss L(z) = 0 for z >= 1, (1 - z)^2 for -1 <= z < 1, -4z below.  With
two classes one model is fit and each side uses its own class weight.

MLlib has no such loss.  The minimizing w is a combination of training rows, so
the search needs one number per row and class, and the rows' inner products,
but no array as long as the vocabulary.  Spark adds up the inner products over
blocks of terms; the driver solves for the rows' numbers, and Spark turns them
into a weights table.  All inner products together grow with the square of the
rows, so beyond ``FIT_ROWS`` documents they are never written down: the search
goes on by conjugate gradients, and Spark multiplies the rows' numbers with the
stored term weights, one job a step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.scoring import LinearModel, class_sizes, no_model
from cadence.sources.stored import stored

ALPHA = 1e-4
# Training documents whose inner products are all held at once; with more, each step multiplies with them anew.
FIT_ROWS = 5000
# Allowed distance of all coefficients together from the exact minimum.
TOLERANCE = 1e-4
TERMS_AT_ONCE = 1024
# Parts of the vocabulary whose inner products are summed apart; each part sends one number per pair of rows.
TERM_PARTS = 8
TILE_VALUES = 1 << 17
PACKED_ENTRIES = 1 << 18  # term weights in one stored block
MAX_STEPS = 100


def balanced_class_weights(labels: DataFrame, column: str = "label") -> DataFrame:
    """Per class: n_c rows and weight n / (K * n_c)."""
    counts = labels.groupBy(column).agg(F.count(F.lit(1)).alias("n_c"))
    totals = counts.agg(F.sum("n_c").alias("n"), F.count(F.lit(1)).alias("k"))
    return counts.withColumn("weight", totals.select(F.col("n") / (F.col("k") * 1.0)).scalar() / F.col("n_c"))


def _kernels(n: int):
    """Functions over Arrow batches that sum the inner products of ``n`` rows.

    They are nested so that Spark ships them to the executors by value,
    whatever the executors have installed.
    """

    def products(batches):
        """Inner products over the terms of one partition, in tiles of whole rows."""
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        row, term, x = (np.concatenate([batch.column(name).to_numpy() for batch in batches]) for name in ("row", "term", "x"))
        _, term, uses = np.unique(term, return_inverse=True, return_counts=True)
        shared = uses[term] > 1
        # A term of one row adds to that row's own product only.
        gram = np.diag(np.bincount(row[~shared], x[~shared] ** 2, n).astype(float))
        order = np.flatnonzero(shared)[np.argsort(term[shared], kind="stable")]
        row, x, term = row[order], x[order], np.unique(term[order], return_inverse=True)[1]
        for start in range(0, int(term.max(initial=-1)) + 1, TERMS_AT_ONCE):
            low, high = np.searchsorted(term, (start, start + TERMS_AT_ONCE))
            dense = np.zeros((n, TERMS_AT_ONCE))
            np.add.at(dense, (row[low:high], term[low:high] - start), x[low:high])
            gram += dense @ dense.T
        height = max(1, TILE_VALUES // n)
        for first in range(0, n, height):
            yield pa.RecordBatch.from_pydict({"first": [first], "tile": [gram[first : first + height].tobytes()]})

    def add_tiles(batches):
        """Sum of each tile; tiles arrive sorted."""
        first, total = None, None
        for batch in batches:
            for at, tile in zip(batch.column("first").to_pylist(), batch.column("tile")):
                values = np.frombuffer(tile.as_py())
                if at == first:
                    total += values
                    continue
                if total is not None:
                    yield pa.RecordBatch.from_pydict({"first": [first], "tile": [total.tobytes()]})
                first, total = at, values.copy()
        if total is not None:
            yield pa.RecordBatch.from_pydict({"first": [first], "tile": [total.tobytes()]})

    return products, add_tiles


def _joined(tiles: pa.Table) -> np.ndarray:
    """The values of all tiles, in order."""
    return np.frombuffer(b"".join(tiles.sort_by("first")["tile"].to_pylist()))


def _inner_products(entries: DataFrame, n: int) -> np.ndarray:
    """The n x n inner products of the rows in ``row, term, x``."""
    products, add_tiles = _kernels(n)
    kind = "first long, tile binary"
    tiles = entries.repartition(TERM_PARTS, "term").mapInArrow(products, kind)
    summed = tiles.repartition("first").sortWithinPartitions("first").mapInArrow(add_tiles, kind).toArrow()
    return _joined(summed).reshape(n, n) if summed.num_rows else np.zeros((n, n))


def _solve(gram: np.ndarray, y: np.ndarray, s: np.ndarray, alpha: float) -> tuple[np.ndarray, float]:
    """The rows' coefficients and the intercept that minimize the loss.

    The loss is quadratic as long as no row changes its branch, so each Newton
    step solves one linear system over the rows on the quadratic branch.
    """
    n = len(y)
    a, b, inner = np.zeros(n), 0.0, np.zeros(n)

    def objective(a: np.ndarray, b: float, inner: np.ndarray) -> float:
        z = y * (inner + b)
        return float(s @ np.where(z >= 1, 0.0, np.where(z >= -1, (1 - z) ** 2, -4 * z)) / n + alpha / 2 * a @ inner)

    value = objective(a, b, inner)
    for _ in range(MAX_STEPS):
        z = y * (inner + b)
        bent = np.flatnonzero((z < 1) & (z >= -1))
        if not len(bent):
            bent = np.arange(n)
        goal = np.where(z < -1, 4 * s * y / (n * alpha), 0.0)
        goal[bent] = 0.0
        system = gram[np.ix_(bent, bent)] + np.diag(n * alpha / (2 * s[bent]))
        own, level = np.linalg.solve(system, np.column_stack((y[bent] - gram[bent] @ goal, np.ones(len(bent))))).T
        b_goal = (own.sum() + goal.sum()) / level.sum()
        goal[bent] = own - b_goal * level
        a_move, b_move = goal - a, b_goal - b
        inner_move = gram @ a_move
        pull = s * y * np.where(z >= 1, 0.0, np.where(z >= -1, -2 * (1 - z), -4.0)) / n
        slope = pull @ (inner_move + b_move) + alpha * inner @ a_move
        if slope > -1e-13 * max(value, 1e-3):
            break
        step = 1.0
        while (new := objective(a + step * a_move, b + step * b_move, inner + step * inner_move)) > value + 1e-4 * step * slope and step > 1e-9:
            step /= 2
        a, b, inner, value = a + step * a_move, b + step * b_move, inner + step * inner_move, new
    return a, float(b)


def _packers(n: int):
    """Functions over Arrow batches that pack the entries of ``n`` rows by term, and multiply with them.

    They are nested for the same reason as those of ``_kernels``.
    """

    def pack(batches):
        """Blocks of whole terms; entries arrive sorted by term."""
        held, count = [], 0

        def block(parts, whole):
            """The parts as one block; unless ``whole``, the last term waits for its other entries."""
            row, term, x = (np.concatenate(column) for column in zip(*parts))
            starts = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
            end = len(term) if whole else starts[-1]
            starts = starts[starts < end]
            packed = {"row": row[:end].astype(np.int32), "x": x[:end], "start": starts.astype(np.int32)}
            rest = [(row[end:], term[end:], x[end:])] if end < len(term) else []
            return pa.RecordBatch.from_pydict({name: [values.tobytes()] for name, values in packed.items()}) if end else None, rest

        for batch in batches:
            if batch.num_rows:
                held.append(tuple(batch.column(name).to_numpy() for name in ("row", "term", "x")))
                count += batch.num_rows
            if count >= PACKED_ENTRIES:
                packed, held = block(held, False)
                count = 0
                if packed:
                    yield packed
        if held:
            yield block(held, True)[0]

    def multiplier(vectors):
        def multiply(batches):
            """The inner products of the rows, over the terms of these blocks, times the vectors."""
            columns = np.ascontiguousarray(vectors.value.T)
            out = np.zeros(columns.shape)
            for batch in batches:
                for packed in zip(*(batch.column(name) for name in ("row", "x", "start"))):
                    row, x, start = (np.frombuffer(v.as_buffer(), kind) for v, kind in zip(packed, (np.int32, float, np.int32)))
                    row, uses = row.astype(np.intp), np.diff(np.append(start, len(row)))
                    for column, total in zip(columns, out):
                        total += np.bincount(row, x * np.repeat(np.add.reduceat(x * column.take(row), start), uses), n)
            out = out.ravel()
            for first in range(0, len(out), TILE_VALUES):
                yield pa.RecordBatch.from_pydict({"first": [first], "tile": [out[first : first + TILE_VALUES].tobytes()]})

        return multiply

    return pack, multiplier


def _multiplier(entries: DataFrame, n: int):
    """A function that multiplies an array of ``n`` rows with the inner products of the rows in ``row, term, x``.

    The term weights are held by the executors, as every step reads them; the second function lets go of them.
    """
    pack, multiplier = _packers(n)
    add_tiles = _kernels(n)[1]
    context, kind = entries.sparkSession.sparkContext, "first long, tile binary"
    packed = entries.repartition(4 * TERM_PARTS, "term").sortWithinPartitions("term").mapInArrow(pack, "row binary, x binary, start binary")
    # Each part sends a number per row and vector, so there are no more parts than can run at once.
    packed = stored(packed, "linear-entries").coalesce(min(4 * TERM_PARTS, max(TERM_PARTS, context.defaultParallelism))).persist()

    def multiply(vectors: np.ndarray) -> np.ndarray:
        sent = context.broadcast(vectors)
        tiles = packed.mapInArrow(multiplier(sent), kind)
        summed = tiles.repartition("first").sortWithinPartitions("first").mapInArrow(add_tiles, kind).toArrow()
        sent.destroy()
        return _joined(summed).reshape(vectors.shape[::-1]).T if summed.num_rows else np.zeros(vectors.shape)

    return multiply, packed.unpersist


def _search(multiply, y: np.ndarray, s: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """What ``_solve`` finds, for all models (columns) together and without the inner products themselves.

    The steps are those of ``_solve``; conjugate gradients solve each linear system
    among the coefficients that add up to zero, as those of the minimum do.  The
    objective bends by ``alpha`` at least, so the gradient bounds the distance
    from the minimum.  A model whose system is solved waits for the others: going on
    would only magnify rounding errors.
    """
    n = len(y)
    a, b, inner = np.zeros(y.shape), np.zeros(y.shape[1]), np.zeros(y.shape)
    ridge = n * alpha / (2 * s)
    # What is left of a linear system of this size moves its solution by a tenth of the tolerance at most.
    enough = (0.1 * TOLERANCE) ** 2 * (ridge / (1 + ridge)).min(0)

    def objective(a: np.ndarray, b: np.ndarray, inner: np.ndarray) -> np.ndarray:
        z = y * (inner + b)
        return (s * np.where(z >= 1, 0.0, np.where(z >= -1, (1 - z) ** 2, -4 * z))).sum(0) / n + alpha / 2 * (a * inner).sum(0)

    def ratio(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.divide(x, y, out=np.zeros(len(x)), where=y > 0)

    value = objective(a, b, inner)
    for _ in range(MAX_STEPS):
        z = y * (inner + b)
        pull = s * y * np.where(z >= 1, 0.0, np.where(z >= -1, -2 * (1 - z), -4.0)) / n
        left = alpha * a + pull
        bent = (z < 1) & (z >= -1)
        bent[:, ~bent.any(0)] = True
        share = bent / (1 + ridge)
        goal = np.where(bent, a, np.where(z < -1, 4 * s * y / (n * alpha), 0.0))
        goal -= share * (goal.sum(0) / share.sum(0))
        inner_left, inner_goal = np.hsplit(multiply(np.column_stack((left, goal))), 2)
        gradient = np.sqrt(np.maximum((left * inner_left).sum(0), 0.0) + left.sum(0) ** 2)
        found = gradient <= alpha * TOLERANCE
        if found.all():
            break
        rest = bent * (inner_goal + ridge * goal - y)

        def downhill(rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """The scaled rest less its mean, its size, and that mean, which is the intercept's opposite."""
            mean = (share * rest).sum(0) / share.sum(0)
            scaled = share * (rest - mean)
            return scaled, (scaled * (rest - mean)).sum(0), mean

        scaled, size, mean = downhill(rest)
        small = size * np.maximum(np.minimum(0.01, gradient / alpha), 0.1 * alpha * TOLERANCE / np.maximum(gradient, alpha * TOLERANCE)) ** 2

        def moves() -> tuple[np.ndarray, ...]:
            """The way from here to the goal, the slope at its start, and how much it bends; exact solutions bend by the whole slope."""
            a_move, b_move, inner_move = goal - a, -mean - b, inner_goal - inner
            slope = (pull * (inner_move + b_move)).sum(0) + alpha * (inner * a_move).sum(0)
            return a_move, b_move, inner_move, slope, (bent * 2 * s * (inner_move + b_move) ** 2).sum(0) / n + alpha * (a_move * inner_move).sum(0)

        way, going = -scaled, ~found
        for _ in range(n):
            slope, curve = moves()[3:]
            going &= ((size > small) | (slope > -0.9 * curve)) & (size > enough)
            if not going.any():
                break
            way[:, ~going] = 0.0
            along = multiply(way)
            bend = bent * (along + ridge * way)
            length = ratio(size, (way * bend).sum(0))
            goal, inner_goal, rest = goal + length * way, inner_goal + length * along, rest + length * bend
            before = size
            scaled, size, mean = downhill(rest)
            way = ratio(size, before) * way - scaled
        a_move, b_move, inner_move, slope = (np.where(found, 0.0, move) for move in moves()[:4])
        step = np.ones(len(b))
        while (high := ((new := objective(a + step * a_move, b + step * b_move, inner + step * inner_move)) > value + 1e-4 * step * slope + 1e-14) & (step > 1e-9)).any():
            step[high] /= 2
        a, b, inner, value = a + step * a_move, b + step * b_move, inner + step * inner_move, new
    return a, b


def fit_huber_linear(weights: DataFrame, labels: DataFrame, alpha: float = ALPHA, classes: list | None = None,
                     fit_rows: int = FIT_ROWS) -> LinearModel:
    """Fit the one-vs-rest modified Huber model on training term weights.

    ``weights`` holds ``song_id, term, weight`` of training documents
    restricted to the vocabulary; ``labels`` holds ``song_id, label`` of every
    training document (documents without terms still count in n).  Every
    document counts; beyond ``fit_rows``, their inner products are not held at once.
    """
    spark = weights.sparkSession
    labels = labels.select("song_id", "label").where("label is not null")
    sizes = class_sizes(labels)
    total, found = sum(sizes.values()), sorted(sizes)
    classes = classes or found
    if not found:
        return no_model(weights)
    balanced = {c: total / (len(found) * sizes[c]) for c in found}
    binary = len(classes) == 2
    sides = [(c, balanced.get(c, 1.0), balanced.get(classes[0], 1.0) if binary else 1.0) for c in (classes[1:] if binary else classes)]

    rows = labels.orderBy(F.xxhash64("song_id"), "song_id").toArrow()
    label, n = rows["label"].to_numpy(), rows.num_rows
    kind = labels.schema["song_id"].dataType.simpleString()
    places = spark.createDataFrame(pa.table({"song_id": rows["song_id"], "row": np.arange(n)}), f"song_id {kind}, row long")
    entries = weights.join(F.broadcast(places), "song_id").select("row", F.xxhash64("term").alias("term"), F.col("weight").alias("x"))
    y = np.column_stack([np.where(label == c, 1.0, -1.0) for c, _, _ in sides])
    s = np.column_stack([np.where(label == c, own, others) for c, own, others in sides])
    if n > fit_rows:
        multiply, let_go = _multiplier(entries, n)
        try:
            a, intercepts = _search(multiply, y, s, alpha)
        finally:
            let_go()
    else:
        gram = _inner_products(entries, n)
        solved = [_solve(gram, y[:, k], s[:, k], alpha) for k in range(len(sides))]
        a, intercepts = np.column_stack([own for own, _ in solved]), [b for _, b in solved]
    lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(sides), a.ravel())
    shares = spark.createDataFrame(pa.table({"song_id": rows["song_id"], "a": lists}), f"song_id {kind}, a array<double>")
    # Terms of none of these documents have zeros.
    sums = [F.coalesce(F.sum(F.col("weight") * F.col("a")[k]), F.lit(0.0)) for k in range(len(sides))]
    table = weights.join(F.broadcast(shares), "song_id", "left").groupBy("term").agg(F.array(*sums).alias("w"))
    intercepts = [float(b) for b in intercepts]
    if binary:
        intercepts, table = [0.0, *intercepts], table.select("term", F.array(F.lit(0.0), F.col("w")[0]).alias("w"))
    return LinearModel(classes, intercepts, table)


def coefficients(model: LinearModel) -> DataFrame:
    """``label, term, weight`` rows of a fitted model; the empty term holds the intercept.

    With two classes there is one model, that of the larger label.
    """
    spark = model.weights.sparkSession
    shown = list(enumerate(model.classes))[1 if len(model.classes) == 2 else 0:] if len(model.classes) > 1 else []
    kind = "label int, term string, weight double"
    intercepts = spark.createDataFrame([(c, "", float(model.intercepts[k])) for k, c in shown], kind)
    if not shown:
        return intercepts
    each = F.array(*[F.struct(F.lit(c).alias("label"), F.col("w")[k].alias("weight")) for k, c in shown])
    terms = model.weights.select("term", F.explode(each).alias("own")).select("own.label", "term", "own.weight")
    return terms.unionByName(intercepts)
