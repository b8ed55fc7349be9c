"""Exact top-k search by inner product, as a Voronoi nearest-neighbour join.

One more coordinate gives all data vectors the same length.  The nearest vector by
distance is then the one with the highest inner product, and the triangle
inequality applies.  Queries are grouped by pivot.  For every group and data cell a
ring of distances around the cell's pivot holds all vectors that can still be among
a query's best; only these are sent to the group, in slices solved one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.stored import stored
from cadence.sources.tables import read_table

PIVOTS = 256
BLOCK_QUERIES, SLICE_VECTORS = 1024, 100_000  # met in one task
SCALE = 1024


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; by floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < 2**53 else a @ b.T


class Pivots:
    """Pivots in the lifted space, and distances to them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.lifted = self.lift(vectors)
        self.slack = 1e-6 * (1 + np.sqrt(longest))  # for rounding

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(float)
        return np.column_stack((vectors, np.sqrt(np.maximum(self.longest - (vectors**2).sum(axis=1), 0))))

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        squares = (lifted**2).sum(axis=1)[:, None] + (self.lifted**2).sum(axis=1) - 2 * lifted @ self.lifted.T
        return np.sqrt(np.maximum(squares, 0))


def _place_vectors(pivots):
    def place(batches):
        for batch in batches:
            if batch.num_rows:
                away = pivots.value.distances(pivots.value.lift(_matrix(batch.column("vector"))))
                cell = away.argmin(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "cell": pa.array(cell, pa.int32()), "away": pa.array(away[np.arange(len(cell)), cell])})

    return place


def _place_queries(pivots, groups: int, k: int):
    def place(batches):
        own: Pivots = pivots.value
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"))
            lifted = np.column_stack((vectors.astype(float), np.zeros(len(vectors))))
            away = own.distances(lifted)
            scores = _products(vectors, own.vectors).astype(float)
            scores[batch.column("vec_id").to_numpy()[:, None] == own.ids] = -np.inf
            least = np.sort(scores, axis=1)[:, -k] if len(own.ids) > k else np.full(len(vectors), -np.inf)
            reach = np.sqrt(np.maximum((lifted**2).sum(axis=1) + own.longest - 2 * least, 0))[:, None] + own.slack
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "group": pa.array(away[:, :groups].argmin(axis=1), pa.int32()),
                "least": pa.array(least), "near": pa.array((away - reach).tolist(), pa.list_(pa.float64())), "far": pa.array((away + reach).tolist(), pa.list_(pa.float64()))})

    return place


def _solver(k: int):
    def solve(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(vectors):
            ids, rows = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"])
            asked, least = queries["vec_id"].to_numpy(), queries["least"].to_numpy()
            for start in range(0, len(asked), 64):
                scores = _products(_matrix(queries["vector"].slice(start, 64)), rows)
                for query, bound, own in zip(asked[start:].tolist(), least[start:], scores):
                    at = np.flatnonzero((own >= bound) & (ids != query))
                    if len(at) > k:
                        at = at[own[at] >= np.partition(own[at], -k)[-k]]
                    at = at[np.lexsort((ids[at], -own[at]))[:k]]
                    out["query_id"] += [query] * len(at)
                    out["vec_id"] += ids[at].tolist()
                    out["score"] += own[at].tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    return solve


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector`` of integers floor(scale * x).

    Vectors that are null, or hold a null or non-finite number, take no part, nor
    do those without an id.  Of rows that share an id, one counts.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` vectors of highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and an integer ``vector``.  A vector is no answer to
    the query of its own id; ties go to the smaller id.  Vectors of another length
    than most take no part.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usual = vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("longest")).orderBy(F.desc("n"), "size").first()
    asked = queries.where(F.size("vector") == usual["size"]).count() if usual and usual["size"] > 0 else 0
    if not asked:
        return empty
    vectors, queries = (rows.where(F.size("vector") == usual["size"]) for rows in (vectors, queries))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = spark.sparkContext.broadcast(Pivots(np.array([r.vec_id for r in chosen]), np.array([r.vector for r in chosen], np.int64), usual.longest))
    groups = min(len(chosen), -(-asked // BLOCK_QUERIES))

    placed = stored(queries.select("vec_id", "vector").mapInArrow(
        _place_queries(pivots, groups, k), "vec_id long, vector array<long>, group int, least double, near array<double>, far array<double>"), "queries")
    rings = placed.select("group", F.posexplode(F.arrays_zip("near", "far")).alias("cell", "ring")).groupBy("group", "cell").agg(F.min("ring.near").alias("near"), F.max("ring.far").alias("far"))
    blocks = placed.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks"))
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-usual.n // SLICE_VECTORS))

    located = vectors.select("vec_id", "vector").mapInArrow(_place_vectors(pivots), "vec_id long, vector array<long>, cell int, away double")
    needed = located.join(F.broadcast(rings.join(blocks, "group")), "cell").where("away between near and far").select(
        F.col("group").alias("to_group"), F.explode(F.sequence(F.lit(1).cast("long"), "blocks")).alias("to_block"), F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("to_slice"), "vec_id", "vector")
    asking = placed.join(F.broadcast(blocks), "group").select(
        "group", (F.pmod(F.xxhash64("vec_id"), "blocks") + 1).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"), "vec_id", "vector", "least")
    best = asking.groupBy("group", "block", "slice").cogroup(needed.groupBy("to_group", "to_block", "to_slice")).applyInArrow(_solver(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
