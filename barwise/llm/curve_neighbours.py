"""Nearest neighbours by inner product along shifted Hilbert curves.

Each curve projects the vectors on a few random directions, turns every coordinate into its
quantile, shifts it and orders the vectors by their place on a Hilbert curve.  A curve is cut
into segments of about equal size, which are what Spark partitions by.  A query searches the
segments around its own on every curve; the best of each are merged and ranked exactly.  A query
that finds fewer neighbours than asked for searches everything.

Curves and segments are fitted to a sample of at most ``SAMPLE`` vectors; every vector is
indexed.  How wide the searched part must be depends on the vectors: clustered ones need few
segments, vectors without any structure need most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import stored_copy

CURVES = 3
DIRECTIONS = 4
BITS = 10
SAMPLE = 20_000
#: Vectors in a segment at most (about), and the least number of segments.
SEGMENT_ROWS, SEGMENTS = 100_000, 16
#: Queries that meet a segment in one task.
QUERY_BLOCK = 20_000


def hilbert_place(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, integers under ``2 ** bits``."""
    x = cells.T.astype(np.int64).copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:  # turn the sub-cube into the orientation in which the curve enters it
            inside = (axis & q) == 0
            swap = np.where(inside, (x[0] ^ axis) & (q - 1), 0)
            x[0] ^= np.where(inside, swap, q - 1)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << 1) | ((axis >> bit) & 1)
    return place


class Curves:
    """The projections, quantiles, shifts and segment bounds of all curves."""

    def __init__(self, sample: np.ndarray, segments: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((CURVES, sample.shape[1], DIRECTIONS))
        self.shifts = rng.random((CURVES, DIRECTIONS))
        self.edges = [np.quantile(sample @ d, np.linspace(0, 1, 257)[1:-1], axis=0) for d in self.directions]
        self.bounds = [np.quantile(self.place(sample, c), np.linspace(0, 1, segments + 1)[1:-1]) for c in range(CURVES)]

    def place(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        along = vectors @ self.directions[curve]
        level = np.stack([np.searchsorted(e, a) for e, a in zip(self.edges[curve].T, along.T)], 1) / 256
        return hilbert_place(((level + self.shifts[curve]) % 1 * (1 << BITS)).astype(np.int64))

    def segment(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.bounds[curve], self.place(vectors, curve))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of the vectors that take part: finite, not zero, of the table's most common length."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter("vec_id IS NOT NULL")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(fine & F.exists("embedding", lambda x: x != 0))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("embedding") == (common["n"] if common else 0))


def _nearest(queries: pa.Table, rows: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """``query_id, near`` with the ``k`` best ``rows`` for each query, ties to the smaller id."""
    ids, vectors = rows.column("vec_id").to_numpy(), _matrix(rows.column("embedding"))
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    for start in range(0, queries.num_rows, 256):
        part = queries.slice(start, 256)
        asked, own = _matrix(part.column("embedding")), part.column("vec_id").to_numpy()
        rough = asked @ vectors.T
        rough[own[:, None] == ids[None, :]] = -np.inf
        found = []
        for query, scores in zip(asked, rough):
            least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) & (scores > -np.inf)) if least > -np.inf else np.flatnonzero(scores > -np.inf)
            exact = (vectors[near] * query).sum(axis=1)  # equal vectors get equal scores, which a matrix product doesn't promise
            best = np.argsort(-exact, kind="stable")[:k]
            found.append([{"score": s, "vec_id": i} for s, i in zip(exact[best].tolist(), ids[near[best]].tolist())])
        kind = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(found, kind)], ["query_id", "near"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, width: float = 0.6) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` found nearest to each of ``queries``.

    Both hold ``vec_id, embedding``; a query is no neighbour of itself.  ``width`` is the part
    of every curve that is searched; 1 searches everything.  Vectors that are null, zero, of
    another length or not finite take no part.  Repeated query ids count once.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    # Of equal vectors only the first k + 1 ids can be among the nearest k, the query itself aside.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    rows = stored_copy(rows.withColumn("place", F.row_number().over(equal)).filter(F.col("place") <= k + 1).drop("place"), "vectors")
    asked = usable(queries).dropDuplicates(["vec_id"])
    total, n_asked = rows.count(), asked.count()
    if not total or not n_asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    segments = max(SEGMENTS, total // SEGMENT_ROWS)
    sample = rows.sample(min(1.0, SAMPLE / total), seed=0).limit(SAMPLE).toPandas()["embedding"]
    sample = np.stack(sample if len(sample) else rows.limit(1).toPandas()["embedding"])
    shared = spark.sparkContext.broadcast(Curves(sample, segments))
    reach = min(segments, max(1, round(width * segments)))

    def placed(around: int, curves: int):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for curve in range(curves if batch.num_rows else 0):
                    own = shared.value.segment(_matrix(batch.column("embedding")), curve)
                    for step in range(around):
                        at = (own + step - around // 2) % segments
                        yield pa.RecordBatch.from_arrays([pa.array(curve * segments + at, pa.int64()), *batch.columns], ["segment", *batch.schema.names])

        return place

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(_nearest(left, right, k)) if left.num_rows and right.num_rows else []
        empty = pa.schema([("query_id", pa.int64()), ("near", pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])))])
        return pa.Table.from_batches(found, empty)

    def search(asked: DataFrame, n_asked: int, around: int, curves: int) -> DataFrame:
        """``query_id, near``: the best ``k`` of the ``around`` segments next to each query on each of ``curves`` curves."""
        blocks = n_asked // QUERY_BLOCK + 1
        shape = "segment long, vec_id long, embedding array<double>, block int"
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        searching = asked.select(F.col("vec_id").cast("long"), "embedding", block.alias("block")).mapInArrow(placed(around, curves), shape)
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        held = rows.select(F.col("vec_id").cast("long"), "embedding", F.lit(0).alias("block")).mapInArrow(placed(1, curves), shape).withColumn("block", every)
        met = searching.groupBy("segment", "block").cogroup(held.groupBy("segment", "block")).applyInArrow(meet, "query_id long, near array<struct<score:double,vec_id:long>>")
        merged = met.groupBy("query_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
        ranked = F.slice(F.array_sort(F.transform("near", lambda n: F.struct((-n["score"]).alias("away"), n["vec_id"].alias("vec_id")))), 1, k)
        return merged.select("query_id", ranked.alias("near"))

    best = stored_copy(search(asked, n_asked, reach, CURVES), "neighbours")
    # Where vectors are few, or crowd in few segments, those searched may hold less than k.
    full = best.filter(F.size("near") == k)
    n_short = n_asked - full.count()
    if n_short:
        short = asked.join(full.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
        best = full.union(search(short, n_short, segments, 1))
    best = best.select("query_id", F.posexplode("near").alias("place", "near"))
    return best.select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (-F.col("near.away")).alias("score"))
