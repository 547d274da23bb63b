"""Short codes for vectors: a codebook entry for each part, found along a trie of the parts.

Vectors become integers (``floor(SCALE * x)``) and are cut into equal parts.  Lloyd's rounds fit a
codebook to each position: every distinct part goes to its nearest entry, and entries move to the
mean of their parts.  Distinct parts are stored once with their counts, in lexicographic order.
So neighbours share leading components, and the distances to all entries summed over those are
worked out once for all parts that share them: a trie is walked depth first, a block of
neighbouring leaves at a time.  Leaves take the nearest entry and add to its weighted sum.  Only
these sums, of one size whatever the table's, leave the tasks.

All arithmetic is in whole numbers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import stored_copy

SCALE = 1024
#: Larger components count as this one, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Leaves of a trie that are walked at a time.
LEAVES = 1024


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has components, none of them null, NaN or infinite."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.filter((F.size(column) > 0) & finite)


def whole_numbers(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as integers: ``[row, part, component]``, with zeros after the last if parts would differ."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % parts)))
    return values.reshape(len(values), parts, -1)


def nearest_entries(leaves: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry of ``book`` (the first of equals) and its squared distance.

    ``leaves`` are parts in lexicographic order.  ``path`` holds the summed distances along the
    way to the last leaf, from which the next block goes on.
    """
    entry, distance = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)
    width = leaves.shape[1]
    path = np.zeros((width, len(book)), np.int64)
    for start in range(0, len(leaves), LEAVES):
        block = leaves[start : start + LEAVES]
        before = leaves[start - 1] if start else None
        fresh = np.zeros(len(block), bool)  # leaves that begin a new node at this depth
        fresh[0] = True
        node, sums = np.zeros(len(block), np.int64), np.zeros((1, len(book)), np.int64)
        for depth in range(width):
            fresh[1:] |= block[1:, depth] != block[:-1, depth]
            first = np.flatnonzero(fresh)
            sums = sums[node[first]] + (block[first, depth, None] - book[None, :, depth]) ** 2
            if before is not None and np.array_equal(before[: depth + 1], block[0, : depth + 1]):
                sums[0] = path[depth]
            node = np.cumsum(fresh) - 1
            path[depth] = sums[-1]
        best = sums.argmin(axis=1)
        entry[start : start + LEAVES] = best[node]
        distance[start : start + LEAVES] = sums[np.arange(len(sums)), best][node]
    return entry, distance


def distinct_parts(vectors: DataFrame, parts: int, column: str = "embedding") -> DataFrame:
    """``place, part, held``: every distinct part at each position with its count, stored in lexicographic order.

    ``part`` holds big-endian components, raised above zero so that the order of bytes is theirs.
    """
    schema = pa.schema([("place", pa.int32()), ("part", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = (whole_numbers(batch.column(0), parts) + LARGEST).astype(">u4")
                places = np.tile(np.arange(parts, dtype=np.int32), len(values))
                rows = values.reshape(len(places), -1)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array([r.tobytes() for r in rows], pa.binary())], schema=schema)

    counted = vectors.select(column).mapInArrow(cut, "place int, part binary").groupBy("place", "part").agg(F.count("*").alias("held"))
    return stored_copy(counted.repartitionByRange("place", "part").sortWithinPartitions("place", "part"), "vector-parts")


def _moved(stored: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """``books`` with each entry at the floored mean of the parts nearest to it; unused entries stay."""
    width = books[0].shape[1]
    schema = pa.schema([("place", pa.int32()), ("entry", pa.int32()), ("held", pa.int64()), ("sums", pa.list_(pa.int64()))])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), len(books[0]), width), np.int64)
        held = np.zeros(sums.shape[:2], np.int64)
        for batch in batches:
            places, weights = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            leaves = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u4").astype(np.int64).reshape(len(places), -1) - LARGEST
            for place in np.unique(places):
                own = places == place
                entry, _ = nearest_entries(leaves[own], books[place])
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                sums[place, used] += np.add.reduceat((leaves[own] * weights[own, None])[order], first)
                held[place, used] += np.add.reduceat(weights[own][order], first)
        place, entry = np.nonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place, pa.int32()), pa.array(entry, pa.int32()), pa.array(held[place, entry]), pa.array(sums[place, entry].tolist(), pa.list_(pa.int64()))], schema=schema
        )

    partial = stored.mapInArrow(summed, "place int, entry int, held long, sums array<long>")
    total = partial.groupBy("place", "entry").agg(F.sum("held").alias("held"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    moved = [book.copy() for book in books]
    for row in total.collect():  # one row per entry
        moved[row.place][row.entry] = [s // row.held for s in row.sums]
    return moved


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, column: str = "embedding", id_col: str = "vec_id") -> list[np.ndarray]:
    """One codebook (``[entry, component]``) for each position, from all usable ``vectors``; none without any.

    Codebooks start as the parts of the vectors with the smallest ids (rows with equal ids by
    their components).  Only vectors as long as the first of those take part.
    """
    first = usable_vectors(vectors, column).select(id_col, column).orderBy(F.asc_nulls_last(id_col), column).first()
    if first is None:
        return []
    known = usable_vectors(vectors, column).filter(F.size(column) == len(first[column]))
    start = [r[column] for r in known.select(id_col, column).orderBy(F.asc_nulls_last(id_col), column).limit(entries).collect()]
    start = whole_numbers(pa.array(start, pa.list_(pa.float64())), parts)
    books = [start[:, i].copy() for i in range(parts)]
    stored = distinct_parts(known, parts, column)
    for _ in range(rounds):
        books = _moved(stored, books)
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], column: str = "embedding", keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """``keep``, ``entries`` (the nearest entry of each codebook, in order) and ``error`` (squared distances summed).

    Rows whose vector isn't usable, or can't be cut into parts as long as the codebooks', are left out.
    """
    schema = ", ".join(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in keep) + ", entries array<int>, error long"
    if not books:
        return vectors.sparkSession.createDataFrame([], schema)
    parts, width = len(books), books[0].shape[1]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = whole_numbers(batch.column(0), parts)
            entries, error = np.zeros((len(values), parts), np.int32), np.zeros(len(values), np.int64)
            for place, book in enumerate(books):
                order = np.lexsort(values[:, place].T[::-1])
                found, distance = nearest_entries(values[order, place], book)
                entries[order, place] = found
                error[order] += distance
            held = [*batch.columns[1:], pa.array(entries.tolist(), pa.list_(pa.int32())), pa.array(error)]
            yield pa.RecordBatch.from_arrays(held, names=[*keep, "entries", "error"])

    fitting = usable_vectors(vectors, column).filter(F.ceil(F.size(column) / parts) == width)
    # Lengths that are filled up with zeros to the same width can't share a batch.
    filled = F.concat(column, F.array_repeat(F.lit(0).cast(vectors.schema[column].dataType.elementType), parts * width - F.size(column)))
    return fitting.select(filled.alias(column), *keep).mapInArrow(coded, schema)
