"""Near-duplicate documents by SimHash: fingerprints and a self-join of their binary trie.

Two fingerprints within ``max_bits`` differing bits agree on at least one of ``max_bits + 1``
blocks of their bits.  Each distinct fingerprint is therefore sent once per block to the task
of that block's value, rotated so that the block comes first: there the trie below the block
is joined with itself, two nodes at a time, and a pair of nodes is left as soon as the bits on
their paths differ in more than ``max_bits`` places.  A task returns no pairs but links each
fingerprint to the smallest document that it reaches, so a group of copies costs its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.components import smallest_reachable
from barwise.llm.text import blocks, texts
from barwise.session import stored_copy

SEED = 42
BITS = 64
#: Node pairs that one step of the trie join holds.
FRONTIER = 1 << 17


def _hashes(text: bytes, shingle_words: int) -> list[int]:
    words = text.lower().split()  # on bytes: A-Z, and ASCII white space
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    ends = (starts + lengths)[shingle_words - 1 :]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())]


def _majority(hashes: list[int]) -> int:
    """Bit i is 1 if it is set in over half of ``hashes``; 0 without hashes."""
    if not hashes:
        return 0
    table = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(table), 1 << 14):
        ones += np.unpackbits(table[start : start + (1 << 14)], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit number) of every row's whole text.

    A text with fewer than ``shingle_words`` words is one shingle; a null text or one
    without words has fingerprint 0.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [_majority(_hashes(t, shingle_words)) for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    return texts(docs).mapInArrow(sign, schema)


def trie_pairs(keys: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of the sorted, distinct ``keys`` that differ in at most ``max_bits`` bits.

    A trie node is a range of ``keys`` that share their first bits.  Node pairs are taken
    depth-first in portions of bounded size.  Nodes of one key each are compared outright.
    """
    todo = [(np.array([[0, len(keys), 0, len(keys), 0]], np.int64), BITS - 1)] if len(keys) else []
    while todo:
        nodes, bit = todo.pop()
        if len(nodes) > FRONTIER:
            half = len(nodes) // 2
            todo += [(nodes[:half], bit), (nodes[half:], bit)]
            continue
        a0, a1, b0, b1, errors = nodes.T
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            left, right = a0[single], b0[single]
            near = (left != right) & (np.bitwise_count(keys[left] ^ keys[right]) <= max_bits)
            yield left[near], right[near]
            a0, a1, b0, b1, errors = nodes[~single].T
        if not len(a0) or bit < 0:
            continue
        # Within a node, keys with this bit set follow those without it.
        am, bm = _split(keys, a0, a1, bit), _split(keys, b0, b1, bit)
        same = a0 == b0
        parts = [
            np.stack([a0, am, b0, bm, errors], 1),
            np.stack([am, a1, bm, b1, errors], 1),
            np.stack([a0, am, bm, b1, errors + 1], 1),
            np.stack([am, a1, b0, bm, errors + 1], 1)[~same],
        ]
        nodes = np.concatenate(parts)
        nodes = nodes[(nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3]) & (nodes[:, 4] <= max_bits)]
        if len(nodes):
            todo.append((nodes, bit - 1))


def _split(keys: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """The first place in each range of ``keys`` whose ``bit`` is set, by binary search."""
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        is_set = (keys[np.minimum(middle, len(keys) - 1)] >> np.uint64(bit)) & np.uint64(1) == 1
        high = np.where(open_ & is_set, middle, high)
        low = np.where(open_ & ~is_set, middle + 1, low)
    return low


def _links(keys: np.ndarray, docs: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (document, smallest document it reaches) among the fingerprints of one task."""
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    least = docs.copy()
    parent = np.arange(len(keys))

    def root(i: np.ndarray) -> np.ndarray:
        while (parent[i] != i).any():
            i = parent[i]
        return i

    for left, right in trie_pairs(keys, max_bits):
        while len(left):
            a, b = root(left), root(right)
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        parent = root(parent)
    parent = root(parent)
    np.minimum.at(least, parent, docs)
    linked = docs != least[parent]
    return docs[linked], least[parent][linked]


def near_duplicate_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``src, dst`` links between documents ``doc_id`` with distinct ``fingerprint``, all groups connected."""
    blocks_ = max_bits + 1
    width = BITS // blocks_
    starts = F.explode(F.array(*[F.lit(i * width) for i in range(blocks_)]))
    # The block starting at ``turn`` becomes the first bits of the rotated fingerprint.
    rotated = prints.select("doc_id", "fingerprint", starts.alias("turn")).select(
        "doc_id",
        "turn",
        F.expr("shiftleft(fingerprint, turn) | CASE WHEN turn = 0 THEN 0L ELSE shiftrightunsigned(fingerprint, 64 - turn) END").alias("key"),
    )
    keyed = rotated.withColumn("block", F.shiftrightunsigned("key", BITS - width))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        turns, keys, ids = (table.column(c).to_numpy() for c in ("turn", "key", "doc_id"))
        for turn in np.unique(turns):
            mine = turns == turn
            src, dst = _links(keys[mine].astype(np.int64).view(np.uint64), ids[mine], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return keyed.repartition("turn", "block").select("turn", "key", "doc_id").mapInArrow(join, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own included.
    Null texts count as empty, and all empty texts are one group.  A row with a null
    ``doc_id`` keeps it and gets its group's smallest id, or null if the group has none.
    """
    signed = stored_copy(fingerprints(docs, shingle_words), "simhash")
    groups = stored_copy(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-groups")
    links = near_duplicate_links(groups.filter("first_id IS NOT NULL").select(F.col("first_id").cast("long").alias("doc_id"), "fingerprint"), max_bits)
    reached = smallest_reachable(links)
    labelled = groups.join(reached.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return signed.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near-duplicates keeps its smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are copies of one document and one of them stays.  Rows
    without an id cannot be told apart and all stay.
    """
    found = near_duplicates(docs.filter("doc_id IS NOT NULL"), shingle_words, max_bits)
    kept = found.filter("doc_id = component_id").select(F.col("doc_id").alias("kept_doc_id")).distinct()
    named = docs.filter("doc_id IS NOT NULL")
    named = named.join(kept, named["doc_id"] == kept["kept_doc_id"], "left_semi")
    return named.dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id IS NULL"))
