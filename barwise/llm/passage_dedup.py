"""Removing every passage that occurs elsewhere in the corpus, by prefix-free parsing.

Each text is parsed into phrases whose borders depend on the content alone: a rolling hash
runs over it, and the smallest hash within each stretch of ``SPAN`` bytes triggers a border.
Equal stretches have the same border at the same place, so a stretch can repeat only where
its border's hash does.  A phrase here is all stretches that share a border, with their bytes.

The dictionary of distinct phrases with their counts then does most of the work: a phrase that
occurs twice is repeated as a whole, and one whose border occurs nowhere else is not repeated
at all.  What is left are phrases that differ from others only in part, as at the edges of a
shared passage.  Of those, one occurrence each is put into corpus order, border by border, from
two suffix arrays: the parse's, which orders borders by the text that follows them, and the
dictionary's, which orders the endings that lead up to a border.  Every ending takes its places
in the order of the parse; equal stretches are then neighbours that agree over ``SPAN`` bytes.

So copies cost one dictionary entry, and no task holds more than a bounded part of a border: one
with very many phrases is ordered in parts, of which the distinct stretches are then matched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import blocks, byte_view, spread
from barwise.session import stored_copy

#: Length in bytes of a stretch that counts as repeated.
SPAN = 400
#: Length of the strings that the rolling hash covers.
GRAM = 64
#: Bytes of text parsed at a time; the parser holds about ten numbers for each.
PARSE_BYTES = 2 << 20
#: Distinct phrases of one border that one task puts in order, about.
BORDER_PHRASES = 10_000
#: Phrases that a task orders together unless a border holds more.
PHRASES_AT_A_TIME = 2_000
#: A phrase is common if it makes up more than one in so many; so there are never more common ones than this.
COMMON = 1_000

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2 ** 64, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            cls.up, cls.down = (
                np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, b, np.uint64))) for b in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return cls.up[:n], cls.down[:n]


def _sums(data: np.ndarray) -> np.ndarray:
    return np.append(np.uint64(0), np.cumsum(_LETTERS[data] * _Powers.of(len(data))[0], dtype=np.uint64))


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` to ``end``, the same wherever they stand."""
    found = (sums[end] - sums[start]) * _Powers.of(len(sums))[1][start]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of each text: hashes of border and phrase, the first stretch, the bytes from there to the border, and the number of stretches."""
    for batch in blocks(batches, limit=PARSE_BYTES):
        data, offsets = byte_view(batch.column("text"))
        counts = np.maximum(np.diff(offsets) - SPAN + 1, 0)
        if not counts.any():
            continue
        sums, n = _sums(data), len(data)
        at = np.arange(n - GRAM + 1)
        grams = _hashes(sums, at, at + GRAM)
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        width, wanted = 1, SPAN - GRAM + 1
        while 2 * width <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: n - SPAN + 1], least[wanted - width : wanted - width + n - SPAN + 1])
        starts = spread(offsets[:-1], counts)
        border = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        owner = np.repeat(np.arange(batch.num_rows), counts)
        first = np.flatnonzero(np.append(True, (border[1:] != border[:-1]) | (owner[1:] != owner[:-1])))
        held = np.diff(np.append(first, len(starts)))
        low, border, owner = starts[first], border[first], owner[first]
        phrase = _hashes(sums, low, low + held + SPAN - 1) ^ ((border - low) * 1_000_003 + held).astype(np.uint64) * np.uint64(_BASE)
        ids = [batch.column(c).take(pa.array(owner)) for c in ("doc_id", "text_hash")]
        places = [c.astype(np.int32) for c in (low - offsets[owner], border - low, held)]
        numbers = [grams[border].view(np.int64), phrase.view(np.int64), *places]
        yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, numbers)], ["doc_id", "text_hash", "border", "phrase", "start", "lead", "n"])


def _backwards(strings: pa.Array) -> pa.Array:
    """Every string with its bytes in reverse."""
    data, offsets = byte_view(strings)
    ends = (offsets[-1] - offsets[::-1]).copy()
    turned = pa.Array.from_buffers(pa.large_binary(), len(strings), [None, pa.py_buffer(ends), pa.py_buffer(data[::-1].copy())])
    return turned.take(pa.array(np.arange(len(strings))[::-1]))


def _common(strings: pa.Array, alike: np.ndarray) -> np.ndarray:
    """How many bytes each string shares with the one before it; -1 where they aren't ``alike``."""
    data, offsets = byte_view(strings)
    length = np.diff(offsets)
    grid = np.zeros((len(length), length.max() + 1), np.uint8)
    grid[np.arange(grid.shape[1]) < length[:, None]] = data
    differ = grid[1:] != grid[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), grid.shape[1])
    return np.append(-1, np.where(alike, np.minimum(shared, np.minimum(length[1:], length[:-1])), -1))


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches as tables that never cut a part of a border in two."""
    held: list[pa.RecordBatch] = []
    for batch in (b.slice(start, PHRASES_AT_A_TIME) for b in batches for start in range(0, b.num_rows, PHRASES_AT_A_TIME)):
        border, part = (batch.column(c).to_numpy() for c in ("border", "part"))
        earlier = np.flatnonzero((border != border[-1]) | (part != part[-1]))
        cut = earlier[-1] + 1 if len(earlier) else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _corpus_order(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each phrase and stretch in it: whether it equals another one, and whether it is the first of its equals.

    ``table`` comes in the order of the parse: by border, part and the text after the border.
    The text before the border reads backwards from there.
    """
    k = table.num_rows
    lead, n, border, part = (table.column(c).to_numpy() for c in ("lead", "n", "border", "part"))
    dictionary = pc.sort_indices(table, [(c, "ascending") for c in ("border", "part", "before")]).to_numpy()

    def alike(order: np.ndarray) -> np.ndarray:
        return (border[order][1:] == border[order][:-1]) & (part[order][1:] == part[order][:-1])

    place, ending = np.arange(k), np.empty(k, np.int64)
    after = _common(table.column("after").combine_chunks(), alike(place))
    before = _common(table.column("before").combine_chunks().take(pa.array(dictionary)), alike(dictionary))
    repeated, first = np.zeros((2, k, n.max()), bool)
    for length in range(lead.max() + 1):
        # Stretches that begin this many bytes before their border.
        rows = np.flatnonzero((length <= lead) & (length > lead - n))
        ending[dictionary] = np.maximum.accumulate(np.where(before < length, place, 0))
        following = np.maximum.accumulate(np.where(after < SPAN - length, place, 0))
        rows = rows[np.argsort(ending[rows], kind="stable")]
        same = (ending[rows][1:] == ending[rows][:-1]) & (following[rows][1:] == following[rows][:-1])
        if len(rows):
            repeated[rows, lead[rows] - length] = np.append(same, False) | np.append(False, same)
            first[rows, lead[rows] - length] = np.append(True, ~same)
    return repeated, first


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs (``start, n``) of stretches that equal another one of the same part of their border.

    Of borders with several parts, one of each distinct stretch follows with its hash, to be
    matched with those of the other parts.
    """
    for table in _whole_parts(batches):
        backwards = _backwards(table.column("before").combine_chunks())
        table = table.set_column(table.schema.get_field_index("before"), "before", backwards)
        repeated, first = _corpus_order(table)
        start, lead, parts = (table.column(c).to_numpy() for c in ("start", "lead", "parts"))

        def marked(rows: np.ndarray, at: np.ndarray, n: np.ndarray, hashes: pa.Array) -> pa.RecordBatch:
            ids = [table.column(c).combine_chunks().take(pa.array(rows)) for c in ("doc_id", "text_hash", "border")]
            places = [pa.array(c.astype(np.int32)) for c in (start[rows] + at, n)]
            return pa.RecordBatch.from_arrays([*ids, *places, hashes], ["doc_id", "text_hash", "border", "start", "n", "hash"])

        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        rows, at = np.nonzero(edges == 1)
        if len(rows):
            yield marked(rows, at, np.nonzero(edges == -1)[1] - at, pa.nulls(len(rows), pa.int64()))

        rows, at = np.nonzero(first & (parts > 1)[:, None])
        if len(rows):
            length, hashes = lead[rows] - at, np.zeros(len(rows), np.uint64)
            for column, size in (("before", length), ("after", SPAN - length)):
                data, offsets = byte_view(table.column(column).combine_chunks())
                hashes = hashes * np.uint64(_BASE) + _hashes(_sums(data), offsets[rows], offsets[rows] + size)
            yield marked(rows, at, np.ones(len(rows)), pa.array(hashes.view(np.int64)))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that its repeated stretches cover."""
    for batch in blocks(batches):
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        rows = []
        for text, runs in zip(texts, batch.column("runs").to_pylist()):
            n_removed = n_spans = 0
            if runs:
                edge = np.zeros(len(text) + 1, np.int64)
                np.add.at(edge, [r["start"] for r in runs], 1)
                np.add.at(edge, [r["start"] + r["n"] + SPAN - 1 for r in runs], -1)
                gone = np.cumsum(edge[:-1]) > 0
                n_removed, n_spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                text_left = np.frombuffer(text, np.uint8)[~gone].tobytes()
            else:
                text_left = text
            rows.append((len(text), n_removed, n_spans, text_left))
        sizes = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:3]]
        kept = pa.array([r[3] for r in rows], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *sizes, kept], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    Of each text's UTF-8 bytes, those covered by ``SPAN`` bytes that also start anywhere else,
    in the same text or another one, are removed; ``kept`` is what is left, which may cut a
    character.  All stretches are judged on the texts as given.  A null text is empty, and a
    text under ``SPAN`` bytes keeps everything.  Repeated rows repeat each other.  Whole
    phrases, and the stretches of a border that is ordered in parts, are told apart by 64-bit hashes.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("doc_id", text).alias("text_hash"), text.alias("text"))
    doc = f"doc_id {id_type}, text_hash long"
    phrases = stored_copy(rows.mapInArrow(_parse, f"{doc}, border long, phrase long, start int, lead int, n int"), "phrases")
    first = F.min_by(F.struct("doc_id", "text_hash", "start", "lead", "n"), F.struct("text_hash", "start")).alias("first")
    dictionary = phrases.groupBy("border", "phrase").agg(F.count("*").alias("copies"), first)
    borders = dictionary.groupBy("border").agg(F.sum("copies").alias("all"), F.count("*").alias("distinct")).filter("all > 1")
    shared = stored_copy(dictionary.join(borders, "border"), "shared-phrases")

    # All occurrences of a common phrase would meet in one task, so those few phrases go to the occurrences instead.
    key, often = ["border", "phrase"], F.col("copies") > phrases.count() / COMMON
    common = F.broadcast(shared.filter(often & (F.col("copies") > 1)).select(key))
    rest = phrases.join(common, key, "left_anti").join(shared.filter(~often & (F.col("copies") > 1)).select(key), key, "left_semi")
    whole = phrases.join(common, key, "left_semi").union(rest).select("doc_id", "text_hash", "start", "n")

    parts = F.ceil(F.col("distinct") / BORDER_PHRASES).alias("parts")
    compared = shared.filter("distinct > 1").select("first.*", "border", parts)
    compared = compared.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("border", "parts", "start", "lead", "n")).alias("phrases"))

    def of_text(marks: DataFrame, how: str) -> DataFrame:
        marks = marks.withColumnsRenamed({"doc_id": "marked_id", "text_hash": "marked_hash"})
        return rows.join(marks, (F.col("text_hash") == F.col("marked_hash")) & F.col("doc_id").eqNullSafe(F.col("marked_id")), how).drop("marked_id", "marked_hash")

    cut = f"""inline(transform(phrases, p -> struct(
        p.border, pmod(text_hash, p.parts) AS part, p.parts, p.start, p.lead, p.n,
        substring(CAST(text AS BINARY), p.start + 1, p.lead) AS before,
        substring(CAST(text AS BINARY), p.start + p.lead + 1, p.n + {SPAN - 1} - p.lead) AS after)))"""
    phrase_bytes = of_text(compared, "inner").selectExpr("doc_id", "text_hash", cut)
    in_parse_order = phrase_bytes.repartition("border", "part").sortWithinPartitions("border", "part", "after")
    ordered = stored_copy(in_parse_order.mapInArrow(_repeated, f"{doc}, border long, start int, n int, hash long"), "ordered-stretches")
    distinct = ordered.filter("hash IS NOT NULL")
    across = distinct.join(distinct.groupBy("border", "hash").count().filter("count > 1"), ["border", "hash"], "left_semi")
    partly = ordered.filter("hash IS NULL").unionByName(across).select("doc_id", "text_hash", "start", "n")
    runs = whole.union(partly).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    marked = of_text(runs, "left").select("doc_id", "text", "runs")
    return marked.mapInArrow(_removed, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
