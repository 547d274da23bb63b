"""Fill-in-the-middle texts, put together from sorted pieces.

A text is cut at two places into prefix, middle and suffix, and written with the middle last, so
that a model learns to fill gaps.  Its pieces of at most ``PIECE`` characters are keyed by document
and by their place in the new text.  Spark partitions them by document and sorts them by place, so
a task sees every new text as a stream of pieces, whatever its length.  The stream feeds either
the whole new text or a running digest.  For the way back, the marks in the stream tell the
original order, by which the same partitions are sorted once more; no text travels twice.

Rows that share an id are told apart by the hash of their text.  Rows equal in both are put
together once and returned as often as they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import blocks, texts

PREFIX, MIDDLE, SUFFIX = MARKS = "<P>", "<M>", "<S>"
#: Characters of a piece: small enough that a batch of pieces fits a task, large enough to keep rows few.
PIECE = 4096
#: Bytes of pieces that a task passes on at a time.
FLUSH = 4 << 20
FACTS = "n long, form string, prefix_chars long, middle_chars long"
KEY = "doc_id long, mark long"


def arrangement(doc_id: int | None, text: str, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> tuple[str, int, int]:
    """``form, start, end``: how ``text`` is written, and where its middle lies.

    The choice follows from the SHA-256 of seed and id alone.  ``plain`` texts stay as they are:
    ``plain_percent`` of all, those that are empty and those that hold a mark.  Of the others,
    ``suffix_first_percent`` are ``spm`` (suffix, prefix, middle) and the rest ``psm``.
    """
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or plain % 100 >= 100 - plain_percent or any(m in text for m in MARKS):
        return "plain", 0, 0
    start, end = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    return "spm" if order % 100 < suffix_first_percent else "psm", start, end


def _flushed(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of about ``FLUSH`` bytes."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row) + 64
        if total >= FLUSH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple]:
    for block in blocks(batches, column):
        yield from zip(*[c.to_pylist() for c in block.columns])


_KEY = [("doc_id", pa.int64()), ("mark", pa.int64())]
_FACTS = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]


def pieces(docs: DataFrame, **choices: int) -> DataFrame:
    """The new texts of ``docs`` in pieces: ``doc_id, mark, place, copies, n, form, prefix_chars, middle_chars, piece``.

    ``choices`` are those of ``arrangement``.  A mark always opens a piece.  An empty text is one empty piece.
    """
    schema = pa.schema([*_KEY, ("place", pa.int64()), ("copies", pa.int64()), *_FACTS, ("piece", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of_all() -> Iterator[tuple]:
            for block in blocks(batches):
                counts: dict[tuple, int] = {}  # copies within a block travel as one
                for row in zip(*[c.to_pylist() for c in block.columns]):
                    counts[row] = counts.get(row, 0) + 1
                for (doc_id, mark, text), copies in counts.items():
                    form, a, b = arrangement(doc_id, text, **choices)
                    sections = {PREFIX: text[:a], SUFFIX: text[b:], MIDDLE: text[a:b]}
                    order = {"plain": (), "psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}[form]
                    facts = (len(text), form) + ((None, None) if form == "plain" else (a, b - a))
                    place = 0
                    for section in [m + sections[m] for m in order] or [text]:
                        for at in range(0, max(len(section), 1), PIECE):
                            yield doc_id, mark, place, copies, *facts, section[at : at + PIECE].encode()
                            place += 1

        return _flushed(of_all(), schema, lambda r: len(r[-1]))

    rows = texts(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), "text")
    return rows.mapInArrow(cut, f"{KEY}, place long, copies long, {FACTS}, piece binary")


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, tuple, Iterator[bytes]]]:
    """Every new text of sorted pieces: its key, how many rows have it, its facts, and its pieces in order.

    Copies from other tasks repeat a text's pieces place by place; each place counts once.
    """
    for key, rows in groupby(_rows(batches, "piece"), lambda r: r[:2]):
        places = groupby(rows, lambda r: r[2])
        first = list(next(places)[1])

        def each() -> Iterator[bytes]:
            yield first[0][-1]
            for _, same in places:
                yield next(same)[-1]

        yield key, sum(r[3] for r in first), first[0][4:8], each()


def _sorted(docs: DataFrame, **choices: int) -> DataFrame:
    return pieces(docs, **choices).repartition("doc_id", "mark").sortWithinPartitions("doc_id", "mark", "place")


def _repeated(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(columns)


def fill_middles(docs: DataFrame, **choices: int) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, text`` for every row of ``docs`` (``doc_id, text``).

    ``n`` is the length of the original text in characters, and ``text`` the new one.  Lengths of
    the parts are null for plain texts.  A null text is an empty one, and other columns are left behind.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("copies", pa.int64()), *_FACTS, ("text", pa.string())])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((key[0], copies, *facts, b"".join(stream).decode()) for key, copies, facts, stream in _streams(batches))
        return _flushed(rows, schema, lambda r: len(r[-1]))

    found = _sorted(docs, **choices).mapInArrow(joined, f"doc_id long, copies long, {FACTS}, text string")
    return _repeated(found, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])


def middle_digests(docs: DataFrame, **choices: int) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256`` for every row of ``docs``.

    The digests are those of the new text, and of the text rebuilt from it and its form.  No
    text is held whole.  Nulls and copies are as in ``fill_middles``.
    """
    shape = f"{KEY}, section int, place long, copies long, {FACTS}, output_sha256 string, piece binary"
    schema = pa.schema([*_KEY, ("section", pa.int32()), ("place", pa.int64()), ("copies", pa.int64()), *_FACTS, ("output_sha256", pa.string()), ("piece", pa.binary())])
    nothing = (None,) * 6
    opening = {m.encode(): i for i, m in enumerate(MARKS)}  # sections in their original order

    def taken_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of_all() -> Iterator[tuple]:
            for key, copies, facts, stream in _streams(batches):
                digest, section = hashlib.sha256(), 0
                for place, piece in enumerate(stream):
                    digest.update(piece)
                    if facts[1] != "plain" and piece[:3] in opening:
                        section, piece = opening[piece[:3]], piece[3:]
                    yield *key, section, place, *nothing, piece
                yield *key, -1, 0, copies, *facts, digest.hexdigest(), b""

        return _flushed(of_all(), schema, lambda r: len(r[-1]))

    last = pa.schema([("doc_id", pa.int64()), ("copies", pa.int64()), *_FACTS, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of_all() -> Iterator[tuple]:
            for key, rows in groupby(_rows(batches, "piece"), lambda r: r[:2]):
                head, digest = next(rows), hashlib.sha256()
                for row in rows:
                    digest.update(row[-1])
                yield key[0], *head[4:10], digest.hexdigest()

        return _flushed(of_all(), last, lambda r: 200)

    apart = _sorted(docs, **choices).mapInArrow(taken_apart, shape)
    # The pieces of a text are still in one partition, so that this sort needs no exchange.
    found = apart.sortWithinPartitions("doc_id", "mark", "section", "place")
    found = found.mapInArrow(rebuilt, f"doc_id long, copies long, {FACTS}, output_sha256 string, restored_sha256 string")
    return _repeated(found, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"])
