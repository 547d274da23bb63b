"""Language identification with n-gram filters that hold a bitmask of languages.

Every language learns the set of byte n-grams that are typical of it.  All sets lie in one
bit-sliced Bloom filter: a slot holds one bit per language, so one lookup returns every
language that (probably) knows an n-gram.  A text's n-grams are counted per language, each
count is corrected for the language's own rate of false positives, and the largest wins.

The filter's size does not grow with the corpus: an n-gram enters a language's set only if it
makes up ``MIN_SHARE`` of that language's n-grams, so a set has at most ``1 / MIN_SHARE``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.text import blocks, byte_view
from barwise.session import stored_copy

GRAM = 4
#: Least share of a language's n-grams that one n-gram must have to be typical.
MIN_SHARE = 2e-5
#: ... and its least share relative to the language that uses it most.
MIN_RATIO = 0.2
SLOT_BITS = 20
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
UNKNOWN = "und"
LETTER = r"\p{L}"

_SPACE = 32
_KEPT = np.array([b if b >= 128 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8)


def _grams(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram that starts at each byte, whether it counts, and each text's first byte.

    Whatever is no letter is a space.  N-grams with two spaces in a row don't count; as texts
    come with a space at either end, that also leaves out those that cross two texts.
    """
    data, offsets = byte_view(text)
    data = np.append(_KEPT[data], np.full(GRAM, _SPACE, np.uint8))
    n = len(data) - GRAM
    grams, counts, space = np.zeros(n, np.uint32), np.ones(n, bool), data == _SPACE
    for i in range(GRAM):
        grams = (grams << np.uint32(8)) | data[i : n + i]
        if i:
            counts &= ~(space[i - 1 : n + i - 1] & space[i : n + i])
    return grams, counts, offsets[:-1]


def _padded(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.concat(F.lit(" "), F.lower("text"), F.lit(" ")))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, n``: counts of one task, merged whenever they pile up."""
    found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts):
        grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(where, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)

    for batch in blocks(batches):
        grams, counts, starts = _grams(batch.column("text"))
        langs = np.asarray(batch.column("lang").to_pylist(), object)
        lengths = np.diff(np.append(starts, len(grams)))
        for lang in set(langs):
            parts = found.setdefault(lang, [])
            parts.append(np.unique(grams[counts & np.repeat(langs == lang, lengths)], return_counts=True))
            if len(parts) > 16:
                parts[:] = [merged(parts)]
    for lang, parts in found.items():
        grams, n = merged(parts)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams.astype(np.int64), "n": n})


@dataclass
class LanguageFilter:
    """Learned languages, their bit-sliced filter and each language's false-positive rate.

    ``slots`` has a row for every 64 languages.  ``common`` is the place of the language with
    the most training n-grams, which texts without any n-gram get.
    """

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray
    common: int

    def masks(self, grams: np.ndarray, row: int) -> np.ndarray:
        """The languages of ``64 * row`` and up that know each n-gram, one bit each."""
        mask = None
        for hashed in _slots(grams):
            found = self.slots[row][hashed]
            mask = found if mask is None else mask & found
        return mask


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    wide = grams.astype(np.uint64)
    for factor in HASHES:
        yield (wide * np.uint64(factor)) >> np.uint64(64 - SLOT_BITS)


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageFilter:
    """Learns every language of ``lang_col`` from whole texts; rows without language or text are left out."""
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = _padded(known.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")))
    counts = known.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = stored_copy(counts, "n-grams")
    # Summed in every task first: a language's n-grams are never gathered in one.
    shares = counts.join(counts.groupBy("lang").agg(F.sum("n").alias("total")), "lang").withColumn("share", F.col("n") / F.col("total"))
    typical = (
        shares.filter(F.col("share") >= MIN_SHARE)
        .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= MIN_RATIO * F.col("most"))
        .select("lang", "gram", "total")
        .toPandas()  # at most 1 / MIN_SHARE rows for each language
    )
    totals = typical.groupby("lang")["total"].first().sort_index()
    languages = list(totals.index)
    small = np.uint8 if len(languages) <= 8 else np.uint64
    slots = np.zeros((-(-len(languages) // 64) or 1, 1 << SLOT_BITS), small)
    filled = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        for hashed in _slots(typical.loc[typical["lang"] == lang, "gram"].to_numpy(np.uint32)):
            slots[i // 64][hashed] |= small(1 << i % 64)
        filled[i] = np.mean((slots[i // 64] >> small(i % 64)) & small(1))
    return LanguageFilter(languages, slots, filled ** len(HASHES), int(np.argmax(totals)) if languages else -1)


def _decide(model: LanguageFilter, batch: pa.RecordBatch) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and number of n-grams of each text."""
    grams, counts, starts = _grams(batch.column("text"))
    total = np.add.reduceat(counts, starts, dtype=np.int64)
    shares = np.zeros((len(model.languages), batch.num_rows))
    for row in range(len(model.slots)):
        mask = np.where(counts, model.masks(grams, row), model.slots.dtype.type(0))
        for i in range(64 * row, min(64 * row + 64, len(model.languages))):
            bit = (mask >> mask.dtype.type(i % 64)) & mask.dtype.type(1)
            rate = np.add.reduceat(bit, starts, dtype=np.int64) / np.maximum(total, 1)
            shares[i] = (rate - model.false_rate[i]) / (1 - model.false_rate[i])
    best = np.where(total > 0, np.argmax(shares, axis=0), model.common)
    score = np.clip(shares[best, np.arange(batch.num_rows)], 0, 1)
    letters = np.asarray(batch.column("letters"))
    return [model.languages[b] if found else UNKNOWN for b, found in zip(best, letters)], np.where(letters & (total > 0), score, 0.0), total


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from its whole text alone.

    ``score`` is the share of the text's n-grams that the language knows, corrected for false
    positives.  A null text, one without any letter, or a model without languages gives
    ``und`` and 0; a text too short for an n-gram gives the most common language and 0.
    Equal shares go to the first language by name.  Repeated rows are judged one by one.
    """
    return _judged(docs.select("doc_id", "text"), model).select("doc_id", "lang_pred", "score")


def keep_languages(docs: DataFrame, model: LanguageFilter, least_score: float) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language with at least ``least_score``.

    A text that is too short for an n-gram cannot be judged and stays, like every text with
    letters if the model has no languages.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    judged = _judged(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"), model)
    kept = judged.filter((F.col("lang_pred") != UNKNOWN) & ((F.col("score") >= least_score) | (F.col("n_grams") == 0)))
    return kept.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def _judged(rows: DataFrame, model: LanguageFilter) -> DataFrame:
    """The first column of ``rows`` (first column, ``text``) with ``lang_pred, score, n_grams``."""
    first = rows.schema[0]
    schema = T.StructType([first]).add("lang_pred", "string").add("score", "double").add("n_grams", "long")
    rows = rows.withColumn("letters", F.coalesce(F.col("text").rlike(LETTER), F.lit(False)))
    if not model.languages:
        return rows.select(first.name, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0).alias("n_grams"))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            langs, score, total = _decide(shared.value, batch)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(score), pa.array(total)], schema.names)

    return _padded(rows.withColumn("text", F.coalesce("text", F.lit("")))).mapInArrow(judge, schema)
