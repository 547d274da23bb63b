"""Texts beside the next one by id, and the fingerprints of edited texts, against plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from barwise.llm import jobs
from barwise.llm.succession import with_next


@pytest.mark.parametrize("rows, size", [(0, 5), (1, 5), (2, 1), (300, 7), (4000, 2)])
def test_next_row_by_falling_id(spark, rows, size):
    """With ranges of two rows, 2,000 ranges are in use."""
    ids = random.Random(rows).sample(range(-50, 10 * rows), rows)
    table = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(4)
    ordered = sorted(ids, reverse=True)
    want = {i: f"t{j}" for i, j in zip(ordered, ordered[1:] + ordered[:1])}
    found = with_next(table, ["text"], size).collect()
    assert len(found) == rows and {r.doc_id: r.next_text for r in found} == want


def test_repeated_and_missing_ids_give_one_row_each(spark):
    made = [(1, "a"), (5, "b"), (5, "b"), (5, "c"), (None, "d"), (None, "e"), (9, "f")]
    table = spark.createDataFrame(made, "doc_id long, text string")
    for size in (1, 3, 100):
        found = with_next(table, ["text"], size).collect()
        assert sorted((r.doc_id or 0, r.text) for r in found) == sorted((i or 0, t) for i, t in made)
        assert sorted(r.next_text for r in found)[-1] == "f" and all(r.next_text for r in found)


def test_edited_texts_and_their_likeness(spark, scratch):
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab é漢 ", k=rng.choice((0, 1, 9, 400)))) for _ in range(40)] + [None, "", "same words here again and again now", "same words here again and again now"]
    ids = rng.sample(range(1000), len(texts))
    spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    by_id = sorted(zip(ids, texts), reverse=True)
    found = {r.doc_id: r for r in jobs.text_fingerprints(spark, scratch).collect()}
    assert len(found) == len(texts)
    marks = {}
    for (i, text), (j, other) in zip(by_id, by_id[1:] + by_id[:1]):
        text, other, row = text or "", other or "", found[i]
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert all(0 <= share <= 1 for share in (row.near_edited, row.near_next, row.placed_edited, row.placed_next))
        assert text != other or row.placed_next == row.near_next == 1
        assert row.near_next == 1 or row.fingerprint != found[j].fingerprint
        assert marks.setdefault(text, row.fingerprint) == row.fingerprint
