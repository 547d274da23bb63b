"""Middle filling, the duplicate index and vector codes against plain Python versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from barwise.llm import exact_index, jobs, middle_fill, trie_codes

SCHEMA = "doc_id long, text string, n long, mark string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies, letter case, marks, nulls, repeated and null ids, very long ones."""
    rng = random.Random(7)
    letters = "abc ABC é漢😀<>"
    texts = ["Same Text", "same text", "SAME TEXT", "", None, "a <P> b", "<M>", "x", "É", "é", "<P", "S>"]
    texts += ["".join(rng.choices(letters, k=rng.choice((2, 30, 4096, 9000)))) for _ in range(60)] + ["ab漢 " * 50_000]
    made = [(i, t, 1, "z") for i, t in enumerate(texts)]
    return made + [(3, "other", 1, "z"), (None, "same text", 1, "z"), (None, None, 1, "z"), made[0], made[0], made[20]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def rearranged(doc_id: int | None, text: str) -> tuple:
    h = [int(sha(f"1:{'' if doc_id is None else doc_id}")[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, "<S>" + text[b:] + "<P>" + text[:a] + "<M>" + text[a:b]
    return n, "psm", a, b - a, "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def test_middles_are_filled_and_restored(docs, rows):
    wanted = [(i, *rearranged(i, t or "")) for i, t, *_ in rows]
    assert {w[2] for w in wanted} == {"plain", "psm", "spm"}
    found = middle_fill.fill_middles(docs)
    assert Counter(map(tuple, found.collect())) == Counter(wanted)
    digests = Counter((*w[:5], sha(w[5]), sha(t or "")) for w, (_, t, *_) in zip(wanted, rows))
    assert Counter(map(tuple, middle_fill.middle_digests(docs).collect())) == digests
    assert middle_fill.middle_digests(docs.limit(0)).count() == middle_fill.fill_middles(docs.limit(0)).count() == 0


def test_plain_share_follows_its_parameter(docs):
    assert {r.form for r in middle_fill.fill_middles(docs, plain_percent=100).collect()} == {"plain"}
    assert "psm" not in {r.form for r in middle_fill.fill_middles(docs, suffix_first_percent=100).collect()}


@pytest.mark.parametrize("key_bits", [64, 2])
def test_duplicates_equal_a_plain_grouping(docs, rows, key_bits):
    """With keys of two bits, most texts share their key with others and are chained."""
    def plain(text: str | None) -> str:
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")

    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[plain(t)].append(i)
    wanted, seen = Counter(), set()
    for i, t, *_ in rows:
        ids = groups[plain(t)]
        best = max((x for x in ids if x is not None), default=None)
        kept = i == best and (plain(t), i) not in seen
        seen.add((plain(t), i))
        wanted[(i, best, len(ids), kept, sha(plain(t)))] += 1
    found = exact_index.find_duplicates(docs, key_bits=key_bits).collect()
    assert Counter(map(tuple, found)) == wanted
    assert sum(r.kept for r in found) == len(groups)


def test_index_buckets_split_until_they_fit(spark, docs):
    table = spark.range(3000).selectExpr("id AS doc_id", "'text ' || id DIV 2 AS text")
    index = exact_index.build_index(table, capacity=100)
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert sum(sizes) == 1500 and max(sizes) <= 100 and len(sizes) > 15
    later = spark.createDataFrame([(9, "TEXT 7"), (10, "new")], "doc_id long, text string")
    assert [tuple(r)[:4] for r in exact_index.find_duplicates(later, index).collect()] == [(9, 15, 2, False)]
    chains = exact_index.build_index(docs, key_bits=1).groupBy("key").agg({"chain": "max", "*": "count"}).collect()
    assert len(chains) == 2 and all(r["max(chain)"] == r["count(1)"] > 1 for r in chains)
    assert exact_index.find_duplicates(docs.limit(0)).count() == 0


def coded(vectors: dict[int, list[float]], entries: int, rounds: int) -> tuple[list, dict]:
    """Codebooks as ``[part][entry][component]``, and code and error of each vector, by the definition."""
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // 4
    cut = {i: [v[p * width : (p + 1) * width] for p in range(4)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(4)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for parts in cut.values():
                members[best(parts[p], book)[1]].append(parts[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if members[k] else e for k, e in enumerate(book)]
    found = {i: [best(parts[p], books[p]) for p in range(4)] for i, parts in cut.items()}
    return books, {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}


def test_vector_codes_equal_the_definition(spark, scratch):
    rng = np.random.default_rng(2)
    values = np.round(rng.normal(size=(400, 8)) * 2) / 8  # coarse values, so that parts share prefixes and distances tie
    vectors = {i: v.tolist() for i, v in enumerate(values)}
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] + [0.0] * 7), (904, [])]
    labels = {i: (None, 1, 2)[i % 3] for i in vectors}
    table = spark.createDataFrame([(i, v, labels.get(i)) for i, v in list(vectors.items()) + odd], "vec_id long, embedding array<float>, label int").repartition(3)
    books, codes = coded(vectors, 16, 3)
    fitted = trie_codes.fit_codebooks(table, entries=16, rounds=3)
    assert [b.tolist() for b in fitted] == books
    assert {r.vec_id: (r.entries, r.error) for r in trie_codes.encode_vectors(table, fitted).collect()} == codes
    assert trie_codes.fit_codebooks(table.filter("vec_id >= 900")) == []
    assert trie_codes.encode_vectors(table, []).count() == 0

    table.write.parquet(f"{scratch}/embeddings.parquet")
    books, codes = coded(vectors, 256, 4)
    digest = sha(",".join(str(c) for b in books for e in b for c in e))
    sums = Counter()
    for i, (_, error) in codes.items():
        sums[labels[i]] += error
    wanted = {i: ("".join(f"{k:02x}" for k in c), e, sums[labels[i]], digest) for i, (c, e) in codes.items()}
    assert {r[0]: tuple(r)[1:] for r in jobs.vector_codes(spark, scratch).collect()} == wanted


def test_trie_walk_goes_on_from_block_to_block():
    rng = np.random.default_rng(4)
    leaves = np.unique(rng.integers(0, 5, (4000, 6)), axis=0)
    book = rng.integers(0, 5, (7, 6))
    distances = ((leaves[:, None] - book) ** 2).sum(axis=2)
    entry, distance = trie_codes.nearest_entries(leaves, book)
    assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
