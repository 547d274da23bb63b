"""Scoring texts with a subword lattice under a word model.

A text is a sequence of words and one end.  Frequent words are well described by their own
counts, rare and new ones by their parts: every way to cut a word into pieces of an existing
vocabulary is a path through a lattice, and the word's probability is the sum over all paths,
by a forward recursion in log space.  The vocabulary's own scores start the piece
probabilities, and expectation maximisation fits them to the words of the training texts.

The word model gives each count a discount and spreads what it takes over all words in
proportion to their lattice probability.  A text also repeats its own words: its score is the
marginal probability over all word distributions around that model (Dirichlet), whose spread is
fitted to the training texts.  All texts together have probability 1.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import blocks, byte_view
from barwise.session import stored_copy

#: A piece is held as one 64-bit number: up to so many bytes as they are, longer ones as a hash.
EXACT_BYTES = 8
#: Odd, so that a hash keeps apart what differed one byte before.
FACTOR = 0x9E6C63D0876A9A47
ROUNDS = 3
#: Words with at least this share of all tokens are looked up in each task; at most 1 / COMMON exist.
COMMON = 2e-6
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000
DISCOUNTS = (0.3, 0.5, 0.7, 0.9, 1.5, 3.0, 6.0, 12.0)
#: Candidates for how firmly texts follow the word model; higher ones let them differ less.
FIRMNESS = (30.0, 100.0, 300.0, 1000.0, 3000.0)
END = ""


def log_rising(start: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Logarithm of ``start * (start + 1) * ... `` with ``times`` factors."""

    def log_gamma(x: np.ndarray) -> np.ndarray:  # Stirling's series, from 8 on
        y = x + 8
        return (y - 0.5) * np.log(y) - y + 1 / (12 * y) - 1 / (360 * y**3) - sum(np.log(x + i) for i in range(1, 8))

    # Without the first factor, which may be too small for the series.
    return np.log(start) + np.where(times > 1, log_gamma(start + times) - log_gamma(start + 1) + np.log((start + 1) / (start + times)), 0.0)


def piece_key(piece: bytes) -> int:
    """The number by which a piece is found among those of its length."""
    key = int.from_bytes(piece[:EXACT_BYTES], "big")
    for byte in piece[EXACT_BYTES:]:
        key = (key * FACTOR + byte) % (1 << 64)
    return key


class Lattice:
    """Piece log-probabilities, found by the bytes of the piece."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray) -> None:
        self.pieces, self.log_p = pieces, log_p
        self.keys = np.array([piece_key(p) for p in pieces], np.uint64)
        self.lengths = np.array([len(p) for p in pieces])
        self.sizes = set(self.lengths.tolist())
        if len(set(zip(self.keys.tolist(), self.lengths.tolist()))) < len(pieces):
            raise ValueError("two pieces of the vocabulary are equal or have the same key")
        self.bits = max(12, math.ceil(math.log2(len(pieces) + 1)) + 4)
        self.table = np.full(1 << self.bits, -1, np.int32)
        slots = self._slot(self.keys, self.lengths)
        for i, slot in enumerate(slots.tolist()):
            while self.table[slot] >= 0:
                slot = (slot + 1) % len(self.table)
            self.table[slot] = i

    def _slot(self, keys: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        mixed = (keys ^ np.uint64(0x5851F42D4C957F2D) * np.asarray(length, np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray, length: int) -> np.ndarray:
        """The place of each piece of ``length`` bytes, or -1."""
        slot = self._slot(keys, length)
        found = self.table[slot]
        open_ = np.flatnonzero((found >= 0) & ((self.keys[found] != keys) | (self.lengths[found] != length)))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.table)
            found[open_] = at = self.table[slot[open_]]
            open_ = open_[(at >= 0) & ((self.keys[at] != keys[open_]) | (self.lengths[at] != length))]
        return found

    def _arcs(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """For each length of pieces found, the piece that starts at each byte of each word (words of one length)."""
        wide, arcs = words.astype(np.uint64), {}
        key = np.zeros_like(wide)
        for k in range(1, min(max(self.sizes), words.shape[1]) + 1):
            n = words.shape[1] - k + 1
            key = (key[:, :n] << np.uint64(8) if k <= EXACT_BYTES else key[:, :n] * np.uint64(FACTOR)) + wide[:, k - 1 :]
            if k in self.sizes:
                found = self.find(key.ravel(), k).reshape(len(words), n)
                if k == 1 or found.max() >= 0:
                    arcs[k] = found
        return arcs

    def forward(self, words: np.ndarray, arcs: dict[int, np.ndarray]) -> np.ndarray:
        """Log-probability of all ways to reach each byte of each word."""
        log_p = np.append(self.log_p, -np.inf)
        reached = np.full((words.shape[1] + 1, len(words)), -np.inf)
        reached[0] = 0
        for j in range(1, len(reached)):
            ways = np.stack([reached[j - k] + log_p[found[:, j - k]] for k, found in arcs.items() if k <= j])
            best = ways.max(axis=0)
            reached[j] = best + np.log(np.exp(ways - best).sum(axis=0))
        return reached

    def expected(self, words: np.ndarray) -> np.ndarray:
        """How often each piece is expected over all cuts of all ``words``."""
        arcs = self._arcs(words)
        ahead = self.forward(words, arcs)
        behind = np.full_like(ahead, -np.inf)
        behind[-1] = 0
        log_p, found = np.append(self.log_p, -np.inf), np.zeros(len(self.log_p) + 1)
        for i in range(len(ahead) - 2, -1, -1):
            at = {k: found[:, i] for k, found in arcs.items() if i + k < len(ahead)}
            ways = np.stack([log_p[a] + behind[i + k] for k, a in at.items()])
            best = ways.max(axis=0)
            behind[i] = best + np.log(np.exp(ways - best).sum(axis=0))
            used = np.exp(ways + ahead[i] - ahead[-1])
            places = np.concatenate(list(at.values()))
            found += np.bincount(np.where(places < 0, len(found) - 1, places), used.ravel(), len(found))
        return found[:-1]

    def score(self, words: np.ndarray) -> np.ndarray:
        return self.forward(words, self._arcs(words))[-1]


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and bytes of the words of each length, in portions of bounded size; empty words are left out."""
    data, offsets = byte_view(words)
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == length)
        step = max(1, (1 << 18) // int(length))
        for start in range(0, len(places), step):
            part = places[start : start + step]
            yield part, data[offsets[part][:, None] + np.arange(length)]


def vocabulary_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a sentencepiece vocabulary file in lower case, and their starting log-probabilities.

    The scores of such a file are ranks; by Zipf's law a piece's probability falls with its
    rank.  Every single byte is a piece, so that every word has a cut.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    weights: Counter[bytes] = Counter({bytes([b]): 1e-6 for b in range(256)})
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i):
            continue
        piece = model.id_to_piece(i).replace("▁", "").encode().lower()
        if piece:
            weights[piece] += 1 / (10 - max(model.get_score(i), -1e6))
    pieces = sorted(weights)
    p = np.array([weights[x] for x in pieces])
    return pieces, np.log(p / p.sum())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, seen`` from ``text, learn``: words of texts not to learn from count 0."""
    counts: dict[bool, Counter[bytes]] = {True: Counter(), False: Counter()}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for learn, found in counts.items():
            if found:
                seen = np.fromiter(found.values(), np.int64, len(found)) * learn
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(seen)], ["word", "seen"])
                found.clear()

    for batch in blocks(batches):
        for text, learn in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("learn").to_pylist()):
            counts[learn].update(text.lower().split())
            if learn:
                counts[True][b""] += 1  # the end
        if sum(map(len, counts.values())) > HELD_WORDS:
            yield from passed_on()
    yield from passed_on()


def fit_pieces(words: DataFrame, path: str, rounds: int = ROUNDS) -> Lattice:
    """Fits piece probabilities to ``word``, each counted once, as new words resemble rare ones more than frequent ones.

    Tasks return one expected count per piece, so what reaches the driver is bounded by the vocabulary.
    """
    pieces, log_p = vocabulary_pieces(path)
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast((pieces, log_p))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(*shared.value)
            total, ends = np.zeros(len(lattice.pieces)), 0
            for batch in batches:
                for part, table in _by_length(batch.column("word")):
                    total += lattice.expected(table)
                    ends += len(part)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"piece": np.append(used, -1).astype(np.int64), "n": np.append(total[used], float(ends))})

        found = words.select("word").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(len(pieces) + 1)
        counts[found["piece"].to_numpy(np.int64)] = found["n"]
        ends = counts[-1]
        single = np.array([len(p) == 1 for p in pieces])
        counts = counts[:-1] + 0.01 * single
        kept = counts > 1e-3 * single.astype(float) + 0.5 * ~single
        pieces = [p for p, k in zip(pieces, kept) if k]
        log_p = np.log(counts[kept] / (counts[kept].sum() + ends + 1))
    return Lattice(pieces, log_p)


def score_texts(docs: DataFrame, learn_col: str, path: str) -> DataFrame:
    """Scores every row's whole ``text`` with a model of the rows whose boolean ``learn_col`` is true.

    Returns ``doc_id``, ``learn_col``, ``n_tokens`` (words, and the end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability under add-a-half
    word counts) and ``score`` (under the lattice model).  A-Z count as a-z, words are split at
    ASCII white space, and a null text is empty.  Without training texts, words are scored by
    the vocabulary alone.  Repeated rows are scored one by one.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn_col, F.lit(False)).alias("learn"))
    words = rows.select("text", "learn").mapInArrow(_count_words, "word string, seen long").groupBy("word").agg(F.sum("seen").alias("seen"))
    words = stored_copy(words, "word-counts")
    lattice = spark.sparkContext.broadcast(_parts(fit_pieces(words.filter("seen > 0"), path)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Lattice(*lattice.value)
        stop = np.log(-np.expm1(np.logaddexp.reduce(model.log_p)))
        for batch in batches:
            inner = np.full(batch.num_rows, math.log(0.5))  # the end, against any word
            for part, table in _by_length(batch.column("word")):
                inner[part] = model.score(table) + stop + math.log(0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(inner)], ["word", "seen", "inner"])

    words = stored_copy(words.mapInArrow(cut, "word string, seen long, inner double"), "word-scores")
    best, size = _discount(words)
    base = F.log10((F.col("seen") + 0.5) / (size["tokens"] + 0.5 * (size["types"] + 1)))
    score = F.log((F.greatest(F.col("seen") - best, F.lit(0.0)) + (size[f"taken_{best}"] + 1) * F.exp("inner")) / (size["tokens"] + 1))
    # A very long word's probability is below the smallest double; its logarithm is not.
    score = F.when(F.col("seen") > best, score).otherwise(math.log((size[f"taken_{best}"] + 1) / (size["tokens"] + 1)) + F.col("inner"))
    words = words.select("word", base.alias("base"), score.alias("log_p"), (F.col("seen") > 0).cast("long").alias("known"), "seen")
    least = max(1.0, COMMON * size["tokens"])
    common = words.filter((F.col("seen") >= least) | (F.col("word") == END)).select("word", "base", "log_p").toPandas()
    if END not in set(common["word"]):
        end = math.log10(0.5 / (size["tokens"] + 0.5 * (size["types"] + 1)))
        common.loc[len(common)] = [END, end, math.log(0.5 * (size[f"taken_{best}"] + 1) / (size["tokens"] + 1))]
    has_end = size["ends"] > 0
    shared = spark.sparkContext.broadcast(([w.encode() for w in common["word"]], common[["base", "log_p"]].to_numpy()))

    names = [f"common_{i}" for i in range(len(FIRMNESS))]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with what its common words give, and one per other word of it."""
        place = {w: i for i, w in enumerate(shared.value[0])}
        base, log_p = shared.value[1].T
        end, firmness, nothing = place[b""], np.array(FIRMNESS)[:, None], np.zeros(len(FIRMNESS))
        for batch in blocks(batches):
            source, columns = [], {"word": [], "n": [], "known": [], "base": []}
            common_scores = []
            for i, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
                found = text.lower().split()
                at = np.fromiter(map(place.get, found, repeat(-1)), np.int64, len(found))
                others = Counter(found[i] for i in np.flatnonzero(at < 0).tolist())
                here, times = np.unique(np.append(at[at >= 0], end), return_counts=True)
                scores = log_rising(firmness * np.exp(log_p[here]), times).sum(axis=1) - log_rising(firmness[:, 0], np.array(len(found) + 1))
                # No word has white space, so this row matches none and is spread like them.
                source += [i] * (1 + len(others))
                columns["word"] += [b" %d" % batch.column("row")[i].as_py(), *others]
                columns["n"] += [len(found) + 1, *others.values()]
                columns["known"] += [int((at >= 0).sum()) + has_end] + [0] * len(others)
                columns["base"] += [base[here] @ times] + [0.0] * len(others)
                common_scores += [scores, *[nothing] * len(others)]
            arrays = [pa.array(v, pa.binary()).cast(pa.string()) if k == "word" else pa.array(v) for k, v in columns.items()]
            ids = [batch.column(c).take(pa.array(source)) for c in ("row", "doc_id", "learn")]
            scored = [pa.array(c) for c in np.array(common_scores).T]
            yield pa.RecordBatch.from_arrays([*ids, *arrays, *scored], ["row", "doc_id", "learn", *columns, *names])

    # What an uncommon word adds for firmness f is log(f p) and, for its k-th repetition,
    # log(k + f p), here log(k) + f p / k: as p < COMMON, the rest is below 1e-4.  So the sums
    # over a text don't depend on f, and one shuffle serves all candidates.
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "learn", "text")
    id_type, scores = docs.schema["doc_id"].dataType.simpleString(), ", ".join(f"{c} double" for c in names)
    parts = numbered.mapInArrow(look_up, f"row long, doc_id {id_type}, learn boolean, word string, n long, known long, base double, {scores}")
    rare = words.filter(F.col("seen") < least).select("word", F.col("base").alias("w_base"), F.col("log_p").alias("w_log_p"), F.col("known").alias("w_known"))
    sums = [
        F.sum(F.when(F.startswith("word", F.lit(" ")), F.col("n")).otherwise(0)).alias("n_tokens"),
        F.sum(F.col("known") + F.coalesce(F.col("w_known") * F.col("n"), F.lit(0))).alias("n_known"),
        F.sum(F.col("base") + F.coalesce(F.col("w_base") * F.col("n"), F.lit(0.0))).alias("base_score"),
    ]
    repeats = F.when(F.col("n") > 1, F.sequence(F.lit(1).cast("long"), F.col("n") - 1))
    plain = F.col("w_log_p") + F.coalesce(F.aggregate(repeats, F.lit(0.0), lambda s, k: s + F.log(k.cast("double"))), F.lit(0.0))
    again = F.exp("w_log_p") * F.aggregate(repeats, F.lit(0.0), lambda s, k: s + 1 / k)
    sums += [F.count("w_log_p").alias("others"), F.coalesce(F.sum(plain), F.lit(0.0)).alias("plain"), F.coalesce(F.sum(again), F.lit(0.0)).alias("again")]
    sums += [F.sum(c).alias(c) for c in names]
    scored = parts.join(rare.hint("shuffle_hash"), "word", "left").groupBy("row", "doc_id", "learn").agg(*sums)
    scored = stored_copy(scored, "text-scores")
    marginal = [F.col(c) + F.col("others") * math.log(f) + F.col("plain") + f * F.col("again") for c, f in zip(names, FIRMNESS)]
    fits = scored.filter("learn").agg(*[F.sum(m) for m in marginal]).first()
    chosen = max(range(len(FIRMNESS)), key=lambda i: fits[i] if fits[i] is not None else i)
    return scored.select(
        "doc_id",
        F.col("learn").alias(learn_col),
        "n_tokens",
        "n_known",
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        "base_score",
        (marginal[chosen] / math.log(10)).alias("score"),
    )


def _parts(lattice: Lattice) -> tuple[list[bytes], np.ndarray]:
    return lattice.pieces, lattice.log_p


def _discount(words: DataFrame) -> tuple[float, dict]:
    """The discount under which the training words are likeliest when each is scored without itself, and the table's sizes."""
    seen = F.col("seen").cast("double")
    taken = [F.sum(F.least(seen, F.lit(d))).alias(f"taken_{d}") for d in DISCOUNTS]
    ends = F.sum(F.when(F.col("word") == END, F.col("seen")).otherwise(0)).alias("ends")
    size = words.agg(F.sum("seen").alias("tokens"), F.count(F.when(F.col("seen") > 0, 1)).alias("types"), ends, *taken).first().asDict()
    size = {k: v or 0 for k, v in size.items()}
    left_out = [
        F.sum(seen * F.log(F.greatest(seen - 1 - d, F.lit(0.0)) + (size[f"taken_{d}"] + 1) * F.exp("inner") + F.lit(1e-300))).alias(str(d)) for d in DISCOUNTS
    ]
    likely = words.filter("seen > 0").agg(*left_out).first()
    return max(DISCOUNTS, key=lambda d: likely[str(d)] if likely[str(d)] is not None else -d), size
