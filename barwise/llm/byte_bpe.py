"""Byte-level BPE encoding and decoding with a published vocabulary.

A block of texts is cut into pieces, and each distinct piece is encoded once.  All pieces of
a block share one index from symbol pairs to their positions.  The active pair with the
lowest merge rank is taken, merged at all of its positions at once, and the pairs this makes
with the neighbouring symbols enter the index; that repeats until no known pair is left.  As
merging by rank is what BPE does within one piece, the ids are those of the vocabulary's own
tokenizer.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from barwise.llm.text import blocks, spread, texts

#: Characters from here on may be classed differently by the Unicode tables of Python and of the
#: tokenizer, but for the dashes and quotes of ``UNSETTLED``; texts that hold one are cut by
#: the tokenizer's own rule, which is slower.
SETTLED = 0x558
UNSETTLED = re.compile("[^\x00-\u0557\u2010-\u2027]")
#: Distinct pieces repeat within a block, so larger ones cost less; texts as arrays are small here.
ENCODE_BYTES = 6 << 20


def _pieces_pattern() -> re.Pattern[str]:
    """English contractions, then runs of letters, of digits and of other signs, each with the
    space before it, then white space, of which a following word keeps the last."""
    kinds = [unicodedata.category(chr(c))[0] for c in range(SETTLED)]
    letter, number = ("".join(re.escape(chr(c)) for c, kind in enumerate(kinds) if kind == k) for k in "LN")
    space = "\\t-\\r \x85\xa0"
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


PIECES = _pieces_pattern()


def _byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it is visible, or the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class PairIndexBpe:
    """Encoder and decoder for the text of a tokenizer file (``model.vocab``, ``model.merges``)."""

    def __init__(self, spec: str) -> None:
        parsed = json.loads(spec)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        letters = _byte_letters()
        as_byte = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        tokens = [b""] * self.size
        for token, i in vocab.items():
            tokens[i] = bytes(as_byte[c] for c in token)
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.byte_ids = np.array([vocab[c] for c in letters], np.int64)
        self.left, self.right, self.merged = (np.array(x, np.int64) for x in zip(*[(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]))
        keys = self.left * self.size + self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.cut_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.own_cut = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def pieces(self, text: str) -> list[str]:
        """``text`` cut into special tokens and the pieces that are encoded on their own."""
        if self.cut_special is None or not self.cut_special.search(text):
            return self._cut(text)
        return [p for i, part in enumerate(self.cut_special.split(text)) for p in ([part] if i % 2 else self._cut(part))]

    def _cut(self, text: str) -> list[str]:
        if text.isascii() or not UNSETTLED.search(text):
            return PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self.own_cut.pre_tokenize_str(text)]

    def _note(self, index: dict[int, list[np.ndarray]], active: list[int], at: np.ndarray, ranks: np.ndarray) -> None:
        """Enters the pairs at ``at`` under their merge ranks."""
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for rank, where in zip(ranks[np.append(0, cuts)].tolist(), np.split(at, cuts)):
            if rank not in index:
                index[rank] = []
                heapq.heappush(active, rank)
            index[rank].append(where)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``pieces`` in one array, and the number of ids of each piece."""
        raw = [p.encode() for p in pieces]
        lengths = np.array([len(r) for r in raw], np.int64)
        ends = np.cumsum(lengths)
        n = int(ends[-1]) if len(ends) else 0
        owner = np.repeat(np.arange(len(raw)), lengths)
        symbols = np.append(self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)], -1)  # n: after the last
        following, before = np.arange(1, n + 2), np.arange(-1, n)
        following[ends[lengths > 0] - 1] = n
        before[(ends - lengths)[lengths > 0]] = n
        following[n] = before[n] = n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            at = at[(at < n) & (following[at] < n)]
            keys = symbols[at] * self.size + symbols[following[at]]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[place] == keys
            if known.any():
                self._note(index, active, at[known], self.by_key[place[known]])

        for start in range(0, n, 1 << 20):
            enter(np.arange(start, min(n, start + (1 << 20))))
        while active:
            rank = heapq.heappop(active)
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[np.append(True, at[1:] != at[:-1])]
            after = following[at]
            still = (symbols[at] == self.left[rank]) & (symbols[after] == self.right[rank])
            at, after = at[still], after[still]
            if not len(at):
                continue
            if self.left[rank] == self.right[rank]:  # of overlapping pairs, every second one from the left
                first = np.append(True, after[:-1] != at[1:])
                place = np.arange(len(at))
                odd = (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 1
                at, after = at[~odd], after[~odd]
            symbols[at], symbols[after] = self.merged[rank], -1
            following[at] = following[after]
            before[following[at]] = at
            before[n] = n
            enter(np.concatenate([before[at], at]))
        left = symbols[:n] >= 0
        return symbols[:n][left].astype(np.int32), np.bincount(owner[left], minlength=len(raw))

    def encode_texts(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of ids of each text."""
        codes: dict[str, int] = {}
        coded = [np.fromiter((codes.setdefault(p, len(codes)) for p in self.pieces(t)), np.int64) for t in batch]
        plain = [p for p in codes if p not in self.special]
        ids, counts = self.encode(plain)
        if len(plain) < len(codes):
            at = np.cumsum(counts) - counts
            found = iter(zip(at, counts))
            parts = [np.array([self.special[p]], np.int32) if p in self.special else ids[(r := next(found))[0] : r[0] + r[1]] for p in codes]
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        starts = np.cumsum(counts) - counts
        every = np.concatenate(coded) if coded else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(batch)), [len(c) for c in coded])
        return ids[spread(starts[every], counts[every])], np.bincount(owner, counts[every], len(batch)).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of runs of ``counts`` ids; bytes that are no UTF-8 become U+FFFD."""
        data = self.token_bytes[spread(self.token_starts[ids], self.token_lengths[ids])].tobytes()
        edges = np.append(0, np.cumsum(self.token_lengths[ids]))[np.append(0, np.cumsum(counts))].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=2)
def _bpe(spec: str) -> PairIndexBpe:
    return PairIndexBpe(spec)


def read_spec(path: str) -> str:
    """The text of a tokenizer file, read where the job is started and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id, ids`` (the token ids of each row's whole text) by the tokenizer file text ``spec``.

    Strings of the file's special tokens become those tokens; null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for batch in blocks(batches, limit=ENCODE_BYTES):
            ids, counts = bpe.encode_texts(batch.column("text").to_pylist())
            offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    return texts(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """``doc_id, ids, text``: the text that each row's ``ids`` stand for; null ids are read as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = part.column("ids")
                counts = ids.value_lengths().to_numpy(zero_copy_only=False)
                found = bpe.decode(ids.flatten().to_numpy(), counts)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(found, pa.string())], ["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
