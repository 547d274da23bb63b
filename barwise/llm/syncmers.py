"""Document fingerprints from closed syncmers over words.

Of every run of ``RUN`` words, the hashed pairs of neighbouring words are compared.  The run is
an anchor if its smallest pair is the first or the last one.  That depends on the run alone, not
on what surrounds it, so texts that share a passage share all anchors inside it, wherever it
stands, and no gap between anchors in it is longer than a run.

Texts are compared in two ways.  A fingerprint is the sample of a text's anchors with the smallest
hashes, which estimates how much two texts share without reading them again.  All anchors with
their places tell it exactly, and whether it stands at the same places.  Everything is column
expressions, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.llm.secret_scan import bind

RUN = 5
SAMPLE = 64
BLANK = r"[\x20\x09-\x0D]+"


def _anchor(place: Column, hashed: Column) -> Column:
    return F.struct(place.alias("place"), hashed.alias("anchor"))


def anchors(text: Column) -> Column:
    """``array<struct<place, anchor>>``: the first word's place and the hash of each closed syncmer of ``text``, in order.

    A text of fewer than ``RUN`` words, or without a syncmer, is one anchor; a text without
    words, or null, has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), BLANK), lambda w: w != "")

    def chosen(pairs: Column) -> Column:
        def judged(first: Column, i: Column) -> Column:
            last = F.get(pairs, i + RUN - 2)
            inner = F.least(*[F.get(pairs, i + k) for k in range(1, RUN - 2)])
            return F.when((first <= inner) | (last <= inner), _anchor(i, F.xxhash64(first, last)))

        return F.array_compact(F.transform(F.slice(pairs, 1, F.size(pairs) - RUN + 2), judged))

    def of(hashes: Column) -> Column:
        pairs = F.zip_with(F.slice(hashes, 1, F.size(hashes) - 1), F.slice(hashes, 2, F.size(hashes) - 1), lambda a, b: F.xxhash64(a, b))
        whole = F.array(_anchor(F.lit(0), F.xxhash64(hashes)))
        found = F.when(F.size(hashes) >= RUN, bind(pairs, chosen)).when(F.size(hashes) > 0, whole).otherwise(F.slice(whole, 1, 0))
        return bind(found, lambda f: F.when((F.size(f) == 0) & (F.size(hashes) > 0), whole).otherwise(f))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), of)


def sample(found: Column) -> Column:
    """The fingerprint of a text with the :func:`anchors` ``found``, as numbers: the ``SAMPLE`` smallest distinct ones, in order."""
    return F.slice(F.sort_array(F.array_distinct(F.transform(found, lambda f: F.shiftrightunsigned(f["anchor"], 32)))), 1, SAMPLE)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as eight hexadecimal digits for each anchor."""
    return F.array_join(F.transform(fingerprint, lambda a: F.lower(F.lpad(F.hex(a), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors of two fingerprints among their joint sample, from 0 to 1; equal ones have 1."""
    joint = F.slice(F.sort_array(F.array_union(a, b)), 1, SAMPLE)
    common = bind(joint, lambda j: F.size(F.array_intersect(j, F.array_intersect(a, b))) / F.size(j))
    return F.when(a == b, 1.0).otherwise(common)


def _first_places(found: Column, text: int) -> Column:
    """Each distinct anchor with the number of its ``text`` and its first place, by hash."""

    def fresh(ordered: Column) -> Column:
        return F.filter(ordered, lambda f, i: (i == 0) | (F.get(ordered, i - 1)["anchor"] != f["anchor"]))

    return bind(F.sort_array(F.transform(found, lambda f: F.struct(f["anchor"], F.lit(text).alias("text"), f["place"]))), fresh)


def shared_in_place(a: Column, b: Column) -> Column:
    """Share of all distinct :func:`anchors` of two texts that both have, each counted by how near its places are.

    An anchor at the same place in both counts 1, and the less the further apart its first places
    are for the longer text's length.  So equal texts have 1, texts without a common run of words
    0, and a text whose halves change places about a half.
    """

    def compared(ordered: Column) -> Column:
        pairs = F.greatest(F.size(ordered) - 1, F.lit(0))

        def apart(x: Column, y: Column) -> Column:
            return F.when(x["anchor"] == y["anchor"], F.abs(x["place"] - y["place"]))

        def counted(gaps: Column) -> Column:
            reach = F.array_max(F.transform(ordered, lambda f: f["place"])) + 1
            total = F.aggregate(gaps, F.lit(0.0), lambda so_far, gap: so_far + gap)
            return (F.size(gaps) - total / reach) / (F.size(ordered) - F.size(gaps))

        return bind(F.array_compact(F.zip_with(F.slice(ordered, 1, pairs), F.slice(ordered, 2, pairs), apart)), counted)

    return F.when(a == b, 1.0).otherwise(bind(F.sort_array(F.concat(_first_places(a, 0), _first_places(b, 1))), compared))
