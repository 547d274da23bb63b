"""Rows side by side with the one that follows them by id, without gathering them in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of ids at most.  Their bounds are constants of the plan, which this keeps small.
MOST_RANGES = 40_000
LOWEST = -(2**63)


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are not above ``value``, looked up in two steps."""
    width = math.isqrt(len(bounds)) + 1
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)]

    def held(items: Column) -> Column:
        return F.size(F.filter(items.cast("array<long>"), lambda b: b <= value))

    group = F.greatest(held(F.lit([g[0] for g in groups])) - 1, F.lit(0))
    inner = F.element_at(F.array(*[F.lit(g) for g in groups]), group + 1) if groups else F.array()
    return group * width + held(inner)


def with_next(docs: DataFrame, columns: list[str], rows_per_range: int = 2_000) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows by falling ``doc_id``; the last is followed by the first.

    Rows are dealt into ranges of ids, and each range also gets the first row of the one after
    it, so every row moves once.  Rows that share an id follow one another in any order, and
    those without one come last; a range holds all rows of an id.  Bounds and largest ids of
    the ranges are all that reaches the driver.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST))
    ids = docs.select(place.alias("place"))
    ranges = min(ids.count() // rows_per_range + 1, MOST_RANGES)
    bounds = sorted({int(b) for b in ids.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.1 / ranges)}) if ranges > 1 else []
    part = _range_of(F.col("place"), bounds)
    tops = {r["part"]: r["top"] for r in ids.groupBy(part.alias("part")).agg(F.max("place").alias("top")).collect()}
    filled = sorted(tops)
    above = dict(zip(filled, filled[1:] + filled[:1]))  # the range whose last row is followed by this one's first
    dealt = docs.withColumn("place", place).withColumn("part", part)
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("lent"))
    if filled:
        known = range(len(bounds) + 1)
        top = F.element_at(F.lit([tops.get(k, LOWEST) for k in known]).cast("array<long>"), F.col("part") + 1)
        target = F.element_at(F.lit([above.get(k, 0) for k in known]).cast("array<int>"), F.col("part") + 1)
        copies = F.when(F.col("place") == top, F.array(own, F.struct(target.alias("part"), F.lit(True).alias("lent")))).otherwise(F.array(own))
    else:
        copies = F.array(own)
    sent = dealt.select(*docs.columns, "place", F.explode(copies).alias("to"))
    order = Window.partitionBy("to.part").orderBy("to.lent", F.desc("place"))
    following = sent.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.filter("NOT to.lent").drop("place", "to")
