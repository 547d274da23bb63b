"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is what its target share asks for, divided by what it has.  Each
document draws its number of copies from the Poisson distribution with that mean, by inverting
the distribution at a uniform number hashed from the document and a seed.  So documents are
drawn independently in any task, a repeated run gives the same mixture, and a hot source is
never gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import free_name
from barwise.session import stored_copy

#: Larger means are drawn as a sum of draws with at most this mean, which keeps the table of
#: cumulative probabilities short and away from underflow.
LARGEST_MEAN = 16
#: Copies that one such draw can give; more have a probability under 1e-25.
MOST = 80


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """``source, weight``: each source's number of documents to the power ``exponent``.

    1 keeps the natural mixture, 0 gives every source the same share.
    """
    return docs.groupBy("source").agg(F.pow(F.count("*").cast("double"), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """``source, rate``: the mean number of copies that brings every source to its share of ``weights``.

    The mixture has ``epochs`` times as many documents as ``docs``.  Sources without a
    positive weight get rate 0; weights of absent sources don't count.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("held"))
    asked = weights.select(F.col("source").alias("asked_source"), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    rows = sizes.join(asked, F.col("source").eqNullSafe(F.col("asked_source")), "left").na.fill(0.0, ["weight"])
    total = rows.agg(F.sum("held").alias("all_held"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("all_weight") > 0, epochs * F.col("weight") / F.col("all_weight") * F.col("all_held") / F.col("held")).otherwise(0.0)
    return rows.crossJoin(total).select("source", rate.alias("rate"))


def _cumulative(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2 ... copies."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST)), start, step, lambda s: s["sums"])


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """``docs`` with every row repeated by its draw, in random order, and ``copy`` counting its repetitions from 1.

    ``weights`` (``source, weight``) names each source once; a null source is one like any
    other.  Rows equal in id and text are drawn alike.  A column ``copy`` of ``docs`` is replaced.
    """
    draw, copies, order = (free_name(docs, name) for name in ("mix_draw", "mix_copies", "mix_place"))
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = repetition_rates(docs, weights, epochs).withColumn("parts", parts)
    rates = rates.select(F.struct(F.col("source"), "parts", _cumulative(F.col("rate") / F.col("parts")).alias("sums")).alias(draw))
    # Stored, so that the join knows the table's size before it decides to broadcast it.
    rates = stored_copy(rates, "mix-rates")
    joined = docs.join(rates, docs["source"].eqNullSafe(F.col(f"{draw}.source")))
    identity = F.xxhash64("doc_id", "text")

    def uniform(part: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(identity, F.lit(seed), part), 11) * F.lit(2.0**-53)

    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col(f"{draw}.parts")),
        F.lit(0),
        lambda s, part: s + F.size(F.filter(F.col(f"{draw}.sums"), lambda bound: bound <= uniform(part))),
    )
    kept = [c for c in docs.columns if c != "copy"]
    repeated = joined.withColumn(copies, drawn).filter(F.col(copies) > 0)
    repeated = repeated.select(*kept, F.explode(F.sequence(F.lit(1), F.col(copies))).alias("copy"))
    place = F.xxhash64(F.lit(seed), identity, "copy")
    return repeated.withColumn(order, place).repartition(order).sortWithinPartitions(order).drop(order)
