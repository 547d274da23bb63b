"""Exact duplicates through an extendible-hash index on shared files.

Texts count as equal when they are the same bytes after lower-casing A-Z.  The index has one entry
for each distinct text, under the hash of the text.  Its directory starts with a single bucket;
a bucket with too many entries is split by one more leading bit of the hash, until all fit or the
directory has ``2 ** DEPTH`` places.  Each bucket is a range of hashes that one task owns and
stores as files of its own.  Texts that differ but share a hash are chained behind one another.

Texts are compared byte by byte while Spark groups them.  Every map task first merges the copies
that it holds, so that a text behind a third of all rows moves once per task.  Everything after
that handles hashes and digests only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import scratch_path, stored_copy

#: Leading bits of the hash that the directory can use.  It has at most 2 ** 16 rows, which bounds its broadcast.
DEPTH = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _key(text: Column, bits: int) -> Column:
    return F.shiftleft(F.xxhash64(text), 64 - bits)


def directory(entries: DataFrame, capacity: int) -> DataFrame:
    """``cell, depth``: for each value of the first ``DEPTH`` bits of ``key``, by how many of them its bucket goes.

    That is the least depth at which the bucket holds no more than ``capacity`` entries, where
    splitting overfull buckets one bit at a time ends.
    """
    cells = entries.groupBy(F.shiftrightunsigned("key", 64 - DEPTH).alias("cell")).agg(F.count("*").alias("held"))
    levels = cells.select("cell", "held", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth"))
    levels = levels.withColumn("bits", F.expr(f"shiftright(cell, {DEPTH} - depth)"))
    # Buckets are counted in every task first, and the overfull ones are fewer than 2 ** DEPTH.
    overfull = levels.filter(F.col("depth") < DEPTH).groupBy("depth", "bits").agg(F.sum("held").alias("all_held")).filter(F.col("all_held") > capacity)
    split = levels.join(F.broadcast(overfull), ["depth", "bits"], "left").withColumn("next", F.when(F.col("all_held").isNotNull(), F.col("depth") + 1).otherwise(0))
    return split.groupBy("cell").agg(F.max("next").alias("depth"))


def build_index(docs: DataFrame, capacity: int = 65_536, key_bits: int = 64) -> DataFrame:
    """The stored index of ``docs`` (``doc_id, text``): ``key, chain, text_sha256, keep_id, group_size, bucket``.

    One row per distinct text: the largest id that has it and the number of rows.  Ids of null
    don't compete; ``keep_id`` is null if a text has no other.  ``chain`` counts the texts that
    share a key, from 1.  ``bucket`` names the files (depth and leading bits); fewer
    ``key_bits`` make hashes collide, for trying that out.
    """
    rows = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    groups = rows.groupBy(_key(F.col("text"), key_bits).alias("key"), "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = stored_copy(groups.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "index-entries")
    cell = F.shiftrightunsigned("key", 64 - DEPTH)
    placed = entries.withColumn("cell", cell).join(F.broadcast(directory(entries, capacity)), "cell")
    bucket = F.concat_ws("-", "depth", F.expr(f"shiftright(cell, {DEPTH} - depth)"))
    owned = placed.withColumn("bucket", bucket).repartition("bucket")
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))
    path = scratch_path(docs.sparkSession, "hash-index")
    owned.select("key", chain.alias("chain"), "text_sha256", "keep_id", "group_size", "bucket").write.partitionBy("bucket").parquet(path)
    return docs.sparkSession.read.schema(f"key long, chain int, text_sha256 string, keep_id {docs.schema['doc_id'].dataType.simpleString()}, group_size long, bucket string").parquet(path)


def find_duplicates(docs: DataFrame, index: DataFrame | None = None, key_bits: int = 64) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` whose text is in ``index``.

    Without an ``index``, that of ``docs`` itself is built, and every row is returned.  A null
    text is an empty one.  Of equal texts, the row with the largest id is kept; of rows that
    repeat both id and text, one.  Columns of ``docs`` other than ``doc_id`` and ``text`` play no part.
    """
    if index is None:
        index = build_index(docs, key_bits=key_bits)
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", text.alias("text")).select("doc_id", _key(F.col("text"), key_bits).alias("key"), F.sha2("text", 256).alias("text_sha256"))
    # Repeated rows are counted first, so that exactly one of them can be kept.
    rows = rows.groupBy("doc_id", "key", "text_sha256").agg(F.count("*").alias("copies"))
    found = rows.join(index, ["key", "text_sha256"])
    found = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
