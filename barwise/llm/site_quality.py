"""Document quality from a text classifier and the record of the site that a document comes from.

The classifier weighs words, beginnings of words, clusters of punctuation and a few signs of
style.  Those whose frequency differs most between the classes enter a logistic regression,
fitted to at most ``FITTED_ROWS`` labelled documents.  Its probabilities are summed up by site and
by path within the site, and each level's rate is shrunk towards the one above: a path towards
its site, a site towards the whole table, by as much as the levels' observed spread calls for.
A document's own evidence then moves the rate of its path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import blocks
from barwise.session import stored_copy

#: Features of each model, and their least standard score of the difference between the classes.
MODEL_FEATURES = 400
LEAST_Z = 6.0
#: Labelled documents that the classifier learns from at most.
FITTED_ROWS = 20_000
#: Distinct features that a task counts before it passes them on.
HELD_FEATURES = 300_000
#: Evidence of how many documents a level's rate is worth at most.
LARGEST_PRIOR = 1e4

_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_WORDS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())


def _features(text: bytes) -> set[bytes]:
    """Words in lower case, their first four and six bytes, clusters of signs, and signs of style, by whole ``text``."""
    words = text.lower().translate(None, _SIGNS).split()
    found = set(words)
    fresh = 8 * len(found) // max(len(words), 1)
    starts = {w[:4] + b"-" for w in found if len(w) > 4} | {w[:6] + b"-" for w in found if len(w) > 6}
    found |= starts
    found.update(text.translate(None, _WORDS).split())
    found.add(b" fresh %d" % fresh)
    found.add(b" upper %d" % (10 * (len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) // max(len(text), 1)))
    return found


def _hits(batch: pa.RecordBatch, features: list[bytes]) -> np.ndarray:
    """Which of ``features`` each text has: one row per text, and a last column of ones."""
    place = {f: i for i, f in enumerate(features)}
    wanted, hits = set(features), np.zeros((batch.num_rows, len(features) + 1), np.float32)
    hits[:, -1] = 1
    for row, text in zip(hits, batch.column("text").cast(pa.large_binary()).to_pylist()):
        row[[place[f] for f in _features(text) & wanted]] = 1
    return hits


def learn(docs: DataFrame, labels: DataFrame, targets: Sequence[str]) -> tuple[list[bytes], np.ndarray]:
    """Features and their weights for each of ``targets`` (0 or 1 in ``labels``), the offset last.

    Rows without text or label are left out.  A target without both classes gets weight 0.
    """
    wanted = [F.coalesce(F.col(t).cast("int"), F.lit(-1)).alias(f"target_{i}") for i, t in enumerate(targets)]
    sample = labels.select("doc_id", *wanted).filter("doc_id IS NOT NULL")
    sample = sample.sample(min(1.0, 1.1 * FITTED_ROWS / max(sample.count(), 1)), seed=0).limit(FITTED_ROWS)
    # The sample's size is bounded, so it goes to the texts and not they to it.
    known = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
    known = stored_copy(known.select("text", F.array(*[f"target_{i}" for i in range(len(targets))]).alias("classes")), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``feature, counts``: documents with the feature, of class 0 and 1 of each target."""
        found: dict[bytes, list[int]] = {}

        def passed_on() -> pa.RecordBatch:
            arrays = [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.list_(pa.int64()))]
            found.clear()
            return pa.RecordBatch.from_arrays(arrays, ["feature", "counts"])

        for batch in blocks(batches):
            for text, classes in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("classes").to_pylist()):
                places = [2 * i + c for i, c in enumerate(classes) if c in (0, 1)]
                for feature in (b"", *_features(text)):  # the empty one counts documents
                    counts = found.get(feature)
                    if counts is None:
                        counts = found[feature] = [0] * (2 * len(classes))
                    for i in places:
                        counts[i] += 1
            if len(found) > HELD_FEATURES:
                yield passed_on()
        yield passed_on()

    sums = [F.sum(F.get("counts", F.lit(i))).alias(f"n_{i}") for i in range(2 * len(targets))]
    counts = stored_copy(known.mapInArrow(count, "feature binary, counts array<long>").groupBy("feature").agg(*sums), "feature-counts")
    totals = counts.filter(F.length("feature") == 0).first()
    chosen: set[bytes] = set()
    for i in range(len(targets)):
        no, yes = ((totals[f"n_{2 * i + k}"] or 0) if totals else 0 for k in (0, 1))
        if no and yes:
            has_no, has_yes = F.col(f"n_{2 * i}"), F.col(f"n_{2 * i + 1}")
            share = (has_no + has_yes) / (no + yes)
            z = F.abs(has_yes / yes - has_no / no) / F.sqrt(share * (1 - share) * (1 / no + 1 / yes) + 1e-12)
            best = counts.filter(F.length("feature") > 0).withColumn("z", z).filter(F.col("z") >= LEAST_Z)
            chosen |= {bytes(r["feature"]) for r in best.orderBy(F.desc("z"), "feature").limit(MODEL_FEATURES).select("feature").collect()}
    features = sorted(chosen)
    shared = docs.sparkSession.sparkContext.broadcast(features)

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            packed = [np.packbits(r > 0).tobytes() for r in _hits(batch, shared.value)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column("classes")], ["hits", "classes"])

    sample = known.mapInArrow(table, "hits binary, classes array<int>").collect()
    weights = np.zeros((len(features) + 1, len(targets)))
    if sample:
        x = np.unpackbits(np.stack([np.frombuffer(r["hits"], np.uint8) for r in sample]), axis=1)[:, : len(features) + 1].astype(np.float32)
        classes = np.array([r["classes"] for r in sample])
        for i in range(len(targets)):
            if len(set(classes[:, i]) & {0, 1}) == 2:
                mine = classes[:, i] >= 0
                weights[:, i] = _logistic(x[mine], classes[mine, i])
    return features, weights


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression of ``y`` on ``x`` by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x + np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def evidence(docs: DataFrame, features: list[bytes], weights: np.ndarray) -> DataFrame:
    """``doc_id, site, path, own``: each text's own probability of every target."""
    shared = docs.sparkSession.sparkContext.broadcast((features, weights))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            own = 1 / (1 + np.exp(-np.clip(_hits(batch, shared.value[0]) @ shared.value[1], -12, 12)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(own.tolist(), pa.list_(pa.float64()))], ["doc_id", "site", "path", "own"])

    return docs.mapInArrow(add, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, site string, path string, own array<double>")


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(level: DataFrame, above: str) -> DataFrame:
    """``level`` (``n, total``, the rate ``above``) with its own ``rate``, shrunk towards the one above.

    The prior's worth in documents comes from how much more the rates of the groups spread
    than they would by chance (method of moments over all groups).
    """
    raw = F.col("total") / F.col("n")
    by_chance = F.sum(F.col(above) * (1 - F.col(above)))
    beyond = F.sum(F.col("n") * F.pow(raw - F.col(above), F.lit(2.0))) - by_chance
    worth = F.when(beyond > 0, F.least(F.sum(F.col("n") * F.col(above) * (1 - F.col(above))) / beyond, F.lit(LARGEST_PRIOR))).otherwise(LARGEST_PRIOR)
    return level.crossJoin(level.agg(worth.alias("worth"))).withColumn("rate", (F.col("total") + F.col("worth") * F.col(above)) / (F.col("n") + F.col("worth"))).drop("worth")


def site_posterior(docs: DataFrame, labels: DataFrame, targets: Sequence[str], site: str = "source", path: str = "lang") -> DataFrame:
    """``doc_id``, and for each of ``targets`` its probability ``p_<target>`` and the shrunk rate
    ``path_<target>`` of the row's ``path`` within its ``site``, for every row of ``docs``.

    A null site or path is one like any other, a null text has no words, and a target without
    labels of both classes has probability a half everywhere.
    """
    rows = docs.select("doc_id", F.col(site).cast("string").alias("site"), F.col(path).cast("string").alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    rows = stored_copy(evidence(rows, *learn(docs, labels, targets)), "evidence")
    totals = [F.sum(F.get("own", F.lit(i))).alias(f"total_{i}") for i in range(len(targets))]
    sums = stored_copy(rows.groupBy("site", "path").agg(F.count("*").alias("n"), *totals), "path-sums")
    rates = sums.select("site", "path")
    for i, target in enumerate(targets):
        paths = sums.select("site", "path", "n", F.col(f"total_{i}").alias("total"))
        overall = paths.agg((F.sum("total") / F.sum("n")).alias(f"overall_{target}"))
        sites = _shrunk(paths.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).crossJoin(overall), f"overall_{target}")
        sites = sites.select(F.col("site").alias("of_site"), F.col("rate").alias("site_rate"), f"overall_{target}")
        paths = _shrunk(paths.join(sites, F.col("site").eqNullSafe(F.col("of_site"))), "site_rate")
        paths = paths.select(F.col("site").alias("of_site"), F.col("path").alias("of_path"), F.col("rate").alias(f"path_{target}"), f"overall_{target}")
        rates = rates.join(paths, F.col("site").eqNullSafe(F.col("of_site")) & F.col("path").eqNullSafe(F.col("of_path"))).drop("of_site", "of_path")
    # Stored, so that the join knows the table's size before it decides to broadcast it.
    rates = stored_copy(rates.withColumnsRenamed({"site": "of_site", "path": "of_path"}), "path-rates")
    joined = rows.join(rates, F.col("site").eqNullSafe(F.col("of_site")) & F.col("path").eqNullSafe(F.col("of_path")))
    columns = []
    for i, target in enumerate(targets):
        odds = _log_odds(F.get("own", F.lit(i))) + _log_odds(F.col(f"path_{target}")) - _log_odds(F.col(f"overall_{target}"))
        columns += [(1 / (1 + F.exp(-odds))).alias(f"p_{target}"), F.col(f"path_{target}")]
    return joined.select("doc_id", *columns)
