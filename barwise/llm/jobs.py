"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, base_dir)``, reads ``documents`` (or ``embeddings``) from
``base_dir`` and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import byte_bpe, curve_neighbours, exact_index, language_id, lattice_lm, middle_fill, passage_dedup, secret_scan
from barwise.llm import simhash_dedup, site_quality, source_mixing, syncmers, trie_codes
from barwise.llm.succession import with_next
from barwise.llm.text import id_share, texts
from barwise.session import stored_copy
from barwise.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = read_table(spark, base_dir, "documents")
    model = language_id.learn_languages(docs.filter(id_share(4) != 2))
    found = language_id.identify_language(docs, model)
    return found.select("doc_id", (id_share(4) == 2).alias("held_out"), "lang_pred", "score")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a word model and under the subword lattice model.

    Both learn from four fifths of the documents; ``held_out`` marks the rest.
    """
    docs = read_table(spark, base_dir, "documents").withColumn("learn", id_share(5) != 1)
    found = lattice_lm.score_texts(docs, "learn", tokenizer_file(PIECES))
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of those of known form, and all spans."""
    found = secret_scan.scan(read_table(spark, base_dir, "documents"))

    def listed(spans: Column) -> Column:
        kinds = F.array(*[F.lit(k) for k in secret_scan.KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["place"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        place = secret_scan.KINDS.index(kind)
        return F.size(F.filter("secrets", lambda s: s["place"] == place)).cast("long")

    known = F.filter("secrets", lambda s: s["place"] < secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        count("random").alias("n_random"),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash of three-word shingles and the group of documents within two bits, link by link."""
    found = simhash_dedup.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents with small sources repeated and large ones thinned, in random order.

    Every source's share follows the square root of its size.
    """
    docs = read_table(spark, base_dir, "documents")
    return source_mixing.mix_sources(docs, source_mixing.tempered_weights(docs))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    spec = byte_bpe.read_spec(tokenizer_file(BYTE_BPE))
    coded = byte_bpe.decode(byte_bpe.encode(read_table(spark, base_dir, "documents"), spec), spec)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def text_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, whose second half comes from the next document.

    ``near_edited`` and ``near_next`` compare the document's fingerprint with those of the
    edited text and of the next document (by falling ``doc_id``).  ``placed_edited`` and
    ``placed_next`` compare all their anchors, place by place.
    """
    both = with_next(texts(read_table(spark, base_dir, "documents")), ["text"]).withColumn("n_chars", F.char_length("text"))
    edited = both.withColumn("edited", F.expr("concat(substring(text, 1, n_chars - n_chars div 2), substring(next_text, 1, n_chars div 2))"))
    found = edited.select("*", *[syncmers.anchors(F.col(c)).alias(f"{c}_anchors") for c in ("text", "edited", "next_text")])
    own, changed, following = (F.col(f"{c}_anchors") for c in ("text", "edited", "next_text"))
    marked = found.select("*", syncmers.sample(own).alias("mark"), syncmers.sample(changed).alias("edited_mark"), syncmers.sample(following).alias("next_mark"))
    return marked.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.as_text(F.col("mark")).alias("fingerprint"),
        syncmers.as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        syncmers.likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
        syncmers.shared_in_place(own, changed).alias("placed_edited"),
        syncmers.shared_in_place(own, following).alias("placed_next"),
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in stretches of 400 bytes, and a digest of the rest."""
    found = passage_dedup.remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors found nearest to every twentieth one: one row per query and neighbour."""
    vectors = read_table(spark, base_dir, "embeddings")
    return curve_neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities that a document is good and that it is toxic, and whether to keep it.

    The source is the site and the language the path within it.
    """
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    found = site_quality.site_posterior(docs, labels, ["quality", "toxic"])
    return found.withColumn("keep", (F.col("p_quality") >= 0.5) & (F.col("p_toxic") < 0.5))


def filled_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is rearranged for filling gaps, with digests of the new text and of the text restored from it."""
    return middle_fill.middle_digests(read_table(spark, base_dir, "documents"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the one kept of all with its text (A-Z in lower case), and their number."""
    return exact_index.find_duplicates(read_table(spark, base_dir, "documents"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable vector as four bytes, with its error, the error of its label and a digest of the codebooks.

    Each byte names one of 256 entries fitted to a quarter of the vectors in four rounds.
    """
    vectors = read_table(spark, base_dir, "embeddings")
    books = trie_codes.fit_codebooks(vectors, parts=4, entries=256, rounds=4)
    digest = hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()
    codes = stored_copy(trie_codes.encode_vectors(vectors, books, keep=("vec_id", "label")), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("entries", lambda e: F.lpad(F.hex(e), 2, "0"))
    found = codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return found.select("vec_id", F.lower(F.array_join(digits, "")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
