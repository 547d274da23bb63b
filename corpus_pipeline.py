"""The corpus pipeline: from raw documents to token ids of a clean, deduplicated mixture.

``STAGES`` lists the stages in order.  Each is a function of ``(spark, docs, sf_dir)`` that
works on everything its predecessor kept and returns a table of documents; the last one
returns token ids.  ``run`` applies them to the ``documents`` of a folder and stores every
stage's result in the shared checkpoint folder, from which the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import byte_bpe, language_id, secret_scan, simhash_dedup, source_mixing
from barwise.llm.jobs import BYTE_BPE, tokenizer_file
from barwise.session import stored_copy
from barwise.sources.tables import read_table

#: A text belongs to no learned language if the best one knows less than this share of its n-grams.
LEAST_KNOWN = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects texts without letters and texts in none of the corpus's own languages.

    Languages are learned from the labels in ``docs``; without any label nothing can be
    judged but the lack of letters.
    """
    model = language_id.learn_languages(docs)
    return language_id.keep_languages(docs, model, LEAST_KNOWN if model.languages else 0.0)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return simhash_dedup.one_of_each_group(docs, shingle_words=3, max_bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document and replaces the secrets in its text by a mask."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and thins documents until each source's share follows the square root of its size."""
    return source_mixing.mix_sources(docs, source_mixing.tempered_weights(docs)).select(docs.columns)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, text``: byte-level BPE ids of every document, and the text that they decode to."""
    spec = byte_bpe.read_spec(tokenizer_file(BYTE_BPE))
    return byte_bpe.decode(byte_bpe.encode(docs, spec), spec)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mixture", mix_sources),
    ("token ids", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
