"""Prepare a text corpus for training: filter, de-duplicate, mask, mix, tokenize.

Each stage takes ``(spark, docs, sf_dir)`` with ``docs`` as its predecessor left
them, and returns the documents that go on.  ``run`` chains the stages over the
table ``documents`` in ``sf_dir``; what a stage returns is stored as Parquet in the
cluster's shared checkpoint folder and read again, so a lost executor repeats
part of one stage only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.byte_bpe import decode_tokens, default_vocabulary, encode_texts
from citaflow.llm.mixing import training_order
from citaflow.llm.near_duplicates import keep_one_of_each
from citaflow.llm.personal_data import mask_personal_data
from citaflow.llm.quality_rules import judge_quality, trusted_documents
from citaflow.session import ensure_checkpoint_dir
from citaflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or read unlike the trusted ones."""
    return judge_quality(docs, trusted_documents(spark, sf_dir)).where("kept").select("document.*")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet each source's weight, in training order."""
    return training_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``tokens``, and ``exact``: whether they decode to the text again."""
    vocabulary = default_vocabulary()
    carried = [name for name in docs.columns if name not in ("tokens", "exact")]
    decoded = decode_tokens(encode_texts(docs, vocabulary, carried), vocabulary)
    exact = F.col("decoded") == F.coalesce(F.col("document.text"), F.lit("")).cast("binary")
    return decoded.select("document.*", "tokens", exact.alias("exact"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_distinct_texts),
    ("personal data", mask_people),
    ("source mix", mix_for_training),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's rows."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
