"""Prepare a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, base)``, where ``base`` is the folder of tables that also holds the
benchmark, and returns the documents it keeps. ``run`` writes every stage's result as Parquet to the
shared checkpoint folder, so a lost executor costs no more than the work of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm import bpe, decontamination, language, near_duplicates, personal_data
from adledger.llm.queries import PSEUDONYM_KEY
from adledger.session import ensure_checkpoint_dir, ship_package
from adledger.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts without any language, and fill in missing language labels of the rest."""
    ship_package(spark)
    found = language.predict(docs, language.fit(docs), output="found")
    kept = found.where(F.col("found.lang") != language.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "found.lang")).drop("found")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    ship_package(spark)
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    ship_package(spark)
    return decontamination.drop_leaking(docs, read_table(spark, base, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put surrogates in the place of personal data and credentials."""
    replaced = personal_data.replace_personal_data(docs, PSEUDONYM_KEY, output="entities").drop("entities")
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add the packed tokens of each text and their number; the text is what the tokens decode to."""
    ship_package(spark)
    tokenizer = bpe.Tokenizer(spark)
    encoded = docs.withColumn("tokens", tokenizer.encode(F.col("text")))
    return encoded.withColumn("n_tokens", bpe.count_tokens(F.col("tokens"))).withColumn("text", tokenizer.decode(F.col("tokens")))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table ``documents`` in ``base``."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, base, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
