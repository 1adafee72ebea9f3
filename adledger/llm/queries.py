"""Each operator of this package over its whole table, as a function of ``(spark, base)``.

``base`` is a folder of ``<table>.parquet`` datasets. The functions only pick columns of the
operators' results and derive digests of long ones.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from . import bpe, decontamination, fingerprints, html_text, language, licenses, likelihood, near_duplicates, nearest, personal_data, url_filter

# Hosts (with their subdomains) and path prefixes that are blocked or allowed; the longest that fits wins.
ADDRESS_RULES = [
    (url_filter.BLOCK, "net/"),
    (url_filter.ALLOW, "example.net/en/"),
    (url_filter.BLOCK, "example.com/de/"),
    (url_filter.ALLOW, "org/fr/"),
]

# Surrogates of personal data depend on this secret. Without one, they can't be told again in a later session.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, base, name)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many words lie in passages of benchmark items, and of which items."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
        "leaks.items",
        "leaks.spans",
    )


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per page: whether its address is allowed or blocked, and by which rule."""
    pages = _table(spark, base, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, url_filter.rule_table(spark, ADDRESS_RULES))
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.word")


def licence_statements(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the licences its text states and the recognised sentences behind them."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return licenses.scan_licences(docs).select("doc_id", "licensing.licences", "licensing.sentences")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its SimHash over four-word shingles and the group of documents within four bits."""
    found = near_duplicates.group_near_duplicates(_table(spark, base, "documents"))
    return found.select("doc_id", fingerprints.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def _part_of(id_col: str, parts: int) -> Column:
    """The part, from 0 on, of a stable split of rows by their id; rows without id are in part 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts, F.lit(0))


def token_round_trips(spark: SparkSession, base: str) -> DataFrame:
    """Per document: number and digest of its tokens, and the digest of the text decoded from them."""
    tokenizer = bpe.Tokenizer(spark)
    docs = _table(spark, base, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("tokens"))
    return docs.withColumn("decoded", tokenizer.decode(F.col("tokens"))).select(
        "doc_id",
        bpe.count_tokens(F.col("tokens")).alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its language by a model that learned from the labels of three quarters of them."""
    docs = _table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = _part_of("doc_id", 4) == 2
    model = language.fit(docs.where(~held_out))
    found = language.predict(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous"
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Per page: its main text, without what surrounds the article."""
    pages = _table(spark, base, "pages").select("page_id", "url", "html")
    found = html_text.extract_text(pages, output="text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its text with surrogates for personal data, and the types of what was replaced."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = personal_data.replace_personal_data(docs, PSEUDONYM_KEY)
    return found.select("doc_id", "text", F.size("entities").cast("long").alias("n_entities"), F.array_distinct("entities").alias("types"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its probability under a language model that learned from six sevenths of them."""
    docs = _table(spark, base, "documents").select("doc_id", "text").withColumn("held_out", _part_of("doc_id", 7) == 2)
    model, counts = likelihood.fit(docs.where(~F.col("held_out")))
    return likelihood.score(docs, model, counts).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte"
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten rows with the highest inner products for every hundredth row of the table ``embeddings``."""
    rows = _table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest.search(rows, F.col("id") % 100 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
