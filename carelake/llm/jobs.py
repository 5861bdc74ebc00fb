"""Jobs over whole tables: ``job(spark, source_dir) -> DataFrame``.

They read ``documents``, ``pages``, ``labels``, ``embeddings`` and ``benchmark`` as ``<source_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, decontaminate, jaccard_join, langid, licences, perplexity, repeats, reputation, spelling, toxicity, whitening

#: Rules for single sites, which come before their reputation.
SITE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
              ("block", "net/fr/")]
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def ranks_path(folder: str | None = None) -> str:
    """Rank file of the multilingual vocabulary; its folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def judge_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every crawled page by site rules and host reputation.

    The last number in a URL's path is the id of the document taken from that page. A page is bad if that document is
    labelled as toxic or of low quality.
    """
    pages = _table(spark, source_dir, "pages").select(
        "page_id", "url", F.regexp_extract(reputation.url_path(F.col("url")), r"(\d{1,18})[^\d]*$", 1).try_cast("long").alias("doc_id"))
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when(F.col("quality").isNotNull() | F.col("toxic").isNotNull(), 0)
    labels = _table(spark, source_dir, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    return reputation.judge_urls(pages.join(labels, "doc_id", "left"), SITE_RULES)


def encode_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    return bpe.encoding_digests(_table(spark, source_dir, "documents"), ranks_path())


def rate_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return perplexity.rate_quality(_table(spark, source_dir, "documents"))


def link_near_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.link_documents(_table(spark, source_dir, "documents"), width=3, percent=90)


def remove_repeats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere too."""
    return repeats.removal_digests(_table(spark, source_dir, "documents"), least=400)


def find_benchmark_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, with few edits or none."""
    return decontaminate.find_benchmark_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def find_licences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known licences that documents are, or name on a line of their own."""
    return licences.find_licences(_table(spark, source_dir, "documents"), licences.known_licences(spark))


def identify_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    The fifth held out is that whose CRC-32 of the id's text is divisible by 5.
    """
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = langid.fit_language_filter(docs.filter(~held_out))
    return langid.identify_languages(docs, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score")


def find_toxic_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labelled ones (held out as in :func:`identify_languages_job`)."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    return toxicity.find_toxic_passages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", F.size("passages").alias("n_passages"))


def whiten_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding."""
    return whitening.whiten(_table(spark, source_dir, "embeddings"))


def group_spellings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants among all words of the documents; every 199th or so loses a character first, to have known ones."""
    return spelling.group_variants(_table(spark, source_dir, "documents"), slip=199)
