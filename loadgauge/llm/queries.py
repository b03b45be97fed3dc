"""Jobs that apply the corpus operators to stored tables.

Each job is a function of (spark, tables_dir) over ``documents``, ``pages``,
``benchmark`` or ``embeddings`` and returns one row per row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgauge.llm import (
    decontamination, inner_products, language, lexical_search, mixing, piece_table,
    shingle_join, surrogates, token_files, url_rules, vector_groups, warc,
)
from loadgauge.sources.tables import read_table

# Rules for the sample web pages: (host, path, verdict).
PAGE_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block"))
TOKENIZER, RANKS, VOCABULARY, END_ID = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken", 50257, 2


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rule_table(spark: SparkSession, rules=PAGE_RULES) -> DataFrame:
    rows = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), rule)]) for rule in rules])
    return spark.range(1).select(F.inline(rows))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the training mix takes of every document, in order of first reading."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy(
        F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id")


def write_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids in the token files."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_files.tokenize_corpus(spark, docs, tokenizer_path(), END_ID, VOCABULARY)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record as read back from the written web archives."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return warc.archive_pages(spark, pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that belong to passages of benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "passages")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)))
    model = language.fit(docs.where(~F.col("held_out")))
    return language.label_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document under links of 90 % equal three-word shingles."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return shingle_join.near_copies(spark, docs).select("doc_id", "n_shingles", "component_id")


def group_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every embedding under cosines of at least 0.93 within its label."""
    return vector_groups.group_vectors(spark, read_table(spark, tables_dir, "embeddings"))


def replace_personal_data(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with made-up values in place of personal data."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(spark, docs, key)


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's fill-in-middle text and of the text restored from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_table.restore(piece_table.rearrange(docs)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return inner_products.largest_products(spark, vectors, vectors.where("vec_id % 100 = 0"))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lexical_search.rank_documents(spark, docs, read_table(spark, tables_dir, "benchmark"))
