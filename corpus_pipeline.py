"""Prepares ``documents`` for training, one stage after another.

Texts without a recognisable language go, one document of each group of near
copies stays, documents with benchmark passages go, sources are mixed to their
target weights, and what is left is written as token files in training order.
Every stage but the last returns the columns of ``documents`` as they are,
whatever their names; mixing adds the training ``position`` of each reading, in
place of a column of that name.  Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgauge.llm import decontamination, language, mixing, queries, shingle_join, token_files
from loadgauge.llm.storage import new_folder, stored
from loadgauge.sources.tables import read_table

# Least mean probability of a text's language; texts in two languages pass.
LEAST_LANGUAGE_SCORE = 0.3


def packed(docs: DataFrame, *read: str | Column) -> DataFrame:
    """Each row whole in ``document``, out of reach of an operator's own columns, beside the columns it reads."""
    return docs.select(F.struct("*").alias("document"), *read)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; also those that mix languages.

    Null texts and texts without letters go; repeated rows stay repeated.
    """
    labelled = language.label_languages(packed(docs, "doc_id", "text"), language.fit(docs))
    return labelled.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once.

    Rows without words are near copies of nothing; of rows with equal id and
    text, one stays.
    """
    groups = shingle_join.near_copies(spark, docs, percent=80, n=5)
    others = groups.where("doc_id <> component_id").select("doc_id", "text_hash").distinct()
    hashed = packed(docs, "doc_id", F.xxhash64("text").alias("text_hash"))
    return (hashed.join(others, ["doc_id", "text_hash"], "left_anti")
            .dropDuplicates(["doc_id", "text_hash"]).select("document.*"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item; null and empty texts have none."""
    found = decontamination.find_passages(packed(docs, "doc_id", "text"), read_table(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select("document.*")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix reads it; those without words are never read."""
    order = mixing.training_order(mixing.mix_sources(packed(docs.drop("position"), "doc_id", "text", "source")))
    return order.select("document.*", "position")


def write_training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the corpus in training order, read back as one row per reading of a document."""
    return token_files.tokenize_corpus(spark, docs, queries.tokenizer_path(), queries.END_ID, queries.VOCABULARY,
                                       by=("position", "doc_id"))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_to_target_weights),
    ("token-ID / binary output", write_training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result before the next."""
    folder = new_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
