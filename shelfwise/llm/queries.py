"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    class_model, main_text, near_duplicates, neighbours, packing, passage_dedup, phrases, quality_rules, site_quality, source_mix, top_products, toxicity, whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold of an id, the same in every table and run."""
    return F.crc32(F.col(key).cast("string")) % folds


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with target shares for its sources takes."""
    mixed = source_mix.document_copies(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that earlier documents hold too."""
    return passage_dedup.without_repeats(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from its text and its site, and whether it is kept."""
    scored = site_quality.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", "source", "lang", "evidence", "prior", "quality", "kept")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the labels of one fold in five."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(fold("doc_id", 5) != 0))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return top_products.largest_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in each document, and whether they keep it."""
    judged = quality_rules.judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's log probability by a model that didn't see one fold of the texts in seven."""
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    docs = table(spark, folder, "documents")
    model, rest = class_model.fit_model(docs.where(~held_out).select(F.col("text").cast("string")))
    scored = class_model.score_texts(docs, model, rest)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest of all other vectors to every twentieth one, by inner product."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place along the first components, each with variance one.

    A deviation that passes 64 bits, as from some ten million vectors on, is NULL here.
    """
    return whitening.whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than chance."""
    return phrases.collocations(table(spark, folder, "documents"))
