"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written and
read again as the next stage's documents. All stages but the last return the columns of
``documents``.

Missing texts count as empty ones, and a missing language or source as one of its own. Repeated rows
are treated alike, except that only one document of each group of near-duplicates stays. An empty table
gives an empty result. Columns besides those of ``documents`` are passed on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import near_duplicates, packing, passage_dedup, site_quality, source_mix
from shelfwise.llm.queries import table
from shelfwise.llm.store import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their text and site speak for."""
    return site_quality.good_documents(docs, table(spark, sf_dir, "labels"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those that held nothing else go."""
    cut = passage_dedup.without_repeats(docs).where("cut_words = 0 or text != ''")
    return cut.withColumn("n_chars", F.when(F.col("cut_words") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target shares."""
    return source_mix.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("site quality", keep_good),
    ("repeated passages", cut_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
