"""Cleaning a corpus and turning it into token ids: five stages, each written before the next.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` chains them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.jobs.tables import read_table
from covisit.llm import decontaminate, line_dedup, pieces, quality, simhash
from covisit.llm.stored import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).withColumnRenamed("quality", "label")
    return quality.good_documents(docs, labels)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines seen earlier, and documents of which nothing is left."""
    others = F.struct(F.lit(0), *(F.col(c) for c in docs.columns if c != "text")).alias("others")
    found = line_dedup.without_repeated_lines(docs.select("doc_id", "text", others))
    found = found.where(~((F.col("n_removed") > 0) & (F.col("n_removed") == F.col("n_lines"))))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(changed.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontaminate.clean_documents(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The ids of each document's pieces."""
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(docs, model).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared work folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
