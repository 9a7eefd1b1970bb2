"""Ready-made corpus jobs over a folder of Parquet tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.jobs.tables import read_table
from covisit.llm import (
    centroids,
    decontaminate,
    filter_audit,
    line_dedup,
    neighbours,
    personal_data,
    pieces,
    quality,
    simhash,
    substrings,
    token_files,
    url_filter,
    vector_dedup,
)
from covisit.session import new_run_dir

#: Sites by host and path start; the longest that fits decides.
SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Words in an address that mark advertising, gambling, adult and spam sites.
BLOCKED_WORDS = ["ads", "adult", "bets", "casino", "pills", "spam"]


#: The id that ends each document in token files.
END_ID = 1


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    table = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=20)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 20 words or more that start earlier elsewhere."""
    found = substrings.without_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", F.col("sha256").alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).withColumnRenamed("quality", "label")
    scores = quality.quality_scores(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    found = personal_data.personal_spans(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.array_remove(F.transform("base", lambda s: s["kind"] == F.lit(kind)), False)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of all documents, read back: each one's place, length and checksum."""
    path, tokenizer_dir = new_run_dir(spark, "tokens"), tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    token_files.write_token_files(docs, path, os.path.join(tokenizer_dir, "word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and the text decoded from them."""
    model = pieces.load_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = pieces.encode_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), model)
    return pieces.decode_documents(found, model).withColumn("n_tokens", F.size("ids"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with only the lines that no earlier line repeats."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return line_dedup.without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address: site rules first, then blocked words."""
    sites = [(rule, action, 1000 + len(rule), f"||{rule}") for rule, action in SITE_RULES]
    words = [(word, "block", 0, f"^{word}^") for word in BLOCKED_WORDS]
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, row)) for row in sites + words))).alias("rule", "action", "weight", "pattern")
    )
    pages = url_filter.match_rules(read_table(spark, tables_dir, "pages", ["page_id", "url"]), rules)
    site = F.col("matched._order") < -1000
    return pages.select(
        "page_id",
        "host",
        "path",
        F.when(site, F.col("matched.rule")).alias("rule"),
        F.coalesce("matched.action", F.lit("allow")).alias("verdict"),
        F.when(~site, F.col("matched.rule")).alias("blocked_word"),
    )


def text_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove of each source, good and toxic documents apart, in every order."""
    rows = filter_audit.failing_texts(read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]))
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality", "toxic"])
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return filter_audit.audit(rows.join(known, "doc_id", "left"), filter_audit.TEXT_FILTERS, ["good", "toxic"])


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster after five rounds around 40 centroids."""
    vectors = centroids.packed_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]), scale=256)
    drawn = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    found = centroids.clusters(vectors, first=drawn, k=40, rounds=5)
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links to near duplicates of its label; the first of each group is kept."""
    found = vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding", "label"]))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
