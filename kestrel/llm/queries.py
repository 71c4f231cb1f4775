"""The operators applied to whole tables: each function takes the session and the
folder that holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from kestrel.llm import (bpe, decontamination, hard_negatives, jaccard_join, katz, licenses, line_dedup,
                         quality_rules, secret_scan, toxicity, url_filter, whitening)
from kestrel.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line statistics of every document, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.add_quality(docs).select("doc_id", "quality_rules.*")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document mentions or is published under."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs).select("doc_id", "licenses.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its url or by its host's links."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return url_filter.judge_urls(pages).drop("url", "html")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    definition = bpe.read_definition(tokenizer_path())
    coded = bpe.encode_and_decode_documents(docs, definition)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials and random strings in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return secret_scan.find_secrets(docs).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind, *_ in secret_scan.KNOWN),
        F.sha2(secret_scan.span_text(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans")).alias("spans"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, removed="n_removed_lines")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_phrases(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, named by its smallest id."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_join.jaccard_components(docs).select(
        F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic; a quarter of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.add_toxicity(docs, toxicity.learn(docs, labels), into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 leading principal components, each scaled to a deviation of one."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("embedding"))
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model that a tenth of the ids is held out from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return katz.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        F.col("unigram_score").alias("base_score"), "score")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near rows of another label for each hundredth embedding and its positives.

    A seventh of the labels is moved on by one, so that there are near rows of another label.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select(
        "vec_id", moved.alias("label"), whitening.fixed_point("embedding", 256).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
