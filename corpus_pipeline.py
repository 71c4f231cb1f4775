"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents that the stage before it left and
the folder of the input tables, and returns documents again; the last adds
their token ids. Between stages the documents are written to the shared
folder, so a lost executor never costs more than one stage.

Documents have ``doc_id`` and ``text``; other columns pass through every stage,
whatever their names, and ``n_chars``, where it exists, follows the text. Null
texts and texts without words fail the quality rules. Rows that repeat both id
and text are judged alike and stay or go together. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kestrel.llm import bpe, decontamination, jaccard_join, line_dedup, quality_rules
from kestrel.llm.queries import tokenizer_path
from kestrel.session import materialize
from kestrel.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are too short, repetitive or incompressible."""
    quality = line_dedup.free_name(docs, "quality")
    judged = quality_rules.add_quality(docs, into=quality)
    return judged.where(F.col(quality)["kept"]).drop(quality)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes passages that stand earlier in the corpus, and documents that held nothing else."""
    removed = line_dedup.free_name(docs, "removed")
    left = line_dedup.remove_repeated_lines(docs, removed=removed)
    left = left.where((F.col(removed) == 0) | F.col("text").rlike("[^ \\t-\\r]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group whose five-word shingles overlap by 0.8 or more."""
    rule = jaccard_join.Similarity(percent=80, size=5)
    groups = jaccard_join.jaccard_components(docs, rule=rule)
    copies = groups.where("key != component").select(F.col("key").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat ten words in a row of a benchmark item."""
    found = decontamination.find_benchmark_phrases(docs, read_table(spark, data_dir, "benchmark"))
    leaked = found.where("n_hit > 0").select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def add_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds each document's ids, as packed 32-bit integers, and their number."""
    coded = bpe.encode_documents(docs, bpe.read_definition(tokenizer_path()))
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_passages),
    ("n-gram jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("bpe encoding", add_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
