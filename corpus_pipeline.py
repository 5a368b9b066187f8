"""Turn raw documents into a mixed, tokenised training corpus.

Every stage takes the documents that the one before it kept, and all but the last return
rows of the same shape. ``run`` writes each result to the shared work folder and reads it
back, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm import bpe, exact_dedup, jobs, quality_rules, shingle_join, source_mixing
from tickwork.sources.store import run_folder, table_path, write_table
from tickwork.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rules = quality_rules.learn(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good(docs, rules, jobs.LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.copies(docs, keep_largest=True).where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are told apart by id and text, as ids may be repeated or null. Equal rows stay or go together.
    """
    row = F.xxhash64("doc_id", "text")
    groups = shingle_join.near_copies(docs.select(row.alias("doc_id"), "text"), size=5, percent=80)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("row"))
    return docs.join(copies, row == F.col("row"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat the documents of small sources until the sources have their target weights."""
    return source_mixing.mix(docs, max_repeats=2.0).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of every document, and how many there are."""
    tokens = bpe.encode(docs, jobs.tokenizer_file())
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(docs, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), table_path(folder, name.replace(" ", "_")))
    return docs
