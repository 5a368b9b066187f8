"""Corpus jobs over a folder of Parquet tables, each ``job(spark, tables_dir) -> DataFrame``.

Models hold out a fixed share of the documents, chosen by a checksum of ``doc_id``, so that
their accuracy can be measured on texts they have not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm import (
    bpe, exact_dedup, language_id, license_scan, personal_data as personal, quality_rules, secret_scan, shingle_join, source_mixing,
    url_filter, whitening,
)
from tickwork.sources.tables import read_table

#: Texts that score less are not worth training on.
LEAST_QUALITY = 0.3


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def fold(folds: int) -> Column:
    """The fold of a document, from 0 on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    documents, held_out = _documents(spark, tables_dir), fold(4) == 2
    network = language_id.train(documents.where(~held_out))
    return language_id.identify(documents, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    documents, held_out = _documents(spark, tables_dir), fold(5) == 0
    rules = quality_rules.learn(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality_rules.score_documents(documents, rules).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
        *quality_rules.STATISTICS,
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in every document."""
    return license_scan.scan(_documents(spark, tables_dir))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return shingle_join.near_copies(_documents(spark, tables_dir), size=3, percent=90)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay when of equal texts only the latest is kept."""
    return exact_dedup.copies(_documents(spark, tables_dir), keep_largest=True).drop("document")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of every document when no source may be repeated more than twice."""
    return source_mixing.mix(_documents(spark, tables_dir), max_repeats=2.0).drop("document")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many credentials each document holds, and where, as ``kind:start:end``."""
    found = secret_scan.find_secrets(_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    patterns = F.filter("findings", lambda f: f.kind != "literal")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(patterns), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"), count("literal"),
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    file = tokenizer_file()
    return bpe.decode(bpe.encode(_documents(spark, tables_dir), file), file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page is allowed, by its address."""
    return url_filter.judge(read_table(spark, tables_dir, "pages"), url_filter.PAGE_RULES)


def fixed_point(embedding: Column) -> Column:
    """An embedding as whole numbers of 1/1024 above a floor; null if an entry is missing or not finite."""
    usable = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda c: F.floor(c.cast("double") * 1024) + 100_000))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on its eight leading components, with how much each component explains."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select("vec_id", fixed_point(F.col("embedding")).alias("vector")).where("vector is not null")
    fitted = whitening.fit(vectors, most=8)
    error = whitening.identity_error(vectors, fitted)
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    rows = whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data each document holds, and where, as ``kind:start:end``."""
    found = personal.scan(_documents(spark, tables_dir), personal.learn(spark))
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    return found.select(
        "doc_id", *map(count, personal.BASE_KINDS),
        F.sha2(listed(F.filter("findings", lambda f: f.base)), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"),
        *map(count, personal.JUDGED_KINDS),
    )
