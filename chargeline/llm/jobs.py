"""Corpus jobs over a folder of Parquet tables: each applies one operator to a whole table.

Every function takes a session and the folder; those that tokenize also take the
folder of vocabulary files, by default the one named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.llm import (
    byte_pairs,
    exact_duplicates,
    importance,
    language_id,
    near_duplicates,
    packing,
    quality_ranking,
    quality_rules,
    secrets,
    sharding,
    warc,
)
from chargeline.runtime import run_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as compressed WARC records, then read the archives back: one row per page."""
    path = f"{run_folder(spark, 'warc')}/archives"
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures of every document, and whether it passes the rules with its host's furniture removed."""
    return quality_rules.judge(table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_words",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, and how many of each kind the fixed patterns found."""
    found = secrets.scan(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS],
        F.sha2(secrets.span_list(fixed), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, with their place in the shard."""
    placed = sharding.shard_documents(table(spark, folder, "documents").select("doc_id", "text"), shards=8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labelled pairs outside the held-out fourth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    ranking = quality_ranking.fit(docs, table(spark, folder, "labels").where(~held_out))
    return quality_ranking.rank(docs, ranking).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document into byte-level tokens and decode them again: counts and checksums."""
    path = vocabulary(BYTE_VOCABULARY, tokenizers)
    encoded = byte_pairs.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    return byte_pairs.decode_tokens(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of two words."""
    found = near_duplicates.group_near_duplicates(
        table(spark, folder, "documents").select("doc_id", "text"), shingle_words=2
    )
    return found.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as tokens in sequences of at most 4096: one row per piece."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(docs, vocabulary(WORD_VOCABULARY, tokenizers)).drop("token_ids")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return exact_duplicates.mark_copies(table(spark, folder, "documents").select("doc_id", "text"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A fourth of the documents with 20 words or more, drawn by their likeness to the benchmark texts."""
    drawn = importance.resample(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=25, least_words=20
    )
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled texts outside the held-out fourth."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.col("lang").alias("language"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs.drop("language"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
