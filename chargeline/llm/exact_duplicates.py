"""Exact deduplication over an extendible-hash index kept in shared files.

Two texts are equal when they are identical after each run of ASCII white space
became one space; NULL counts as the empty text.  The index has one entry per
distinct text: its 64-bit hash, its SHA-256, the least ``doc_id`` holding it and
the number of rows.  Entries are built by grouping on hash *and* text, so Spark
compares the bytes of whatever shares a hash: colliding texts get entries of
their own, numbered as a chain.  Copies are merged before the shuffle, so a text
that fills a third of all rows reaches its task as one row per map task.

The leading bits of the hash address a directory.  It starts with one bucket and
doubles while a bucket holds more entries than its capacity; only overfull
buckets split, so some directory cells share a bucket.  The index lies in one
folder per bucket, each written by the task owning that key range, and a later
batch of documents needs to read only the buckets its hashes fall into.

Everything runs as DataFrame operations.  The driver sees one count per
directory cell, at most ``2 ** MAX_DEPTH`` numbers.

Edge cases: rows with equal text and equal least ``doc_id`` are repeats; one of
them stays.  NULL ids come last; a text held by NULL ids only keeps one row with
``keep_id`` NULL.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.llm.texts import WHITE_RUN, put_back, set_aside
from chargeline.runtime import run_folder

# Directory cells are addressed by at most this many leading bits of the hash.
MAX_DEPTH = 12
# Entries that a bucket may hold before it splits: about 100 MB of index rows.
BUCKET_CAPACITY = 1_000_000


def normalised(text: Column) -> Column:
    """The text that equality is decided on."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_RUN, " ")


def _cell(text_hash: Column) -> Column:
    """The directory cell of a hash at the greatest depth."""
    return F.shiftrightunsigned(text_hash, 64 - MAX_DEPTH).cast("int")


def _directory(counts: dict[int, int], capacity: int) -> list[int]:
    """The bucket of every cell, named by the first cell of its range, after splitting overfull buckets."""
    cells = [0] * (1 << MAX_DEPTH)
    open_ranges = [(0, 1 << MAX_DEPTH)]
    while open_ranges:
        start, width = open_ranges.pop()
        if width > 1 and sum(counts.get(c, 0) for c in range(start, start + width)) > capacity:
            open_ranges += [(start, width // 2), (start + width // 2, width // 2)]
        else:
            cells[start : start + width] = [start] * width
    return cells


def build_index(docs: DataFrame, path: str, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Write the index of ``docs`` (``doc_id``, ``text``) below ``path`` and return it as read back.

    Columns: ``text_hash, chain, text_sha256, keep_id, group_size, bucket``.
    """
    spark = docs.sparkSession
    text = normalised(F.col("text"))
    (
        docs.select("doc_id", text.alias("_text"))
        .withColumn("text_hash", F.xxhash64("_text"))
        .groupBy("text_hash", "_text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("text_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
        .write.parquet(f"{path}/entries")
    )
    entries = spark.read.parquet(f"{path}/entries")
    counts = {r[0]: r[1] for r in entries.groupBy(_cell(F.col("text_hash"))).count().collect()}
    directory = F.split(F.lit(",".join(map(str, _directory(counts, capacity)))), ",").cast("array<int>")
    chained = (
        entries.groupBy("text_hash")
        .agg(F.array_sort(F.collect_list(F.struct("text_sha256", "keep_id", "group_size"))).alias("_chain"))
        .select("text_hash", F.posexplode("_chain").alias("chain", "_entry"))
        .select("text_hash", "chain", "_entry.*")
    )
    (
        chained.withColumn("bucket", F.get(directory, _cell(F.col("text_hash"))))
        .repartition("bucket")
        .write.partitionBy("bucket")
        .parquet(f"{path}/buckets")
    )
    return spark.read.schema(
        "text_hash BIGINT, chain INT, text_sha256 STRING, keep_id BIGINT, group_size BIGINT, bucket INT"
    ).parquet(f"{path}/buckets")


def mark_copies(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows are looked up in the index by hash and SHA-256.  Rows repeating both id
    and text travel as one row with their number and are counted out again at the end.
    """
    index = build_index(docs, run_folder(docs.sparkSession, "exact-index"), capacity)
    rows = (
        docs.select("doc_id", normalised(F.col("text")).alias("_text"))
        .select("doc_id", F.xxhash64("_text").alias("text_hash"), F.sha2("_text", 256).alias("text_sha256"))
        .groupBy("doc_id", "text_hash", "text_sha256")
        .agg(F.count("*").alias("_rows"))
    )
    return (
        rows.join(index, ["text_hash", "text_sha256"])
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one per distinct text.

    Other columns never decide whether texts are equal.  Among repeats of the
    least id any one row stays.
    """
    index = build_index(docs, run_folder(docs.sparkSession, "exact-index"), capacity)
    staying = index.select("text_hash", "text_sha256", "keep_id", F.col("group_size").alias("_size"))
    key = normalised(F.col("text"))
    found = (
        set_aside(docs, ["doc_id", "text"])
        .withColumns({"_hash": F.xxhash64(key), "_sha": F.sha2(key, 256)})
        .join(
            staying,
            (F.col("_hash") == F.col("text_hash"))
            & (F.col("_sha") == F.col("text_sha256"))
            & F.col("doc_id").eqNullSafe(F.col("keep_id")),
        )
    )
    return put_back(found.dropDuplicates(["_hash", "_sha"]), docs, ["doc_id", "text"])
