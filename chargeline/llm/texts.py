"""Shared pieces: the white-space rule, and columns computed from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.runtime import broadcast_if_small, materialize

# The six ASCII white-space characters; all others belong to words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
# Texts handed to one call of a batch function, in bytes of UTF-8 (a longer text comes alone).
SLICE_BYTES = 4 << 20


def words(text: Column) -> Column:
    """The words of a text: its runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WHITE_RUN), "")


def distinct_sample(docs: DataFrame, size: int, label: str | None = None) -> DataFrame:
    """``doc_id, text`` and the label of about ``size`` different texts for each label value.

    ``label`` names a column of ``docs``; without it there is one sample.  Each text
    counts once, by its row with the smallest id, so a much copied text cannot crowd out
    the others.  Texts are drawn by hash: the same ones on every run, and about ``size`` of any larger number, never the
    first ones of the table.  Only ids and hashes are shuffled, never texts.  Rows without
    an id, a text or a label are left out.
    """
    own = [label] if label else []
    hashed = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("_hash"), *own)
    kind = F.col(label) if label else F.lit(0)
    known = hashed.where(F.col("doc_id").isNotNull() & kind.isNotNull())
    texts = materialize(known.groupBy(kind.alias("_kind"), "_hash").agg(F.min("doc_id").alias("doc_id")))
    classes = texts.groupBy("_kind").agg(F.ceil(F.count("*") / size).alias("_classes"))
    drawn = texts.join(classes, "_kind").where(F.pmod(F.xxhash64("_hash"), F.col("_classes")) == 0)
    drawn = drawn.select("doc_id", *([F.col("_kind").alias(label)] if label else []))
    return docs.select("doc_id", "text").join(broadcast_if_small(drawn), "doc_id")


def set_aside(docs: DataFrame, used: list[str]) -> DataFrame:
    """The columns ``used`` of ``docs``, and all others in the struct ``document``, where no new column can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None)).alias("document"))


def put_back(rows: DataFrame, docs: DataFrame, used: list[str], new_text: bool = False) -> DataFrame:
    """Rows made by :func:`set_aside` with the columns of ``docs`` again; with ``new_text``, ``n_chars`` follows the text."""

    def column(field: T.StructField) -> Column:
        if new_text and field.name == "n_chars":
            return F.length("text").cast(field.dataType)
        return F.col(field.name) if field.name in used else F.col("document")[field.name]

    return rows.select(*[column(field).alias(field.name) for field in docs.schema.fields])


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` of text, so memory stays bounded."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, n in enumerate(lengths):
        if i > start and held + n > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(lengths):
        yield batch.slice(start)


def add_arrow_columns(
    docs: DataFrame,
    text: str,
    fields: list[T.StructField],
    prepare: Callable[[], Callable[[pa.Array], list[pa.Array]]],
) -> DataFrame:
    """Append ``fields`` computed from the string column ``text``; all other columns pass through.

    ``prepare`` runs once per task and returns the function that maps a string
    array without nulls (NULL texts become empty) to one array per field.
    Columns of ``docs`` named like a new field are replaced.
    """
    kept = docs.drop(*[f.name for f in fields])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = prepare()
        for batch in batches:
            for part in text_slices(batch, text):
                values = pc.fill_null(part.column(text), "")
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *make(values)], names=[*part.schema.names, *(f.name for f in fields)]
                )

    return kept.mapInArrow(compute, T.StructType([*kept.schema.fields, *fields]))
