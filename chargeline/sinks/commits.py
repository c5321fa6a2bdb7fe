"""Several tables that change together.

A job with many outputs must not stop between two of them.  Here every table is a Parquet
folder partitioned by commit number, and one more, ``commits``, lists the numbers that
count.  A commit writes its rows to all tables first and its own row last.  Readers see
rows of listed commits only, so an interrupted commit leaves nothing visible, and its
repetition overwrites what was left behind.

The row of a commit is one small file, put in place by the file system in one step.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.runtime import path_exists

COMMIT = "commit"


class CommittedTables:
    """Tables under ``folder`` with the given schemas.

    ``notes`` are the columns that every commit records about itself.
    """

    def __init__(self, spark: SparkSession, folder: str, schemas: Mapping[str, T.StructType], notes: T.StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schemas = dict(schemas)
        self.notes = notes

    def last(self) -> Row | None:
        """The latest commit: its number and notes; None before the first."""
        rows = self._read("commits", self.notes)
        return None if rows is None else rows.orderBy(F.desc(COMMIT)).first()

    def commit(self, number: int, tables: Mapping[str, DataFrame], **notes) -> None:
        """Add ``tables``' rows as commit ``number``; one that exists already stays as it is."""
        last = self.last()
        if last is not None and number <= last[COMMIT]:
            return
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            for done in [pool.submit(self._write, name, rows, number) for name, rows in tables.items()]:
                done.result()
        self._write("commits", self.spark.createDataFrame([Row(**notes)], self.notes).coalesce(1), number)

    def read(self, name: str, after: int = -1, upto: int | None = None) -> DataFrame:
        """Committed rows of a table, from the commits after ``after`` up to ``upto`` (by default the last)."""
        schema, last = self.schemas[name], self.last()
        rows = None if last is None else self._read(name, schema)
        if rows is None:
            return self.spark.createDataFrame([], schema)
        end = last[COMMIT] if upto is None else min(upto, last[COMMIT])
        return rows.where((F.col(COMMIT) > after) & (F.col(COMMIT) <= end)).drop(COMMIT)

    def _read(self, name: str, schema: T.StructType) -> DataFrame | None:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField(COMMIT, T.LongType())])).parquet(path)

    def _write(self, name: str, rows: DataFrame, number: int) -> None:
        schema = self.notes if name == "commits" else self.schemas[name]
        rows.select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{self.folder}/{name}/{COMMIT}={number}")
