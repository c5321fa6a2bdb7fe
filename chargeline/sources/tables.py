"""Access to a folder of Parquet tables, one file or directory per table name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargeline.sources.log import ENVELOPE_SCHEMA


@dataclass(frozen=True)
class TableFolder:
    """Loads the project's tables from ``folder/<name>.parquet``.

    Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def topup_log(self) -> DataFrame:
        """The notification log with its Kafka envelope, cast to the declared envelope types."""
        raw = self.table("topup_log")
        return raw.select([raw[f.name].cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA.fields])

    def topup_log_stream(self, files_per_trigger: int = 1000) -> DataFrame:
        """The same log as a stream that reads the table where it lies, ``files_per_trigger`` files at a time.

        Files come in no set order, so this suits jobs whose result does not depend on it.
        """
        reader = self.spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
        # As a pattern, because the file source takes a plain path for a folder even where the table is one file.
        return reader.parquet(self.path("{topup_log}"))

    def province_lines(self) -> DataFrame:
        return self.table("province_lines").select("line_no", "line")

    def offset_hash(self) -> DataFrame:
        return self.table("offset_hash").select("group_id", "field", "value")

    def counter_dump(self) -> DataFrame:
        return self.table("counter_dump").select("key", "field", "value")

    def outcome_rows(self) -> DataFrame:
        return self.table("outcome_rows").select("province", "failed")
