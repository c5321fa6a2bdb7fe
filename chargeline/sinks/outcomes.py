"""The province outcome table: one ``(province, failed)`` row per fact, appended per load.

The rows have no natural key and identical rows are normal, so replay safety
comes from tagging each append with a load id (for a stream: stream id and
batch id).  A load that is written again replaces its own rows.

* :class:`LakeOutcomeTable` keeps the table as Parquet partitioned by load id
  and replaces a load with dynamic partition overwrite.
* :func:`append_outcomes_jdbc` writes to a relational table through JDBC: it
  deletes the load's rows with one statement, then appends in batches.  The
  table needs a ``load_id`` column next to ``province`` and ``failed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def outcome_rows_of(status: DataFrame, legacy: bool = True) -> DataFrame:
    """The rows the project writes: region and, in ``failed``, its legacy text flag (1.0 = success).

    With ``legacy=False`` the column holds the real failure flag as text instead.
    """
    flag = F.col("legacy_flag") if legacy else F.col("failed").cast("double").cast("string")
    return status.select("province", flag.alias("failed"))


class LakeOutcomeTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append a load's rows; writing the same ``load_id`` again replaces them."""
        (
            rows.select("province", "failed")
            .withColumn("load_id", F.lit(load_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(self.path)
        )

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select("province", "failed")

    def grouped(self) -> DataFrame:
        """Rows per ``(province, failed)`` text pair."""
        return self.rows().groupBy("province", "failed").agg(F.count("*").alias("rows"))


def append_outcomes_jdbc(
    rows: DataFrame, url: str, table: str, load_id: str, properties: dict[str, str], batch_size: int = 1000
) -> None:
    """Replace load ``load_id`` in a relational outcome table, then append its rows in JDBC batches.

    The delete runs once on the driver through ``java.sql.DriverManager``; the
    append runs in parallel tasks.  NULL regions must be labelled before the
    write (``province_status`` already does).
    """
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        statement = connection.prepareStatement(f"DELETE FROM {table} WHERE load_id = ?")
        statement.setString(1, load_id)
        statement.executeUpdate()
        statement.close()
    finally:
        connection.close()
    (
        rows.select("province", "failed")
        .withColumn("load_id", F.lit(load_id))
        .write.option("batchsize", str(batch_size))
        .jdbc(url, table, mode="append", properties=properties)
    )
