"""The region file: one ``CODE NAME`` line per region, separated by single blanks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

LINE_SCHEMA = T.StructType([T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())])


def read_region_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text region file into ``line_no, line`` rows (1-based line numbers).

    Line numbers come from ``monotonically_increasing_id`` ranks within a single
    file partition, which keeps file order; the file is small and does not grow.
    """
    text = spark.read.option("wholetext", "false").text(path).coalesce(1)
    numbered = text.withColumn("_pos", F.monotonically_increasing_id())
    return numbered.select(
        F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each line at single blanks: code, then name; lines with fewer than two pieces are skipped.

    Further pieces are ignored, so trailing blanks do not change the name.
    """
    pieces = F.split(F.col("line"), " ")
    return lines.where(F.size(pieces) >= 2).select(
        F.get(pieces, 0).alias("province_code"),
        "line_no",
        F.get(pieces, 1).alias("province"),
    )


def province_dim(lines: DataFrame) -> DataFrame:
    """One row per region code; when a code is listed twice the line with the highest number wins."""
    return (
        parse_lines(lines)
        .groupBy("province_code")
        .agg(F.max_by("province", "line_no").alias("province"))
    )


def province_dim_conflicts(lines: DataFrame) -> DataFrame:
    """Every parsed line of a code listed more than once, flagging the line that is current."""
    parsed = parse_lines(lines)
    per_code = Window.partitionBy("province_code")
    return (
        parsed.withColumn("_lines", F.count("*").over(per_code))
        .withColumn("_last", F.max("line_no").over(per_code))
        .where(F.col("_lines") >= 2)
        .select("province_code", "line_no", "province", (F.col("line_no") == F.col("_last")).alias("is_current"))
    )
