"""Streaming jobs over an archived log: each runs a stream to the end of the available input in a
fresh work folder under the checkpoint root, and returns the final output.

Where order does not matter, the stream reads the log's files where they lie.  Jobs about
arrival order, intake limits or stops stage the log for replay first.

Against a live topic the same transforms run on :func:`chargeline.sources.log.kafka_log_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.functions.stamps import MILLIS_PER_DAY, utc_day_text, utc_hour_text, utc_minute_text
from chargeline.operators import decode as dec
from chargeline.operators import metrics, provinces
from chargeline.runtime import run_folder
from chargeline.sources.log import DEFAULT_TOPICS
from chargeline.sources.provinces import province_dim
from chargeline.sources.tables import TableFolder
from chargeline.streaming.monitor import REJECTS, TopupMonitor
from chargeline.streaming.overdue import overdue_payments
from chargeline.streaming.replay import ROWS_PER_FILE, LogReplay
from chargeline.streaming.restart import RestartableMonitor
from chargeline.streaming.tables import BatchTable, keyed_state, run_to_end, small_batches, state_partitions

# Replay slices: a few batches for jobs that only need batch-independence,
# shorter arrival slices where arrival order is the point.  The cut of a
# stop-and-resume run is applied before staging, so it never falls inside a batch.
COARSE_SLICE_MS = 4 * MILLIS_PER_DAY
ARRIVAL_SLICE_MS = 2 * MILLIS_PER_DAY
WATERMARK_SLICE_MS = MILLIS_PER_DAY // 2
# The project's intake cap: 100 messages per second per partition over 3-second batches.
MESSAGES_PER_PARTITION_PER_BATCH = 300
RESUME_AT = "2025-11-16T00:00:00Z"
PUBLISHED_COUNTERS = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("field", T.StringType()), T.StructField("value", T.LongType())]
)


def _replay(spark: SparkSession, folder: str, purpose: str, cap=None, slice_ms=None, log=None, rows_per_file=ROWS_PER_FILE):
    work = run_folder(spark, purpose)
    replay = LogReplay(spark, f"{work}/input")
    replay.append(log if log is not None else TableFolder(spark, folder).topup_log(), per_partition_cap=cap, slice_ms=slice_ms, rows_per_file=rows_per_file)
    return work, replay


def _parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _update_stream(spark: SparkSession, aggregated: DataFrame, work: str, keys: list[str]) -> DataFrame:
    """Run an aggregating stream in update mode into a batch table and return the latest row per key."""
    table = BatchTable(spark, f"{work}/updates", aggregated.schema)
    with state_partitions(spark, _parallelism(spark)):
        run_to_end(aggregated.writeStream.outputMode("update").foreachBatch(table.write), f"{work}/checkpoint")
    return table.latest(keys)


def source_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the subscribed topics with its envelope, delivered through the stream."""
    work, log = run_folder(spark, "source-log-stream"), TableFolder(spark, folder).topup_log_stream()
    envelope = log.where(F.col("topic").isin(list(DEFAULT_TOPICS))).select(
        "topic", "partition", "offset", F.unix_millis("timestamp").alias("arrival_ms"), "value"
    )
    out = f"{work}/messages"
    run_to_end(envelope.writeStream.format("parquet").option("path", out), f"{work}/checkpoint")
    return spark.read.schema(envelope.schema).parquet(out)


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running daily totals, emitted as changed days per micro-batch; returns the final table."""
    work, log = run_folder(spark, "stream-daily-totals"), TableFolder(spark, folder).topup_log_stream()
    totals = metrics.daily_totals(dec.facts_from_log(log))
    return _update_stream(spark, totals, work, ["day"])


def stream_minute_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per request minute, emitted as changed minutes per micro-batch; returns the final table."""
    work, log = run_folder(spark, "stream-minute-orders"), TableFolder(spark, folder).topup_log_stream()
    counts = metrics.minute_orders(dec.facts_from_log(log))
    return _update_stream(spark, counts, work, ["day", "hour", "minute"])


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Minute counts on a stream replayed in arrival order, with no lateness limit: late facts update their minute."""
    work, replay = _replay(spark, folder, "stream-late-data", slice_ms=ARRIVAL_SLICE_MS)
    counts = metrics.minute_orders(dec.facts_from_log(replay.stream()))
    return _update_stream(spark, counts, work, ["day", "hour", "minute"])


def stream_watermark_minutes(spark: SparkSession, folder: str, lateness: str = "10 minutes") -> DataFrame:
    """Per-minute order counts with a lateness limit on request time: windows close once the
    watermark passes them, and facts arriving after that are dropped.

    Replayed in arrival order, one half day per micro-batch; returns the closed minutes
    (``minute_ms``, text parts, ``order_count``).  The limit takes effect between batches,
    so a fact is dropped when it arrives in a later half day than its minute closed.
    """
    # One file per slice: were a slice read over several batches, its first file would move
    # the watermark to the slice's end and the others' on-time rows would count as late.
    work, replay = _replay(
        spark, folder, "stream-watermark-minutes", slice_ms=WATERMARK_SLICE_MS, rows_per_file=None
    )
    facts = dec.facts_from_log(replay.stream()).withColumn("request_ts", F.timestamp_millis("request_ms"))
    windows = (
        facts.withWatermark("request_ts", lateness)
        .groupBy(F.window("request_ts", "1 minute"))
        .agg(F.count("*").alias("order_count"))
        .select(F.unix_millis(F.col("window.start")).alias("minute_ms"), "order_count")
    )
    out = f"{work}/minutes"
    with state_partitions(spark, _parallelism(spark)):
        run_to_end(windows.writeStream.outputMode("append").format("parquet").option("path", out), f"{work}/checkpoint")
    closed = spark.read.schema(windows.schema).parquet(out)
    return closed.select(
        "minute_ms",
        utc_day_text(F.col("minute_ms")).alias("day"),
        utc_hour_text(F.col("minute_ms")).alias("hour"),
        utc_minute_text(F.col("minute_ms")).alias("minute"),
        "order_count",
    )


def stream_province_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and failures per region, kept current on the stream; returns the final table."""
    work, log = run_folder(spark, "stream-province-failures"), TableFolder(spark, folder).topup_log_stream()
    regions = province_dim(TableFolder(spark, folder).province_lines())
    status = provinces.province_status(dec.facts_from_log(log), regions)
    return _update_stream(spark, provinces.province_failures(status), work, ["province"])


def stream_dedup_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals counting each request id once, whatever the order copies arrive in.

    The stream keeps, per request id, the copy with the least (timestamp, topic,
    partition, offset) as mergeable ``min_by`` state; the state remembers every
    request id across batches and restarts.
    """
    work, log = run_folder(spark, "stream-dedup-daily-totals"), TableFolder(spark, folder).topup_log_stream()
    facts = dec.facts_from_log(log, keep=["timestamp"])
    kept = facts.groupBy("request_id").agg(
        F.min_by(
            F.struct("day", "success", "fee", "latency_ms"), F.struct("timestamp", "topic", "partition", "offset")
        ).alias("_kept")
    ).select("request_id", "_kept.day", "_kept.success", "_kept.fee", "_kept.latency_ms")
    latest = _update_stream(spark, kept, work, ["request_id"])
    return metrics.daily_totals(latest)


def stream_rejects_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot become facts, diverted batch by batch into a replay-safe quarantine table."""
    work, log = run_folder(spark, "stream-rejects-quarantine"), TableFolder(spark, folder).topup_log_stream()
    quarantine = BatchTable(spark, f"{work}/quarantine", REJECTS)

    def divert(batch: DataFrame, batch_id: int) -> None:
        decoded = dec.classify(dec.decode_log(batch, keep=("topic", "partition", "offset", "value")))
        quarantine.write(dec.rejected_records(decoded), batch_id)

    run_to_end(log.writeStream.foreachBatch(divert), f"{work}/checkpoint")
    return quarantine.rows()


def _monitor(spark: SparkSession, folder: str, work: str, publish=None) -> TopupMonitor:
    regions = province_dim(TableFolder(spark, folder).province_lines())
    return TopupMonitor(spark, f"{work}/outputs", regions, publish=publish)


def topup_monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The monitoring job over the whole log, at most 300 messages per partition per micro-batch;
    publishes the counters each batch changed and returns the final daily totals."""
    work, replay = _replay(spark, folder, "topup-monitor", cap=MESSAGES_PER_PARTITION_PER_BATCH)
    published = BatchTable(spark, f"{work}/published", PUBLISHED_COUNTERS)
    monitor = _monitor(spark, folder, work, publish=published.write)
    with small_batches(spark):
        monitor.run(replay.stream(), f"{work}/checkpoint")
    return monitor.daily_totals()


def stream_bounded_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each micro-batch of the monitoring job read under the intake cap."""
    work, replay = _replay(spark, folder, "stream-bounded-intake", cap=MESSAGES_PER_PARTITION_PER_BATCH)
    monitor = _monitor(spark, folder, work)
    with small_batches(spark):
        monitor.run(replay.stream(), f"{work}/checkpoint")
    return monitor.intake_per_batch()


def stream_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Rows every output of the monitoring job holds after the whole stream."""
    work, log = run_folder(spark, "stream-fan-out"), TableFolder(spark, folder).topup_log_stream()
    monitor = _monitor(spark, folder, work)
    monitor.run(log, f"{work}/checkpoint")
    return monitor.sink_sizes()


def stream_resume(spark: SparkSession, folder: str, resume_at: str = RESUME_AT) -> DataFrame:
    """Run the monitoring job on the rows that arrived before ``resume_at``, stop, then resume
    from the checkpoint once the later rows are there; returns the final daily totals."""
    log = TableFolder(spark, folder).topup_log()
    cut = F.col("timestamp") < F.to_timestamp(F.lit(resume_at))
    work, replay = _replay(spark, folder, "stream-resume", slice_ms=COARSE_SLICE_MS, log=log.where(cut))
    monitor = _monitor(spark, folder, work)
    monitor.run(replay.stream(), f"{work}/checkpoint")
    replay.append(log.where(~cut), slice_ms=COARSE_SLICE_MS)
    resumed = _monitor(spark, folder, work)
    resumed.run(replay.stream(), f"{work}/checkpoint")
    return resumed.daily_totals()


def stream_counter_publish(spark: SparkSession, folder: str) -> DataFrame:
    """What the monitoring job publishes to the counter store after each micro-batch.

    Each batch publishes the absolute counters of the days and minutes it
    touched; the returned rows are ``batch_id, key, field, value``.  The last
    value published for a key and field is its final counter.
    """
    work, replay = _replay(spark, folder, "stream-counter-publish", slice_ms=COARSE_SLICE_MS)
    published = BatchTable(spark, f"{work}/published", PUBLISHED_COUNTERS)
    monitor = _monitor(spark, folder, work, publish=published.write)
    monitor.run(replay.stream(), f"{work}/checkpoint")
    return published.read().select("batch_id", "key", "field", "value")


def monitor_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the whole job after a stop: the log from the saved positions on, added to the
    counters and outcome rows of earlier runs; returns the counters, every (key, field) once."""
    tables = TableFolder(spark, folder)
    monitor = RestartableMonitor(spark, run_folder(spark, "monitor-restart"))
    monitor.take_over(tables.counter_dump(), tables.offset_hash(), tables.outcome_rows())
    monitor.run(tables.topup_log_stream(), province_dim(tables.province_lines()))
    return monitor.counters()


def overdue_payment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for paid orders without a successful recharge within ten minutes, raised as the stream runs."""
    work, replay = _replay(spark, folder, "overdue-payments", slice_ms=COARSE_SLICE_MS, rows_per_file=None)
    alerts = overdue_payments(replay.stream())
    table = BatchTable(spark, f"{work}/alerts", alerts.schema)
    with state_partitions(spark, _parallelism(spark)), keyed_state(spark):
        run_to_end(alerts.writeStream.foreachBatch(table.write), f"{work}/checkpoint")
    return table.rows()
