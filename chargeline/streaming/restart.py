"""Restarting the monitoring job from what earlier runs left.

Earlier runs leave the saved read positions, the counters and the province outcome rows.
A restarted run reads the log as a stream from those positions and adds what is new.  All
outputs live in one :class:`CommittedTables` store and change together:

* ``minutes``: what each micro-batch adds per request minute, money still exact
* ``outcomes``: one province outcome row per fact, after those of earlier runs
* ``rejects``: messages that cannot become facts, with their reason
* ``reached``: the next offset per topic partition
* ``counters`` and ``positions``: the stores as text, written when a run closes

A run may stop anywhere.  Its first commit number names its stream checkpoint, so the next
call goes on with the same run: micro-batches that were committed are passed over, an
unfinished one is repeated.  A run closes once the stream has delivered all there is; only
then do the saved positions move, and money is truncated once for the whole run.  Calling
again straight after that adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.operators import decode as dec
from chargeline.operators.metrics import daily_totals_of_minutes, minute_sums
from chargeline.operators.offsets import offset_ledger
from chargeline.operators.provinces import province_status
from chargeline.runtime import broadcast_if_small, materialize
from chargeline.sinks.commits import CommittedTables
from chargeline.sinks.counters import COUNTER_SCHEMA, add_to_counters, daily_counter_rows, minute_counter_rows
from chargeline.sinks.offsets import saved_offsets_merge
from chargeline.sinks.outcomes import outcome_rows_of
from chargeline.sources.log import DEFAULT_TOPICS
from chargeline.sources.offsets import MONITOR_GROUP, group_positions
from chargeline.streaming.monitor import LEDGER, REJECTS
from chargeline.streaming.tables import run_to_end

MINUTE_SUMS = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("minute", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("success", T.LongType()),
        T.StructField("fee", T.DecimalType(28, 2)),
        T.StructField("latency_ms", T.LongType()),
    ]
)
OUTCOME_TEXT = T.StructType([T.StructField("province", T.StringType()), T.StructField("failed", T.StringType())])
POSITIONS = T.StructType([T.StructField(name, T.StringType()) for name in ("group_id", "field", "value")])
TABLES = {
    "minutes": MINUTE_SUMS,
    "outcomes": OUTCOME_TEXT,
    "rejects": REJECTS,
    "reached": LEDGER,
    "counters": COUNTER_SCHEMA,
    "positions": POSITIONS,
}
# The commit that the run started from, and whether the commit closed a run.
NOTES = T.StructType([T.StructField("started_from", T.LongType()), T.StructField("closed", T.BooleanType())])


class RestartableMonitor:
    """The monitoring job over a store in ``folder``; see the module's description."""

    def __init__(self, spark: SparkSession, folder: str, group_id: str = MONITOR_GROUP, topics=DEFAULT_TOPICS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.group_id = group_id
        self.topics = topics
        self.store = CommittedTables(spark, f"{self.folder}/store", TABLES, NOTES)

    def take_over(self, counters: DataFrame, positions: DataFrame, outcomes: DataFrame) -> None:
        """Start the store with what runs before it left; a store that exists already stays as it is."""
        earlier = {"counters": counters, "positions": positions, "outcomes": outcomes}
        self.store.commit(0, earlier, started_from=0, closed=True)

    def run(self, log_stream: DataFrame, regions: DataFrame) -> None:
        """Add everything the stream delivers that the group has not read, and close the run."""
        last = self.store.last()
        if last is None:
            raise ValueError("take over the earlier run's tables first")
        start = last["commit"] if last["closed"] else last["started_from"]
        positions = group_positions(self.store.read("positions", after=start - 1, upto=start), self.group_id, self.topics)
        positions, regions = broadcast_if_small(materialize(positions)), broadcast_if_small(materialize(regions))

        def add_batch(batch: DataFrame, batch_id: int) -> None:
            unread = unread_rows(batch, positions, self.topics)
            decoded = dec.classify(dec.decode_log(unread, keep=(*dec.ENVELOPE_KEYS, "value")))
            # Decoded once, whatever is lost; only the quarantine needs the message text.
            decoded = materialize(decoded.withColumn("value", F.when(F.col("kind") == "reject", F.col("value"))))
            facts = dec.recharge_facts(decoded)
            tables = {
                "minutes": minute_sums(facts),
                "outcomes": outcome_rows_of(province_status(facts, regions)),
                "rejects": dec.rejected_records(decoded),
                "reached": offset_ledger(decoded, self.group_id),
            }
            self.store.commit(start + 1 + batch_id, tables, started_from=start, closed=False)

        run_to_end(log_stream.writeStream.foreachBatch(add_batch), f"{self.folder}/checkpoints/{start}")
        last = self.store.last()
        if not last["closed"]:
            closing = {"counters": self.counters(), "positions": self.positions()}
            self.store.commit(last["commit"] + 1, closing, started_from=start, closed=True)

    def _last_closed(self) -> int:
        last = self.store.last()
        return last["commit"] if last["closed"] else last["started_from"]

    def counters(self) -> DataFrame:
        """The counter store as ``key, field, value`` text, with all committed micro-batches."""
        closed = self._last_closed()
        minutes = self.store.read("minutes", after=closed)
        orders = minutes.groupBy("day", "hour", "minute").agg(F.sum("order_count").alias("order_count"))
        new = daily_counter_rows(daily_totals_of_minutes(minutes)).unionByName(minute_counter_rows(orders))
        return add_to_counters(self.store.read("counters", after=closed - 1, upto=closed), new)

    def positions(self) -> DataFrame:
        """The saved positions as ``group_id, field, value`` text, moved up to what was read; never lowered."""
        closed = self._last_closed()
        saved = self.store.read("positions", after=closed - 1, upto=closed)
        return saved_offsets_merge(saved, self.store.read("reached", after=closed))

    def outcomes(self) -> DataFrame:
        """All province outcome rows, those of earlier runs included."""
        return self.store.read("outcomes")

    def rejects(self) -> DataFrame:
        """Rejected messages of all runs since the take-over, with their reason."""
        return self.store.read("rejects")


def unread_rows(log: DataFrame, positions: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """Rows at or past their partition's position.  A partition that was never saved starts at offset 0."""
    start = F.coalesce("next_offset", F.lit(0))
    subscribed = log.where(F.col("topic").isin(list(topics)))
    return subscribed.join(positions, ["topic", "partition"], "left").where(F.col("offset") >= start).drop("next_offset")
