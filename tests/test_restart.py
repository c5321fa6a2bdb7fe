"""Restarting the monitoring job: stops between any two writes lose and double nothing."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from chargeline.runtime import run_folder
from chargeline.sinks.commits import CommittedTables
from chargeline.sources.log import ENVELOPE_SCHEMA
from chargeline.sources.provinces import province_dim
from chargeline.sources.tables import TableFolder
from chargeline.streaming.restart import RestartableMonitor
from tests.conftest import folder


class Stopped(Exception):
    pass


class StoppingTables(CommittedTables):
    """Raises before the n-th write, as if the process had been stopped there."""

    writes_left = None

    def _write(self, name, rows, number):
        if self.writes_left is not None:
            if self.writes_left == 0:
                raise Stopped
            self.writes_left -= 1
        super()._write(name, rows, number)


def lines(df):
    return sorted(map(repr, map(tuple, df.collect())))


def everything(monitor):
    return [lines(df) for df in (monitor.counters(), monitor.positions(), monitor.outcomes(), monitor.rejects())]


def test_stopping_anywhere_changes_nothing(spark):
    tables = TableFolder(spark, folder("sf0.001"))
    regions, work = province_dim(tables.province_lines()), run_folder(spark, "restart-test")
    tables.topup_log().limit(1500).repartition(3).write.parquet(f"{work}/log")
    stream = lambda: spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/log")

    def monitor(name):
        made = RestartableMonitor(spark, f"{work}/{name}")
        made.store = StoppingTables(spark, made.store.folder, made.store.schemas, made.store.notes)
        made.take_over(tables.counter_dump(), tables.offset_hash(), tables.outcome_rows())
        return made

    whole = monitor("whole")
    whole.run(stream(), regions)
    expected = everything(whole)

    stops = 0
    for writes in (0, 3, 6, 4, 9, 1, 8, 2, None):
        stopped = monitor("stopped")
        stopped.store.writes_left = writes
        try:
            stopped.run(stream(), regions)
            break
        except (Stopped, StreamingQueryException) as error:
            assert "Stopped" in f"{error!r} {error}"
            stops += 1
    assert stops > 3
    assert everything(monitor("stopped")) == expected

    again = monitor("stopped")
    again.run(stream(), regions)
    assert everything(again) == expected
