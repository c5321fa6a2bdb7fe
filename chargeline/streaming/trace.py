"""Operator trace: print each accepted recharge of a live stream to the console, opt-in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chargeline.operators import decode as dec


def trace_to_console(log_stream: DataFrame, checkpoint: str, rows_per_batch: int = 20) -> StreamingQuery:
    """Start a console sink showing result code, gated fee, province code, request id and end stamp."""
    trace = dec.record_trace(dec.classify(dec.decode_log(log_stream)))
    return (
        trace.writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", str(rows_per_batch))
        .option("checkpointLocation", checkpoint)
        .start()
    )
