"""chargeline: Spark analytics for mobile top-up notification logs.

The package turns JSON recharge notifications, as a Kafka topic or an archived
copy of one delivers them, into a typed fact table and the reports built on it:
daily totals, the per-minute order trend, outcomes per region, data-quality
audits, offset bookkeeping and streaming variants of the same outputs.

Every operator is a function from DataFrames to a DataFrame, so the same code
serves batch backfills and Structured Streaming micro-batches.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
