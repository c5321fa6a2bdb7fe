"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

A folder holds one Parquet table per name: ``topup_log`` (the message log with
its Kafka envelope), ``province_lines`` (the region file), ``offset_hash``
(saved read positions), ``counter_dump`` (counters of an earlier run) and
``outcome_rows`` (the relational outcome table an earlier run appended to).
Every job returns a DataFrame.  Only bounded values reach the driver: row-count
checks before a broadcast, scalar totals and fitted model parameters.  Jobs
whose branches share an intermediate write it once under the checkpoint folder
when they are called.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.operators import decode as dec
from chargeline.operators import (
    addresses,
    audits,
    dedup,
    graph,
    latency,
    metrics,
    models,
    offsets,
    outages,
    payments,
    phones,
    privacy,
    provinces,
    retention,
    sketches,
    trends,
)
from chargeline.runtime import materialize, write_table
from chargeline.sinks import counters
from chargeline.sinks.offsets import saved_offsets_merge as _merge_offsets
from chargeline.sources import offsets as saved
from chargeline.sources import provinces as regions
from chargeline.sources.tables import TableFolder


def _tables(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def _classified(spark: SparkSession, folder: str, extra=(), keep=dec.ENVELOPE_KEYS) -> DataFrame:
    return dec.classify(dec.decode_log(_tables(spark, folder).topup_log(), extra=extra, keep=keep))


def _facts(spark: SparkSession, folder: str, extra=(), keep=()) -> DataFrame:
    return dec.facts_from_log(_tables(spark, folder).topup_log(), extra=extra, keep=keep)


def _dim(spark: SparkSession, folder: str) -> DataFrame:
    return regions.province_dim(_tables(spark, folder).province_lines())


# --- decoding and facts -------------------------------------------------------------------


def decode_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row with ``is_object`` and the six job fields as text."""
    return dec.decode_log(_tables(spark, folder).topup_log())


def filter_service(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded recharge notifications only."""
    return dec.filter_service(decode_log(spark, folder))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the messages that cannot become facts, with the first reason that applies, to a quarantine table."""
    rejects = dec.rejected_records(_classified(spark, folder, keep=("topic", "partition", "offset", "value")))
    return write_table(rejects, "quarantine")


def recharge_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The typed fact table."""
    return _facts(spark, folder)


def outcome_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Success flag, gated fee and gated processing time per fact."""
    return dec.outcome_measures(_facts(spark, folder))


def time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Day, hour and minute text per fact."""
    return dec.time_buckets(_facts(spark, folder))


def request_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Processing time of every recharge notification with valid stamps."""
    return dec.request_latency(decode_log(spark, folder))


def record_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Result code, gated fee, province code, request id and end stamp per fact."""
    return dec.record_trace(_classified(spark, folder))


# --- regions ------------------------------------------------------------------------------


def province_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Code-to-name region dimension."""
    return _dim(spark, folder)


def province_dim_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Region codes listed more than once."""
    return regions.province_dim_conflicts(_tables(spark, folder).province_lines())


def province_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Region name per fact."""
    return provinces.province_lookup(_facts(spark, folder), _dim(spark, folder))


def province_status(spark: SparkSession, folder: str) -> DataFrame:
    """The project's province outcome rows."""
    return provinces.province_status(_facts(spark, folder), _dim(spark, folder))


def province_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and failures per region."""
    return provinces.province_failures(province_status(spark, folder))


def unknown_province_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fact codes the region file does not know."""
    return provinces.unknown_province_audit(_facts(spark, folder), _dim(spark, folder))


def province_daily_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, successes, failures and money per day and region."""
    return provinces.province_daily_outcomes(_facts(spark, folder), _dim(spark, folder))


def province_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Regions ranked by money."""
    return provinces.province_revenue(_facts(spark, folder), _dim(spark, folder))


def province_failure_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The three regions with the most failures per day."""
    return provinces.province_failure_rank(province_daily_outcomes(spark, folder))


def legacy_outcome_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per region from the earlier outcome rows."""
    return provinces.legacy_outcome_failures(_tables(spark, folder).outcome_rows())


# --- metrics ------------------------------------------------------------------------------


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, successes, money and processing time per request day."""
    return metrics.daily_totals(_facts(spark, folder))


def minute_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per request minute."""
    return metrics.minute_orders(_facts(spark, folder))


def hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, successes and money per request hour."""
    return metrics.hourly_orders(_facts(spark, folder))


def daily_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Success share, mean latency and mean amount per day."""
    return metrics.daily_success_rate(_facts(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and success rate by hour of day."""
    return metrics.hour_of_day_profile(_facts(spark, folder))


def fee_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Successes and money per top-up amount."""
    return metrics.fee_distribution(_facts(spark, folder))


def minute_daily_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Whether minute counts add up to daily orders."""
    return metrics.minute_daily_consistency(_facts(spark, folder))


def peak_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest request minutes."""
    return trends.peak_minutes(minute_orders(spark, folder))


def minute_orders_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free, zero-filled minute series."""
    return trends.minute_orders_dense(minute_orders(spark, folder))


def rolling_order_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute moving order rate."""
    return trends.rolling_order_rate(minute_orders_dense(spark, folder))


def minute_spike_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes far above the preceding hour."""
    return trends.minute_spike_detection(minute_orders_dense(spark, folder))


def day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders with the change from the previous day."""
    return trends.day_over_day(daily_totals(spark, folder))


def cumulative_money(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of orders and money."""
    return trends.cumulative_money(daily_totals(spark, folder))


# --- counters -----------------------------------------------------------------------------


def daily_counter_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily totals to a counter table, as absolute values."""
    return write_table(counters.daily_counter_rows(daily_totals(spark, folder)), "daily-counters")


def minute_counter_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the minute counts to a counter table, as absolute values."""
    return write_table(counters.minute_counter_rows(minute_orders(spark, folder)), "minute-counters")


def counter_dump_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily totals from the counter dump."""
    return counters.counter_dump_parse(_tables(spark, folder).counter_dump())


def counter_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored against recomputed daily counters."""
    return counters.counter_reconciliation(counter_dump_parse(spark, folder), daily_totals(spark, folder))


# --- offsets ------------------------------------------------------------------------------


def offset_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Next offset per topic partition after the whole log."""
    return offsets.offset_ledger(_tables(spark, folder).topup_log())


def saved_offset_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Saved positions split into group, topic, partition and offset."""
    return saved.saved_offset_parse(_tables(spark, folder).offset_hash())


def resume_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows at or past the monitoring group's saved positions."""
    tables = _tables(spark, folder)
    return saved.resume_from_offsets(tables.topup_log(), tables.offset_hash())


def saved_offsets_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Saved positions after this run's ledger is upserted."""
    tables = _tables(spark, folder)
    return _merge_offsets(tables.offset_hash(), offsets.offset_ledger(tables.topup_log()))


def partition_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Offset coverage per topic partition."""
    return offsets.partition_offset_audit(_tables(spark, folder).topup_log())


# --- audits -------------------------------------------------------------------------------


def field_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Object messages per number of distinct top-level keys."""
    return audits.field_count_audit(_tables(spark, folder).topup_log())


def json_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level key names with their coverage."""
    return audits.json_key_inventory(_tables(spark, folder).topup_log())


def service_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Object messages per exact service text."""
    return audits.service_mix(decode_log(spark, folder))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per arrival day and reason."""
    classified = _classified(spark, folder, keep=("topic", "partition", "offset", "value", "timestamp"))
    rejects = classified.where("kind = 'reject'")
    return audits.reject_reason_counts(rejects)


# --- latency, arrivals and duplicates -----------------------------------------------------


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact success latency percentiles per day."""
    return latency.latency_percentiles(_facts(spark, folder))


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based success latency percentiles per day."""
    return latency.approx_latency_quantiles(_facts(spark, folder))


def negative_latency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Successful facts whose end precedes their start."""
    return latency.negative_latency_audit(_facts(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Facts that reached the log more than ten minutes late, per day."""
    return latency.late_arrivals(_facts(spark, folder, keep=["timestamp"]))


def duplicate_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose notification reached the log more than once."""
    return dedup.duplicate_notifications(_facts(spark, folder, keep=["timestamp"]))


def dedup_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals counting each request once."""
    return dedup.dedup_daily_totals(_facts(spark, folder, keep=["timestamp"]))


# --- phones and channels ------------------------------------------------------------------


def _phone_facts(spark: SparkSession, folder: str, extra=(), keep=()) -> DataFrame:
    return _facts(spark, folder, extra=("phone", *extra), keep=("phone", *keep))


def distinct_phones_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct phones, and phones with a success, per day."""
    return phones.distinct_phones_daily(_phone_facts(spark, folder))


def approx_distinct_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct phones per day."""
    return phones.approx_distinct_phones(_phone_facts(spark, folder))


def phone_recharge_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, successes, money and activity span per phone."""
    return phones.phone_recharge_profile(_phone_facts(spark, folder))


def top_phones(spark: SparkSession, folder: str) -> DataFrame:
    """The ten phones with the most money."""
    return phones.top_phones(phone_recharge_profile(spark, folder))


def retry_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Failures followed by a success of the same phone within ten minutes."""
    return phones.retry_after_failure(_phone_facts(spark, folder))


def recharge_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each phone's recharges split into sessions by thirty minutes of silence."""
    return phones.recharge_sessions(_phone_facts(spark, folder))


def approx_heavy_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Phones with at least one percent of all facts."""
    return sketches.approx_heavy_phones(_phone_facts(spark, folder))


def payer_phone_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of phones linked by paying for one another."""
    return graph.payer_phone_groups(_phone_facts(spark, folder, extra=("pay_phone",), keep=("pay_phone",)))


def channel_gateway_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Success and money per sales channel and payment gateway."""
    keep = ("channel_code", "gateway_id")
    return phones.channel_gateway_outcomes(_facts(spark, folder, extra=keep, keep=keep))


# --- anomalies and models -----------------------------------------------------------------


def failure_rate_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Region-days with an unusual failure rate."""
    return provinces.failure_rate_anomaly(province_daily_outcomes(spark, folder))


def success_predictor(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of a logistic regression predicting success."""
    keep = ("channel_code", "gateway_id")
    facts = _facts(spark, folder, extra=keep, keep=(*keep, "fee_value")).withColumnRenamed("fee_value", "amount")
    return models.success_predictor(facts)


def order_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly order forecast for the day after the log ends."""
    return models.order_volume_forecast(_facts(spark, folder))


def province_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Regions clustered by hourly profile and failure rate."""
    status = provinces.province_status(_facts(spark, folder), _dim(spark, folder), keep=["hour"])
    return models.province_profile_clusters(status)


def result_code_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Facts per result code with their share of all facts and of all failures."""
    return metrics.result_code_mix(_facts(spark, folder, keep=["result_code"]))


def province_minute_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and failures per region and request minute."""
    return provinces.province_minute_orders(_facts(spark, folder), _dim(spark, folder))


def session_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of silences between a phone's consecutive recharges."""
    return phones.session_gap_profile(_phone_facts(spark, folder))


# --- orders, gateways and customers -----------------------------------------------------


def unfulfilled_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that were paid but never successfully recharged, for refunds or another try."""
    decoded = dec.decode_log(
        _tables(spark, folder).topup_log(), extra=["order_id", "phone"], keep=payments.ARRIVAL_ORDER
    )
    return payments.unfulfilled_payments(payments.order_events(decoded))


def channel_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily settlement per sales channel; orders without a readable amount due also go to a table for follow-up."""
    facts = _facts(spark, folder, extra=["order_id", "channel_code", "due_fee"], keep=["timestamp", "order_id", "channel_code", "due_fee"])
    orders = materialize(payments.settled_orders(facts))
    write_table(orders.where(F.col("due").isNull()), "unsettled-orders")
    return payments.channel_settlement(orders)


def gateway_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which every recharge through a gateway failed."""
    return outages.gateway_failure_streaks(_facts(spark, folder, extra=["gateway_id", "phone"], keep=["gateway_id", "phone"]))


def phone_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the phones first recharged in a week, the share recharged again in each later week."""
    return retention.phone_retention(_facts(spark, folder, extra=["phone"], keep=["phone"]))


def client_ip_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per client address, the ten minutes in which it tried to recharge the most different phones."""
    return addresses.client_ip_peaks(_facts(spark, folder, extra=["client_ip", "phone"], keep=["client_ip", "phone"]))


def latency_trailing_week(spark: SparkSession, folder: str) -> DataFrame:
    """Processing-time percentiles of the week up to each day, from stored daily summaries."""
    summaries = write_table(latency.daily_latency_summaries(_facts(spark, folder)), "latency-summaries")
    found = latency.period_percentiles(summaries, latency.trailing_periods(summaries))
    return found.withColumnRenamed("period", "day")


def pseudonymous_extract(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Write all facts with tokens in place of phone numbers to a table of their own.

    The secret behind the tokens is by default taken from the environment variable
    ``CHARGELINE_SECRET``.  Without one, a random secret is used once and forgotten: the tokens
    of that extract cannot be compared with any other's.
    """
    secret = secret or os.environ.get("CHARGELINE_SECRET", "").encode() or secrets.token_bytes(32)
    extra = ["phone", "pay_phone", "channel_code", "gateway_id"]
    return write_table(privacy.pseudonymous_extract(_facts(spark, folder, extra=extra, keep=extra), secret), "extract")
