"""The notification log: its envelope and its message schema.

A Kafka source hands over ``key, value, topic, partition, offset, timestamp,
timestamp_type``; an archived copy of a topic keeps the same columns.  The
``value`` is one flat JSON object whose fields are all text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# The 21 fields of a complete notification, as the producers name them on the wire
# (the spelling "bussinessRst" is part of the format).
MESSAGE_FIELDS = (
    "bussinessRst",
    "channelCode",
    "chargefee",
    "clientIp",
    "gateway_id",
    "interFacRst",
    "logOutTime",
    "orderId",
    "payPhoneNo",
    "phoneno",
    "provinceCode",
    "rateoperateid",
    "receiveNotifyTime",
    "requestId",
    "retMsg",
    "serverIp",
    "serverPort",
    "serviceName",
    "shouldfee",
    "srcChannel",
    "sysId",
)

CORRUPT_FIELD = "_corrupt_record"

# Wire name -> column name for the six fields the job reads.
JOB_FIELDS = {
    "serviceName": "service_name",
    "bussinessRst": "result_code",
    "chargefee": "charge_fee",
    "provinceCode": "province_code",
    "requestId": "request_id",
    "receiveNotifyTime": "notify_time",
}

# Wire name -> column name for fields that only some reports read.
EXTRA_FIELDS = {
    "phoneno": "phone",
    "payPhoneNo": "pay_phone",
    "channelCode": "channel_code",
    "gateway_id": "gateway_id",
    "orderId": "order_id",
    "shouldfee": "due_fee",
    "clientIp": "client_ip",
}

DEFAULT_TOPICS = ("topup-notify", "topup-resend")


def message_schema(fields=MESSAGE_FIELDS) -> T.StructType:
    """An all-text schema for the given wire fields plus the corrupt-record marker."""
    return T.StructType(
        [T.StructField(name, T.StringType()) for name in fields] + [T.StructField(CORRUPT_FIELD, T.StringType())]
    )


def kafka_log_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics=DEFAULT_TOPICS,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to the notification topics on Kafka and return the envelope with text key and value.

    ``starting_offsets`` takes ``"latest"``, ``"earliest"`` or the Kafka source's
    JSON form; :func:`chargeline.sources.offsets.starting_offsets_json` builds the
    latter from saved positions.  The stream fails when unread messages were
    deleted; ``options`` may set ``failOnDataLoss`` to go on without them.  Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for name, value in (options or {}).items():
        reader = reader.option(name, value)
    raw = reader.load()
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("timestampType").alias("timestamp_type"),
    )


def select_topics(log: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """Rows of the subscribed topics only."""
    return log.where(F.col("topic").isin(list(topics)))
