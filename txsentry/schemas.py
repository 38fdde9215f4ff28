"""Schemas, each declared once and never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The JSON body of a payment message.
TRANSACTION_FIELDS = (
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "timestamp",
    "location",
    "merchant_id",
)

TRANSACTION_BODY = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("merchant_id", T.IntegerType()),
    ]
)

# A message as the topic source delivers it.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The stored history table.
HISTORY_COLUMNS = (
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "timestamp",
    "datetime",
    "location",
    "merchant_id",
    "is_suspicious_rule",
    "created_at",
)

HISTORY = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("amount", T.DecimalType(20, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("location", T.StringType()),
        T.StructField("merchant_id", T.IntegerType()),
        T.StructField("is_suspicious_rule", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# A search-index document.
INDEX_DOCUMENT_COLUMNS = (
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "timestamp",
    "location",
    "merchant_id",
    "is_suspicious_rule",
    "event_time",
)

# Every write to the search index, in write order.
INDEX_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("is_suspicious_rule", T.BooleanType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# One row per HTTP post of an alert.
WEBHOOK_ATTEMPT = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# User-defined flag rules.
RULE_DEF = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("min_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("merchant_id", T.IntegerType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# What an investigation or a customer's complaint found about a transaction.
FRAUD_OUTCOME = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("confirmed_fraud", T.BooleanType()),
        T.StructField("decided_at", T.TimestampType()),
    ]
)

# The alert message sent to the log and the webhook.
ALERT_COLUMNS = (
    "title",
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "location",
    "timestamp",
    "reason",
)
