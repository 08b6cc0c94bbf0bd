"""Decode messages with base64-encoded UTF-8 JSON payloads. Delivery is at-least-once and unordered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.labels import first_match
from millrace.functions.parsing import matches_pattern
from millrace.functions.text import is_filled
from millrace.operators.reshape import compute_once
from millrace.sources.documents import Feed, is_json, read_records

# Sort key that orders message records, oldest first.
MESSAGE_ORDER = ("publish_time", "message_id", "record_index")


def decode_payload(payload: Column) -> Column:
    """Decode a payload to a string, or null unless it is valid UTF-8 encoded as standard base64."""
    is_base64 = (F.octet_length(payload) % 4 == 0) & matches_pattern(
        payload, r"(?:\p{Alnum}++|[+/])++={0,2}"
    )
    return F.when(is_base64, F.try_validate_utf8(F.unbase64(payload).cast("string")))


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add the decoded ``body``, and a rejection ``reason`` for messages with non-retryable errors."""
    rejection_rules = [
        (~is_filled("payload"), "empty"),
        (F.col("body").isNull(), "bad_encoding"),
        (~is_json("body"), "bad_json"),
    ]
    decoded_df = messages_df.withColumn("body", decode_payload(F.col("payload")))
    return compute_once(decoded_df, "reason", first_match(rejection_rules))


def read_message_records(
    messages_df: DataFrame, *topics: Feed, keep_empty: bool = False
) -> DataFrame:
    """Parse messages from the given topics into one row per record; see ``read_records``."""
    documents_df = messages_df.withColumn(
        "body", decode_payload(F.col("payload"))
    ).drop("payload")
    return read_records(documents_df, *topics, route_by="topic", keep_empty=keep_empty)
