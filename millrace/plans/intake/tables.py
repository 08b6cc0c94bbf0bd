"""Messages from all topics, split into decoded messages and dead letters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.sources.lake import MESSAGES_TABLE
from millrace.sources.messages import decode_messages


@dataset("checked_messages", MESSAGES_TABLE)
def _validate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ID and add the decoded ``body`` and the failure ``reason``, if any."""
    return decode_messages(messages.dropDuplicates(["message_id"]))


@dataset("decoded_messages", _validate_messages, partition_by="topic")
def decoded(checked: DataFrame) -> DataFrame:
    """Return successfully decoded messages with their JSON body."""
    return checked.filter(F.isnull("reason")).select(
        "message_id", "topic", "publish_time", "body"
    )


@dataset("dead_letters", _validate_messages)
def dead_letters(checked: DataFrame) -> DataFrame:
    """Return undecodable messages with their original payload and failure reason."""
    return checked.filter(F.isnotnull("reason")).select(
        "message_id", "topic", "publish_time", "payload", "reason"
    )
