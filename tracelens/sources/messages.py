"""Broker messages to decoded invocations (and the quarantine of rejects).

A message is identified by (topic, msg_partition, msg_offset); redelivered
copies are identical rows and count once.  Only topics fully matching
``Invocations\\..+`` carry invocations; other topics (heartbeats) are ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import cloudpickle

from tracelens.functions import json_tree
from tracelens.functions.json_tree import DECODED_DDL, REPAIRED_DDL, decode_batches, repair_batches
from tracelens.session import written

# Ship the decoder to Python workers by value: executors need no install.
cloudpickle.register_pickle_by_value(json_tree)

INVOCATION_TOPICS = r"Invocations\..+"
MESSAGE_ID = ["topic", "msg_partition", "msg_offset"]
# Arrival order of invocations: the online scorer's clock.
ARRIVAL_ORDER = ["msg_ts", "topic", "msg_partition", "msg_offset"]
MESSAGE_COLUMNS = ["topic", "msg_partition", "msg_offset", "msg_ts", "value"]
ENVELOPE_COLUMNS = ["swid", "call_stack_id", "thread_tag", "method", "n_params",
                    "returns", "returns_string", "returns_number", "exception"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broker's records, with only the columns decoding needs."""
    return spark.read.parquet(table_path(data_dir, "invocation_messages")).select(
        *MESSAGE_COLUMNS)


def on_invocation_topics(messages: DataFrame, pattern: str = INVOCATION_TOPICS) -> DataFrame:
    return messages.where(F.col("topic").rlike(f"^(?:{pattern})$"))


def decode_messages(messages: DataFrame, pattern: str = INVOCATION_TOPICS) -> DataFrame:
    """Every distinct message on an invocation topic, decoded or rejected.

    The one shuffle hash-partitions the raw messages by message id: it puts
    redelivered copies (identical rows) in one partition, so ``distinct``
    needs no further exchange, and spreads decoding over
    ``spark.sql.shuffle.partitions`` tasks.
    """
    spark = messages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    raw = on_invocation_topics(messages.select(*MESSAGE_COLUMNS), pattern)
    unique = raw.repartition(parts, *MESSAGE_ID).distinct()
    return unique.mapInArrow(decode_batches, DECODED_DDL)


def valid_invocations(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).drop("reason", "raw")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(
        *MESSAGE_ID, "msg_ts", "reason", "raw")


def scorable(invocations: DataFrame) -> DataFrame:
    """Valid invocations the snapshot scorer handles: at least one argument."""
    return invocations.where(F.col("n_params") > 0)


def load_invocations(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """Valid invocations of ``data_dir``'s messages.

    With ``reuse``, the decoded rows are written once to the shared work folder, so
    that a job reading them in several branches decodes each message once, reads only
    the columns each branch needs, and recomputes nothing after a lost executor.
    """
    decoded = valid_invocations(decode_messages(read_messages(spark, data_dir)))
    return written(decoded, "decoded") if reuse else decoded


def recover_rejected(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(recovered, still rejected) of the messages on invocation topics that fail.

    Where the call stack id is missing, the record's key stands in; where the
    application is, the topic's name after its first dot. All rules then apply again.
    ``repaired`` names what was filled in: call_stack_id, swid or both.
    """
    spark = messages.sparkSession
    raw = on_invocation_topics(messages.select(*MESSAGE_COLUMNS, "msg_key"))
    unique = raw.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *MESSAGE_ID).distinct()
    checked = written(unique.mapInArrow(repair_batches, REPAIRED_DDL).where(
        "reason is not null or repaired is not null").drop("slots"), "repaired")
    return valid_invocations(checked), rejected_messages(checked)


def load_scorable(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    return scorable(load_invocations(spark, data_dir, reuse))
