"""Decoding jobs: valid invocations, rejects, slots, nodes, measures, grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators import flatten as fl
from tracelens.session import written
from tracelens.sources import messages as msg

DECODED_COLUMNS = [*msg.MESSAGE_ID, "msg_ts", "swid", "call_stack_id", "thread_tag",
                   "method", "n_params", "returns", "returns_string", "returns_number",
                   "exception"]


def decode_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed envelope row per valid invocation, copies counted once."""
    return msg.load_invocations(spark, data_dir).select(*DECODED_COLUMNS)


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each distinct rejected message, with the first rule it breaks, to a
    quarantine table; returns that table."""
    return written(msg.rejected_messages(msg.decode_messages(msg.read_messages(spark, data_dir))), "quarantine")


def recover_rejected_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages whose missing identity the broker record still holds to a
    table of recovered invocations, and the others to quarantine; returns the former."""
    messages = spark.read.parquet(msg.table_path(data_dir, "invocation_messages"))
    recovered, rejected = msg.recover_rejected(messages)
    written(rejected, "quarantine")
    return written(recovered.select(*DECODED_COLUMNS, "repaired"), "recovered")


def filter_scorable(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.load_scorable(spark, data_dir).select(
        *msg.MESSAGE_ID, "swid", "call_stack_id", "n_params")


def explode_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.explode_slots(msg.load_invocations(spark, data_dir))


def slot_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.slot_lengths(msg.load_invocations(spark, data_dir))


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.flatten_payloads(msg.load_invocations(spark, data_dir))


def leaf_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.leaf_measures(msg.load_invocations(spark, data_dir))


def explode_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.explode_ngrams(msg.load_invocations(spark, data_dir))


def exception_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The online scorer's ``exception`` feature: 1.0 when the call threw."""
    return msg.load_invocations(spark, data_dir).select(
        *msg.MESSAGE_ID, F.lit("exception").alias("feature"),
        F.when(F.col("exception"), 1.0).otherwise(0.0).alias("value"))
