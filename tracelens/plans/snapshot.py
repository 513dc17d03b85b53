"""Snapshot scoring jobs: traffic judged against the latest committed model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators import records as rec
from tracelens.operators import snapshot as sn
from tracelens.operators.flatten import GRAM_SIZES, slots_of
from tracelens.session import new_work_dir
from tracelens.sources import messages as msg
from tracelens.sources.model_store import FlatModelSource

SLOT_OUT = [*msg.MESSAGE_ID, "slot"]


def slot_scores(spark: SparkSession, data_dir: str, smooth: bool = False) -> DataFrame:
    model = FlatModelSource(data_dir).load(spark).model
    scores = sn.score_slots(msg.load_scorable(spark, data_dir, reuse=True), model)
    return sn.smoothed(scores, model) if smooth else scores


def _score(spark, data_dir, column):
    return slot_scores(spark, data_dir).select(*SLOT_OUT, F.col(column).alias("score"))


def whole_length_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score(spark, data_dir, "whole_length_variation")


def path_min_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score(spark, data_dir, "path_min_frequency")


def max_string_length_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score(spark, data_dir, "max_string_length_variation")


def max_number_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score(spark, data_dir, "max_number_variation")


def min_unigram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score(spark, data_dir, "min_if1")


def min_trigram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score(spark, data_dir, "min_if3")


def smooth_min_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = slot_scores(spark, data_dir, smooth=True)
    return scores.select(*SLOT_OUT, F.inline(F.array(*[
        F.struct(F.lit(n).cast("int").alias("n"), F.col(f"smooth_if{n}").alias("score"))
        for n in GRAM_SIZES])))


def _freq_sums(spark, data_dir, n):
    sums = sn.min_freq_sums(slot_scores(spark, data_dir))
    return sums.where(F.col("n") == n).select("swid", "call_stack_id", "slot", "n", "total")


def unigram_min_freq_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _freq_sums(spark, data_dir, 1)


def trigram_min_freq_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _freq_sums(spark, data_dir, 3)


def feature_names_by_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    slots = slots_of(msg.load_scorable(spark, data_dir))
    return slots.select(*SLOT_OUT, "shape",
                        F.explode(sn.feature_entries(F.col("shape"), F.col("slot"),
                                                     lambda col: F.lit(0.0))).alias("e")) \
        .select(*SLOT_OUT, "shape", F.col("e.name").alias("feature"))


def score_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live scorer's feature records for every scorable invocation."""
    model = FlatModelSource(data_dir).load(spark).model
    return sn.score_snapshot(msg.load_scorable(spark, data_dir, reuse=True), model)


def assemble_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_snapshot(spark, data_dir).select(
        *msg.MESSAGE_ID, "swid", "call_stack_id", "thread_tag", "method", "cold", "features")


def publish_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver one outgoing message per feature record to a table; returns that table."""
    messages, path = rec.broker_messages(score_snapshot(spark, data_dir)), new_work_dir(spark, "published")
    rec.deliver(messages, path)
    return spark.read.schema(messages.schema).parquet(path)


def with_model_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.with_model_key(msg.load_invocations(spark, data_dir))
