"""Online scoring jobs: running statistics in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators import online as on
from tracelens.operators import records as rec
from tracelens.operators import snapshot as sn
from tracelens.session import new_work_dir, written
from tracelens.sources import messages as msg
from tracelens.sources.model_store import FlatModelSource

SLOT_OUT = [*msg.MESSAGE_ID, "slot"]


def online_run(spark: SparkSession, data_dir: str, reuse: bool = False) -> on.OnlineRun:
    return on.OnlineRun(msg.load_invocations(spark, data_dir, reuse=reuse))


def running_call_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_run(spark, data_dir).call_counts().select(
        *msg.MESSAGE_ID, "swid", "call_stack_id", F.col("call_no").cast("bigint").alias("call_no"))


def running_path_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_run(spark, data_dir).node_visits().select(
        *SLOT_OUT, "path", "agg_path", F.col("visits").cast("bigint").alias("visits"))


def running_path_min_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_run(spark, data_dir, reuse=True).path_min_frequency()


def running_number_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_run(spark, data_dir, reuse=True).number_variation()


def running_string_length_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_run(spark, data_dir, reuse=True).string_length_variation()


def running_whole_length_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_run(spark, data_dir, reuse=True).whole_length_variation()


def running_min_ngram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_run(spark, data_dir, reuse=True).min_ngram_frequency().select(*SLOT_OUT, "n", "score")


def running_smoothed_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_run(spark, data_dir, reuse=True).smoothed_frequency().select(
        *SLOT_OUT, "n", F.col("smoothed").alias("score"))


def skip_warmup(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Invocations past each context's first ``k`` (those are learned only)."""
    return running_call_count(spark, data_dir).where(F.col("call_no") > k)


def score_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online feature records for every valid invocation, in arrival order."""
    return on.score_online(online_run(spark, data_dir, reuse=True))


def export_feature_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the online records as text logs, one folder of numbered files per model
    key; returns the lines read back: model_key, file and line."""
    path = new_work_dir(spark, "feature-logs")
    rec.write_logs(rec.log_lines(score_online(spark, data_dir)), path)
    return rec.read_logs(spark, path)


def online_context_drift(spark: SparkSession, data_dir: str, rare_below: float = 0.5) -> DataFrame:
    """Per context and UTC day, the share of invocations with a composite slot whose
    rarest path the online scorer finds in less than ``rare_below`` of calls so far."""
    run = online_run(spark, data_dir, reuse=True)
    composite = run.slots.where("online_shape = 'composite'").select(*SLOT_OUT)
    rare = (run.path_min_frequency().where(F.col("score") < rare_below).join(composite, SLOT_OUT, "left_semi")
            .select(*msg.MESSAGE_ID).distinct().withColumn("is_rare", F.lit(1)))
    counts = run.invocations.join(rare, msg.MESSAGE_ID, "left").groupBy(
        "swid", "call_stack_id", F.to_date("msg_ts").alias("day")).agg(
        F.count("*").alias("invocations"), F.count("is_rare").alias("rare"))
    return counts.withColumn("share", F.col("rare") / F.col("invocations"))


def compare_scorers(spark: SparkSession, data_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Per scorable invocation and feature: both scorers' values and whether
    they differ (a feature only one scorer emits counts as differing)."""
    invocations = msg.load_invocations(spark, data_dir, reuse=True)
    scorable = msg.scorable(invocations)
    model = FlatModelSource(data_dir).load(spark).model
    snap = written(sn.score_snapshot(scorable, model).select(
        *msg.MESSAGE_ID, F.explode("features").alias("feature", "snapshot_value")), "snapshot-values")
    online = on.score_online(on.OnlineRun(invocations)).join(
        scorable.select(*msg.MESSAGE_ID), msg.MESSAGE_ID, "left_semi").select(
        *msg.MESSAGE_ID, F.explode("features").alias("feature", "online_value"))
    both = snap.join(online, [*msg.MESSAGE_ID, "feature"], "full")
    differs = (F.col("snapshot_value").isNull() | F.col("online_value").isNull() |
               (F.abs(F.col("snapshot_value") - F.col("online_value")) > tolerance))
    return both.withColumn("differs", differs)
