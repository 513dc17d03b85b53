"""Messages and stores that must not stop or mislead a job. All messages are made up."""

import json
import os

import pytest
from conftest import envelope, messages
from pyspark.sql import functions as F
from tracelens.operators.running import running_moments, time_bucket


def with_deep(depth, field, text="x"):
    """An envelope whose ``field`` holds ``depth`` nested arrays."""
    doc = json.dumps(envelope([text], deep=0, result="kept" if field == "result" else None))
    deep = "[" * depth + "]" * depth
    old = {"params": f'"params": [{json.dumps(text)}]', "result": '"result": "kept"', "deep": '"deep": 0'}[field]
    assert old in doc
    return doc.replace(old, f'"{field}": ' + (f"[{deep}]" if field == "params" else deep)).encode()


def test_constant_decimals_have_no_spread(spark):
    rows = spark.range(10).select(F.lit("k").alias("k"), "id", F.timestamp_seconds(F.col("id") * 20).alias("ts"))
    out = running_moments(rows, ["k"], ["id"], F.lit(0.1), time_bucket(F.col("ts")))
    assert [(r.run_mean, r.run_m2) for r in out.collect()] == [(0.1, 0.0)] * 10
