"""Tables that jobs write for themselves between steps."""

from __future__ import annotations

import time

from tracelens.session import written


def shuffle_files(spark) -> set[str]:
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for path in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in path}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = written(spark.range(1000).repartition(4, "id"), "numbers")
    until = time.time() + 10
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert sorted(row.id for row in table.collect()) == list(range(1000))
