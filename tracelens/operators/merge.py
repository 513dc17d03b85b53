"""Folding a batch model into a stored one without the raw history.

Counts and sums add per key (a union and one partial+final aggregation);
moments pool pairwise with Chan, Golub and LeVeque's update, which is exact
for (count, mean, sum of squared deviations) and never subtracts large squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.operators.flatten import CONTEXT
from tracelens.operators.profile import BatchModel

KEYS = {
    "contexts": [*CONTEXT],
    "paths": [*CONTEXT, "slot", "path"],
    "agg_paths": [*CONTEXT, "slot", "agg_path"],
    "ngrams": [*CONTEXT, "slot", "agg_path", "n", "gram"],
    "moments": [*CONTEXT, "slot", "agg_path", "measure"],
    "min_freq_sums": [*CONTEXT, "slot", "n"],
}


def merge_counts(old: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    return (old.select(*keys, "cnt").unionByName(delta.select(*keys, "cnt"))
            .groupBy(*keys).agg(F.sum("cnt").cast("bigint").alias("cnt")))


def merge_sums(old: DataFrame, delta: DataFrame, keys: list[str] = KEYS["min_freq_sums"]) -> DataFrame:
    return (old.select(*keys, "total").unionByName(delta.select(*keys, "total"))
            .groupBy(*keys).agg(F.sum("total").alias("total")))


def pool_moments(c1, mean1, m2_1, c2, mean2, m2_2):
    """Pooled (cnt, mean, m2) of two disjoint samples; either side may be null."""
    c1d, c2d = c1.cast("double"), c2.cast("double")
    n = c1d + c2d
    d = mean2 - mean1
    both = c1.isNotNull() & c2.isNotNull()
    cnt = F.when(both, c1 + c2).otherwise(F.coalesce(c1, c2))
    mean = F.when(both, mean1 + d * c2d / n).otherwise(F.coalesce(mean1, mean2))
    m2 = F.when(both, F.greatest(m2_1 + m2_2 + d * d * c1d * c2d / n, F.lit(0.0))) \
        .otherwise(F.coalesce(m2_1, m2_2))
    return cnt, mean, m2


def merge_moments(old: DataFrame, delta: DataFrame, keys: list[str] = KEYS["moments"]) -> DataFrame:
    a = old.select(*keys, F.col("cnt").alias("c1"), F.col("mean").alias("mean1"),
                   F.col("m2").alias("q1"))
    b = delta.select(*keys, F.col("cnt").alias("c2"), F.col("mean").alias("mean2"),
                     F.col("m2").alias("q2"))
    cnt, mean, m2 = pool_moments(F.col("c1"), F.col("mean1"), F.col("q1"),
                                 F.col("c2"), F.col("mean2"), F.col("q2"))
    return a.join(b, keys, "full").select(*keys, cnt.cast("bigint").alias("cnt"),
                                          mean.alias("mean"), m2.alias("m2"))


def merge(stored: BatchModel, batch: BatchModel) -> BatchModel:
    """The next model version: stored + batch, table by table."""
    return BatchModel(
        contexts=merge_counts(stored.contexts, batch.contexts, KEYS["contexts"]),
        paths=merge_counts(stored.paths, batch.paths, KEYS["paths"]),
        agg_paths=merge_counts(stored.agg_paths, batch.agg_paths, KEYS["agg_paths"]),
        ngrams=merge_counts(stored.ngrams, batch.ngrams, KEYS["ngrams"]),
        moments=merge_moments(stored.moments, batch.moments),
        min_freq_sums=merge_sums(stored.min_freq_sums, batch.min_freq_sums),
    )
