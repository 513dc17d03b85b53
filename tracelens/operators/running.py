"""Running (cumulative) statistics per key that stay parallel under skew.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in
one task; one calling context can carry a third of all traffic.  Here rows are
cut into time buckets (``msg_ts`` truncated to ``bucket_seconds``):

1. aggregate each (key, bucket) — partial + final, so hot keys combine map-side;
2. take exclusive prefix totals over the buckets of each key (a key has at
   most span / bucket_seconds bucket rows, whatever the data volume);
3. run the in-bucket running window on (key, bucket) and add the prefix.

An optional ``seed`` frame adds totals from before the data (saved state of
an earlier run): it enters step 2 as a bucket before all others.

Counts and sums add directly; moments (count, mean, m2) merge with Chan's
pairwise update, shifted by each key's first bucket mean to avoid
cancellation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED_BUCKET = -(2 ** 62)
DEFAULT_BUCKET_SECONDS = 60


def time_bucket(ts: Column, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def exact_mean(x: str) -> Column:
    """The mean; equal values give that value itself, so that pooling sees no spread."""
    return F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x))


def running_sums(df: DataFrame, keys: list[str], order: list[str], values: dict[str, Column],
                 bucket: Column, inclusive: bool = True,
                 seed: DataFrame | None = None) -> DataFrame:
    """Adds, per name in ``values``, the running sum of that column over rows
    of the same ``keys`` in ``order`` (a total order), the current row
    included or not.  ``seed``: keys plus one column per value name."""
    names = list(values)
    staged = df.withColumn("_b", bucket)
    for name, col in values.items():
        staged = staged.withColumn(f"_v_{name}", col)
    per_bucket = staged.groupBy(*keys, "_b").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    if seed is not None:
        per_bucket = per_bucket.unionByName(seed.select(
            *keys, F.lit(SEED_BUCKET).cast("bigint").alias("_b"),
            *[F.col(n).alias(f"_t_{n}") for n in names]))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*keys, "_b", *[
        F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_p_{n}") for n in names])
    rows = staged.join(prefix, [*keys, "_b"], "left")
    upto = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    for n in names:
        rows = rows.withColumn(n, F.coalesce(F.col(f"_p_{n}"), F.lit(0)) +
                               F.coalesce(F.sum(f"_v_{n}").over(upto), F.lit(0)))
    return rows.drop("_b", *[f"_v_{n}" for n in names], *[f"_p_{n}" for n in names])


def running_moments(df: DataFrame, keys: list[str], order: list[str], x: Column,
                    bucket: Column, seed: DataFrame | None = None,
                    prefix: str = "run_") -> DataFrame:
    """Adds ``<prefix>cnt``, ``<prefix>mean`` and ``<prefix>m2``: population
    moments of ``x`` over rows of the same keys up to and including this one.
    ``seed``: keys plus cnt, mean, m2."""
    staged = df.withColumn("_b", bucket).withColumn("_x", x.cast("double"))
    per_bucket = staged.groupBy(*keys, "_b").agg(
        F.count("_x").cast("double").alias("_c"), exact_mean("_x").alias("_m"),
        (F.var_pop("_x") * F.count("_x")).alias("_q"))
    if seed is not None:
        per_bucket = per_bucket.unionByName(seed.select(
            *keys, F.lit(SEED_BUCKET).cast("bigint").alias("_b"),
            F.col("cnt").cast("double").alias("_c"), F.col("mean").alias("_m"),
            F.col("m2").alias("_q")))
    by_key = Window.partitionBy(*keys).orderBy("_b")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    shifted = per_bucket.withColumn("_k", F.first("_m").over(
        by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    d = F.col("_m") - F.col("_k")
    pre = shifted.select(
        *keys, "_b", "_k",
        F.sum("_c").over(earlier).alias("_n0"),
        F.sum(F.col("_c") * d).over(earlier).alias("_s1"),
        F.sum(F.col("_q") + F.col("_c") * d * d).over(earlier).alias("_s2"))
    pre = pre.select(
        *keys, "_b", F.coalesce("_n0", F.lit(0.0)).alias("_n0"),
        (F.col("_k") + F.try_divide(F.col("_s1"), F.col("_n0"))).alias("_mean0"),
        F.greatest(F.col("_s2") - F.try_divide(F.col("_s1") * F.col("_s1"), F.col("_n0")),
                   F.lit(0.0)).alias("_m20"))
    rows = staged.join(pre, [*keys, "_b"], "left")
    upto = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("_n", F.count("_x").over(upto).cast("double"))
            .withColumn("_mb", F.when(F.min("_x").over(upto) == F.max("_x").over(upto), F.min("_x").over(upto))
                        .otherwise(F.avg("_x").over(upto)))
            .withColumn("_qb", F.var_pop("_x").over(upto) * F.col("_n")))
    n0 = F.coalesce(F.col("_n0"), F.lit(0.0))
    total = n0 + F.col("_n")
    delta = F.col("_mb") - F.col("_mean0")
    has_prefix = n0 > 0
    rows = (rows.withColumn(f"{prefix}cnt", total.cast("bigint"))
            .withColumn(f"{prefix}mean", F.when(has_prefix, F.col("_mean0") +
                                                delta * F.col("_n") / total)
                        .otherwise(F.col("_mb")))
            .withColumn(f"{prefix}m2", F.when(has_prefix, F.greatest(
                F.col("_m20") + F.col("_qb") + delta * delta * n0 * F.col("_n") / total,
                F.lit(0.0))).otherwise(F.col("_qb"))))
    return rows.drop("_b", "_x", "_n0", "_mean0", "_m20", "_n", "_mb", "_qb")


def bucket_totals(df: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """Per-key totals of ``values`` (state to seed a later run)."""
    return df.groupBy(*keys).agg(*[F.sum(col).alias(name) for name, col in values.items()])


def key_moments(df: DataFrame, keys: list[str], x: Column) -> DataFrame:
    """Per-key (cnt, mean, m2) of ``x`` (state to seed a later run)."""
    return df.withColumn("_x", x.cast("double")).groupBy(*keys).agg(
        F.count("_x").alias("cnt"), exact_mean("_x").alias("mean"),
        (F.var_pop("_x") * F.count("_x")).alias("m2"))
