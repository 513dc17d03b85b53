"""Mix sources to target weights with Sainte-Laguë apportionment."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MOST_REPEATS = 3


def capped_targets(sizes: list[int], weights: list[float], most: int = MOST_REPEATS) -> list[float]:
    """Shares of the total by weight, none above ``most`` times its size; excess is reshared."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        if not over:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in over:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in over)
        open_ -= over
    return targets


def apportion(weights: np.ndarray, seats: int, caps: np.ndarray) -> np.ndarray:
    """Seats by highest quotients weight / (2 * seats + 1), within ``caps``.

    All seats whose quotient exceeds a threshold found by bisection are given at
    once; the few left go one by one to the highest quotients, first in order on ties.
    """
    weights, caps = np.asarray(weights, float), np.asarray(caps, np.int64)
    seats = int(min(seats, caps[weights > 0].sum()))
    if seats <= 0:
        return np.zeros(len(weights), np.int64)

    def given(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((weights / quotient + 1) / 2), caps).astype(np.int64)

    low, high = weights[weights > 0].min() / (4.0 * seats + 4), weights.max() * 2
    for _ in range(200):
        middle = (low * high) ** 0.5
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    out = given(high)
    for _ in range(seats - int(out.sum())):
        out[np.argmax(np.where(out < caps, weights / (2 * out + 1), -1.0))] += 1
    return out


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block_words: int = 32,
                shard_words: int = 1_000_000, seed: int = 17) -> DataFrame:
    """Adds size, source_size, target, parts and taken to every document.

    Sources, ordered by code point with null last, take ``weights`` in turn.
    Blocks of ``block_words`` words are apportioned to sources, then to shards of
    about ``shard_words`` words. A shard's documents stand in seeded order; its
    quota takes whole passes, then consecutive blocks from a seeded start, so a
    document is taken at most three times. Empty texts have size 0 and take 0.
    ``parts`` lists what is taken, repeats included: first_word, from 0, and n_words
    of each stretch. ``taken`` is their sum. Columns of these names in ``docs`` are
    replaced, other extra columns stay; names that start with ``_`` are reserved.
    Each repeated row counts as a document of its own.
    The list of sources goes through the driver: one short row per source.
    """
    sized = docs.drop("source_size", "target", "parts", "taken").withColumn("size", F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
    totals = sorted(((r["source"], r["n"]) for r in sized.groupBy("source").agg(
        F.sum("size").alias("n")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [n for _, n in totals]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    blocks = apportion(np.array(targets), round(sum(targets) / block_words),
                       np.array([MOST_REPEATS * n // block_words for n in sizes])) if sizes else []
    plan = docs.sparkSession.createDataFrame(
        [(name, n, t, int(b), max(1, -(-n // shard_words)))
         for (name, n), t, b in zip(totals, targets, blocks)],
        "_of_source string, source_size long, target double, _blocks long, _shards long")
    same = F.col("source").eqNullSafe(F.col("_of_source"))
    placed = (sized.join(plan, same).drop("_of_source")
              .withColumn("_order", F.xxhash64("doc_id", F.lit(seed)))
              .withColumn("_shard", F.pmod("_order", F.col("_shards"))))

    def quotas(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_shard")
        part["_quota"] = block_words * apportion(
            part["_words"].to_numpy(), int(part["_blocks"].iloc[0]),
            MOST_REPEATS * part["_words"].to_numpy() // block_words)
        return part[["_source", "_shard", "_words", "_quota"]]

    shards = (placed.groupBy(F.col("source").alias("_source"), "_shard")
              .agg(F.sum("size").alias("_words"), F.first("_blocks").alias("_blocks"))
              .groupBy("_source").applyInPandas(
                  quotas, "_source string, _shard long, _words long, _quota long")
              .withColumnRenamed("_shard", "_of_shard"))
    order = Window.partitionBy("source", "_shard").orderBy("_order", "doc_id", "size")
    ends = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    words, quota = F.greatest("_words", F.lit(1)), F.col("_quota")
    start = F.pmod(F.xxhash64("_shard", "source", F.lit(seed)), words)
    stop = start + F.pmod(quota, words)

    def part(low, high):
        begin = F.col("_end") - F.col("size")
        first = F.greatest(begin, low)
        return F.struct((first - begin).alias("first_word"),
                        (F.least("_end", high) - first).alias("n_words"))

    whole = F.struct(F.lit(0).cast("long").alias("first_word"), F.col("size").alias("n_words"))
    parts = F.concat(F.array_repeat(whole, F.floor(quota / words).cast("int")),
                     F.array(part(start, F.least(stop, words)), part(F.lit(0).cast("long"), stop - words)))
    return (placed.withColumn("_end", ends)
            .join(shards, F.col("source").eqNullSafe(F.col("_source"))
                  & (F.col("_shard") == F.col("_of_shard")))
            .withColumn("parts", F.filter(parts, lambda p: p["n_words"] > 0))
            .withColumn("taken", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["n_words"]))
            .drop("_source", "_of_shard", "_shard", "_order", "_end", "_words", "_quota", "_blocks", "_shards"))


def taken_texts(mixed: DataFrame) -> DataFrame:
    """One row per part that ``mix_sources`` takes, with just the text of that part.

    A document taken three times gives three rows. White space between the words
    of a part stays as it is.
    """
    parts = mixed.drop("taken").withColumn("part", F.explode("parts")).select("*", "part.*").drop("part", "parts")
    with_space = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.slice(with_space, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), "")
    return parts.withColumn("text", F.when(F.col("n_words") == F.col("size"), F.col("text")).otherwise(
        F.regexp_replace(cut, r"[\x20\x09-\x0D]+\z", "")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    F.col("taken").cast("long").alias("taken"))
