"""Quality rules whose thresholds adapt to each language and source."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.llm.texts import map_batches, saved, window_hashes

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
PUNCTUATION = b"!?.,;:"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_upper", "n_punct")

# Each measure as a count, what it is a share of, and how many of the count tend to come at
# once: one repeated sentence repeats all its words.
MEASURES = {"word_length": ("word_chars", "n_words", 1), "symbol_share": ("n_symbols", "word_chars", 1),
            "dup_line_share": ("n_dup_lines", "n_lines", 1), "repeat_share": ("n_repeat_words", "n_words", 20),
            "upper_share": ("n_upper", "word_chars", 1), "punct_share": ("n_punct", "word_chars", 1)}
# Sketch buckets grow by this factor, so a quantile is at most 2% too high. ZERO holds the zeros.
GROWTH, ZERO = 1.02, -10_000


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text; a null text has no words."""
    data = (text or "").encode("utf-8")
    found = data.split()
    octets = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = int(octets.sum() - octets[128:192].sum() - octets[list(SPACES)].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(found) >= 3:
        # Hashes stay within this text, so Python's own are enough.
        own = np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64)
        _, which, times = np.unique(window_hashes(own, 3), return_inverse=True, return_counts=True)
        twice = times[which] > 1
        covered = np.zeros(len(found), bool)
        for step in range(3):
            covered[step:step + len(twice)] |= twice
        repeated = int(covered.sum())
    return (len(found), chars, int(octets[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
            repeated, len(lines), int(octets[65:91].sum()), int(octets[list(PUNCTUATION)].sum()))


def _count_batch(batch: dict) -> dict:
    columns = zip(*map(text_counts, batch["text"]))
    return {"doc_id": batch["doc_id"], "lang": batch["lang"], "source": batch["source"],
            **({"text": batch["text"]} if "n_chars" in batch else {}),
            **({"n_chars": batch["n_chars"]} if "n_chars" in batch else {}),
            **dict(zip(COUNTS, columns))}


def quantile_sketches(counted: DataFrame) -> DataFrame:
    """How many documents of each (lang, source) fall into each logarithmic bucket of each measure.

    Such sketches merge by adding counts, in any order and with the same result.
    """
    def bucket(name: str):
        return F.when(F.col(name) > 0, F.ceil(F.log(F.col(name)) / F.log(F.lit(GROWTH))).cast("int")).otherwise(ZERO)

    places = F.array(*[F.struct(F.lit(name).alias("measure"), bucket(name).alias("bucket")) for name in MEASURES])
    return (counted.select("lang", "source", F.explode(places).alias("place"))
            .groupBy("lang", "source", "place.measure", "place.bucket").agg(F.count("*").alias("n")))


def sketch_limits(sketches: DataFrame, spread: float, usual: float) -> DataFrame:
    """Limits by level (0: lang and source, 1: lang, 3: all), with the number of documents.

    A limit lies ``spread`` times the distance from the median to the ``usual``
    quantile above that quantile.
    """
    merged = (sketches.rollup("measure", "bucket", "lang", "source")
              .agg(F.sum("n").alias("n"), F.grouping_id().alias("level")).where("level <= 3"))
    group = Window.partitionBy("level", "lang", "source", "measure")
    below = merged.withColumns({"upto": F.sum("n").over(group.orderBy("bucket")), "docs": F.sum("n").over(group)})
    value = F.when(F.col("bucket") > ZERO, F.pow(F.lit(GROWTH), F.col("bucket"))).otherwise(0.0)

    def quantile(share: float):
        return F.min(F.when(F.col("upto") >= share * F.col("docs"), value))

    limits = below.groupBy("level", "lang", "source", "measure").agg(
        F.max("docs").alias("docs"), (quantile(usual) + spread * (quantile(usual) - quantile(0.5))).alias("limit"))
    return limits.groupBy("level", "lang", "source").agg(F.max("docs").alias("docs"), *[
        F.max(F.when(F.col("measure") == name, F.col("limit"))).alias(f"_{name}") for name in MEASURES])


def judge_quality(docs: DataFrame, spread: float = 2.0, usual: float = 0.9, least_group: int = 100,
                  min_words: int = 50, with_text: bool = False) -> DataFrame:
    """Count, then judge every document against its own language and source.

    A document fails the base rules with fewer than ``min_words`` words or when
    over half its words lie in repeated 3-word windows. Quantile sketches of the
    others give each (lang, source) its limits; a group of under ``least_group``
    documents takes those of its language, and a small language those of all
    documents. A document is kept unless a measure exceeds its limit by more than
    chance allows in a text of its length (three standard deviations). Null languages
    and sources form groups of their own; null texts have no words. Repeated rows
    each count and are judged alike.
    """
    columns = ["doc_id", "lang", "source", "text"] + (["n_chars"] if with_text else [])
    schema = ("doc_id long, lang string, source string, "
              + ("text string, n_chars long, " if with_text else "")
              + ", ".join(f"{name} long" for name in COUNTS))
    counted = map_batches(docs.select(*columns), _count_batch, schema).withColumns({
        name: F.col(count) / F.greatest(F.col(total), F.lit(1)) for name, (count, total, _) in MEASURES.items()}
    ).withColumn("base_failed", (F.col("n_words") < min_words)
                 | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    sketches = saved(quantile_sketches(counted.where(~F.col("base_failed"))), "quality_sketches")
    limits = sketch_limits(sketches, spread, usual)
    names = [f"_{name}" for name in MEASURES]
    # One row at most: the limits of all documents.
    overall = limits.where("level = 3").select(*names).collect()
    parents = limits.where("level = 1").select(F.col("lang").alias("_parent"), F.when(
        F.col("docs") >= least_group, F.struct(*names)).alias("_of_lang"))
    everywhere = F.struct(*[F.lit(overall[0][name] if overall else None).cast("double").alias(name) for name in names])
    groups = (limits.where("level = 0").join(parents, F.col("lang").eqNullSafe(F.col("_parent")), "left")
              .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.coalesce(
                  F.when(F.col("docs") >= least_group, F.struct(*names)), "_of_lang", everywhere).alias("_limits")))
    within = F.lit(True)
    for name, (count, total, run) in MEASURES.items():
        expected = F.col("_limits")[f"_{name}"] * F.col(total)
        within &= F.col(count) <= expected + 3 * F.sqrt(run * (expected + run))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (counted.join(groups, same, "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
            .drop("_lang", "_source", "_limits"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "upper_share", "punct_share")
