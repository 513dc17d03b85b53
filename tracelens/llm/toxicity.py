"""Toxicity scores from class-conditional Kneser-Ney language models."""

from __future__ import annotations

from collections import Counter
from math import exp, log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.decontamination import plain_words
from tracelens.llm.texts import map_batches


LONGEST = 10


def word_parts(word: str) -> list[str]:
    """The empty start of a word and its growing beginnings; a blank marks a short word's end."""
    word = (word + " ")[:LONGEST]
    return [word[:size] for size in range(len(word) + 1)]


class ClassModels:
    """Log-likelihood ratios of words under a toxic and an ordinary letter model.

    Each model gives the chance of a word's next letter after its beginning, so
    that inflected forms share what their stem tells. It discounts its own counts,
    ``parts`` with toxic and ordinary ones, and backs off to how many different
    beginnings of either class a pair of letters ends: expressions too rare to say
    anything score nearly alike in both. A ratio counts by how far it is above
    ``margin``: smaller or negative ones tell languages and topics apart, and would
    drown the few words that make a long text toxic.
    """

    def __init__(self, parts: list[tuple[str, int, int]], discount: float = 0.75, margin: float = 2.0):
        seen = {part: counts for part, *counts in parts}
        follow, endings, letters = (Counter(), Counter()), Counter(), Counter()
        for part, counts in seen.items():
            if part:
                endings[part[-2:]] += 1
                letters[part[-2:-1]] += 1
                for side in (0, 1):
                    follow[side][part[:-1]] += counts[side] > 0
        kinds = len({part[-1:] for part in seen})

        def chance(part: str, side: int) -> float:
            before = part[:-1]
            shared = endings[part[-2:]] / (letters[part[-2:-1]] + kinds)
            rest = discount * follow[side][before] + 1
            return (max(seen[part][side] - discount, 0) + rest * shared) / (seen[before][side] + 1)

        ratios = {"": 0.0}
        self.excess = {"": 0.0}
        for part in sorted(seen, key=len):
            if part:
                before = ratios[part[:-1]]
                ratios[part] = before + log(chance(part, 0) / chance(part, 1))
                value = max(0.0, ratios[part] - margin)
                # Where nothing changes, a look-up finds the same value at the shorter part.
                if value != max(0.0, before - margin):
                    self.excess[part] = value

    def ratio(self, text: str | None) -> float:
        """Mean excess of the log-likelihood ratio per word; 0 for a text without words."""
        counts = Counter(plain_words(text))
        total = 0.0
        for word, times in counts.items():
            total += times * next(self.excess[part] for part in reversed(word_parts(word.decode("utf-8", "replace")))
                                  if part in self.excess)
        return total / max(1, counts.total())


def calibrate(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float, float]:
    """Centre, slope and intercept of a logistic curve, by damped Newton steps."""
    centre = float(np.average(values, weights=weights))
    scale = float(values.std()) or 1.0
    x = np.column_stack([(values - centre) / scale, np.ones(len(values))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 1e-3 * beta
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return centre, beta[0] / scale, beta[1]


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, max_per_class: int = 3000) -> DataFrame:
    """Adds score (0 to 1) and predicted to ``docs``, judging the text alone.

    The models learn from labelled documents for which ``learn``, a condition on
    doc_id, holds: about ``max_per_class`` of each class, chosen by hash. A quarter
    of them only calibrates the score. A document counts each of its words once.
    Repeated rows are scored alike. Without labels of both classes every score is 0.
    """
    marked = (labels.where(learn & F.col("toxic").isNotNull()).groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")))
    sizes = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = F.when(F.col("toxic") == 1, max_per_class / max(1, sizes.get(1, 0))).otherwise(
        max_per_class / max(1, sizes.get(0, 0)))
    chosen = marked.where(place < share * 1_000_000).select("doc_id", "toxic", (place % 4 == 0).alias("held"))
    # At most about two times max_per_class narrow rows.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count(batch: dict) -> dict:
        parts = Counter()
        for text, toxic in zip(batch["text"], batch["toxic"]):
            for word in set(plain_words(text)):
                parts.update((part, toxic) for part in word_parts(word.decode("utf-8", "replace")))
        return {"part": [p for p, _ in parts], "toxic": [t for _, t in parts], "n": list(parts.values())}

    table = map_batches(sample.where("not held").select("text", "toxic"), count,
                        "part string, toxic int, n long").groupBy("part").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"),
        F.sum(F.when(F.col("toxic") == 1, 0).otherwise(F.col("n"))).alias("o")).toArrow().to_pydict()
    table = list(zip(table["part"], table["t"], table["o"]))
    spark = docs.sparkSession
    usable = any(part == "" and t and o for part, t, o in table)
    models = spark.sparkContext.broadcast(ClassModels(table) if usable else None)
    curve = (0.0, 0.0, -1e3)
    if usable:
        held = map_batches(sample.where("held").select("text", "toxic"), lambda batch: {
            "ratio": [models.value.ratio(text) for text in batch["text"]], "toxic": batch["toxic"]},
            "ratio double, toxic int").toArrow().to_pydict()
        toxic = np.array(held["toxic"], float)
        if 0 < toxic.sum() < len(toxic):
            each = [max(1.0, sizes[k] / max_per_class) for k in (0, 1)]
            curve = calibrate(np.array(held["ratio"]), toxic, np.where(toxic == 1, each[1], each[0]))

    def score(batch: dict) -> dict:
        centre, slope, start = curve
        ratios = [models.value.ratio(text) if usable else 0.0 for text in batch["text"]]
        return {"doc_id": batch["doc_id"], "text_ratio": ratios, "score": [
            1 / (1 + exp(-max(-700.0, min(700.0, slope * (r - centre) + start)))) for r in ratios]}

    return map_batches(docs.select("doc_id", "text"), score, "doc_id long, text_ratio double, score double"
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            spark.read.parquet(f"{data_dir}/labels.parquet"), ~held)
    return scored.select("doc_id", held.alias("held_out"), "score", "predicted")
