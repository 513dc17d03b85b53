"""Remove passages that an earlier document already holds, by level-wise doubling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.texts import hashed, map_batches, saved, window_hashes, words


def anchors(hashes: np.ndarray, window: int, length: int) -> np.ndarray:
    """For each ``window``-word window, the least hash of the ``length``-word windows in it."""
    inner = window_hashes(hashes, length)
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    least = inner[:len(hashes) - window + 1].copy()
    for step in range(1, window - length + 1):
        np.minimum(least, inner[step:step + len(least)], out=least)
    return least.view(np.int64)


def _emit(window: int, length: int, before: int | None, key: str):
    """Distinct anchors of the windows that survived the level of ``before`` words."""
    def run(batch: dict) -> dict:
        keys, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, text in enumerate(batch["text"]):
            found = hashed(words(text))
            level = anchors(found, window, length)
            if before and len(level):
                alive = np.array(batch["_shared"][i], np.int64)
                level = level[np.isin(anchors(found, window, before), alive)]
            values.append(np.unique(level))
            keys.append(np.full(len(values[-1]), batch[key][i], np.int64))
        return {"h": np.concatenate(values), "owner": np.concatenate(keys)}
    return run


def _repeated(rows: DataFrame) -> DataFrame:
    """h, owner and the least owner of that h, for every h with several owners.

    The rows are dealt out once; counting and joining both read that shuffle.
    """
    rows = rows.repartition("h")
    several = (rows.groupBy("h").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
               .where("first < last").select("h", "first"))
    return rows.join(several, "h")


def _cut(window: int):
    def run(batch: dict) -> dict:
        out = {**batch, "n_words": [], "n_removed": [], "kept_text": []}
        for text, copy, marks in zip(batch["text"], out.pop("_copy"), out.pop("_marks")):
            found = words(text)
            gone = np.zeros(len(found), bool)
            if copy and len(found) >= window:
                gone[:] = True
            elif marks:
                starts = np.isin(anchors(hashed(found), window, window), np.array(marks, np.int64))
                for step in range(window):
                    gone[step:step + len(starts)] |= starts
            out["n_words"].append(len(found))
            out["n_removed"].append(int(gone.sum()))
            out["kept_text"].append(b" ".join(
                found if not gone.any() else [w for w, g in zip(found, gone) if not g]).decode())
        return out
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 13, first: int = 7) -> DataFrame:
    """Adds n_words, n_removed and kept_text (kept words joined by one space).

    A word goes if a ``window``-word passage over it also starts in a document
    with a smaller doc_id. Levels of ``first`` words, then twice that, up to
    ``window``: a window stays a candidate while its anchor, the shorter window in
    it with the least hash, occurs in another text too. Equal passages choose equal
    anchors, so none is lost, and only the last level compares all candidates.
    Exact copies of an earlier text are settled without windows. Sequences compare
    by 64-bit hashes. Null texts have no words; rows with a null doc_id, and equal
    passages under one doc_id, stay whole.
    """
    lengths = [first]
    while lengths[-1] * 2 < window:
        lengths.append(lengths[-1] * 2)
    names = [n for n in docs.columns if n not in ("n_words", "n_removed", "kept_text")]
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("_text")).where("text is not null")
    ids = saved(texts.where("doc_id is not null").select("doc_id", "_text"), "ids")
    owners = ids.groupBy("_text").agg(F.min("doc_id").alias("_first"))
    copies = ids.join(owners, "_text").where("doc_id > _first").select("doc_id", "_text").distinct()

    # Only hashes and numbers are stored between levels; texts are joined to what survived.
    alive, before = None, None
    for length in [*lengths, window]:
        last = length == window
        rows = texts if alive is None else texts.join(alive, ["doc_id", "_text"])
        owner = "doc_id" if last else "_text"
        rows = map_batches(rows.select("text", owner, *(["_shared"] if before else [])),
                           _emit(window, length, before, owner), "h long, owner long")
        found = _repeated(rows)
        if not last:
            alive = (found.groupBy(F.col("owner").alias("_text")).agg(F.collect_set("h").alias("_shared"))
                     .join(owners, "_text").withColumnRenamed("_first", "doc_id"))
            alive = saved(alive, "passages")
        before = length
    marks = (found.where("first < owner").groupBy(F.col("owner").alias("doc_id"))
             .agg(F.collect_set("h").alias("_marks")))
    marks = saved(marks.withColumn("_text", F.lit(None).cast("long")).unionByName(
        copies.withColumn("_marks", F.lit(None).cast("array<bigint>"))).groupBy("doc_id").agg(
        F.max("_marks").alias("_marks"), F.collect_set("_text").alias("_copies")), "marks")
    parts = docs.select(*names).join(marks, "doc_id", "left")
    parts = parts.withColumn("_copy", F.coalesce(F.array_contains("_copies", F.xxhash64("text")), F.lit(False))).drop("_copies")
    fields = ", ".join(f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in names)
    return map_batches(parts, _cut(window), f"{fields}, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document and how many repeat an earlier document's passages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
