"""Group documents whose word n-grams overlap, with a prefix-filtered similarity join."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tracelens.llm.components import components
from tracelens.llm.texts import hashed, map_batches, saved, window_hashes, words

BUCKETS = 1 << 16
PARTS = 64
BITS = ("b0", "b1", "b2", "b3")
SLICES = 4
RUN = 2


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; all words as one if they are fewer."""
    found = hashed(words(text, lower=True))
    return np.unique(window_hashes(found, min(length, len(found)))) if len(found) else found


def runs(ordered: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of runs of consecutive shingles, enough that similar sets share one.

    ``ordered`` is a whole set in an order that holds for all sets. Shingles that
    only one of two sets has cut the common ones into runs; if the sets are
    similar, they are too few to leave only short runs, so that a full one starts
    early.
    """
    length = min(RUN, 1 + (percent - 1) // (100 - percent)) if percent < 100 else RUN
    count = length * (100 - percent) * len(ordered) // 100 + 1 if len(ordered) else 0
    padded = np.concatenate([ordered, np.zeros(length - 1, np.uint64)])[:count + length - 1]
    return window_hashes(padded, length)


def parities(own: np.ndarray) -> np.ndarray:
    """One bit per remainder of a set's hashes: whether an odd number of them has it.

    Every bit in which two sets differ takes a shingle that only one of them has.
    """
    size = 64 * len(BITS)
    return np.packbits(np.bincount((own % np.uint64(size)).astype(np.int64), minlength=size) & 1).view(np.int64)


def _bucket_counts(docs: DataFrame, length: int) -> np.ndarray:
    """How many documents' shingles fall in each of a fixed number of hash buckets."""
    def count(batch: dict) -> dict:
        every = [shingles(text, length) for text in batch["text"]]
        times = np.bincount((np.concatenate(every) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        filled = np.flatnonzero(times)
        return {"bucket": filled, "n": times[filled]}

    rows = map_batches(docs.select("text"), count, "bucket long, n long", rows=10_000)
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can share enough shingles, by how many each set has of every remainder."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"),
                                       F.col("parts").alias(f"parts_{side}")), side)
    both = F.aggregate(F.zip_with("parts_a", "parts_b", lambda v, w: F.least(v, w)),
                       F.lit(0).cast("long"), lambda total, v: total + v)
    return pairs.where((100 + percent) * both >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    def check(batch: dict) -> dict:
        known: dict[str, np.ndarray] = {}
        good = []
        for pair in zip(batch["text_a"], batch["text_b"]):
            left, right = (known[t] if t in known else known.setdefault(t, shingles(t, length)) for t in pair)
            both = len(np.intersect1d(left, right, assume_unique=True))
            good.append(100 * both >= percent * (len(left) + len(right) - both))
        return {name: [v for v, g in zip(batch[name], good) if g] for name in ("a", "b")}

    paired = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = saved(docs.select("doc_id", "text").join(paired, "doc_id", "left_semi").distinct(), "texts")
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return map_batches(pairs.select("a", "b", "text_a", "text_b"), check, "a long, b long")


def link_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (least doc_id reachable by links) per row.

    Documents link when their sets of ``length``-word shingles have a Jaccard
    similarity of ``percent`` or more. Equal sets are one node. Runs of every set's
    rarest shingles, enough that similar sets must share one, are joined under length,
    positional and parity filters, and the texts of pairs that pass are compared.
    Members of a run's group are first compared with one member, so that large
    groups of copies join up; then all pairs that lie in different components are,
    so no link between components is missed.
    Texts without words link with nothing; rows of one doc_id count as one document.
    """
    docs = docs.select("doc_id", "text")
    counts = docs.sparkSession.sparkContext.broadcast(_bucket_counts(docs, length))

    def index(batch: dict) -> dict:
        out = {name: [] for name in ("doc_id", "signature", "n", "parts", "prefix", *BITS)}
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            own = shingles(text, length)
            size = len(own)
            order = np.lexsort((own, counts.value[(own % np.uint64(BUCKETS)).astype(np.int64)]))
            out["doc_id"].append(doc_id)
            out["signature"].append(xxh3_128_digest(own.tobytes()) if size else None)
            out["n"].append(size)
            out["parts"].append(np.bincount((own % np.uint64(PARTS)).astype(np.int64), minlength=PARTS))
            out["prefix"].append(runs(own[order], percent).view(np.int64))
            for name, value in zip(BITS, parities(own)):
                out[name].append(value)
        return out

    sets = saved(map_batches(docs, index, "doc_id long, signature binary, n long, parts array<int>, "
                             "prefix array<bigint>, " + ", ".join(f"{b} long" for b in BITS)), "sets")
    nodes = sets.where("signature is not null").groupBy("signature").agg(F.min("doc_id").alias("node"))
    own = saved(sets.drop("parts").join(nodes, "signature").where("doc_id = node")
                .select("node", "n", *BITS, "prefix"), "nodes")
    # Runs are dealt out a slice at a time, which bounds the disk that it takes;
    # sizes and parities come only to runs that several sets hold.
    shared = []
    for part in range(SLICES):
        rows = (own.select("node", F.posexplode("prefix").alias("i", "h"))
                .where(F.pmod("h", F.lit(SLICES)) == part).repartition("h"))
        several = rows.groupBy("h").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi")
        shared.append(saved(rows.join(several.select("h"), "h"), "shared"))
    rows = saved(reduce(DataFrame.union, shared).join(own.drop("prefix"), "node"), "prefixes")

    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    total = x("n") + y("n")
    most = F.least(x("i"), y("i")) + F.least(x("n") - x("i"), y("n") - y("i"))
    unlike = sum(F.bit_count(x(b).bitwiseXOR(y(b))) for b in BITS)
    near = ((100 * F.least(x("n"), y("n")) >= percent * F.greatest(x("n"), y("n")))
            & ((100 + percent) * most >= percent * total)
            & ((100 + percent) * unlike <= (100 - percent) * total))
    pair = [F.least(x("node"), y("node")).alias("a"), F.greatest(x("node"), y("node")).alias("b")]

    roots = docs.sparkSession.createDataFrame([], "node long, root long")
    tried, links = None, None
    for step in ("first", "last", "all"):
        placed = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        mixed = placed.groupBy("h").agg(F.min("root").alias("lo"), F.max("root").alias("hi"),
                                        F.min("node").alias("first"), F.max("node").alias("last")).where("lo < hi")
        members = placed.join(mixed.select("h", "first", "last"), "h")
        others = members if step == "all" else members.where(F.col("node") == F.col(step))
        apart = x("root") < y("root") if step == "all" else x("root") != y("root")
        pairs = members.alias("x").join(others.alias("y"), (x("h") == y("h")) & apart & near).select(*pair).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = saved(_possible(pairs, sets, percent), "pairs")
        tried = pairs if tried is None else tried.union(pairs)
        found = saved(_verified(pairs, docs, length, percent), "links")
        links = found if links is None else links.union(found)
        roots = components(links)
    placed = nodes.join(roots, "node", "left").select(
        "signature", F.coalesce("root", "node").alias("component_id"))
    return sets.join(placed, "signature", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 90)
