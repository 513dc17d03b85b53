"""Merge conversations into a trie of shared prefixes, by collapsing equal ones first."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.llm.texts import saved

#: A prefix is known by three sums of 36-bit hashes, which 2^27 turns can't overflow.
KEY = ["k0", "k1", "k2"]
PARENT = ["p0", "p1", "p2"]
NO_TURNS = sha256(b"").hexdigest()


def running(rows: DataFrame, number: str, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Adds running totals per conv_id, this row included.

    ``number`` is the leading sort column. Rows are added up in blocks of 1,024 of its
    values, so that one very long conversation spreads over many tasks.
    """
    block = F.coalesce(F.shiftright(F.col(number).cast("long"), 10), F.lit(-(1 << 60)))
    rows = rows.withColumn("_block", block)
    within = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("conv_id", "_block").agg(*[F.sum(c).alias(n) for n, c in totals.items()])
               .select("conv_id", "_block", *[F.sum(n).over(before).alias(f"_{n}") for n in totals])
               .where(F.col(f"_{next(iter(totals))}").isNotNull()))
    own = rows.select("*", *[F.sum(c).over(within).alias(f"_own_{n}") for n, c in totals.items()])
    joined = own.join(earlier, ["conv_id", "_block"], "left")
    return joined.select(*[c for c in rows.columns if c != "_block"], *[
        (F.col(f"_own_{n}") + F.coalesce(f"_{n}", F.lit(0))).alias(n) for n in totals])


def numbered(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1), role and text of every turn; nulls become empty texts.

    Turns are ordered by ``turn``, null first; equal ones by role, then text.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return running(rows, "turn", order, {"position": F.lit(1)}).drop("turn")


def _digests(members: DataFrame) -> DataFrame:
    """Per key, the hash of its conv_ids in ascending order, joined by commas.

    Tasks first join the ids of 4,096 neighbouring numbers. These pieces are then read
    in order, so that a conversation shared by very many ids needs no memory for them.
    """
    pieces = (members.groupBy(*KEY, F.shiftright("conv_id", 12).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, done = None, None, []
        for batch in batches:
            for *found, ids in zip(*(batch.column(n).to_pylist() for n in (*KEY, "ids"))):
                if found != key:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = found, sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*KEY, "ends_sha256"])
                done = []
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, state.hexdigest())], [*KEY, "ends_sha256"])

    return (pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece")
            .mapInArrow(digest, "k0 long, k1 long, k2 long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one at depth 0.

    Columns: conv_id (smallest conversation that starts so), depth in turns,
    parent_conv_id, n_convs, n_children, n_leaves (childless beginnings below, itself
    included), saved_tokens and ends_sha256 (of the ids of conversations that end here).
    saved_tokens are the UTF-8 bytes of text that storing each beginning once saves,
    from this one down.

    Equal conversations collapse into one weighted sequence first; only these are cut
    into prefixes, and those that begin no other sequence are the leaves. ``turns`` has
    conv_id (long), turn, role and text; ``conversations`` may list more conv_ids, of
    conversations without turns. Turns are ordered by ``turn``, null first, equal ones in
    a fixed order. A repeated row is a repeated turn; a null role or text is empty; rows
    without a conv_id are left out. No conversations give no rows.
    """
    digest = [F.xxhash64(F.lit(i), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias(f"h{i}")
              for i in (0, 1)]
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", *digest, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    placed = running(hashed, "turn", [F.col("turn").asc_nulls_first(), F.col("h0"), F.col("h1")], {"depth": F.lit(1)})
    placed = saved(placed.select("conv_id", "depth", "bytes", *[
        F.shiftrightunsigned(F.xxhash64(F.lit(i), "depth", "h0", "h1"), 28).alias(k) for i, k in enumerate(KEY)]), "turns")

    whole = placed.groupBy("conv_id").agg(*[F.sum(k).alias(k) for k in KEY], F.sum("bytes").alias("total"))
    if conversations is not None:
        silent = (conversations.where("conv_id is not null").select("conv_id").distinct()
                  .join(whole, "conv_id", "left_anti"))
        whole = whole.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in (*KEY, "total")]))
    whole = saved(whole, "conversations")
    sequences = saved(whole.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("total").alias("total")), "sequences")

    steps = running(placed.join(sequences.select("conv_id"), "conv_id", "left_semi"), "depth", [F.col("depth")],
                    {f"_{c}": F.col(c) for c in (*KEY, "bytes")})
    start = sequences.select("conv_id", F.lit(0).cast("long").alias("depth"), *[
        F.lit(0).cast("long").alias(c) for c in (*KEY, "before")], *[F.lit(None).cast("long").alias(p) for p in PARENT])
    prefixes = saved(start.unionByName(steps.select(
        "conv_id", "depth", (F.col("_bytes") - F.col("bytes")).alias("before"), *[F.col(f"_{k}").alias(k) for k in KEY],
        *[(F.col(f"_{k}") - F.col(k)).alias(p) for k, p in zip(KEY, PARENT)])), "prefixes")

    size = sequences.select("conv_id", "weight", "total")
    nodes = saved(prefixes.join(size, "conv_id").groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("depth", "before", *PARENT)]), "nodes")

    # A sequence is a leaf unless it is another one's parent prefix.
    inner = nodes.where("depth > 0").select(*[F.col(p).alias(k) for k, p in zip(KEY, PARENT)])
    leaves = sequences.join(inner, KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # Each beginning's text is stored with its smallest conversation, where it owns all from some turn on.
    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("since"))
    stored = F.coalesce(F.col("total") - F.greatest("before", "since"), F.lit(0))
    stored = F.when(F.col("since").isNull(), 0).otherwise(stored)
    below = (prefixes.join(size.join(leaves, "conv_id", "left").join(owned, "conv_id", "left"), "conv_id")
             .groupBy(*KEY).agg(F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
                                F.sum(F.col("weight") * (F.col("total") - F.col("before")) - stored).alias("saved_tokens")))

    children = inner.groupBy(*KEY).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), *[F.col(k).alias(p) for k, p in zip(KEY, PARENT)])
    parts = [nodes.join(parents, PARENT, "left"), below, children, _digests(whole)]
    return reduce(lambda left, right: left.join(right, KEY, "left"), parts).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_TURNS)).alias("ends_sha256"))
