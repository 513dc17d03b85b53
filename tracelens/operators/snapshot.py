"""The snapshot scorer: each scorable invocation judged against a fixed model.

Every lookup is an equi-join from traffic rows (slots, leaves, texts) to a
model table; Catalyst picks broadcast or sort-merge joins by
the model tables' measured size, and adaptive execution splits skewed keys of
hot contexts.  Per-slot results are aggregated on (message id, slot).

Defaults when nothing is known: a cold context (no model row) gives
frequencies 1.0 and variations 0.5; a known context with an unseen path or
gram gives frequency 0.0; a missing moments row gives variation 0.5.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tracelens.functions import grams as gram_counting
from tracelens.operators.flatten import CONTEXT, GRAM_SIZES, leaves_of, nodes_of, slots_of
from tracelens.operators.profile import BatchModel
from tracelens.sources.messages import ENVELOPE_COLUMNS, MESSAGE_ID

MAX_Z = 1e6
# Ties between equally rare grams go to the earlier leaf: pack the count and
# the leaf's pre-order position into one sortable long (count * 2^24 + ord),
# so the arg-min is a fixed-width hash aggregate.
ORD_BITS = 24
# Texts of one path that one task looks up.
PART_TEXTS = 1 << 17

# Ship the gram counters to Python workers by value: executors need no install.
cloudpickle.register_pickle_by_value(gram_counting)

SLOT_KEY = [*MESSAGE_ID, "slot"]


def z_score(x: Column, mean: Column, m2: Column, cnt: Column) -> Column:
    """|x - mean| / sd with population sd; sd = 0 gives 0 when x equals the
    mean (to 1e-9 relative) and MAX_Z otherwise; capped at MAX_Z."""
    sd = F.sqrt(F.greatest(F.try_divide(m2, cnt.cast("double")), F.lit(0.0)))
    diff = F.abs(x - mean)
    same = diff <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(mean))
    return (F.when(sd == 0, F.when(same, F.lit(0.0)).otherwise(F.lit(MAX_Z)))
            .otherwise(F.least(F.try_divide(diff, sd), F.lit(MAX_Z))))


def above_one(z: Column) -> Column:
    """z when it exceeds 1 after rounding to 9 decimals, else 0.5."""
    return F.when(F.round(z, 9) > 1, z).otherwise(F.lit(0.5))


def _context_counts(model: BatchModel, ctx: list[str]) -> DataFrame:
    return model.contexts.select(*ctx, F.col("cnt").alias("ctx_cnt"))


def scored_leaves(nodes: DataFrame, model: BatchModel, ctx: list[str] = CONTEXT) -> DataFrame:
    """Leaves with their exact path's count (``pc``), x (string length or number)
    and ``leaf_var``, its deviation above 1, else 0.5."""
    leaves = leaves_of(nodes).withColumn(
        "measure", F.when(F.col("kind") == "string", "string_length")
        .when(F.col("kind") == "number", "number")).withColumn(
        "x", F.when(F.col("kind") == "string", F.length("str_value").cast("double"))
        .otherwise(F.col("num_value")))
    path_cnt = model.paths.select(*ctx, "slot", "path", F.col("cnt").alias("pc"))
    moments = model.moments.where(F.col("measure") != "whole_length").select(
        *ctx, "slot", "agg_path", "measure", F.col("cnt").alias("mc"),
        F.col("mean").alias("mm"), F.col("m2").alias("mq"))
    return (leaves.join(path_cnt, [*ctx, "slot", "path"], "left")
            .join(moments, [*ctx, "slot", "agg_path", "measure"], "left")
            .withColumn("leaf_var", F.when(F.col("mc").isNull(), F.lit(0.5)).otherwise(
                above_one(z_score(F.col("x"), F.col("mm"), F.col("mq"), F.col("mc"))))))


def rare_grams(nodes: DataFrame, model: BatchModel, ctx: list[str] = CONTEXT,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Per string leaf in a known context and n, its gram with the least stored count
    (``gc``, 0 if unseen), the first of equals, where that is below the context's.

    Texts meet the stored grams of their path in one task, which looks them up in
    memory; paths with many texts are dealt into parts, each with a copy of the grams.
    """
    place = [*ctx, "slot", "agg_path"]
    texts = nodes.where((F.col("kind") == "string") & (F.length("str_value") > 0) & ~F.col("cold"))
    parts = texts.groupBy(*place).agg(F.ceil(F.count("*") / PART_TEXTS).cast("int").alias("parts"))
    ids = [*SLOT_KEY, *ctx, "agg_path", "ord", *keep]
    dealt = texts.join(parts, place).select(
        *ids, "ctx_cnt", F.pmod(F.xxhash64(*MESSAGE_ID), "parts").cast("int").alias("part"),
        F.col("str_value").alias("text"))
    stored = model.ngrams.join(parts, place).select(
        *place, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "n",
        F.col("gram").alias("text"), F.col("cnt").cast("bigint").alias("cnt"))
    keys = [*place, "part"]
    rows = dealt.unionByName(stored, allowMissingColumns=True).repartition(
        *keys).sortWithinPartitions(*keys, F.col("n").desc_nulls_last())
    kept = dealt.select(*ids)
    fields = list(to_arrow_schema(kept.schema))
    return rows.mapInArrow(
        lambda batches: gram_counting.stored_rarest(batches, keys, fields, GRAM_SIZES),
        ", ".join(f"{name} {kind}" for name, kind in [
            *kept.dtypes, ("n", "int"), ("gram", "string"), ("gc", "bigint")]))


def score_slots(scorable: DataFrame, model: BatchModel, ctx: list[str] = CONTEXT,
                find_rare: Callable[..., DataFrame] = rare_grams) -> DataFrame:
    """One row per slot of each scorable invocation with all snapshot scores.

    Columns: message id, msg_ts, context, slot, pos, shape, cold, ctx_cnt,
    whole_length_variation, path_min_frequency, max_string_length_variation,
    max_number_variation, and per n in (1, 3): c<n> (winning gram count), a<n>
    (its aggregated-path count), min_if<n> (unsmoothed score).
    """
    slots = slots_of(scorable, ctx).join(_context_counts(model, ctx), ctx, "left") \
        .withColumn("cold", F.col("ctx_cnt").isNull())
    slot_base = slots.select(*SLOT_KEY, "msg_ts", *ctx, "pos", "shape", "cold", "ctx_cnt",
                             "whole_length")

    # Whole length against (context, slot, $, whole_length) moments.
    whole = model.moments.where(F.col("measure") == "whole_length").select(
        *ctx, "slot", F.col("cnt").alias("wc"), F.col("mean").alias("wm"),
        F.col("m2").alias("wq"))
    slot_base = slot_base.join(whole, [*ctx, "slot"], "left").withColumn(
        "whole_length_variation",
        F.when(F.col("cold") | F.col("wc").isNull(), F.lit(0.5)).otherwise(
            z_score(F.col("whole_length").cast("double"), F.col("wm"), F.col("wq"),
                    F.col("wc")))).drop("wc", "wm", "wq")

    nodes = nodes_of(slots.select(*SLOT_KEY, *ctx, "cold", "ctx_cnt", "nodes"))
    scored = scored_leaves(nodes, model, ctx)
    leaf_agg = scored.groupBy(*SLOT_KEY).agg(
        F.min(F.coalesce(F.col("pc"), F.lit(0))).alias("min_pc"),
        F.max(F.when(F.col("kind") == "string", F.col("leaf_var"))).alias("str_var"),
        F.max(F.when(F.col("kind") == "number", F.col("leaf_var"))).alias("num_var"))

    # Rarest gram per slot and n, by raw count below the context count, earliest
    # leaf first.
    rare = find_rare(nodes, model, ctx).withColumn(
        "rank_key", F.col("gc") * F.lit(1 << ORD_BITS) + F.col("ord"))
    agg_cnt = model.agg_paths.select(*ctx, "slot", "agg_path", F.col("cnt").alias("ac"))
    winners = rare.groupBy(*SLOT_KEY, *ctx, "n").agg(
        F.min("rank_key").alias("rank_key"),
        F.min_by("agg_path", "rank_key").alias("win_path"))
    winners = (winners.join(agg_cnt.withColumnRenamed("agg_path", "win_path"),
                            [*ctx, "slot", "win_path"], "left")
               .select(*SLOT_KEY, "n",
                       F.shiftright(F.col("rank_key"), ORD_BITS).alias("c"),
                       F.col("ac").alias("a")))
    gram_agg = winners.groupBy(*SLOT_KEY).agg(*[
        F.max(F.when(F.col("n") == n, F.col(col))).alias(f"{col}{n}")
        for n in GRAM_SIZES for col in ("c", "a")])

    out = (slot_base.join(leaf_agg, SLOT_KEY, "left").join(gram_agg, SLOT_KEY, "left"))
    cold = F.col("cold")
    out = out.withColumn(
        "path_min_frequency",
        F.when(cold | F.col("min_pc").isNull(), F.lit(1.0)).otherwise(
            F.least(F.col("ctx_cnt"), F.col("min_pc")).cast("double") / F.col("ctx_cnt"))
    ).withColumn(
        "max_string_length_variation",
        F.when(cold | F.col("str_var").isNull(), F.lit(0.5)).otherwise(F.col("str_var"))
    ).withColumn(
        "max_number_variation",
        F.when(cold | F.col("num_var").isNull(), F.lit(0.5)).otherwise(F.col("num_var")))
    for n in GRAM_SIZES:
        out = out.withColumn(f"min_if{n}", gram_score(F.col(f"c{n}"), F.col(f"a{n}"), cold))
    return out.drop("min_pc", "str_var", "num_var")


def gram_score(c: Column, a: Column, cold: Column) -> Column:
    """c / A for the winning gram; 1.0 without a winner or when cold; 0.0
    when the winner's aggregated path has no count."""
    return (F.when(cold | c.isNull(), F.lit(1.0))
            .when(a.isNull() | (a == 0), F.lit(0.0))
            .otherwise(c.cast("double") / a.cast("double")))


def smoothed(slot_scores: DataFrame, model: BatchModel) -> DataFrame:
    """Opt-in smoothing: the winning count is capped at floor(T), T being the
    stored sum of earlier rarest-gram frequencies for (context, slot, n)."""
    sums = model.min_freq_sums.groupBy(*CONTEXT, "slot").agg(*[
        F.max(F.when(F.col("n") == n, F.col("total"))).alias(f"t{n}") for n in GRAM_SIZES])
    out = slot_scores.join(sums, [*CONTEXT, "slot"], "left")
    for n in GRAM_SIZES:
        c, t = F.col(f"c{n}"), F.col(f"t{n}")
        capped = F.when(t.isNotNull() & (c > t), F.floor(t)).otherwise(c)
        out = out.withColumn(f"smooth_if{n}", gram_score(capped, F.col(f"a{n}"), F.col("cold")))
    return out


def min_freq_sums(slot_scores: DataFrame, ctx: list[str] = CONTEXT) -> DataFrame:
    """Batch sums of unsmoothed rarest-gram scores per (context, slot, n)."""
    per_slot = slot_scores.groupBy(*ctx, "slot").agg(
        *[F.sum(f"min_if{n}").alias(f"t{n}") for n in GRAM_SIZES])
    return per_slot.select(*ctx, "slot", F.inline(F.array(*[
        F.struct(F.lit(n).cast("int").alias("n"), F.col(f"t{n}").alias("total"))
        for n in GRAM_SIZES])))


# Features per slot shape: (feature suffix, score column).
SHAPE_FEATURES = {
    "composite": [("length_variation", "whole_length_variation"),
                  ("path_min_f", "path_min_frequency"),
                  ("min_if1", "min_if1"), ("min_if3", "min_if3"),
                  ("max_string_length_variation", "max_string_length_variation"),
                  ("max_number_variation", "max_number_variation")],
    "string": [("min_if1", "min_if1"), ("min_if3", "min_if3"),
               ("length_variation", "max_string_length_variation")],
    "number": [("number_variation", "max_number_variation")],
    "none": [],
}


def feature_entries(shape: Column, slot: Column, source=lambda col: F.col(col)) -> Column:
    """array<struct<name, value>> of the features a slot of ``shape`` emits."""
    expr = F.array().cast("array<struct<name:string,value:double>>")
    for shp, feats in SHAPE_FEATURES.items():
        if not feats:
            continue
        arr = F.array(*[F.struct(F.concat(slot, F.lit("_" + suffix)).alias("name"),
                                 source(col).cast("double").alias("value"))
                        for suffix, col in feats])
        expr = F.when(shape == shp, arr).otherwise(expr)
    return expr


def feature_values(slot_scores: DataFrame) -> DataFrame:
    """One row per feature that a slot emits: its columns, ``feature`` and ``value``."""
    keep = [c for c in slot_scores.columns if c not in ("feature", "value")]
    entries = feature_entries(F.col("shape"), F.col("slot"))
    return (slot_scores.select(*keep, F.inline(entries))
            .withColumnRenamed("name", "feature"))


def assemble_records(scorable: DataFrame, slot_features: DataFrame) -> DataFrame:
    """One record per scorable invocation; an empty map when no slot emits.

    ``slot_features``: message id + ``entries`` (array<struct<name, value>>).
    """
    per_inv = slot_features.groupBy(*MESSAGE_ID).agg(
        F.flatten(F.collect_list("entries")).alias("entries"))
    records = scorable.select(*MESSAGE_ID, "msg_ts", *ENVELOPE_COLUMNS).join(
        per_inv, MESSAGE_ID, "left")
    return records.withColumn("features", F.map_from_entries(F.coalesce(
        F.array_sort(F.col("entries")),
        F.array().cast("array<struct<name:string,value:double>>")))).drop("entries")


def score_snapshot(scorable: DataFrame, model: BatchModel, smooth: bool = False) -> DataFrame:
    """Feature records: one per scorable invocation, with ``cold`` and a
    ``features`` map (slot-prefixed names)."""
    scores = score_slots(scorable, model)
    if smooth:
        scores = smoothed(scores, model)
        source = (lambda col: F.when(~F.col("cold") & F.lit(col.startswith("min_if")),
                                     F.col("smooth_if" + col[-1])).otherwise(F.col(col))
                  if col.startswith("min_if") else F.col(col))
    else:
        def source(col):
            return F.col(col)
    entries = scores.select(*MESSAGE_ID, "cold",
                            feature_entries(F.col("shape"), F.col("slot"), source).alias("entries"))
    records = assemble_records(scorable, entries.drop("cold"))
    cold = model.contexts.select(*CONTEXT, F.lit(False).alias("known"))
    return (records.join(cold, CONTEXT, "left")
            .withColumn("cold", F.col("known").isNull()).drop("known"))
