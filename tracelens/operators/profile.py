"""Learning the behaviour model: per-invocation fact sets and their counts.

Each invocation adds each fact at most once (counts count invocations), so
the per-invocation distinct is taken inside each slot row with
``array_distinct`` before anything is exploded: no shuffle is spent on
deduplication, and every model table is one partial+final aggregation whose
map-side combine absorbs hot calling contexts.
Grams are never exploded: tasks count them from each invocation's texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tracelens.functions import grams as gram_counting
from tracelens.operators.flatten import CONTEXT, GRAM_SIZES, gram_array, slots_of
from tracelens.operators.running import exact_mean
from tracelens.sources.messages import MESSAGE_ID

# Ship the gram counters to Python workers by value: executors need no install.
cloudpickle.register_pickle_by_value(gram_counting)

LEAF_KINDS = ("string", "number", "boolean")


def _nodes_where(pred) -> Column:
    return F.filter(F.col("nodes"), pred)


def _is_leaf(node: Column) -> Column:
    return node["kind"].isin(*LEAF_KINDS)


def _is_text(node: Column) -> Column:
    return (node["kind"] == "string") & (F.length(node["str_value"]) > 0)


def _per_agg_path(items: Column, value) -> Column:
    """Group ``items`` (structs with ``agg_path``) by aggregated path, keeping
    the distinct ``value(item)`` per path: array<struct<agg_path, xs>>."""
    paths = F.array_distinct(F.transform(items, lambda it: it["agg_path"]))
    return F.transform(paths, lambda p: F.struct(
        p.alias("agg_path"),
        F.array_distinct(F.flatten(F.transform(
            F.filter(items, lambda it: it["agg_path"] == p),
            lambda it: value(it)))).alias("xs")))


def slot_facts(slots: DataFrame) -> DataFrame:
    """Per slot, the distinct facts it adds to the model, as arrays.

    leaf_paths: exact leaf paths (already unique within a tree);
    agg_paths: distinct aggregated paths holding a leaf;
    strings: per aggregated path, its distinct non-empty strings; grams1 /
    grams3: the distinct grams of these; numbers / lengths: per aggregated path, the
    distinct number values / string lengths.

    Distinct sets are taken over plain string and double arrays (hash based).
    """
    keep = [c for c in slots.columns if c not in ("nodes", "value")]
    staged = slots.select(
        *keep,
        F.transform(_nodes_where(_is_leaf), lambda n: n["path"]).alias("leaf_paths"),
        F.array_distinct(F.transform(_nodes_where(_is_leaf),
                                     lambda n: n["agg_path"])).alias("agg_paths"),
        F.transform(_nodes_where(_is_text), lambda leaf: F.struct(
            leaf["agg_path"].alias("agg_path"),
            leaf["str_value"].alias("text"))).alias("texts"),
        F.transform(_nodes_where(lambda n: n["kind"] == "number"), lambda n: F.struct(
            n["agg_path"].alias("agg_path"), n["num_value"].alias("x"))).alias("nums"),
        F.transform(_nodes_where(lambda n: n["kind"] == "string"), lambda n: F.struct(
            n["agg_path"].alias("agg_path"),
            F.length(n["str_value"]).cast("double").alias("x"))).alias("lens"))
    texts = F.col("texts")
    return staged.select(
        *keep, "leaf_paths", "agg_paths",
        _per_agg_path(texts, lambda it: F.array(it["text"])).alias("strings"),
        _per_agg_path(texts, lambda it: gram_array(it["text"], 1)).alias("grams1"),
        _per_agg_path(texts, lambda it: gram_array(it["text"], 3)).alias("grams3"),
        _per_agg_path(F.col("nums"), lambda it: F.array(it["x"])).alias("numbers"),
        _per_agg_path(F.col("lens"), lambda it: F.array(it["x"])).alias("lengths"))


def facts_from_invocations(invocations: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return slot_facts(slots_of(invocations, keep))


def explode_per_path(facts: DataFrame, column: str, value: str, ids: list[str]) -> DataFrame:
    """(ids..., slot, agg_path, value) rows from a per-path array column."""
    return (facts.select(*ids, "slot", F.inline(column))
            .select(*ids, "slot", "agg_path", F.explode("xs").alias(value)))


def gram_rows(facts: DataFrame, ids: list[str], sizes=GRAM_SIZES) -> DataFrame:
    parts = []
    for n in sizes:
        parts.append(explode_per_path(facts, f"grams{n}", "gram", ids)
                     .withColumn("n", F.lit(n).cast("int")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _moments(obs: DataFrame, keys: list[str]) -> DataFrame:
    return obs.groupBy(*keys).agg(
        F.count("x").alias("cnt"),
        exact_mean("x").alias("mean"),
        (F.var_pop("x") * F.count("x")).alias("m2"))


@dataclass
class BatchModel:
    """The six model tables (without a version column) for one batch."""
    contexts: DataFrame
    paths: DataFrame
    agg_paths: DataFrame
    ngrams: DataFrame
    moments: DataFrame
    min_freq_sums: DataFrame | None = None


def call_stack_counts(scorable_invocations: DataFrame, ctx: list[str] = CONTEXT) -> DataFrame:
    return scorable_invocations.groupBy(*ctx).agg(F.count(F.lit(1)).alias("cnt"))


def path_counts(facts: DataFrame, ctx: list[str] = CONTEXT) -> DataFrame:
    return (facts.select(*ctx, "slot", F.explode("leaf_paths").alias("path"))
            .groupBy(*ctx, "slot", "path").agg(F.count(F.lit(1)).alias("cnt")))


def agg_path_counts(facts: DataFrame, ctx: list[str] = CONTEXT) -> DataFrame:
    return (facts.select(*ctx, "slot", F.explode("agg_paths").alias("agg_path"))
            .groupBy(*ctx, "slot", "agg_path").agg(F.count(F.lit(1)).alias("cnt")))


def gram_totals(texts: DataFrame, sizes=GRAM_SIZES) -> DataFrame:
    """How many rows hold each gram in their ``texts``, per other columns, n and gram."""
    keys = texts.drop("texts")
    fields = list(to_arrow_schema(keys.schema))
    counts = texts.mapInArrow(
        lambda batches: gram_counting.gram_totals(batches, fields, sizes),
        ", ".join(f"{name} {kind}" for name, kind in [
            *keys.dtypes, ("n", "int"), ("gram", "string"), ("cnt", "bigint")]))
    return counts.groupBy(*keys.columns, "n", "gram").agg(F.sum("cnt").alias("cnt"))


def ngram_counts(facts: DataFrame, sizes=GRAM_SIZES, ctx: list[str] = CONTEXT) -> DataFrame:
    """Invocations that hold each gram, counted in the tasks that hold their texts."""
    texts = facts.select(*ctx, "slot", F.inline("strings")).withColumnRenamed("xs", "texts")
    return gram_totals(texts, sizes)


def number_moments(facts: DataFrame, ctx: list[str] = CONTEXT) -> DataFrame:
    obs = explode_per_path(facts, "numbers", "x", ctx)
    return _moments(obs, [*ctx, "slot", "agg_path"]).withColumn("measure", F.lit("number"))


def string_length_moments(facts: DataFrame, ctx: list[str] = CONTEXT) -> DataFrame:
    obs = explode_per_path(facts, "lengths", "x", ctx)
    return _moments(obs, [*ctx, "slot", "agg_path"]).withColumn(
        "measure", F.lit("string_length"))


def whole_length_moments(facts: DataFrame, ctx: list[str] = CONTEXT) -> DataFrame:
    obs = facts.select(*ctx, "slot", F.col("whole_length").cast("double").alias("x"))
    return (_moments(obs, [*ctx, "slot"])
            .withColumn("agg_path", F.lit("$"))
            .withColumn("measure", F.lit("whole_length")))


MOMENT_COLUMNS = [*CONTEXT, "slot", "agg_path", "measure", "cnt", "mean", "m2"]


def all_moments(facts: DataFrame, ctx: list[str] = CONTEXT) -> DataFrame:
    cols = [*ctx, *MOMENT_COLUMNS[len(CONTEXT):]]
    return (number_moments(facts, ctx).select(*cols)
            .unionByName(string_length_moments(facts, ctx).select(*cols))
            .unionByName(whole_length_moments(facts, ctx).select(*cols)))


def cold_min_freq_sums(facts: DataFrame, ctx: list[str] = CONTEXT) -> DataFrame:
    """Sums with no prior model: every invocation is cold and scores 1.0."""
    per_slot = facts.groupBy(*ctx, "slot").agg(F.count(F.lit(1)).cast("double").alias("total"))
    return per_slot.select(*ctx, "slot",
                           F.explode(F.array(*[F.lit(n) for n in GRAM_SIZES])).alias("n"),
                           "total").withColumn("n", F.col("n").cast("int"))


def fit(scorable_invocations: DataFrame, facts: DataFrame | None = None,
        min_freq_sums: DataFrame | None = None, ctx: list[str] = CONTEXT) -> BatchModel:
    """All batch aggregates over scorable invocations; without ``min_freq_sums``
    every invocation counts as cold (frequency 1.0)."""
    if facts is None:
        facts = facts_from_invocations(scorable_invocations, keep=ctx)
    return BatchModel(
        contexts=call_stack_counts(scorable_invocations, ctx),
        paths=path_counts(facts, ctx),
        agg_paths=agg_path_counts(facts, ctx),
        ngrams=ngram_counts(facts, ctx=ctx),
        moments=all_moments(facts, ctx),
        min_freq_sums=(min_freq_sums if min_freq_sums is not None
                       else cold_min_freq_sums(facts, ctx)),
    )


def invocation_facts(scorable_invocations: DataFrame) -> DataFrame:
    """The set of typed facts each invocation adds, one row per distinct fact."""
    facts = facts_from_invocations(scorable_invocations)
    ids = [*MESSAGE_ID, *CONTEXT]
    null_s, null_i, null_d = (F.lit(None).cast(t) for t in ("string", "int", "double"))

    def shape(df, kind, slot, path, n, gram, x):
        return df.select(*ids, F.lit(kind).alias("kind"), slot.alias("slot"),
                         path.alias("path"), n.alias("n"), gram.alias("gram"), x.alias("x"))

    context = shape(scorable_invocations.select(*ids), "context",
                    null_s, null_s, null_i, null_s, null_d)
    path = shape(facts.select(*ids, "slot", F.explode("leaf_paths").alias("p")), "path",
                 F.col("slot"), F.col("p"), null_i, null_s, null_d)
    agg = shape(facts.select(*ids, "slot", F.explode("agg_paths").alias("p")), "agg_path",
                F.col("slot"), F.col("p"), null_i, null_s, null_d)
    gram = shape(gram_rows(facts, ids), "ngram",
                 F.col("slot"), F.col("agg_path"), F.col("n").cast("int"), F.col("gram"), null_d)
    number = shape(explode_per_path(facts, "numbers", "x", ids), "number",
                   F.col("slot"), F.col("agg_path"), null_i, null_s, F.col("x"))
    length = shape(explode_per_path(facts, "lengths", "x", ids), "string_length",
                   F.col("slot"), F.col("agg_path"), null_i, null_s, F.col("x"))
    whole = shape(facts.select(*ids, "slot", "whole_length"), "whole_length",
                  F.col("slot"), F.lit("$"), null_i, null_s,
                  F.col("whole_length").cast("double"))
    out = context
    for part in (path, agg, gram, number, length, whole):
        out = out.unionByName(part)
    return out
