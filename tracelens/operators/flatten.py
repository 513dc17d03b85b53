"""From decoded invocations to slot, node, measure and gram rows.

A slot is one argument (``p0``, ``p1``, ...) or the result (``r``).  Nodes
come out of the decoder already in pre-order with exact and aggregated paths,
so every operator here is a generator (``inline``/``explode``) plus built-in
column expressions; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.sources.messages import MESSAGE_ID

CONTEXT = ["swid", "call_stack_id"]
GRAM_SIZES = (1, 3)


def snapshot_shape(kind: Column, slot: Column, returns_string: Column) -> Column:
    """Shape deciding which snapshot features a slot gets."""
    argument = (F.when(kind.isin("object", "array", "null"), "composite")
                .when(kind == "string", "string")
                .when(kind == "number", "number")
                .otherwise("none"))
    result = (F.when(returns_string, "string")
              .when(kind == "number", "number")
              .otherwise("composite"))
    return F.when(slot == "r", result).otherwise(argument)


def online_shape(kind: Column, slot: Column, returns_string: Column,
                 returns_number: Column, n_params: Column) -> Column:
    """Online variant: a result of a call with arguments is a number when flagged."""
    result_number = F.when(n_params > 0, returns_number).otherwise(kind == "number")
    result = (F.when(returns_string, "string")
              .when(result_number, "number")
              .otherwise("composite"))
    return F.when(slot == "r", result).otherwise(
        snapshot_shape(kind, slot, returns_string))


def slots_of(invocations: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per slot, carrying the invocation id, arrival time and context.

    Columns: id, msg_ts, swid, call_stack_id, [keep...], slot, pos, kind,
    shape, online_shape, value, whole_length, nodes.
    """
    keep = keep or []
    extra = [c for c in keep if c not in MESSAGE_ID + ["msg_ts"] + CONTEXT]
    rows = invocations.select(*MESSAGE_ID, "msg_ts", *CONTEXT, *extra,
                              "n_params", "returns_string", "returns_number",
                              F.inline("slots"))
    return rows.select(
        *MESSAGE_ID, "msg_ts", *CONTEXT, *extra, "slot", "pos", "kind",
        snapshot_shape(F.col("kind"), F.col("slot"), F.col("returns_string")).alias("shape"),
        online_shape(F.col("kind"), F.col("slot"), F.col("returns_string"),
                     F.col("returns_number"), F.col("n_params")).alias("online_shape"),
        "value",
        F.length("value").alias("whole_length"),
        "nodes")


def explode_slots(invocations: DataFrame) -> DataFrame:
    return slots_of(invocations).select(*MESSAGE_ID, "slot", "shape", "value")


def slot_lengths(invocations: DataFrame) -> DataFrame:
    return slots_of(invocations).select(
        *MESSAGE_ID, "slot", F.col("whole_length").cast("int").alias("whole_length"))


def nodes_of(slots: DataFrame) -> DataFrame:
    """One row per node of each slot tree (root, containers and nulls included)."""
    base = [c for c in slots.columns if c not in ("nodes", "kind", "value")]
    return slots.select(*base, F.inline("nodes"))


def flatten_payloads(invocations: DataFrame) -> DataFrame:
    return nodes_of(slots_of(invocations)).select(
        *MESSAGE_ID, "slot", "path", "agg_path", "depth", "kind", "str_value",
        "num_value")


def leaves_of(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("kind").isin("string", "number", "boolean"))


def measures_of(nodes: DataFrame) -> DataFrame:
    """String lengths (code points) and number values of every leaf."""
    leaves = nodes.where(F.col("kind").isin("string", "number"))
    return leaves.withColumn(
        "measure", F.when(F.col("kind") == "string", "string_length").otherwise("number")
    ).withColumn(
        "x", F.when(F.col("kind") == "string", F.length("str_value").cast("double"))
        .otherwise(F.col("num_value")))


def leaf_measures(invocations: DataFrame) -> DataFrame:
    return measures_of(nodes_of(slots_of(invocations))).select(
        *MESSAGE_ID, "slot", "path", "agg_path", "measure", "x")


def gram_array(text: Column, n: int) -> Column:
    """Distinct grams of a string: from every start position, the substring of
    min(n, remaining) code points (``abcd`` -> abc bcd cd d; empty -> none).

    One native regex pass: each match consumes one code point (``.`` takes a
    whole supplementary character, so surrogate pairs are never split) and a
    lookahead captures the gram starting there.  Linear in the string length;
    ``substring`` at every position would be quadratic.
    """
    pattern = "(?s)(?=(.{1,%d}))." % n
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)))


def grams_of(nodes: DataFrame) -> DataFrame:
    """One row per (string leaf, n, distinct gram); empty strings give none."""
    strings = nodes.where((F.col("kind") == "string") & (F.length("str_value") > 0))
    per_n = F.array(*[F.struct(F.lit(n).alias("n"),
                               gram_array(F.col("str_value"), n).alias("gs"))
                      for n in GRAM_SIZES])
    base = [c for c in strings.columns if c not in ("str_value", "num_value")]
    return (strings.select(*base, F.inline(per_n))
            .select(*base, "n", F.explode("gs").alias("gram")))


def explode_ngrams(invocations: DataFrame) -> DataFrame:
    return grams_of(nodes_of(slots_of(invocations))).select(
        *MESSAGE_ID, "slot", "path", "agg_path", F.col("n").cast("int").alias("n"), "gram")
