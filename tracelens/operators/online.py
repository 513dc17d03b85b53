"""The online scorer: every valid invocation judged against running statistics
that already include it, in arrival order.

Arrival order is (msg_ts, topic, msg_partition, msg_offset); inside an
invocation, slots p0, p1, ..., r and nodes in pre-order.  Every running value
comes from ``running.running_sums`` / ``running.running_moments``, so hot
contexts are spread over time buckets; ``OnlineState`` seeds them with totals
saved by an earlier run (the streaming scorer).
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tracelens.functions import grams as gram_counting
from tracelens.operators.flatten import CONTEXT, GRAM_SIZES, leaves_of, nodes_of, slots_of
from tracelens.operators.profile import gram_totals
from tracelens.operators.running import (DEFAULT_BUCKET_SECONDS, bucket_totals, key_moments,
                                         running_moments, running_sums, time_bucket)
from tracelens.session import written
from tracelens.sources.messages import ARRIVAL_ORDER, ENVELOPE_COLUMNS, MESSAGE_ID

# Ship the gram counters to Python workers by value: executors need no install.
cloudpickle.register_pickle_by_value(gram_counting)

# Visits of one path whose texts one task counts in turn.
PART_VISITS = 1 << 17

SLOT_KEY = [*MESSAGE_ID, "slot"]
NODE_ORDER = [*ARRIVAL_ORDER, "ord"]

KEYS = {
    "calls": [*CONTEXT],
    "visits": [*CONTEXT, "slot", "agg_path"],
    "paths": [*CONTEXT, "slot", "path"],
    "numbers": [*CONTEXT, "slot", "agg_path"],
    "lengths": [*CONTEXT, "slot", "agg_path"],
    "wholes": [*CONTEXT, "slot"],
    "grams": [*CONTEXT, "slot", "agg_path", "n", "gram"],
    "freqs": [*CONTEXT, "slot", "n"],
}


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


@dataclass
class OnlineState:
    """Totals from before the data, per running statistic (any may be None).

    calls/visits/paths/grams: keys + ``cnt``; numbers/lengths/wholes: keys +
    cnt, mean, m2; freqs: keys + fsum, fcnt (unsmoothed frequencies so far).
    """
    calls: DataFrame | None = None
    visits: DataFrame | None = None
    paths: DataFrame | None = None
    numbers: DataFrame | None = None
    lengths: DataFrame | None = None
    wholes: DataFrame | None = None
    grams: DataFrame | None = None
    freqs: DataFrame | None = None


def variation(x: Column, cnt: Column, mean: Column, m2: Column) -> Column:
    """0.5 when sd = 0 or z (rounded to 9 decimals) is below 1, else z."""
    sd = F.sqrt(F.try_divide(m2, cnt.cast("double")))
    z = F.try_divide(F.abs(x - mean), sd)
    return F.when((sd == 0) | sd.isNull() | (F.round(z, 9) < 1), F.lit(0.5)).otherwise(z)


class OnlineRun:
    """All running statistics of one ordered batch of valid invocations."""

    def __init__(self, invocations: DataFrame, state: OnlineState | None = None,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS):
        self.invocations = invocations
        self.state = state or OnlineState()
        self.bucket = time_bucket(F.col("msg_ts"), bucket_seconds)
        self.slots = slots_of(invocations)
        self.nodes = nodes_of(self.slots.drop("value"))

    # Invocations of the context so far.
    def call_counts(self) -> DataFrame:
        seed = self.state.calls
        return running_sums(
            self.invocations.select(*MESSAGE_ID, "msg_ts", *CONTEXT),
            KEYS["calls"], ARRIVAL_ORDER, {"cnt": F.lit(1)}, self.bucket,
            seed=seed).withColumnRenamed("cnt", "call_no")

    # Visits to the aggregated path so far, containers and nulls included.
    def node_visits(self) -> DataFrame:
        return running_sums(self.nodes, KEYS["visits"], NODE_ORDER, {"cnt": F.lit(1)},
                            self.bucket, seed=self.state.visits
                            ).withColumnRenamed("cnt", "visits")

    # Rarest exact leaf path: running path count over call number.
    def path_min_frequency(self) -> DataFrame:
        leaves = leaves_of(self.nodes).select(*SLOT_KEY, "msg_ts", *CONTEXT, "path", "ord")
        counted = running_sums(leaves, KEYS["paths"], NODE_ORDER, {"cnt": F.lit(1)},
                               self.bucket, seed=self.state.paths)
        calls = self.call_counts().select(*MESSAGE_ID, "call_no")
        per_slot = (counted.join(calls, MESSAGE_ID)
                    .groupBy(*SLOT_KEY).agg(F.min(F.col("cnt") / F.col("call_no")).alias("f")))
        return self._per_slot(per_slot, F.least(F.lit(1.0), F.col("f")), 1.0)

    def _leaf_variation(self, kind: str, x: Column, state: DataFrame | None) -> DataFrame:
        leaves = (self.nodes.where(F.col("kind") == kind)
                  .select(*SLOT_KEY, "msg_ts", *CONTEXT, "agg_path", "ord", x.alias("x")))
        run = running_moments(leaves, KEYS["numbers"], NODE_ORDER, F.col("x"), self.bucket,
                              seed=state)
        s = variation(F.col("x"), F.col("run_cnt"), F.col("run_mean"), F.col("run_m2"))
        return self._per_slot(run.groupBy(*SLOT_KEY).agg(F.max(s).alias("s")), F.col("s"), 0.0)

    # Largest running z-score of the slot's numbers.
    def number_variation(self) -> DataFrame:
        return self._leaf_variation("number", F.col("num_value"), self.state.numbers)

    # Largest running z-score of the slot's string lengths.
    def string_length_variation(self) -> DataFrame:
        return self._leaf_variation("string", F.length("str_value").cast("double"),
                                    self.state.lengths)

    def _shaped_slots(self) -> DataFrame:
        return self.slots.where(F.col("online_shape").isin("string", "composite"))

    # Running z-score of the whole length of string and composite slots.
    def whole_length_variation(self) -> DataFrame:
        slots = self._shaped_slots().select(*SLOT_KEY, "msg_ts", *CONTEXT, "whole_length")
        run = running_moments(slots, KEYS["wholes"], ARRIVAL_ORDER,
                              F.col("whole_length"), self.bucket, seed=self.state.wholes)
        return run.select(*SLOT_KEY, variation(F.col("whole_length").cast("double"),
                                               F.col("run_cnt"), F.col("run_mean"),
                                               F.col("run_m2")).alias("score"))

    @cached_property
    def texts(self) -> DataFrame:
        """Non-empty string leaves with their visits, dealt into parts of a path's visits."""
        leaves = self.node_visits().where((F.col("kind") == "string") & (F.length("str_value") > 0))
        part = F.floor(F.col("visits") / PART_VISITS).cast("bigint")
        return written(leaves.select(*SLOT_KEY, *CONTEXT, "agg_path", part.alias("part"),
                                     F.col("visits").cast("bigint").alias("visits"),
                                     F.col("str_value").alias("text")), "texts")

    def gram_totals(self, keys: list[str]) -> DataFrame:
        """How many texts hold each gram, per ``keys``, n and gram."""
        return gram_totals(self.texts.select(*keys, F.array("text").alias("texts")))

    # Least running count of each text's grams over its visits, least per slot.
    @cached_property
    def rarest_grams(self) -> DataFrame:
        keys = [*KEYS["visits"], "part"]
        totals = self.gram_totals(keys)
        if self.state.grams is not None:
            totals = totals.unionByName(self.state.grams.select(
                *KEYS["visits"], F.lit(-1).cast("bigint").alias("part"), "n", "gram", "cnt"))
        earlier = Window.partitionBy(*KEYS["grams"]).orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)
        before = totals.withColumn("cnt", F.sum("cnt").over(earlier)).where("cnt > 0").select(
            *keys, F.lit(0).cast("bigint").alias("visits"), "n", F.col("gram").alias("text"), "cnt")
        rows = self.texts.unionByName(before, allowMissingColumns=True).repartition(
            *keys).sortWithinPartitions(*keys, "visits")
        ids = self.texts.select(*SLOT_KEY)
        fields = list(to_arrow_schema(ids.schema))
        scored = rows.mapInArrow(
            lambda batches: gram_counting.running_rarest(batches, keys, fields, GRAM_SIZES),
            ", ".join([_ddl(ids), *(f"f{n} double" for n in GRAM_SIZES)]))
        return written(scored.groupBy(*SLOT_KEY).agg(
            *[F.min(f"f{n}").alias(f"f{n}") for n in GRAM_SIZES]), "rarest-grams")

    # Rarest gram: running gram count over the leaf's visits.
    def min_ngram_frequency(self) -> DataFrame:
        per_n = F.array(*[F.struct(F.lit(n).cast("int").alias("n"), F.least(
            F.lit(1.0), F.coalesce(f"f{n}", F.lit(1.0))).alias("score")) for n in GRAM_SIZES])
        slots = self.slots.select(*SLOT_KEY, "msg_ts", *CONTEXT, "online_shape")
        return slots.join(self.rarest_grams, SLOT_KEY, "left").select(*slots.columns, F.inline(per_n))

    # Rarest-gram frequency capped at the mean of earlier ones.
    def smoothed_frequency(self, unsmoothed: DataFrame | None = None) -> DataFrame:
        rows = (unsmoothed if unsmoothed is not None else self.min_ngram_frequency()) \
            .where(F.col("online_shape").isin("string", "composite"))
        run = running_sums(rows, KEYS["freqs"], ARRIVAL_ORDER,
                           {"fsum": F.col("score"), "fcnt": F.lit(1)}, self.bucket,
                           inclusive=False, seed=self.state.freqs)
        mean = F.try_divide(F.col("fsum"), F.col("fcnt").cast("double"))
        return run.withColumn("smoothed", F.when(F.col("fcnt") > 0,
                                                 F.least(F.col("score"), mean))
                              .otherwise(F.col("score")))

    def _per_slot(self, per_slot: DataFrame, score: Column, default: float) -> DataFrame:
        return (self.slots.select(*SLOT_KEY).join(per_slot, SLOT_KEY, "left")
                .select(*SLOT_KEY, F.coalesce(score, F.lit(default)).alias("score")))

    def next_state(self) -> OnlineState:
        """Totals after this batch: the seed plus this batch, per statistic."""
        from tracelens.operators.merge import merge_moments
        s = self.state

        def add(old, new, keys, cols):
            if old is None:
                return new
            return (old.select(*keys, *cols).unionByName(new.select(*keys, *cols))
                    .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols]))

        def pool(old, new, keys):
            return new if old is None else merge_moments(old, new, keys)

        one = {"cnt": F.lit(1)}
        leaves = leaves_of(self.nodes)
        nums = self.nodes.where(F.col("kind") == "number")
        strs = self.nodes.where(F.col("kind") == "string")
        unsmoothed = self.min_ngram_frequency().where(
            F.col("online_shape").isin("string", "composite"))
        return OnlineState(
            calls=add(s.calls, bucket_totals(self.invocations, KEYS["calls"], one),
                      KEYS["calls"], ["cnt"]),
            visits=add(s.visits, bucket_totals(self.nodes, KEYS["visits"], one),
                       KEYS["visits"], ["cnt"]),
            paths=add(s.paths, bucket_totals(leaves, KEYS["paths"], one), KEYS["paths"], ["cnt"]),
            numbers=pool(s.numbers, key_moments(nums, KEYS["numbers"], F.col("num_value")),
                         KEYS["numbers"]),
            lengths=pool(s.lengths, key_moments(strs, KEYS["lengths"], F.length("str_value")),
                         KEYS["lengths"]),
            wholes=pool(s.wholes, key_moments(self._shaped_slots(), KEYS["wholes"],
                                              F.col("whole_length")), KEYS["wholes"]),
            grams=add(s.grams, self.gram_totals(KEYS["visits"]),
                      KEYS["grams"], ["cnt"]),
            freqs=add(s.freqs, bucket_totals(unsmoothed, KEYS["freqs"],
                                             {"fsum": F.col("score"), "fcnt": F.lit(1)}),
                      KEYS["freqs"], ["fsum", "fcnt"]),
        )


STATE_TABLES = [f.name for f in fields(OnlineState)]

# Online features per slot shape: (suffix, score name).
ONLINE_FEATURES = {
    "composite": [("length_variation", "whole"), ("path_min_f", "path"),
                  ("min_if1", "if1"), ("min_if3", "if3"),
                  ("max_string_length_variation", "str"), ("max_number_variation", "num")],
    "string": [("min_if1", "if1"), ("min_if3", "if3"), ("length_variation", "whole")],
    "number": [("number_variation", "num")],
    "none": [],
}


def score_online(run: OnlineRun) -> DataFrame:
    """One feature record per valid invocation (plus ``call_no``).

    Every statistic is written before the next one starts, so that disk holds the
    shuffle files of one at a time.
    """
    slots = run.slots.select(*SLOT_KEY, "online_shape")

    def scores(df, name):
        return written(df.select(*SLOT_KEY, F.col("score").alias(name)), name)

    smooth = run.smoothed_frequency()
    per_n = written(smooth.groupBy(*SLOT_KEY).agg(*[
        F.max(F.when(F.col("n") == n, F.col("smoothed"))).alias(f"if{n}") for n in GRAM_SIZES]), "smoothed")
    table = (slots
             .join(scores(run.whole_length_variation(), "whole"), SLOT_KEY, "left")
             .join(scores(run.path_min_frequency(), "path"), SLOT_KEY, "left")
             .join(scores(run.string_length_variation(), "str"), SLOT_KEY, "left")
             .join(scores(run.number_variation(), "num"), SLOT_KEY, "left")
             .join(per_n, SLOT_KEY, "left"))
    entries = F.array().cast("array<struct<name:string,value:double>>")
    for shape, feats in ONLINE_FEATURES.items():
        if feats:
            arr = F.array(*[F.struct(F.concat(F.col("slot"), F.lit("_" + suffix)).alias("name"),
                                     F.col(col).cast("double").alias("value"))
                            for suffix, col in feats])
            entries = F.when(F.col("online_shape") == shape, arr).otherwise(entries)
    per_inv = table.select(*MESSAGE_ID, entries.alias("e")).groupBy(*MESSAGE_ID).agg(
        F.flatten(F.collect_list("e")).alias("entries"))
    exception = F.array(F.struct(F.lit("exception").alias("name"),
                                 F.when(F.col("exception"), 1.0).otherwise(0.0).alias("value")))
    calls = written(run.call_counts().select(*MESSAGE_ID, "call_no"), "calls")
    return (run.invocations.select(*MESSAGE_ID, "msg_ts", *ENVELOPE_COLUMNS)
            .join(per_inv, MESSAGE_ID, "left").join(calls, MESSAGE_ID, "left")
            .withColumn("features", F.map_from_entries(F.array_sort(F.concat(
                F.coalesce("entries", F.array().cast(
                    "array<struct<name:string,value:double>>")), exception))))
            .drop("entries"))
