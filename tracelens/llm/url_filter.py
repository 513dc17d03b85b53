"""Judge URLs by exact list membership in Bloom filter cascades, without joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import shared_dir

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))
BLOCKED_HOSTS = ("cheap-pills.example.com/", "spam-farm.example.org/")
MAX_WORDS = 1 << 20


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    rest = F.when(url.contains("://"), F.substring_index(
        F.regexp_replace(url, r"(?s)^.*?://", ""), "#", 1)).otherwise(F.lit(""))
    rest = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    host = F.substring_index(rest, "/", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.substring(rest, F.length(host) + 1, F.length(rest))


def url_keys(host: Column, path: Column, most_labels: int, most_steps: int) -> Column:
    """Host suffixes joined with path prefixes that end in ``/``, longest first.

    Keys have at most ``most_labels`` host labels and ``most_steps`` slashes, so a
    url of any length gives a bounded number of them.
    """
    last = F.substring_index(host, ".", -most_labels)
    labels, steps = F.split(last, r"\."), F.split(F.substring_index(path, "/", most_steps + 1), "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(steps) > 1, F.transform(
        F.sequence(F.lit(1), F.size(steps) - 1),
        lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/"))))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(
        F.coalesce(paths, F.array().cast("array<string>")), lambda p: F.concat(h, p))))
    return F.reverse(F.array_sort(F.transform(keys, lambda k: F.struct(
        F.length(k).alias("size"), k.alias("key"))))).getField("key")


class BloomLevel:
    """One Bloom filter, held as a literal array of 64-bit words."""

    def __init__(self, keys: DataFrame, count: int, level: int, bits_per_key: int, hashes: int):
        self.level, self.hashes = level, hashes
        self.size = max(16, -(-count * bits_per_key // 64))
        if self.size > MAX_WORDS:
            raise ValueError(f"{count} keys need more than {MAX_WORDS} filter words: split the list")
        bits = keys.select(F.explode(self.positions(F.col("key"))).alias("bit"))
        filled = dict(bits.groupBy(F.expr("bit div 64").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))"))).collect())
        text = ",".join(str(filled.get(i, 0)) for i in range(self.size))
        self.words = F.split(F.lit(text), ",").cast("array<bigint>")

    def positions(self, key: Column) -> Column:
        return F.array(*[F.pmod(F.xxhash64(key, F.lit(self.level * 100 + i)), F.lit(self.size * 64))
                         for i in range(self.hashes)])

    def holds(self, key: Column) -> Column:
        return F.forall(self.positions(key), lambda bit: F.getbit(
            F.get(self.words, F.floor(bit / 64).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1)


class BloomCascade:
    """Exact membership in ``listed`` for every key of ``universe``.

    Level 1 encodes the listed keys, level 2 the other keys of the universe that
    level 1 lets through, level 3 the listed keys that level 2 lets through, and
    so on until a level lets nothing wrong through. Both inputs have one string
    column ``key``; nulls and repeats are ignored. An empty list holds nothing.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, bits_per_key: int = 24, hashes: int = 7):
        self.levels: list[BloomLevel] = []
        inside = listed.where("key is not null").distinct()
        outside = universe.where("key is not null")
        count, fresh = inside.count(), True
        while count:
            level = BloomLevel(inside, count, len(self.levels), bits_per_key, hashes)
            self.levels.append(level)
            passed = outside.where(level.holds(F.col("key"))).distinct()
            if fresh:
                passed, fresh = passed.join(listed, "key", "left_anti"), False
            outside, inside = inside, passed.checkpoint()
            count = inside.count()

    def holds(self, key: Column) -> Column:
        """The first level that rejects a key decides: even levels mean outside."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.holds(key), answer).otherwise(F.lit(level.level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules=RULES, blocked=BLOCKED_HOSTS) -> DataFrame:
    """Adds host, path, rule and verdict to every row by its ``url``.

    The longest rule that fits the host or a parent domain and the start of the
    path decides. Without a rule, a url under a ``blocked`` key is blocked and any
    other is allowed. Rules end in ``/``. A null url has no host and is allowed.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    host, path = url_parts(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path})
    # A longer key than every listed one can't match.
    every = [key for key, _ in rules] + list(blocked)
    keys_of_url = url_keys(F.col("host"), F.col("path"),
                           max((key.split("/")[0].count(".") + 1 for key in every), default=1),
                           max((key.count("/") for key in every), default=1))
    universe = parsed.select(F.explode(keys_of_url).alias("key"))

    def cascade(keys: list[str]) -> BloomCascade:
        return BloomCascade(spark.createDataFrame([(k,) for k in keys], "key string"), universe)

    allow = cascade([key for key, verdict in rules if verdict == "allow"])
    block = cascade([key for key, verdict in rules if verdict == "block"])
    listed = cascade(list(blocked))
    keys = F.col("_keys")
    return (parsed.withColumn("_keys", keys_of_url)
            .withColumn("rule", F.get(F.filter(keys, lambda k: allow.holds(k) | block.holds(k)), F.lit(0)))
            .withColumn("verdict", F.when(F.col("rule").isNotNull(), F.when(
                block.holds(F.col("rule")), "block").otherwise("allow"))
                .when(F.exists(keys, listed.holds), "block").otherwise("allow"))
            .drop("_keys"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
