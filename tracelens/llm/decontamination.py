"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.texts import map_batches

# Digits, ASCII letters in lower case and all bytes of non-ASCII characters; the rest is blank.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(WORD_BYTES).split()


class PatternTable:
    """Shift table and suffix buckets for word patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple, set[str]], block: int = 3):
        self.length, self.patterns = length, patterns
        self.block = min(block, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, list[tuple]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, length + 1):
                key = pattern[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.farthest), length - end)
            self.buckets[pattern[-self.block:]].append(pattern)

    def search(self, found: list[bytes]):
        """Start and pattern of every occurrence."""
        shift, block, farthest, end = self.shift, self.block, self.farthest, self.length
        while end <= len(found):
            key = tuple(found[end - block:end])
            step = shift.get(key, farthest)
            if not step:
                window = tuple(found[end - self.length:end])
                for pattern in self.buckets[key]:
                    if pattern == window:
                        yield end - self.length, pattern
                step = 1
            end += step


def pattern_tables(items: list[tuple[str | None, str | None]], window: int) -> list[PatternTable]:
    by_length: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        found = plain_words(text)
        length = min(window, len(found))
        for start in range(len(found) - length + 1 if length else 0):
            by_length[length][tuple(found[start:start + length])].add(item_id)
    return [PatternTable(length, patterns) for length, patterns in sorted(by_length.items())]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                   max_chars: int = 50_000_000) -> DataFrame:
    """Adds n_words, n_hit and item_ids (sorted strings) to the columns of ``docs``.

    A pattern is ``window`` consecutive words of an item, or all of a shorter
    item. The pattern tables go to every task, so the benchmark may hold at most
    ``max_chars`` characters; a larger one raises an error, and can be searched in
    parts. Null and wordless texts have no hits. Items with a null id mark words
    but are not listed.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > max_chars:
        raise ValueError(f"benchmark has {chars} characters, over {max_chars}: search it in parts")
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct().collect()
    shared = docs.sparkSession.sparkContext.broadcast(
        pattern_tables([tuple(row) for row in items], window))

    def search(batch: dict) -> dict:
        out = {**batch, "n_words": [], "n_hit": [], "item_ids": []}
        for text in batch["text"]:
            found = plain_words(text)
            hit, ids = np.zeros(len(found), bool), set()
            for table in shared.value:
                for start, pattern in table.search(found):
                    hit[start:start + table.length] = True
                    ids |= table.patterns[pattern]
            out["n_words"].append(len(found))
            out["n_hit"].append(int(hit.sum()))
            out["item_ids"].append(sorted(ids - {None}))
        return out

    names = [name for name in docs.columns if name not in ("n_words", "n_hit", "item_ids")]
    kept = docs.select(*names)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return map_batches(kept, search, f"{fields}, n_words long, n_hit long, item_ids array<string>")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
