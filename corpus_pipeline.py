"""Turn raw documents into a mixed training corpus, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.decontamination import find_benchmark
from tracelens.llm.jaccard_join import link_documents
from tracelens.llm.mixing import mix_sources, taken_texts
from tracelens.llm.quality import judge_quality
from tracelens.llm.substring_dedup import remove_repeated_passages
from tracelens.llm.texts import saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return judge_quality(docs, with_text=True).where("kept").select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least doc_id of every group of near copies."""
    others = link_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.select(*COLUMNS).join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 50 words that an earlier document holds; emptied ones go."""
    cut = remove_repeated_passages(docs.select(*COLUMNS), window=50, first=25)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text"))
    return (cut.where("n_removed = 0 or n_removed < n_words").withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_benchmark(docs.select(*COLUMNS), benchmark).where("n_hit = 0").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts of the mix: a row for every whole or cut document, as often as it is taken."""
    return taken_texts(mix_sources(docs.select(*COLUMNS))).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [("quality", keep_quality), ("near_duplicates", keep_one_of_each), ("passages", cut_repeats),
          ("benchmark", drop_benchmark), ("mix", mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
