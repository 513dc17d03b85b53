"""The versioned behaviour model: six tables plus a version log.

Two layouts are read:

* a *flat* layout: ``model_versions.parquet`` and one ``model_<table>.parquet``
  per table, each row tagged with its ``version`` (what an earlier profiling
  job left behind);
* the *store* layout this library writes: every version attempt goes to its own
  folder ``model_<table>/version=<v>/attempt=<id>``, and a version becomes
  visible only when a ``committed`` row naming that attempt is appended to the
  version log, after all six tables are written.  Unfinished attempts are never
  read, so a stop mid-write leaves nothing to clean up, and a retried write
  never mixes rows with an earlier attempt.

Only the latest committed version is ever read; its number is looked up once
from the (fixed-size) version log so that the table scans filter on a literal
and Parquet skips every other version's row groups.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators.profile import BatchModel
from tracelens.sources.messages import table_path

MODEL_TABLES = ("contexts", "paths", "agg_paths", "ngrams", "moments", "min_freq_sums")

TABLE_DDL = {
    "contexts": "swid string, call_stack_id string, cnt bigint",
    "paths": "swid string, call_stack_id string, slot string, path string, cnt bigint",
    "agg_paths": "swid string, call_stack_id string, slot string, agg_path string, cnt bigint",
    "ngrams": ("swid string, call_stack_id string, slot string, agg_path string, n int, "
               "gram string, cnt bigint"),
    "moments": ("swid string, call_stack_id string, slot string, agg_path string, "
                "measure string, cnt bigint, mean double, m2 double"),
    "min_freq_sums": "swid string, call_stack_id string, slot string, n int, total double",
}

VERSIONS_DDL = ("version bigint, status string, started_at timestamp, committed_at timestamp, "
                "data_until timestamp, attempt string, batch_id bigint")

LONG_DDL = ("model string, swid string, call_stack_id string, slot string, path string, "
            "n int, gram string, measure string, cnt bigint, mean double, m2 double, "
            "total double")
LONG_COLUMNS = [f.split()[0] for f in LONG_DDL.split(", ")]


def _typed(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(name).cast(typ).alias(name)
                       for name, typ in (f.split() for f in TABLE_DDL[table].split(", "))])


def empty_model(spark: SparkSession) -> BatchModel:
    return BatchModel(**{t: spark.createDataFrame([], TABLE_DDL[t]) for t in MODEL_TABLES})


@dataclass
class LoadedModel:
    version: int | None
    model: BatchModel


class FlatModelSource:
    """Model tables in the flat layout (one Parquet dataset per table)."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def versions(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(table_path(self.data_dir, "model_versions"))

    def table(self, spark: SparkSession, table: str) -> DataFrame:
        """All rows of one model table, every version, with ``version``."""
        return spark.read.parquet(table_path(self.data_dir, f"model_{table}"))

    def committed_versions(self, spark: SparkSession) -> list[int]:
        rows = (self.versions(spark).where(F.col("status") == "committed")
                .select("version").distinct().orderBy(F.col("version").desc()).collect())
        return [int(r.version) for r in rows]

    def at_version(self, spark: SparkSession, table: str, version: int) -> DataFrame:
        return _typed(self.table(spark, table).where(F.col("version") == F.lit(version)), table)

    def load(self, spark: SparkSession, version: int | None = None) -> LoadedModel:
        if version is None:
            committed = self.committed_versions(spark)
            version = committed[0] if committed else None
        if version is None:
            return LoadedModel(None, empty_model(spark))
        return LoadedModel(version, BatchModel(
            **{t: self.at_version(spark, t, version) for t in MODEL_TABLES}))


class ModelStore:
    """The store layout: attempt folders per version and an append-only log.

    ``seed`` is where the model starts when the store holds no committed
    version yet (for example the flat tables of an earlier job).
    """

    def __init__(self, root: str, seed: FlatModelSource | None = None):
        self.root = root
        self.seed = seed

    def _log_path(self) -> str:
        return os.path.join(self.root, "model_versions")

    def _table_path(self, table: str, version: int, attempt: str) -> str:
        return os.path.join(self.root, f"model_{table}", f"version={version}",
                            f"attempt={attempt}")

    def log(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(VERSIONS_DDL).parquet(self._log_path())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], VERSIONS_DDL)

    def committed(self, spark: SparkSession, before_batch: int | None = None) -> list:
        """Committed (version, attempt, batch_id) rows, newest first."""
        log = self.log(spark).where(F.col("status") == "committed")
        if before_batch is not None:
            log = log.where(F.col("batch_id").isNull() | (F.col("batch_id") < before_batch))
        return log.select("version", "attempt", "batch_id").orderBy(
            F.col("version").desc()).collect()

    def committed_batch(self, spark: SparkSession, batch_id: int):
        rows = (self.log(spark).where((F.col("status") == "committed") &
                                      (F.col("batch_id") == batch_id))
                .select("version").collect())
        return int(rows[0].version) if rows else None

    def load(self, spark: SparkSession, before_batch: int | None = None) -> LoadedModel:
        rows = self.committed(spark, before_batch)
        if rows:
            version, attempt = int(rows[0].version), rows[0].attempt
            return LoadedModel(version, BatchModel(**{
                t: _typed(spark.read.schema(TABLE_DDL[t]).parquet(
                    self._table_path(t, version, attempt)), t)
                for t in MODEL_TABLES}))
        if self.seed is not None:
            return self.seed.load(spark)
        return LoadedModel(None, empty_model(spark))

    def _append_log(self, spark: SparkSession, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, VERSIONS_DDL).coalesce(1).write.mode("append").parquet(
            self._log_path())

    def save(self, spark: SparkSession, model: BatchModel, version: int,
             data_until: datetime | None = None, batch_id: int | None = None) -> str:
        """Write all six tables as ``version``, then commit it (last)."""
        attempt = uuid.uuid4().hex
        started = datetime.now(timezone.utc).replace(tzinfo=None)
        self._append_log(spark, [(version, "started", started, None, data_until, attempt,
                                  batch_id)])
        for table in MODEL_TABLES:
            _typed(getattr(model, table), table).write.mode("errorifexists").parquet(
                self._table_path(table, version, attempt))
        committed = datetime.now(timezone.utc).replace(tzinfo=None)
        self._append_log(spark, [(version, "committed", started, committed, data_until,
                                  attempt, batch_id)])
        return attempt


def to_long(model: BatchModel) -> DataFrame:
    """The six tables as one long frame (``model`` names the table)."""
    parts = []
    for table in MODEL_TABLES:
        df = getattr(model, table)
        cols = {c: F.col(c) for c in df.columns}
        if "agg_path" in cols:
            cols["path"] = cols.pop("agg_path")
        row = [F.lit(table).alias("model")]
        for name, typ in (f.split() for f in LONG_DDL.split(", ")[1:]):
            row.append((cols[name] if name in cols else F.lit(None)).cast(typ).alias(name))
        parts.append(df.select(*row))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
