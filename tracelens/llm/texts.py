"""Helpers shared by the corpus operators: words, hashes, batches, saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tracelens.session import written

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words between ASCII white space; ``lower`` folds A-Z only."""
    data = (text or "").encode("utf-8")
    return (data.translate(LOWER) if lower else data).split()


def hashed(items: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words from each start."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for step in range(length):
        total = total * MULTIPLIER + hashes[step:step + count]
    return mixed(total)


def map_batches(df: DataFrame, function: Callable[[dict[str, list]], dict], schema: str,
                rows: int = 500) -> DataFrame:
    """Apply ``function`` to column lists of at most ``rows`` rows at a time."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                out = function(batch.slice(start, rows).to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[field.name], field.type) for field in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which ends its lineage."""
    return written(df, name)
