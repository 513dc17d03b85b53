"""Fingerprint texts by locally consistent parsing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tracelens.llm.texts import MULTIPLIER, mixed

SLOTS = 64
#: Each slot orders names in its own way, by an offset and an odd factor.
ORDERS = np.random.default_rng(1).integers(0, 1 << 31, (SLOTS, 2)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
GROUP = 200_000
#: Powers of the multiplier and of its inverse; longer tables are made when needed.
POWERS = {}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(POWERS.get("up", ())) < count:
        for name, base in (("up", int(MULTIPLIER)), ("down", pow(int(MULTIPLIER), -1, 1 << 64))):
            factors = np.full(count, base, np.uint64)
            factors[0] = 1
            POWERS[name] = np.multiply.accumulate(factors)
    return POWERS["up"], POWERS["down"]


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Deterministic coin toss: the lowest bit that differs from the symbol before, and its place.

    Neighbours stay different while the number of symbols shrinks to its logarithm.
    """
    one = symbols.dtype.type(1)
    differ = np.empty_like(symbols)
    np.bitwise_xor(symbols[1:], symbols[:-1], out=differ[1:])
    differ[first] = one
    low = differ & (~differ + one)
    return np.bitwise_count(low - one) * np.uint8(2) + ((symbols & low) != 0)


def phrases(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut sequences into phrases of about two or three symbols and name each by its content.

    ``first`` holds where each sequence starts; the same is returned for the names. A
    phrase starts where the tossed symbol is larger than both neighbours, which depends
    on a few symbols around it only. Runs of one symbol count as one.
    """
    new = np.empty(len(symbols), bool)
    np.not_equal(symbols[1:], symbols[:-1], out=new[1:])
    new[first] = True
    if not new.all():
        at = np.flatnonzero(new)
        length = np.diff(at, append=len(symbols)).astype(np.uint64)
        first = np.searchsorted(at, first)
        symbols = symbols[at].astype(np.uint64)
        symbols = np.where(length > 1, mixed(symbols + length * MULTIPLIER), symbols)
    tossed = _toss(symbols, first)
    for _ in range(3):  # 64 bits shrink to 128 values, then 14, 8 and 6
        tossed = _toss(tossed, first)
    starts = np.zeros(len(symbols), bool)
    starts[1:-1] = (tossed[1:-1] > tossed[:-2]) & (tossed[1:-1] > tossed[2:])
    starts[first[1:] - 1] = False
    starts[first] = True
    at = np.flatnonzero(starts)
    up, down = _powers(len(symbols))
    return mixed(np.add.reduceat(symbols * up[:len(symbols)], at) * down[at]), np.searchsorted(at, first)


def _least_names(texts: list[str]) -> np.ndarray:
    """For each text and slot, the first of all its phrase names in the slot's order."""
    size = np.array([len(text) for text in texts])
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    names, first = phrases(symbols, np.cumsum(size) - size)
    least = np.full((SLOTS, len(texts)), np.iinfo(np.uint32).max, np.uint32)
    rows = np.arange(len(texts))
    while len(rows):
        names, first = phrases(names, first)
        short = (names >> np.uint64(32)).astype(np.uint32)
        ordered = (short ^ ORDERS[:, :1]) * ORDERS[:, 1:]
        least[:, rows] = np.minimum(least[:, rows], np.minimum.reduceat(ordered, first, axis=1))
        # Texts that are one phrase are done.
        size = np.diff(first, append=len(names))
        names, rows, size = names[np.repeat(size > 1, size)], rows[size > 1], size[size > 1]
        first = np.cumsum(size) - size
    return least.T


def fingerprints(texts: list[str | None]) -> list[str]:
    """A fingerprint of 256 hex digits for each text; null is empty."""
    out = ["f" * 4 * SLOTS] * len(texts)
    group, size = [], 0
    for i, text in enumerate(texts):
        if text:
            group.append(i)
            size += len(text)
        if group and (size >= GROUP or i + 1 == len(texts)):
            for k, least in zip(group, (_least_names([texts[k] for k in group]) & 0xFFFF).astype(">u2")):
                out[k] = least.tobytes().hex()
            group, size = [], 0
    return out


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of a text column, by its content at any offset.

    Code points are grouped into phrases, these into phrases of phrases, and so on up
    to the whole text, always by the symbols nearby. Texts that share a passage
    therefore share the names within it, wherever it stands. The fingerprint samples
    all names from the second level up: 64 times the least one in another order, each
    kept as four hex digits. Equal texts have equal fingerprints; null counts as empty,
    and empty texts are only like each other. Memory grows with the longest text, by
    about 100 bytes a code point.
    """
    return pd.Series(fingerprints([t if isinstance(t, str) else None for t in texts]), dtype=object)


def likeness(left: Column, right: Column) -> Column:
    """Share (0 to 1) of phrase names that the texts of two fingerprints have in common, estimated."""
    slots = [F.regexp_extract_all(side, F.lit("...."), F.lit(0)) for side in (left, right)]
    same = F.filter(F.zip_with(*slots, lambda a, b: a == b), lambda equal: equal)
    return F.size(same) / F.lit(float(SLOTS))
