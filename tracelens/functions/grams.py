"""Counting the grams of texts, run inside Spark tasks over Arrow batches.

A gram row would carry its text's keys, so that a table of them is many times the
texts. Here each task keeps counts in memory and sends on only totals or scores.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

MOST_COUNTS = 500_000


def grams(text: str, n: int) -> set[str]:
    """Distinct grams: from every start, the next ``n`` code points or what is left of them."""
    return set(text) if n == 1 else {text[i:i + n] for i in range(len(text))}


def gram_totals(batches, key_fields, sizes):
    """``mapInArrow`` body: lists of texts with their keys in, partial counts per (keys, n, gram) out.

    A list counts each gram of its texts once.
    """
    schema = pa.schema([*key_fields, ("n", pa.int32()), ("gram", pa.string()), ("cnt", pa.int64())])

    def rows(counts):
        for (key, n), found in counts.items():
            if found:
                columns = [pa.array([v] * len(found), f.type) for v, f in zip((*key, n), schema)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                    schema=schema)

    counts, held = {}, 0
    for batch in batches:
        keys = zip(*(batch.column(f.name).to_pylist() for f in schema if f.name in batch.schema.names))
        for key, texts in zip(keys, batch.column("texts").to_pylist()):
            for n in sizes:
                own = counts.get((key, n))
                if own is None:
                    own = counts[key, n] = Counter()
                held -= len(own)
                own.update(grams(texts[0], n) if len(texts) == 1 else set().union(*(grams(t, n) for t in texts)))
                held += len(own)
            if held > MOST_COUNTS:
                yield from rows(counts)
                counts, held = {}, 0
    yield from rows(counts)


def running_rarest(batches, key_names, id_fields, sizes):
    """``mapInArrow`` body: the least running count of each text's grams over its visits.

    Rows come sorted by the keys and ``visits``. Those without visits hold a gram's
    count before the texts of their keys; ``f<n>`` of a text includes the text itself.
    """
    schema = pa.schema([*id_fields, *((f"f{n}", pa.float64()) for n in sizes)])
    current, counts = None, {}
    for batch in batches:
        keys = zip(*(batch.column(name).to_pylist() for name in key_names))
        at, scores = [], {n: [] for n in sizes}
        for i, (key, visits, n, text, before) in enumerate(zip(
                keys, *(batch.column(c).to_pylist() for c in ("visits", "n", "text", "cnt")))):
            if key != current:
                current, counts = key, {n: {} for n in sizes}
            if n is not None:
                counts[n][text] = before
                continue
            at.append(i)
            for n, known in counts.items():
                least = None
                for gram in grams(text, n):
                    known[gram] = count = known.get(gram, 0) + 1
                    if least is None or count < least:
                        least = count
                scores[n].append(least / visits)
        kept = batch.take(pa.array(at, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*(kept.column(f.name).cast(f.type) for f in schema if f.name in batch.schema.names),
             *(pa.array(scores[n], pa.float64()) for n in sizes)], schema=schema)


def _rarest(text, n, known, limit):
    """The least count below ``limit`` of the text's grams, and the first gram with it."""
    least, rarest = limit, None
    for start in range(len(text)):
        count = known.get(text[start:start + n], 0)
        if count < least:
            least, rarest = count, text[start:start + n]
            if not count:
                break
    return least, rarest


def stored_rarest(batches, key_names, id_fields, sizes):
    """``mapInArrow`` body: per text and size, its gram with the least stored count.

    Rows come sorted by the keys, stored grams (with ``n``) before texts. Unknown grams
    count 0; of equally rare ones the first in the text is named. Texts without a gram
    below ``ctx_cnt`` give no row.
    """
    schema = pa.schema([*id_fields, ("n", pa.int32()), ("gram", pa.string()), ("gc", pa.int64())])
    current, stored = None, {}
    for batch in batches:
        keys = zip(*(batch.column(name).to_pylist() for name in key_names))
        at, found = [], []
        for i, (key, n, text, cnt, limit) in enumerate(zip(
                keys, *(batch.column(c).to_pylist() for c in ("n", "text", "cnt", "ctx_cnt")))):
            if key != current:
                current, stored = key, {n: {} for n in sizes}
            if n is not None:
                if n in stored:
                    stored[n][text] = min(cnt or 0, stored[n].get(text, cnt or 0))
                continue
            for n, known in stored.items():
                least, rarest = _rarest(text, n, known, limit)
                if rarest is not None:
                    at.append(i)
                    found.append((n, rarest, least))
        kept = batch.take(pa.array(at, pa.int64()))
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [*(kept.column(f.name).cast(f.type) for f in id_fields),
             *(pa.array(values, f.type) for values, f in zip(columns, list(schema)[len(id_fields):]))],
            schema=schema)


def replayed_rarest(batches, key_names, invocation, id_fields, sizes):
    """``mapInArrow`` body: like ``stored_rarest``, with counts that grow by every batch of texts.

    Rows come sorted by the keys, stored grams first, then texts by ``at``, their
    batch, and by the columns ``invocation``. An invocation counts each gram once, from
    the next batch on. Texts without ``ctx_cnt`` are counted but give no row.
    """
    schema = pa.schema([*id_fields, ("n", pa.int32()), ("gram", pa.string()), ("gc", pa.int64())])
    current, batch_at, owner = None, None, None
    stored, fresh, own = {}, {}, {}
    for batch in batches:
        keys = zip(*(batch.column(name).to_pylist() for name in key_names))
        owners = zip(*(batch.column(name).to_pylist() for name in invocation))
        rows, found = [], []
        for i, (key, who, n, text, cnt, limit, at) in enumerate(zip(
                keys, owners, *(batch.column(c).to_pylist() for c in ("n", "text", "cnt", "ctx_cnt", "at")))):
            if key != current:
                current, batch_at, owner = key, None, None
                stored, fresh, own = ({n: kind() for n in sizes} for kind in (Counter, Counter, set))
            if n is not None:
                if n in stored:
                    stored[n][text] += cnt or 0
                continue
            if who != owner or at != batch_at:
                for n in sizes:
                    fresh[n].update(own[n])
                    own[n] = set()
                owner = who
            if at != batch_at:
                for n in sizes:
                    stored[n].update(fresh[n])
                    fresh[n] = Counter()
                batch_at = at
            for n in sizes:
                own[n] |= grams(text, n)
                least, rarest = (None, None) if limit is None else _rarest(text, n, stored[n], limit)
                if rarest is not None:
                    rows.append(i)
                    found.append((n, rarest, least))
        kept = batch.take(pa.array(rows, pa.int64()))
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [*(kept.column(f.name).cast(f.type) for f in id_fields),
             *(pa.array(values, f.type) for values, f in zip(columns, list(schema)[len(id_fields):]))],
            schema=schema)
