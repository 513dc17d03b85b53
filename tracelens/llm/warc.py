"""Write web captures as WARC archives and assemble their records again."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import new_work_dir

END = "\r\n\r\n"
RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, "
          "target string, payload_digest string, payload_bytes long, payload binary")


def _record(kind: str, row_id, block, *headers):
    """A record without its closing blank lines, which the writer puts between rows."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: "), row_id]
    for name, value in headers:
        lines.append(F.when(value.isNotNull(), F.concat(F.lit(f"\r\n{name}: "), value)).otherwise(""))
    return F.concat(*lines, F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"),
                    F.lit(END), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Three records per page: request, response or revisit, and metadata.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the largest
    page_id is stored; the others become revisits of it. Null html is an empty
    payload; line breaks in urls are percent-encoded. Repeated rows are captures
    of their own.
    """
    html = F.coalesce("html", F.lit(""))
    base = pages.select("page_id", "url", html.alias("html")).withColumns({
        "row": F.monotonically_increasing_id(), "digest": F.sha1(F.col("html").cast("binary")),
        "bytes": F.octet_length("html").cast("long")})
    stored = (base.where(F.col("bytes") >= least_bytes).groupBy(F.col("digest").alias("of_digest"))
              .agg(F.max(F.struct("page_id", "row")).alias("first"), F.count("*").alias("n"))
              .where("n > 1"))

    def name(kind, page, row):
        return F.concat(F.lit(f"<urn:capture:{kind}:"), F.coalesce(page.cast("string"), F.lit("")),
                        F.lit(":"), row.cast("string"), F.lit(">"))

    own = name("response", F.col("page_id"), F.col("row"))
    target = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(END))
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    again = F.col("first").isNotNull() & (F.col("first.row") != F.col("row"))
    records = F.array(
        _record("request", name("request", F.col("page_id"), F.col("row")),
                F.concat(F.lit("GET "), F.coalesce(target, F.lit("")), F.lit(" HTTP/1.1" + END)),
                ("WARC-Target-URI", target), ("WARC-Concurrent-To", own)),
        F.when(again, _record("revisit", own, http, ("WARC-Target-URI", target),
                              ("WARC-Payload-Digest", digest),
                              ("WARC-Refers-To", name("response", F.col("first.page_id"), F.col("first.row")))))
        .otherwise(_record("response", own, F.concat(http, F.col("html")), ("WARC-Target-URI", target),
                           ("WARC-Payload-Digest", digest))),
        _record("metadata", name("metadata", F.col("page_id"), F.col("row")), F.lit("via: crawl"),
                ("WARC-Target-URI", target), ("WARC-Concurrent-To", own)))
    (base.join(stored, (F.col("digest") == F.col("of_digest")) & (F.col("bytes") >= least_bytes), "left")
     .select(F.explode(records).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def _parsed(head: bytes, block: bytes) -> dict:
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
    text = {key.decode().lower(): value.decode("utf-8", "replace") for key, value in fields.items()}
    kind = text["warc-type"]
    http, _, payload = block.partition(END.encode())
    length = next((int(line[15:]) for line in http.split(b"\r\n")
                   if line.lower().startswith(b"content-length:")), None)
    digest = text.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "response":
        own = sha1(payload).hexdigest()
        if length not in (None, len(payload)) or digest not in (None, own):
            raise ValueError(f"the payload of {text['warc-record-id']} is damaged")
        length, digest = len(payload), own
    return {"record_type": kind, "record_id": text["warc-record-id"],
            "concurrent_to": text.get("warc-concurrent-to"), "refers_to": text.get("warc-refers-to"),
            "target": text.get("warc-target-uri"), "payload_digest": digest,
            "payload_bytes": length, "payload": payload if kind == "response" else None}


def split_records(pieces: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Head and block of every record, from an archive's pieces between blank lines.

    Content-Length alone says where a block ends. What its last piece holds beyond
    that is carried into the next record, where only line breaks may come first.
    """
    end, head, block, have, need, rest = END.encode(), None, [], 0, 0, b""
    for piece in pieces:
        if head is None:
            piece = (rest + piece).lstrip(b"\r\n")
            rest = b""
            if piece:
                if not piece.startswith(b"WARC/"):
                    raise ValueError("an archive holds text between its records")
                head, block, have = piece, [], 0
                need = int(piece.lower().rpartition(b"\r\ncontent-length:")[2].split(b"\r\n")[0])
            continue
        block += piece, end
        have += len(piece) + len(end)
        if have >= need:
            whole = b"".join(block)
            yield head, whole[:need]
            head, rest = None, whole[need:]
    if head is not None:
        raise ValueError("an archive ends inside a record")
    if rest.strip(b"\r\n"):
        raise ValueError("an archive holds text between its records")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``.

    Payloads may hold blank lines and end in any line breaks. Their length and
    digest are those of the bytes read; if a record states others, reading fails.
    A revisit has no payload, so it keeps what it states.
    """
    pieces = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.binary() if t == "binary" else pa.string())
                        for n, t in (field.split() for field in RECORD.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for head, block in split_records(piece.as_py() for batch in batches for piece in batch.column(0)):
            rows.append(_parsed(head, block))
            held += len(block)
            if held > 16_000_000 or len(rows) >= 5000:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return pieces.mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, request and metadata.

    Requests and metadata find their capture through the concurrent-to id; a
    capture without one of them has null there.
    """
    main = records.where(F.col("record_type").isin("response", "revisit"))
    out = main.select("record_id", F.struct(*records.columns).alias("response"))
    for kind in ("request", "metadata"):
        side = records.where(F.col("record_type") == kind).select(
            F.col("concurrent_to").alias("record_id"), F.struct("record_id", "target").alias(kind))
        out = out.join(side, "record_id", "left")
    return out


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each capture."""
    path = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    # Only the described fields are assembled, so payloads aren't shuffled.
    captures = assemble_captures(read_records(spark, path).drop("payload"))

    def page(name):
        return F.expr(f"try_cast(split_part({name}, ':', 4) as bigint)")

    return captures.select(
        page("record_id").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        page("response.refers_to").alias("refers_to"), "request", "metadata")
