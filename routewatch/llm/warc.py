"""Web archives in WARC form: writing pages, reading records, assembling captures.

Archives are gzip files written by Spark's text writer with an empty line as
row end, which is how WARC separates records.  The reader takes them
apart at the same mark and puts records together again by their declared
length, so payloads may hold the mark themselves and no file is held whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

MARK = "\r\n\r\n"
MIN_REVISIT_BYTES = 100
RECORD = ("record_id string, type string, concurrent_to string, target_uri string, refers_to_uri string, "
          "page_id long, payload_digest string, payload_bytes long, payload binary")


def _line(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks in values are escaped."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _record(kind: str | Column, content_type: str, block: Column, *lines: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(F.lit("WARC/1.1\r\n"), _line("WARC-Type", kind), *lines,
                    F.lit(f"Content-Type: {content_type}\r\nContent-Length: "), F.octet_length(block).cast("string"),
                    F.lit(MARK), block)


def write_pages(pages: DataFrame, path: str) -> None:
    """Write a request, a response and a metadata record for every row of ``page_id, url, html``.

    Of pages with equal payloads of at least 100 bytes, the smallest
    ``page_id`` is stored whole; the others become revisit records that name
    its digest and address.  Rows that repeat that smallest id are all stored
    whole, as are pages without an id.  A null payload counts as empty.
    """
    body = F.coalesce("html", F.lit(""))
    size = F.octet_length(body)
    digest = F.sha2(body.cast("binary"), 256)
    own = F.concat(F.lit("page "), F.xxhash64("page_id", "url").cast("string"))
    keyed = pages.select("page_id", "url", body.alias("html"), digest.alias("digest"),
                         F.when(size >= MIN_REVISIT_BYTES, digest).otherwise(own).alias("same"))
    first = (keyed.where((F.octet_length("html") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull())
             .groupBy("same").agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("same", "first"))
    rows = keyed.join(first, "same", "left").withColumn("capture", F.expr("uuid()"))
    revisit = F.coalesce(F.col("page_id") > F.col("first.page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(MARK))
    name = lambda part: F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(f"{part}>"))
    date = _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    about = [date, _line("WARC-Target-URI", F.col("url"))]
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), "application/http; msgtype=response",
        F.when(revisit, http).otherwise(F.concat(http, "html")), _line("WARC-Record-ID", name("")), *about,
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first.url"))))
    request = _record("request", "application/http; msgtype=request",
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + MARK)),
                      _line("WARC-Record-ID", name("#request")), _line("WARC-Concurrent-To", name("")), *about)
    metadata = _record("metadata", "application/warc-fields", _line("page-id", F.col("page_id").cast("string")),
                       _line("WARC-Record-ID", name("#metadata")), _line("WARC-Concurrent-To", name("")), *about)
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", MARK).option("compression", "gzip").text(path))


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def records(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one archive, given in parts that a mark ended."""
    mark, stream = MARK.encode(), bytearray()
    head, need = None, 0
    for part in parts:
        stream += part + mark
        while True:
            if head is None:
                while stream.startswith(b"\r\n"):  # the file's last mark may have been cut short
                    del stream[:2]
                end = stream.find(mark)
                if end < 0:
                    break
                head = fields(bytes(stream[:end]))
                del stream[:end + len(mark)]
                need = int(head.get("content-length", 0))
            if len(stream) < need + len(mark):
                break
            yield head, bytes(stream[:need])
            del stream[:need + len(mark)]
            head = None
    if head is not None:
        raise ValueError(f"archive ends inside record {head.get('warc-record-id')}")


def _row(head: dict[str, str], block: bytes, payloads: bool) -> tuple:
    kind, page, digest, size, payload = head.get("warc-type"), None, None, None, None
    if kind in ("response", "revisit"):
        http, _, payload = block.partition(MARK.encode())
        digest = head.get("warc-payload-digest", "").rpartition(":")[2] or None
        size = int(fields(http).get("content-length", 0))
        if kind == "response":
            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
    elif kind == "metadata":
        page = fields(block).get("page-id")
    return (head.get("warc-record-id"), kind, head.get("warc-concurrent-to"), head.get("warc-target-uri"),
            head.get("warc-refers-to-target-uri"), int(page) if page else None, digest, size,
            payload if payloads and kind == "response" else None)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of gzip archives, with the payload of responses unless told otherwise.

    Digest and length of a response are those of the payload read; a revisit
    keeps those of the payload it stands for.  An archive that breaks off
    inside a record is an error.
    """
    kinds = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()),
                       ("target_uri", pa.string()), ("refers_to_uri", pa.string()), ("page_id", pa.int64()),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            yield from zip(batch["file"].to_pylist(), batch["value"].to_pylist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for _, archive in groupby(parts(batches), key=lambda x: x[0]):
            for head, block in records(value for _, value in archive):
                rows.append(_row(head, block, payloads))
                held += len(block) if payloads else 500
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)

    text = spark.read.option("lineSep", MARK).text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value")).mapInArrow(run, RECORD)


def captures(found: DataFrame) -> DataFrame:
    """One row per capture with its ``request``, ``response`` and ``metadata`` records nested.

    Records belong together when they name the same record as concurrent or
    are that record.  A missing part is null; of several records of one kind
    the one with the smallest identifier stands.
    """
    whole = F.struct(*found.columns)
    part = lambda *kinds: F.min(F.when(F.col("type").isin(*kinds), whole))
    return (found.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(part("request").alias("request"), part("response", "revisit").alias("response"),
                 part("metadata").alias("metadata")))


def page_payloads(found: DataFrame) -> DataFrame:
    """Per capture: page, payload size and digest, record type, and the page a revisit refers to."""
    rows = found.where(F.col("response").isNotNull()).select(
        F.col("metadata.page_id").alias("page_id"), *(F.col(f"response.{c}").alias(c) for c in ("payload_bytes", "payload_digest")),
        F.col("response.type").alias("record_type"))
    stored = (rows.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= MIN_REVISIT_BYTES))
              .groupBy("payload_digest").agg(F.min("page_id").alias("refers_to")))
    again = rows.where("record_type = 'revisit'").join(stored, "payload_digest", "left")
    return (rows.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long"))
            .unionByName(again))
