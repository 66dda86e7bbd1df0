"""WARC archives of web pages, written and read as a table of bounded chunks.

A payload longer than a chunk becomes several segments (the format's ``continuation``
records), so no step after the page's own row holds a whole payload. Each segment
carries the digest of the payload up to its end. Pages whose payload was already stored
become ``revisit`` records that point to the first one. Each record is a gzip member of its
own, so common readers can open a file at any record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


CHUNK = 1 << 20
#: Compressed bytes of records from which an archive file is closed.
ARCHIVE = 32 << 20
#: Shorter payloads are always stored.
LEAST_REPEAT = 100
SALTS = 16
RECORD = "urn:page:"


def with_first_copies(pages: DataFrame, least: int = LEAST_REPEAT) -> DataFrame:
    """``pages`` (id, url, payload) with ``row``, a number of its own, and ``first``.

    ``first`` is the (id, row) of the smallest id with an equal payload. It is null for rows
    with that id, for short payloads and where no equal page has an id. ``pages`` is read
    twice and must give its rows in the same order each time, as stored tables do.
    """
    marked = pages.withColumns({"row": F.monotonically_increasing_id(), "digest": F.sha2("payload", 256),
                                "salt": F.pmod(F.xxhash64("id"), F.lit(SALTS))})
    first = (marked.filter(F.octet_length("payload") >= least).groupBy("digest")
             .agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "row"))).alias("first"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1 and first is not null")
             .select("digest", "first", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")).alias("salt")))
    return marked.join(first, ["digest", "salt"], "left").select(
        "id", "url", "payload", "digest", "row", F.when(~F.col("first.id").eqNullSafe(F.col("id")), F.col("first")).alias("first"))


def record_id(page: dict) -> str:
    """Name of a page's record: its page id and row number."""
    return f"{RECORD}{'' if page['id'] is None else page['id']}:{page['row']}"


def record(headers: dict[str, object], block: bytes) -> bytes:
    """A record as a gzip member."""
    lines = [f"{k}: {v}" for k, v in {**headers, "Content-Length": len(block)}.items() if v is not None]
    return gzip.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n", 6, mtime=0)


def cut(payload: memoryview, size: int) -> Iterator[memoryview]:
    """Parts of at most ``size`` bytes that never divide a character; one part if empty."""
    at = 0
    while True:
        end = min(at + size, len(payload))
        while end < len(payload) and payload[end] & 0xC0 == 0x80:
            end -= 1
        yield payload[at:end]
        at = end
        if at >= len(payload):
            return


def page_records(page: dict, date: str, chunk: int) -> Iterator[bytes]:
    """The records of one page."""
    common = {"WARC-Date": date, "WARC-Target-URI": quote(page["url"], "%:/?#[]@!$&'()*+,;=~") if page["url"] else None}
    payload, key = memoryview(page["payload"]), record_id(page)
    if page["first"] is not None:
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": f"<{key}>", **common,
                      "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      "WARC-Refers-To": f"<{record_id(page['first'])}>", "WARC-Payload-Digest": f"sha256:{page['digest']}",
                      "WARC-Payload-Length": len(payload)}, b"")
        return
    digest = hashlib.sha256()
    done = 0
    for number, part in enumerate(cut(payload, chunk), 1):
        digest.update(part)
        done += len(part)
        last = done == len(payload)
        yield record({
            "WARC-Type": "response" if number == 1 else "continuation",
            "WARC-Record-ID": f"<{key}>" if number == 1 else f"<{key}/{number}>", **common,
            "Content-Type": "text/html; charset=utf-8",
            "WARC-Segment-Number": None if number == 1 and last else number,
            "WARC-Segment-Origin-ID": None if number == 1 else f"<{key}>",
            "WARC-Segment-Total-Length": done if last and number > 1 else None,
            "WARC-Payload-Digest": f"sha256:{digest.hexdigest()}"}, bytes(part))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", chunk: int = CHUNK, archive: int = ARCHIVE) -> None:
    """Write one record (or its segments) per row of ``pages`` to gzipped archives in ``path``.

    A null payload counts as empty. Rows that repeat an id have records of their own. Chunks
    must stay under 16 MB.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def file_row(held: list[bytes]) -> pa.RecordBatch:
        # a gzip member ends with its length, whose last byte is 0 below 16 MB: the writer adds it as the row's end
        return pa.RecordBatch.from_arrays([pa.array([b"".join(held)[:-1]], pa.binary())], ["records"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(len(batch)):
                page = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                for part in page_records(page, date, chunk):
                    held.append(part)
                    size += len(part)
                    if size >= archive:
                        yield file_row(held)
                        held, size = [], 0
        if held:
            yield file_row(held)

    source = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                          F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    (with_first_copies(source).mapInArrow(run, "records binary").select(F.col("records").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", "\0").text(path))


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of a gzipped archive, unpacked piece by piece."""
    with gzip.open(io.BytesIO(content)) as unpacked:
        while unpacked.readline():  # the format's version
            headers = {}
            while line := unpacked.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            yield headers, unpacked.read(int(headers["Content-Length"]))
            unpacked.read(4)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """(record, page_id, chunk, chunks_follow, type, refers_to, length, digest, payload) of each segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for headers, block in read_records(content.as_py()):
                    own = headers["WARC-Record-ID"].strip("<>")
                    name = headers.get("WARC-Segment-Origin-ID", f"<{own}>").strip("<>")
                    page = name.removeprefix(RECORD).split(":")[0]
                    refers = headers.get("WARC-Refers-To", "").strip("<>").removeprefix(RECORD).split(":")[0]
                    rows.append({
                        "record": name, "page_id": int(page) if page else None, "chunk": int(headers.get("WARC-Segment-Number", 0)),
                        "type": headers["WARC-Type"], "refers_to": int(refers) if refers else None,
                        "length": int(headers.get("WARC-Payload-Length", len(block))),
                        "digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"), "payload": block})
                    size += len(block)
                    if size > 4 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("record", pa.string()), ("page_id", pa.int64()), ("chunk", pa.int64()), ("type", pa.string()),
                        ("refers_to", pa.int64()), ("length", pa.int64()), ("digest", pa.string()), ("payload", pa.binary())])
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(
        run, "record string, page_id long, chunk long, type string, refers_to long, length long, digest string, payload binary"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of each archived page.

    Digests are taken from the payloads as read. Chunks of a long payload are hashed one
    after another, in order; a digest that differs from the archive's raises an error.
    """
    chunks = read_chunks(spark, path)
    whole = chunks.filter("chunk = 0").withColumn(
        "found", F.when(F.col("type") == "revisit", F.col("digest")).otherwise(F.sha2("payload", 256)))
    checked = F.when(F.col("found") == F.col("digest"), F.col("found")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload: "), "record")).cast("string"))
    short = whole.select("page_id", F.col("length").alias("payload_bytes"), checked.alias("payload_digest"),
                         F.col("type").alias("record_type"), "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, page, size, digest, said = None, None, 0, hashlib.sha256(), None

        def done() -> pa.RecordBatch:
            if said != digest.hexdigest():
                raise ValueError(f"damaged payload: {now}")
            return pa.RecordBatch.from_pylist([{"page_id": page, "payload_bytes": size, "payload_digest": said}], schema)

        for batch in batches:
            for i in range(len(batch)):
                name = batch.column("record")[i].as_py()
                if name != now:
                    if now is not None:
                        yield done()
                    now, page, size, digest = name, batch.column("page_id")[i].as_py(), 0, hashlib.sha256()
                part = batch.column("payload")[i].as_buffer()
                digest.update(part)
                size, said = size + len(part), batch.column("digest")[i].as_py()
        if now is not None:
            yield done()

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    long = (chunks.filter("chunk > 0").repartition("record").sortWithinPartitions("record", "chunk")
            .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string")
            .withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("long")}))
    return short.unionByName(long)
