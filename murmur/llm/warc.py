"""Web archives (WARC 1.1): written by Spark, read back as a table of chunks.

The writer gives each page a record.  A payload that a later page repeats is
stored once: the others become revisit records.  Long payloads are cut into a
response and continuation records, so no row of the archive is long.  Files are
gzip-compressed as a whole.

The reader streams each file and yields rows of record id and chunk number.  A
record's SHA-1 is carried from chunk to chunk, so the last chunk's digest is
that of the whole payload and no payload is ever held in one piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.session import stored
from murmur.sources import sized_broadcast

RECORD_ID = "urn:page:"
SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 18
_END = "\r\n\r\n"
_HTTP = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{_END}"

CHUNKS = (
    "record_id string, chunk int, record_type string, target_uri string, refers_to string, "
    "payload binary, bytes_so_far long, digest_so_far string, last boolean, intact boolean"
)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit_bytes: int = 1000,
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write one record for each page to new archives under `path`, which must not exist.

    Among equal payloads of at least `least_revisit_bytes` the page with the
    largest id keeps the payload.  A null payload is empty and a null address
    is left out; line breaks in an address become spaces.  Ids must be unique.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("long"))
    kept = (
        rows.where(F.col("size") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("key").cast("string").alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    revisit = F.coalesce(F.col("kept") != F.col("id"), F.lit(False))
    rows = rows.join(sized_broadcast(stored(kept), 100_000), "digest", "left").withColumn("revisit", revisit)
    segments = F.when(F.col("revisit"), 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("size") / segment_bytes))).cast("int")
    rows = rows.withColumn("segments", segments).select("*", F.explode(F.sequence(F.lit(1), "segments")).alias("segment"))
    first = F.col("segment") == 1
    part = F.when(F.col("revisit"), F.lit("").cast("binary")).when(F.col("segments") == 1, F.col("payload"))
    part = part.otherwise(F.col("payload").substr((F.col("segment") - 1) * segment_bytes + 1, F.lit(segment_bytes)))
    rows = rows.withColumn("part", part)

    def field(name: str, *value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), *value)

    own_id = F.concat(F.lit(f"<{RECORD_ID}"), F.col("id"), F.lit(">"))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.when(first, own_id).otherwise(F.concat(F.lit(f"<{RECORD_ID}"), F.col("id"), F.lit("#"), F.col("segment"), F.lit(">")))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        F.when(first, field("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest"))),
        F.when(first, field("X-Payload-Length", F.col("size").cast("string"))),
        F.when(F.col("revisit"), field("WARC-Refers-To", F.lit(f"<{RECORD_ID}"), F.col("kept"), F.lit(">"))),
        F.when(F.col("revisit"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(F.col("segments") > 1, field("WARC-Segment-Number", F.col("segment").cast("string"))),
        F.when(~first, field("WARC-Segment-Origin-ID", own_id)),
        F.when(~first & (F.col("segment") == F.col("segments")), field("WARC-Segment-Total-Length", (F.col("size") + len(_HTTP)).cast("string"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", (F.octet_length("part") + F.when(first, len(_HTTP)).otherwise(0)).cast("string")),
    )
    record = F.concat(head, F.lit(_END), F.when(first, F.lit(_HTTP)).otherwise(F.lit("")), F.col("part").cast("string"))
    rows.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)


class _Reader:
    """Takes an archive's bytes piece by piece and returns rows of chunks."""

    def __init__(self, chunk_bytes: int) -> None:
        self.chunk_bytes = chunk_bytes
        self.held = bytearray()
        self.left = -1  # bytes of the current block still to come; -1: a header comes next
        self.skip_http = False
        self.fields: dict[str, str] = {}
        self.origin: dict[str, str] = {}
        self.digest = hashlib.sha1()
        self.size = 0
        self.chunk = 0

    def feed(self, data: bytes) -> Iterator[tuple]:
        self.held += data
        at = 0
        while True:
            if self.left < 0:
                end = self.held.find(b"\r\n\r\n", at)
                if end < 0:
                    break
                lines = bytes(self.held[at:end]).decode(errors="replace").strip("\r\n").split("\r\n")
                at = end + 4
                if not lines[0].startswith("WARC/"):
                    if any(lines):
                        raise ValueError(f"a record should start here: {lines[0][:60]!r}")
                    continue
                self.fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
                self.left = int(self.fields["Content-Length"])
                if self.fields["WARC-Type"] != "continuation":
                    self.origin, self.digest, self.size, self.chunk = self.fields, hashlib.sha1(), 0, 0
                    self.skip_http = True
            if self.skip_http:
                end = self.held.find(b"\r\n\r\n", at)
                if end < 0:
                    break
                self.left -= end + 4 - at
                at = end + 4
                self.skip_http = False
            size = min(self.left, self.chunk_bytes)
            if len(self.held) - at < size + 4 * (size == self.left):
                break
            part = bytes(self.held[at : at + size])
            at += size
            self.left -= size
            self.digest.update(part)
            self.size += size
            yield self._row(part)
            self.chunk += 1
            if self.left == 0:
                at += 4
                self.left = -1
        del self.held[:at]

    def _row(self, part: bytes) -> tuple:
        told, kind = self.origin, self.origin["WARC-Type"]
        full, stored = int(told["X-Payload-Length"]), told["WARC-Payload-Digest"].removeprefix("sha1:")
        last = kind == "revisit" or self.size == full
        bare = lambda name: told[name].strip("<>") if name in told else None
        if kind == "revisit":  # its payload lies in the record that it refers to
            size, digest, intact = full, stored, True
        else:
            size, digest = self.size, self.digest.hexdigest()
            intact = digest == stored if last else None
        return bare("WARC-Record-ID"), self.chunk, kind, told.get("WARC-Target-URI"), bare("WARC-Refers-To"), part, size, digest, last, intact


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of all records in the archives that `write_archives` wrote.

    Each record has chunks numbered from 0, of at most `chunk_bytes`; empty
    payloads and revisits have one empty chunk.  `bytes_so_far` and
    `digest_so_far` cover the payload up to and with the chunk; on the row
    marked `last` they cover all of it and `intact` says whether the digest is the stored one.
    """
    schema = pa.schema(
        [
            ("record_id", pa.string()), ("chunk", pa.int32()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
            ("payload", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_()), ("intact", pa.bool_()),
        ]
    )

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, rows, size = _Reader(chunk_bytes), [], 0
        for batch in batches:
            for line in batch.column(0):
                for row in reader.feed(line.as_buffer().to_pybytes() + b"\r\n\r\n"):
                    rows.append(row)
                    size += len(row[5])
                    if size >= 16 * chunk_bytes or len(rows) >= 5000:
                        yield batch_of(rows)
                        rows, size = [], 0
        if reader.left >= 0 or reader.held.strip(b"\r\n"):
            raise ValueError("an archive ends within a record")
        if rows:
            yield batch_of(rows)

    # Compressed files aren't split, so each is read in order by one task.
    return spark.read.option("lineSep", _END).text(path).mapInArrow(work, CHUNKS)
