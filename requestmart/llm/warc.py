"""Web archives: write pages, normalise whole-file gzip streams, read single records.

A crawler's archive may be one gzip stream over the whole file, which can only
be read from its start. The normaliser inflates such a file once and writes
every record as a gzip member of its own, with an index beside the archive that
names each record's offset and length. Records that repeat an earlier payload
become revisits on the way.

Archives lie in the shared checkpoint folder, which must be mounted on all
machines. Tasks write files under new names and hand on the names of the files
they finished, so a task that runs again leaves no half-written archive behind
in the result.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestmart.llm.hashtables import mounted_folder

LEVEL = 4
# A new archive begins once this many payload bytes are in one.
ARCHIVE_BYTES = 256 << 20
# Shorter payloads are never written as revisits.
LEAST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "archive string, number long, page_id long, payload_bytes long, payload_digest string"


def _record(kind: str, record: str, date: str, url: str | None, digest: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One WARC record; a revisit has the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if kind == "revisit" else http + payload
    head = [f"WARC/1.1\r\nWARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{record}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=%~"))
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _record_id(page: int | None, archive: str, number: int) -> str:
    """The page, which may be missing or repeated, and the record's first place, which is its own."""
    return f"{'' if page is None else page}:{archive}-{number}"


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an inflated archive: named fields, and the block."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _record_name(fields: dict[str, str], name: str) -> str | None:
    return fields[name][len("<urn:page:"):-1] if name in fields else None


def _page(record: str | None) -> int | None:
    page = (record or "").partition(":")[0]
    return int(page) if page else None


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", captured_at: datetime | None = None) -> DataFrame:
    """Write every page as a response record, each archive as one gzip stream; one row for each record.

    ``captured_at`` dates all records; by default that is now.
    """
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            rows = []
            for page, url, text in zip(*(batch[c].to_pylist() for c in ("id", "url", "payload"))):
                if out is None:
                    name, number, filled = uuid.uuid4().hex, 0, 0
                    out = gzip.open(f"{folder}/{name}.warc.gz", "wb", compresslevel=LEVEL)
                payload = (text or "").encode()
                digest = hashlib.sha256(payload).hexdigest()
                out.write(_record("response", _record_id(page, name, number), date, url, digest, payload))
                rows.append((name, number, page, len(payload), digest))
                number, filled = number + 1, filled + len(payload)
                if filled >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["archive", "number", "page_id", "payload_bytes", "payload_digest"])
        if out is not None:
            out.close()

    chosen = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.col(payload_column).alias("payload"))
    return chosen.mapInArrow(write, WRITTEN)


def find_revisits(records: DataFrame, least_bytes: int = LEAST_REVISIT) -> DataFrame:
    """Records whose payload also belongs to a page with a smaller id, with that page's record as ``refers_to``."""
    large = records.where((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull())
    first = large.groupBy("payload_digest").agg(F.min(F.struct("page_id", "archive", "number")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    record = F.concat(F.col("first.page_id").cast("string"), F.lit(":"), "first.archive", F.lit("-"), F.col("first.number").cast("string"))
    return large.join(first.drop("copies"), "payload_digest").where("page_id != first.page_id").select("archive", "number", record.alias("refers_to"))


def _one_by_one(archives: DataFrame, count: int) -> DataFrame:
    """The same rows in about as many tasks; a list of archives is small, but the work behind each row is not."""
    return archives.repartition(max(count, 1), "archive")


def normalise(records: DataFrame, revisits: DataFrame, folder: str) -> DataFrame:
    """Rewrite every archive named in ``records``, one gzip member a record; one row for each new archive.

    Beside ``NAME.warc.gz`` lies ``NAME.index``: offset, length and record id of each member in a line.
    """

    def rewrite(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for archive, found in zip(batch["archive"].to_pylist(), batch["revisits"].to_pylist()):
                refers = {x["number"]: x["refers_to"] for x in found}
                name, offset = uuid.uuid4().hex, 0
                with (gzip.open(f"{folder}/{archive}.warc.gz", "rb") as source, open(f"{folder}/{name}.warc.gz", "wb") as out,
                      open(f"{folder}/{name}.index", "w") as index):
                    for number, (fields, block) in enumerate(read_records(source)):
                        payload = block[block.index(b"\r\n\r\n") + 4:]
                        kind = "revisit" if number in refers else "response"
                        record = _record_name(fields, "warc-record-id")
                        member = gzip.compress(_record(kind, record, fields["warc-date"], fields.get("warc-target-uri"), fields["warc-payload-digest"][7:],
                                                       payload, refers.get(number)), LEVEL, mtime=0)
                        out.write(member)
                        index.write(f"{offset}\t{len(member)}\t{record}\n")
                        offset += len(member)
                names.append(name)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["archive"])

    # An archive's revisits are never more than its records.
    by_archive = revisits.groupBy("archive").agg(F.collect_list(F.struct("number", "refers_to")).alias("revisits"))
    none = F.array().cast("array<struct<number:bigint,refers_to:string>>")
    names = records.select("archive").distinct()
    work = names.join(by_archive, "archive", "left").withColumn("revisits", F.coalesce("revisits", none))
    return _one_by_one(work, names.count()).mapInArrow(rewrite, "archive string")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read every record by its place in the index: page, type, target of revisits, and the payload of responses."""

    def read(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["archive"].to_pylist():
                rows, held = [], 0
                with open(f"{folder}/{name}.warc.gz", "rb") as source, open(f"{folder}/{name}.index") as index:
                    for line in index:
                        offset, length, _ = line.rstrip("\n").split("\t")
                        source.seek(int(offset))
                        fields, block = next(read_records(io.BytesIO(gzip.decompress(source.read(int(length))))))
                        kind = fields["warc-type"]
                        payload = block[block.index(b"\r\n\r\n") + 4:] if kind == "response" else None
                        rows.append((_page(_record_name(fields, "warc-record-id")), kind, _page(_record_name(fields, "warc-refers-to")),
                                     fields["warc-payload-digest"][7:], payload))
                        held += len(payload or b"")
                        if held > 8 << 20:
                            yield _batch(rows)
                            rows, held = [], 0
                yield _batch(rows)

    return _one_by_one(archives, archives.count()).mapInArrow(read, "page_id long, record_type string, refers_to long, payload_digest string, payload binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def archive_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write pages to archives, normalise them, and return the records read back from the result.

    Of pages with equal payloads of 100 bytes or more, the one with the
    smallest id is the response and the others revisit it. A null payload is
    empty, a page without an id is always a response, and rows that repeat an
    id and its payload have the same type. Other columns are left out.
    """
    spark, folder = pages.sparkSession, mounted_folder(pages.sparkSession, "warc")
    os.makedirs(folder)
    # Names of files are settled before anything reads them.
    write_archives(pages, folder, id_column, url_column, payload_column).write.parquet(f"file://{folder}/written")
    records = spark.read.parquet(f"file://{folder}/written")
    normalise(records, find_revisits(records), folder).write.parquet(f"file://{folder}/normalised")
    return read_archives(spark.read.parquet(f"file://{folder}/normalised"), folder)
