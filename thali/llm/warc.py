"""Web archives (WARC): writing pages, and reading archives record by record.

Every record is a gzip member of its own.  The reader goes through a file in
order, inflating a little at a time; it takes each record's content length from
its header, so a payload may hold anything, and checks its digest.  Pages with
equal payloads are stored once: the others are ``revisit`` records that refer
to the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.llm.shared import read_corpus
from thali.llm.store import one_task_each, open_store
from thali.session import new_work_path

FILE_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
RECORD = ("record_id string, page_id long, url string, record_type string, refers_to_id string, refers_to long, "
          "payload_bytes long, payload_digest string, intact boolean, payload binary")
_READ = 1 << 16


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of ``payload`` in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One archive record as a gzip member; a revisit leaves its payload out."""
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": DATE,
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        head["WARC-Target-URI"] = " ".join(url.split())
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()


def inflate_members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """For each gzip member of ``stream``, its content piece by piece."""
    rest = stream.read(_READ)
    while rest:
        inflater = zlib.decompressobj(31)

        def pieces() -> Iterator[bytes]:
            data = rest
            while not inflater.eof:
                if not data and not (data := stream.read(_READ)):
                    raise EOFError("the archive ends inside a record")
                yield inflater.decompress(data, _READ)
                data = inflater.unconsumed_tail

        member = pieces()
        yield member
        for _ in member:  # what the caller left unread
            pass
        rest = inflater.unused_data or stream.read(_READ)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(record_id: str | None) -> int | None:
    """The page a record id of this module names; None for ids that other tools gave."""
    named = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(named[1]) if named else None


def matches_digest(payload: bytes, stated: str) -> bool | None:
    """Whether ``payload`` has the digest ``stated`` (algorithm:value); None if that can't be told."""
    algorithm, _, value = stated.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if not value or algorithm not in hashlib.algorithms_guaranteed or algorithm.startswith("shake"):
        return None
    found = hashlib.new(algorithm, payload)
    return value.upper().rstrip("=") in (found.hexdigest().upper(), base64.b32encode(found.digest()).decode().rstrip("="))


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of one archive in order, as rows of ``RECORD``.

    Archives may come from any tool and hold records of any type.  The payload
    of an HTTP message is its body, that of any other record its whole block.
    ``page_id`` and ``refers_to`` are null unless the ids are of this module's
    making.  ``intact`` is false if the block is shorter than its header states
    or the payload lacks the stated digest, and null if none is stated that can
    be checked.  A revisit has no payload; its size and digest are those stated.
    """
    for member in inflate_members(stream):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            if (piece := next(member, None)) is None:
                raise ValueError("a member of the archive holds no record header")
            data += piece
        if not data.startswith(b"WARC/"):
            raise ValueError("a member of the archive is no WARC record")
        head = _headers(bytes(data[:end]))
        length = int(head.get("content-length", 0))
        del data[:end + 4]
        while len(data) < length and (piece := next(member, None)) is not None:
            data += piece
        payload, http = bytes(data[:length]), b""
        whole = len(payload) == length
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = payload.partition(b"\r\n\r\n")
        stated, kind = head.get("warc-payload-digest", ""), head.get("warc-type", "")
        if kind == "revisit":
            size, found = int(_headers(http).get("content-length", 0)), stated.partition(":")[2]
            payload, intact = None, whole
        else:
            size, found = len(payload), payload_digest(payload)
            intact = matches_digest(payload, stated) if whole else False
        yield (head.get("warc-record-id"), _page(head.get("warc-record-id")), head.get("warc-target-uri"), kind,
               head.get("warc-refers-to"), _page(head.get("warc-refers-to")), size, found, intact, payload)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``; returns (path, records).

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with
    the smallest page_id is stored; the others refer to it.  A null html is an
    empty payload.  Rows that repeat the stored page_id are stored again, and
    pages without an id refer to a stored page if there is one.  A task that
    runs twice writes files of new names; only those of the attempt that
    counted are in the result, which is stored before it is returned.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("key"))
    first = (rows.where((F.length("payload") >= min_bytes) & F.col("page_id").isNotNull()).groupBy("key")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint())
    # most payloads occur once; rows are joined only with those that recur
    known = first.where("n > 1").select("key", "first")
    linked = (rows.join(known, "key", "left")
              .select("page_id", "url", "payload", F.when(
                  ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        out, path, records, written = None, "", 0, 0
        done = []
        for batch in batches:
            for row in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples(index=False):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, path, records, written = store.open_output_stream(f"{base}/{name}", compression=None), f"{folder}/{name}", 0, 0
                ids = [None if pd.isna(i) else int(i) for i in (row.page_id, row.refers_to)]
                written += out.write(member := record_bytes(ids[0], row.url, bytes(row.payload), ids[1])) or len(member)
                records += 1
                if written >= FILE_BYTES:
                    out.close()
                    done.append((path, records))
                    out = None
        if out is not None:
            out.close()
            done.append((path, records))
        yield pd.DataFrame(done, columns=["path", "records"])

    return linked.mapInPandas(write, "path string, records long").checkpoint()


def read_archives(files: DataFrame) -> DataFrame:
    """All records (see ``RECORD``) of the archives in ``files`` (path), a task for each few files."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                store, name = open_store(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for row in read_records(stream):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if len(rows) >= 1000 or held >= 32 << 20:
                            yield _typed(rows, columns)
                            rows, held = [], 0
                yield _typed(rows, columns)

    return one_task_each(files.select("path"), "path").mapInPandas(read, RECORD)


def _typed(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to archives and read back: its payload's size and digest, and what it refers to."""
    pages = read_corpus(spark, source_dir, "pages").select("page_id", "url", "html")
    files = write_archives(pages, new_work_path(spark, "archives"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                       "url", "intact")
