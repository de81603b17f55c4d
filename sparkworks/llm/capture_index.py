"""WARC archives of web pages and a two-level index of their captures.

Archives hold one gzip member per record. The index sorts captures by URL with the
host reversed (``org,example,www)/path``), so a site's pages lie together, and
stores them as compressed blocks of lines; a directory keeps each block's first and
last key. A lookup searches the directory by bisection, reads the one block (or
run of blocks) by its byte range, and then the record by its own. The block length
grows with the archive so that the directory never exceeds ``MOST_BLOCKS`` entries
and can be sent to every task.

Archives and index files lie in one folder that all machines reach.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

from sparkworks.llm.common import materialize, text_bytes
from sparkworks.session import scratch_dir

LEAST_REVISIT = 100
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 3000
MOST_BLOCKS = 50_000
URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
RANGE = "file string, offset long, length long"


def url_key(url: Column) -> Column:
    """Reversed host, then path and query; a text that is no URL is its own key."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(url, URL, 1))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(url, URL, 2))
    return F.regexp_replace(F.when(host == "", url).otherwise(key), r"\s", "%20")


class Ranges:
    """Reads byte ranges, keeping the last file open."""

    def __init__(self):
        self.path, self.file = None, None

    def read(self, path: str, offset: int, length: int) -> bytes:
        if path != self.path:
            self.close()
            system, name = fs.FileSystem.from_uri(path)
            self.path, self.file = path, system.open_input_file(name)
        return self.file.read_at(length, offset)

    def close(self) -> None:
        if self.file:
            self.file.close()


class Members:
    """Writes gzip members to new files of a folder and tells their byte ranges."""

    def __init__(self, folder: str, suffix: str):
        self.folder, self.suffix, self.file, self.at = folder, suffix, None, 0

    def write(self, data: bytes) -> tuple[str, int, int]:
        if self.file is None or self.at >= ARCHIVE_BYTES:
            self.close()
            # A name of its own for each attempt: a repeated task never touches the files of another.
            self.path, self.at = f"{self.folder}/{uuid.uuid4().hex}{self.suffix}", 0
            system, name = fs.FileSystem.from_uri(self.path)
            system.create_dir(name.rpartition("/")[0])
            self.file = system.open_output_stream(name, compression=None)
        member = gzip.compress(data, 5, mtime=0)
        self.file.write(member)
        self.at += len(member)
        return self.path, self.at - len(member), len(member)

    def close(self) -> None:
        if self.file:
            self.file.close()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves out the payload.

    Its identifier names the page, or is a random one for a page without an id.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{uuid.uuid4().urn if page_id is None else f'urn:page:{page_id}'}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "").startswith("<urn:page:") else None
    kind = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], int(http.rpartition(b": ")[2]), digest, kind,
            number("WARC-Refers-To"), payload if kind == "response" else None)


def write_archives(pages: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``key`` and the byte range of each record. Of rows with the same html of
    at least ``LEAST_REVISIT`` bytes, those with the smallest page_id hold it and the
    others refer to that page; null html is an empty payload, which is never shared.
    All records carry the time ``captured`` (with its time zone), now if not given.
    """
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    shared = (rows.where(F.octet_length("html") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    shared = materialize(shared.where("refers_to is not null"), "shared-payloads")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Members(folder, ".warc.gz")
        for batch in batches:
            ranges = [out.write(record(*x, date)) for x in zip(
                batch["page_id"].to_pylist(), batch["url"].to_pylist(), text_bytes(batch["html"]),
                batch["digest"].to_pylist(), batch["refers_to"].to_pylist())]
            yield as_batch([batch["key"], *columns(ranges, 3)], ["key", "file", "offset", "length"])
        out.close()

    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") > F.col("refers_to")), F.col("refers_to"))
    return materialize(rows.join(shared, "digest", "left").withColumn("refers_to", refers)
                       .withColumn("key", url_key(F.col("url"))).mapInArrow(run, f"key string, {RANGE}"), "captures")


def columns(rows: list[tuple], width: int) -> list:
    return [list(c) for c in zip(*rows)] if rows else [[]] * width


def as_batch(values: list, names: list[str]) -> pa.RecordBatch:
    texts = ("key", "first_key", "last_key", "file", "url", "payload_digest", "record_type")
    return pa.RecordBatch.from_arrays(
        [v if isinstance(v, pa.Array) else pa.array(v, pa.string() if n in texts else pa.binary() if n == "payload"
                                                    else pa.int64()) for n, v in zip(names, values)], names)


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Write the sorted index blocks; returns their directory, one row per block."""
    lines_each = max(block_lines, -(-captures.count() // MOST_BLOCKS))
    names = ["first_key", "last_key", "file", "offset", "length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, lines = Members(folder, ".cdx.gz"), []
        for batch in batches:
            lines += zip(*[batch[c].to_pylist() for c in ("key", "file", "offset", "length")])
            whole = len(lines) - len(lines) % lines_each
            yield from blocks(out, lines[:whole])
            del lines[:whole]
        yield from blocks(out, lines)
        out.close()

    def blocks(out: Members, lines: list[tuple]) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(lines), lines_each):
            part = lines[k:k + lines_each]
            where = out.write("\n".join("\t".join(map(str, line)) for line in part).encode())
            yield as_batch([[x] for x in (part[0][0], part[-1][0], *where)], names)

    # The byte range is part of the order, so that one very common URL spreads over tasks.
    order = ["key", "file", "offset"]
    return materialize(captures.repartitionByRange(*order).sortWithinPartitions(*order)
                       .mapInArrow(run, f"first_key string, last_key string, {RANGE}"), "index-directory")


def look_up(keys: DataFrame, directory: DataFrame) -> DataFrame:
    """Read the records of all captures of the given distinct ``key`` values.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``payload`` (null for revisits). The payload of
    each response is checked against its digest.
    """
    blocks = sorted(map(tuple, directory.collect()))  # MOST_BLOCKS rows and one per index task at most
    firsts, lasts = [b[0] for b in blocks], [b[1] for b in blocks]

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, *blocks[k][2:]) for key in batch["key"].to_pylist()
                     for k in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield as_batch(columns(found, 4), ["key", "file", "offset", "length"])

    def find_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges, held, lines, starts = Ranges(), None, [], []
        for batch in batches:
            found = []
            for key, *where in zip(*[batch[c].to_pylist() for c in ("key", "file", "offset", "length")]):
                if where != held:
                    held = where
                    lines = [x.split("\t") for x in gzip.decompress(ranges.read(*where)).decode().split("\n")]
                    starts = [x[0] for x in lines]
                for k in range(bisect_left(starts, key), bisect_right(starts, key)):
                    found.append((lines[k][1], int(lines[k][2]), int(lines[k][3])))
            yield as_batch(columns(found, 3), ["file", "offset", "length"])
        ranges.close()

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = Ranges()
        for batch in batches:
            wanted = list(zip(*[batch[c].to_pylist() for c in ("file", "offset", "length")]))
            for k in range(0, len(wanted), 256):
                found = [parse(gzip.decompress(ranges.read(*x))) for x in wanted[k:k + 256]]
                yield as_batch(columns(found, len(names)), names)
        ranges.close()

    captures = (keys.mapInArrow(find_blocks, f"key string, {RANGE}")
                .repartition("file", "offset").sortWithinPartitions("file", "offset")
                .mapInArrow(find_captures, RANGE))
    return (captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read_records, "page_id long, url string, payload_bytes long, payload_digest string, "
                                      "record_type string, refers_to long, payload binary"))


def archive_and_read_back(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, index the archives and read every page back through the index."""
    folder = scratch_dir(pages.sparkSession, "archives")
    captures = write_archives(pages, f"{folder}/warc")
    directory = build_index(captures, f"{folder}/index")
    return look_up(pages.select(url_key(F.col("url")).alias("key")).distinct(), directory)
