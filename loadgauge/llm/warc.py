"""Web pages as WARC archives, and archives back as pages.

Archives are read in blocks by parallel tasks.  A block may start inside a
record, and a payload may itself contain the text that begins a record, so a
task can only name candidates: each place where a record seems to start, and
where its length says the next one begins.  Following these links from the
start of the file reaches exactly the true records.  Links are shortened
inside each block first and then by pointer jumping, which doubles the reach
of every link in each round.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgauge.llm.storage import new_folder, open_file, stored, write_file
from loadgauge.operators.joins import bounded_broadcast

VERSION = b"WARC/1.0\r\n"
MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
PAGE_TYPES = ("response", "revisit")
SMALLEST_REVISIT = 100
BLOCK_BYTES = 8 << 20
HEADER_BYTES = 1 << 10
PAGE_ID = re.compile(r"<urn:page:(-?\d+)>")


def _header(fields: list[tuple[str, str]]) -> bytes:
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n"


def _record(page, date: str) -> bytes:
    """One archive record; a page that repeats ``page.first`` has no payload."""
    payload, url = (page.html or "").encode(), page.url or ""
    name = lambda page_id: f"<urn:page:{page_id or ''}>"
    block = HTTP_HEAD if page.repeats else HTTP_HEAD + payload
    fields = [("WARC-Type", "revisit" if page.repeats else "response"),
              ("WARC-Record-ID", name(page.page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
              ("WARC-Payload-Digest", f"sha256:{page.digest}"), ("X-Payload-Length", str(len(payload)))]
    if page.repeats:
        fields += [("WARC-Refers-To", name(page.first)), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return _header(fields) + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One record per row of ``pages`` (page_id, url, html); the list of files.

    A null payload is written as an empty one.  Of pages with equal payloads
    of at least 100 bytes, the smallest ``page_id`` becomes a response and
    the others revisits of it; repeated rows with that id are all responses,
    and so are copies that all lack an id.  Returns ``file`` and ``bytes`` per archive.
    """
    rows = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    firsts = stored(rows.where(F.octet_length("html") >= SMALLEST_REVISIT).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                    .where("copies > 1").select("digest", "first"), folder, "repeated")
    marked = rows.join(bounded_broadcast(firsts), "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html", "digest", F.col("first").cast("string"),
        (F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))).alias("repeats"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/{uuid.uuid4().hex}.warc"
        size = write_file(path, (
            _record(page, date) for batch in batches for page in batch.itertuples()))
        if size:
            yield pd.DataFrame({"file": [path], "bytes": [size]})

    return stored(marked.mapInPandas(write, "file string, bytes long"), folder, "files")


def _parse(source, at: int, size: int):
    """Fields by lower-case name, block start and successor of a record at ``at``; None if it is none."""
    length = HEADER_BYTES
    while True:
        head = source.read_at(min(length, size - at), at)
        end = head.find(b"\r\n\r\n")
        if end >= 0 or at + length >= size:
            break
        length *= 8
    if not MAGIC.match(head) or end < 0:
        return None
    lines = (line.partition(":") for line in head[len(VERSION):end].decode("utf-8", "replace").split("\r\n"))
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    if not re.fullmatch("[0-9]+", fields.get("content-length", "")):
        return None
    start = at + end + 4
    return fields, start, start + int(fields["content-length"]) + 4


def _candidates(source, start: int, end: int, size: int) -> dict[int, int]:
    """Every place in a block where a record seems to start, with its successor."""
    data = source.read_at(min(end + len(VERSION) - 1, size) - start, start)
    found = {}
    for match in MAGIC.finditer(data):
        if parsed := _parse(source, start + match.start(), size):
            found[start + match.start()] = min(parsed[2], size)
    return found


def _row(source, fields: dict[str, str], start: int, end: int) -> tuple:
    """What the archive tells of a page, whose record has its block from ``start`` to ``end``."""
    def page(name: str) -> int | None:
        found = PAGE_ID.fullmatch(fields.get(name, ""))
        return int(found[1]) if found else None

    if fields["warc-type"] == "response":
        payload = source.read_at(end - start, start)
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        digest, length = hashlib.sha256(payload).hexdigest(), len(payload)
    else:
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
        length = int(fields["x-payload-length"]) if "x-payload-length" in fields else None
    return (page("warc-record-id"), fields.get("warc-target-uri"), length, digest, fields["warc-type"],
            page("warc-refers-to"))


def reachable(links: DataFrame, folder: str) -> DataFrame:
    """Rows (file, at) that the links lead to from each file's start.

    ``links`` has one row (file, at, to) per candidate.  Each round adds what
    all links reach in one step and then doubles every link, until the link
    from the start leads out of the candidates.
    """
    reached, rounds = links.where("at = 0").select("file", "at"), 0
    while True:
        targets = links.select(F.col("file").alias("of"), F.col("at").alias("via"), F.col("to").alias("beyond"))
        ahead = (reached.join(links, ["file", "at"]).select("file", F.col("to").alias("at"))
                 .join(links.select("file", "at"), ["file", "at"]))
        grown = stored(reached.union(ahead).distinct(), folder, f"reached-{rounds}")
        if grown.count() == reached.count():
            return grown
        reached = grown
        links = stored(links.join(targets, (F.col("file") == F.col("of")) & (F.col("to") == F.col("via")), "left")
                       .select("file", "at", F.coalesce("beyond", "to").alias("to")), folder, f"links-{rounds}")
        rounds += 1


def read_archives(spark: SparkSession, files: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every page, as response or revisit, of the archives in ``files`` (file, bytes).

    Returns page_id, url, payload_bytes, payload_digest (of the stored
    payload; of a revisit, as recorded), record_type and refers_to.  Records
    of other types are passed over, and what a header does not tell is null.
    Text inside a payload that looks like a record is not taken for one.
    """
    blocks = files.select("file", "bytes", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("bytes") - 1) / block_bytes))).alias("block"))
    # As many partitions as blocks: each block is much work, though its row is small.
    tasks = max(1, blocks.count())
    blocks = blocks.repartition(tasks, "file", "block")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                start, end = b.block * block_bytes, min((b.block + 1) * block_bytes, b.bytes)
                with open_file(b.file) as source:
                    found = _candidates(source, start, end, b.bytes)
                leaves: dict[int, int] = {}
                for at in sorted(found, reverse=True):
                    leaves[at] = leaves.get(found[at], found[at])
                yield pd.DataFrame({"file": b.file, "at": list(leaves), "to": list(leaves.values()),
                                    "size": b.bytes}).astype({"at": "int64", "to": "int64"})

    links = stored(blocks.mapInPandas(link, "file string, at long, to long, size long"), folder, "links")
    entries = reachable(links.select("file", "at", "to"), folder).join(
        files.select("file", "bytes"), "file").repartition(tasks, "file", "at")

    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for entry in batch.itertuples():
                rows, at = [], entry.at
                leave = min((at // block_bytes + 1) * block_bytes, entry.bytes)
                with open_file(entry.file) as source:
                    while at < leave:
                        fields, start, after = _parse(source, at, entry.bytes)
                        if fields.get("warc-type") in PAGE_TYPES:
                            rows.append(_row(source, fields, start, after - 4))
                        at = after
                yield pd.DataFrame(rows, columns=columns).astype(
                    {"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})

    return entries.mapInPandas(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                     "record_type string, refers_to long")


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives and read every record back."""
    folder = new_folder(spark, "warc")
    return read_archives(spark, write_archives(pages, folder), folder)
