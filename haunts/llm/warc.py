"""Web archives (WARC) of crawled pages, and the capture history they hold.

Pages are written as response records; a page whose payload another record
has already becomes a revisit record that refers to it. Reading the archives
back gives one run of index entries per archive, sorted by URL key and time.
The runs are merged into one globally ordered history: entries are dealt out
by ranges of the key, and each range merges its runs with a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.functions.columns import utc_wall_clock
from haunts.session import Workspace

#: Payloads from this size on are stored once and revisited.
MIN_REVISIT_BYTES = 1000
#: Payload bytes per archive, on average. A reading task holds one archive.
ARCHIVE_BYTES = 32 * 2**20
#: Seconds since 1970 of the first capture, for pages that have no capture time of their own.
FIRST_CAPTURE = 1_700_000_000

_ENTRY = ("url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long, archive string, offset long")
_COLUMNS = [f.split()[0] for f in _ENTRY.split(", ")]
_TYPES = [pa.int64() if f.endswith("long") else pa.string() for f in _ENTRY.split(", ")]
_EOL = "\r\n"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, work: Workspace, captured_at: Column | None = None) -> str:
    """Write one record per row of ``pages`` (page_id, url, html) and return the archives' folder.

    Null html is an empty payload and a null url an empty one. Of records
    with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with the
    largest page_id is the response; the others revisit it and carry headers
    only. ``captured_at`` is a timestamp; by default pages were captured one
    each second in order of page_id.
    """
    if captured_at is None:
        captured_at = F.timestamp_seconds(F.coalesce("page_id", F.lit(0)) + FIRST_CAPTURE)
    rows = pages.select(
        F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.date_format(utc_wall_clock(captured_at), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    rows = rows.withColumns({"digest": F.sha1("html"), "size": F.octet_length("html").cast("long")})
    repeated = work.write(rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")
    archives = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // ARCHIVE_BYTES))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_EOL))
    revisit = F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}"),
                    line("Content-Length", F.col("size").cast("string")), F.lit(_EOL))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"WARC/1.1{_EOL}"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _record_id(F.col("page_id"))), line("WARC-Target-URI", url), line("WARC-Date", F.col("date")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id(F.col("original"))), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(_EOL), block)
    path = f"{work.path}/archives"
    # A record ends with two line breaks, which is what the writer puts after each row.
    (rows.join(repeated, "digest", "left").select(record.alias("record"), "page_id")
     .repartition(archives, "page_id").select("record")
     .write.option("lineSep", _EOL * 2).option("compression", "gzip").text(path))
    return path


def url_key(url: str) -> str:
    """Sort key of a URL: the host's parts in reverse, then the rest, so a site's pages lie together."""
    rest = url.partition("://")[2] or url
    ends = [i for i in (rest.find(c) for c in "/?#") if i >= 0]
    host, tail = (rest[:min(ends)], rest[min(ends):]) if ends else (rest, "")
    return ",".join(reversed(host.lower().split("."))) + ")" + tail


def _page(record_id: bytes | None) -> int | None:
    number = (record_id or b"")[len(b"<urn:page:"):-1]
    return int(number) if number else None


def read_records(content: bytes) -> Iterator[dict[str, Any]]:
    """Index entries of an uncompressed archive. Raises ValueError where a payload doesn't match its digest."""
    at = 0
    while at < len(content):
        head = content.index(b"\r\n\r\n", at)
        fields = dict(x.split(b": ", 1) for x in content[at:head].split(b"\r\n")[1:])
        start, size = head + 4, int(fields[b"Content-Length"])
        body = content.index(b"\r\n\r\n", start) + 4
        http = dict(x.split(b": ", 1) for x in content[start:body - 4].split(b"\r\n")[1:])
        digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:").decode()
        kind = fields[b"WARC-Type"].decode()
        if kind == "response" and hashlib.sha1(content[body:start + size]).hexdigest() != digest:
            raise ValueError(f"the payload of {fields[b'WARC-Record-ID'].decode()} doesn't match its digest")
        url = fields[b"WARC-Target-URI"].decode()
        yield {"url_key": url_key(url), "captured_at": fields[b"WARC-Date"].decode(),
               "page_id": _page(fields[b"WARC-Record-ID"]), "url": url, "payload_bytes": int(http[b"Content-Length"]),
               "payload_digest": digest, "record_type": kind, "refers_to": _page(fields.get(b"WARC-Refers-To")), "offset": at}
        at = start + size + 4


def _order(entry: dict[str, Any]) -> tuple:
    return entry["url_key"], entry["captured_at"], -1 if entry["page_id"] is None else entry["page_id"]


def merge_runs(runs: Sequence[Sequence[dict[str, Any]]]) -> Iterator[dict[str, Any]]:
    """Merge sorted runs with a loser tree: each entry costs one comparison per level."""
    k = len(runs)
    at, done = [0] * k, (1,)
    keys = [(0, *_order(run[0])) if run else done for run in runs]
    losers = [0] * max(k, 1)  # losers[0] is the overall winner

    def play(node: int) -> int:
        """The winning run below ``node``; runs are the leaves k to 2k - 1."""
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
        return winner

    if k:
        losers[0] = play(1) if k > 1 else 0
    while k and keys[losers[0]] != done:
        run = losers[0]
        yield runs[run][at[run]]
        at[run] += 1
        keys[run] = (0, *_order(runs[run][at[run]])) if at[run] < len(runs[run]) else done
        node = (run + k) // 2
        while node:
            if keys[losers[node]] < keys[run]:
                run, losers[node] = losers[node], run
            node //= 2
        losers[0] = run


def _batches(entries: Iterator[dict[str, Any]], rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[dict[str, Any]] = []
    for entry in entries:
        held.append(entry)
        if len(held) == rows:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def _batch(entries: Sequence[dict[str, Any]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([e[c] for e in entries], t) for c, t in zip(_COLUMNS, _TYPES, strict=True)], _COLUMNS)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of entries per archive."""
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            name = path.as_py().rpartition("/")[2]
            entries = [e | {"archive": name} for e in read_records(gzip.decompress(content.as_buffer()))]
            yield from _batches(iter(sorted(entries, key=_order)))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge what a key range has received: stretches of the runs, each in order."""
    runs: list[list[dict[str, Any]]] = []
    for batch in batches:
        for entry in batch.to_pylist():
            if not runs or _order(entry) < _order(runs[-1][-1]):
                runs.append([])
            runs[-1].append(entry)
    yield from _batches(merge_runs(runs))


def capture_history(spark: SparkSession, archives: str, work: Workspace) -> DataFrame:
    """Entries of all archives in ``archives``, in order of URL key, time and page_id over all partitions.

    Returns url_key, captured_at (ISO 8601, UTC), page_id, url, payload_bytes
    and payload_digest of the full payload, record_type, refers_to, and the
    archive and offset where the record starts in its uncompressed content.
    """
    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    runs = work.write(files.mapInArrow(_index, _ENTRY), "runs")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(n, "url_key", "captured_at", "page_id").mapInArrow(_merge, _ENTRY)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives and return the capture history read from them."""
    work = Workspace(pages.sparkSession, "warc")
    return capture_history(pages.sparkSession, write_archives(pages, work), work)


def archive_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table."""
    history = archive_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                          "url_key", "captured_at", "archive", "offset")
