"""Web archives of pages: WARC files, a merged capture index, and reading back.

Every task writes one archive and lists its captures, sorted by URL key and time: a
run. The runs are merged by key range into one index in global order, which then leads
to each record. Archives are written and read through Arrow's file systems, so the
folder may be on any storage that Arrow and the executors reach.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import BROADCAST_IDS, new_folder, session, staged

#: Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 1000
#: Pages carry no capture time, so their ids count seconds from here.
EPOCH = datetime(2020, 1, 1, tzinfo=timezone.utc)
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INDEX = "url_key string, captured string, page_id long, file string, position long, bytes long"
_KEY = ("url_key", "captured", "page_id", "file", "position")


def url_key(url: str | None) -> str:
    """The sort key of a URL: its host from the top domain down, then its path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # such as an unclosed bracket in the host
        return quote(url or "", safe="/:?=&")
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> tuple[str, bytes]:
    """The capture time and the gzip member of one response or revisit record."""
    captured = (EPOCH + timedelta(seconds=(page_id or 0) % 10**9)).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = _HTTP.format(len(payload)).encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>",
        "WARC-Date": captured,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "X-Payload-Length": len(payload),
        "Content-Length": len(block),
    }
    if page_id is not None:
        headers["X-Page-ID"] = page_id
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["X-Refers-To-Page-ID"] = refers_to
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return captured, gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the payload of a record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = dict(line.split(": ", 1) for line in lines)
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task to ``folder``; returns each one's captures as a sorted run.

    ``pages`` has ``page_id``, ``url``, ``html``, ``digest`` and ``refers_to``. A task that runs
    again writes another file, and only files of the run's rows count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        context = TaskContext.get()
        name = f"capture-{context.partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz"
        run, position, out = [], 0, None
        for batch in batches:
            for page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page_id, url, html, digest, refers_to = page
                if out is None:
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                captured, member = record(page_id, url, (html or "").encode(), digest, refers_to)
                out.write(member)
                run.append((url_key(url), captured, page_id, name, position, len(member)))
                position += len(member)
        if out is not None:
            out.close()
        run.sort(key=order)
        for k in range(0, len(run), 5000):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*run[k : k + 5000], strict=True)], schema=_index_schema())

    return pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, _INDEX)


def _index_schema() -> pa.Schema:
    text, number = pa.string(), pa.int64()
    return pa.schema(zip(("url_key", "captured", "page_id", "file", "position", "bytes"), (text, text, number, text, number, number), strict=True))


def order(capture: tuple) -> tuple:
    """The place of a capture in the index; one without a page id comes first."""
    key, captured, page_id, file, position, *_ = capture
    return key.encode(), captured, page_id is not None, page_id or 0, file, position


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the run that lost there. The winner's next capture plays only
    against the losers on its way to the root.
    """
    count = len(runs)
    if not count:
        return
    heads = [iter(run) for run in runs]
    end = (True,)

    def pull(run: int) -> tuple:
        capture = next(heads[run], None)
        return (end, run, None) if capture is None else ((False, *order(capture)), run, capture)

    losers: list[tuple | None] = [None] * count
    winner = None
    for run in range(count):  # a run waits where no other has come yet
        player, node = pull(run), (run + count) // 2
        while node and losers[node] is not None:
            if losers[node][:2] < player[:2]:
                losers[node], player = player, losers[node]
            node //= 2
        if node:
            losers[node] = player
        else:
            winner = player
    while winner[2] is not None:
        yield winner[2]
        player = pull(winner[1])
        node = (winner[1] + count) // 2
        while node:
            if losers[node][:2] < player[:2]:
                losers[node], player = player, losers[node]
            node //= 2
        winner = player


def merge_index(runs: DataFrame) -> DataFrame:
    """All captures in global order of URL key and time, merged from the sorted runs."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple]] = {}
        for batch in batches:
            for capture in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found.setdefault(capture[3], []).append(capture)
        for run in found.values():
            run.sort(key=order)  # already in order, unless the shuffle sent its parts mixed
        some = []
        for capture in merge_runs(list(found.values())):
            some.append(capture)
            if len(some) == 2000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some, strict=True)], schema=_index_schema())
                some = []
        if some:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some, strict=True)], schema=_index_schema())

    return runs.repartitionByRange(*_KEY).mapInArrow(merge, _INDEX)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The record behind each capture of the index, its payload checked against its digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            captures = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            rows: list[tuple] = [()] * len(captures)
            opened, source = None, None
            for k in sorted(range(len(captures)), key=lambda k: captures[k][3:5]):
                key, captured, _, file, position, size = captures[k]
                if file != opened:
                    if source is not None:
                        source.close()
                    opened, source = file, files.open_input_file(f"{root}/{file}")
                headers, payload = parse(source.read_at(size, position))
                kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record at {position} of {file}")
                page, target = (headers.get(h) for h in ("X-Page-ID", "X-Refers-To-Page-ID"))
                rows[k] = (page and int(page), int(headers["X-Payload-Length"]), digest, kind, target and int(target), key, captured)
            if source is not None:
                source.close()
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long,"
        " url_key string, captured string"
    )
    return index.mapInArrow(read, schema)


def archive_pages(pages: DataFrame, folder: str, least: int = REVISIT_BYTES) -> DataFrame:
    """Write all pages as WARC records to ``folder`` and return them as read back.

    The payload is the page's html in UTF-8; NULL is empty. Of records with equal payloads
    of at least ``least`` bytes the one with the largest page id is a response, and the
    others are revisits that refer to it. All other records are responses, and so are
    pages without an id. Every row becomes one record; other columns are ignored. The
    rows come in the order of the merge: by URL key and capture time over all tasks.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    html = F.coalesce("html", F.lit(""))
    rows = rows.withColumns({"digest": F.sha1(html.cast("binary")), "size": F.octet_length(html)})
    repeats = rows.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    repeats = staged(repeats.where("n > 1").select("digest", "last"), "repeats")
    if repeats.count() <= BROADCAST_IDS:
        repeats = F.broadcast(repeats)
    earlier = (F.col("page_id") < F.col("last")) & (F.col("size") >= least)
    marked = rows.join(repeats, "digest", "left").withColumn("refers_to", F.when(earlier, F.col("last")))
    runs = staged(write_archives(marked, folder), "captures")
    return read_archives(merge_index(runs), folder)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All web pages, written to archives in shared storage and read back."""
    pages = session(spark).read.parquet(f"{sf_dir}/pages.parquet")
    folder = new_folder(spark, "archives")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    return archive_pages(pages, str(files.makeQualified(path)).replace("file:/", "file:///", 1))
