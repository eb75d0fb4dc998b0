"""Web archives (WARC 1.1) and one ordered index over all of them.

Pages are written as compressed WARC files through Spark's own writer, so any file
system it knows will do. Of pages with equal payloads only the one with the smallest id
is stored whole, as a response; the others become revisit records that refer to it. To
find these only ids and digests are compared. A page itself moves to another task only
where there are too many revisits to broadcast.

Each archive is sorted by URL key and time, so the index of its records is a sorted
run. To get capture histories over all archives, the runs are dealt out by ranges of
(URL key, time, record): each task merges its stretch of all runs with a loser tree,
and the tasks' outputs follow each other in order. A URL with very many captures
spreads over several ranges.

Null payloads count as empty. Pages with the smallest id of their payload are all
responses, should the id repeat. Null ids and URLs are kept as null.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.copies import mark_copies, text_digest
from basketflow.llm.tables import read_table, stored
from basketflow.workdirs import new_run_dir

LINE = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("url_key string, captured_at string, record_id string, url string, record_type string, refers_to string, "
         "payload_bytes long, payload_digest string, archive string, offset long, length long")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary ``data`` in upper-case base32."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """A URL in sorting form: host labels from the last to the first, then ``)`` and the rest."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:www\.)?([^/?#:]*)(?::\d+)?([\s\S]*)$"
    host = F.lower(F.regexp_extract(url, parts, 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(url, parts, 2))


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None, records: int = 10_000) -> None:
    """Writes ``pages`` (page_id, url, html) as WARC files of at most ``records`` records under ``path``.

    ``captured_at`` is the time of capture as text; the epoch if not known.
    """
    html = F.coalesce("html", F.lit(""))
    date = F.lit("1970-01-01T00:00:00Z") if captured_at is None else captured_at
    pages = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", "%0A").alias("url"), html.alias("html"), date.alias("date"),
                         base32_sha1(html.cast("binary")).alias("digest"))
    copies = mark_copies(pages.select(F.col("page_id").alias("doc_id"), F.col("digest").alias("text")))
    revisits = copies.where("NOT doc_id <=> keep_id").select("doc_id", F.col("keep_id").alias("first"), "text_sha256").distinct()
    revisits = stored(revisits, "revisits")  # so that the planner knows their size, and broadcasts them if it is small
    same = F.col("page_id").eqNullSafe(F.col("doc_id")) & (text_digest("digest") == F.col("text_sha256"))
    response = F.isnull("first")

    def record_id(of: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(of).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(LINE * 2))
    block = F.when(response, F.concat(http, "html")).otherwise(http)
    header = F.concat_ws(
        LINE, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(response, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), record_id("page_id")),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(~response, F.concat(F.lit("WARC-Refers-To: "), record_id("first"))),
        F.when(~response, F.lit(f"WARC-Profile: {REVISIT}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.when(response, F.octet_length("html")).otherwise(0)).cast("string")),
    )
    # Two line ends close a record: they are what the text writer puts after each row.
    (pages.join(revisits, same, "left").sortWithinPartitions(url_key(F.col("url")), "date", F.col("page_id").cast("string"))
     .select(F.concat(header, F.lit(LINE * 2), block))
     .write.options(**{"lineSep": LINE * 2, "compression": "gzip", "zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": records}).text(path))


def _records(archive: str, data: bytes) -> Iterator[dict]:
    """The index entries of a compressed archive, with size and digest taken from the payloads stored in it.

    Records are unpacked one by one. Offsets count the unpacked bytes.
    """
    with gzip.open(io.BytesIO(data)) as stream:
        while stream.peek(1):
            at = stream.tell()
            fields = _fields(stream)
            head, size = stream.tell(), int(fields["Content-Length"])
            http = _fields(stream)
            payload = stream.read(head + size - stream.tell())
            stream.read(len(LINE * 2))
            revisit = fields["WARC-Type"] == "revisit"
            yield {
                "captured_at": fields["WARC-Date"], "record_id": _id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                "record_type": fields["WARC-Type"], "refers_to": _id(fields["WARC-Refers-To"]) if revisit else None,
                "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                "archive": archive, "offset": at, "length": stream.tell() - at,
            }


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    """The header fields up to the next empty line."""
    lines = iter(lambda: stream.readline().decode().removesuffix(LINE), "")
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def _id(uri: str) -> str | None:
    return uri[len("<urn:page:") : -1] or None


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            rows = list(_records(path.as_py(), content.as_py()))
            yield pa.RecordBatch.from_pylist(rows, INDEXED)


INDEXED = pa.schema([(n, pa.int64() if kind == "long" else pa.string())
                     for n, kind in (field.split() for field in INDEX.split(", ")) if n != "url_key"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One index entry per record of the WARC files under ``path``."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = files.mapInArrow(_index, ", ".join(f for f in INDEX.split(", ") if not f.startswith("url_key")))
    return rows.select(url_key(F.col("url")).alias("url_key"), "*")


class LoserTree:
    """Merges sorted runs. Each inner node keeps the loser of the match played there, so a
    new head of a run plays only against the losers on its way up."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs, self.n = runs, len(runs)
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * max(self.n, 1)
        for leaf in range(self.n):
            self._play(leaf)

    def _play(self, run: int) -> None:
        node = (run + self.n) // 2
        while node:
            if self.losers[node] < 0:
                self.losers[node] = run
                return
            if self._before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def _before(self, a: int, b: int) -> bool:
        return self.heads[b] is None or (self.heads[a] is not None and self.heads[a] < self.heads[b])

    def __iter__(self) -> Iterator[tuple]:
        while self.n and (head := self.heads[self.losers[0]]) is not None:
            yield head
            run = self.losers[0]
            self.heads[run] = next(self.runs[run], None)
            self._play(run)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the runs in one range of the index; a run is what comes from one archive."""
    tables = list(batches)
    if not tables:
        return
    table, runs = pa.Table.from_batches(tables), defaultdict(list)
    keys = [[v or "" for v in table[name].to_pylist()] for name in ("url_key", "captured_at", "record_id")]
    for place, (archive, *key) in enumerate(zip(table["archive"].to_pylist(), *keys, strict=True)):
        runs[archive].append((*key, place))
    # A run arrives in order; sorting it again costs one pass and holds if blocks came late.
    merged = LoserTree([iter(sorted(run)) for run in runs.values()])
    yield from table.take(pa.array([place for *_, place in merged], pa.int64())).combine_chunks().to_batches()


def capture_histories(index: DataFrame) -> DataFrame:
    """The index entries of ``read_archives`` in one global order of URL key, time and record."""
    return index.repartitionByRange("url_key", "captured_at", "record_id").mapInArrow(_merge, index.schema)


def archive_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages to archives and returns what the merged index of these says."""
    path = new_run_dir(spark, "warc")
    write_archives(read_table(spark, tables, "pages"), path)
    return capture_histories(read_archives(spark, path)).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url", "url_key", "captured_at", "archive", "offset", "length")
