"""Web archives in the WARC format, with a global index of their captures.

:func:`write_archives` stores every page as a record. A payload that an earlier page already has
is stored once: the other pages revisit that record. Within an archive the captures are sorted by
URL key and time. :func:`read_archives` parses the records back, and :func:`merge_captures` merges
the sorted runs of all archives into one index in which the history of every URL stands together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed

ARCHIVE_BYTES = 32 << 20        # a task reads one archive at a time
RANGE_CAPTURES = 200_000        # captures merged by one task
LEAST_SHARED = 100              # bytes from which equal payloads are stored once
SLOTS = 1 << 20                 # digests of repeated payloads are told to all tasks as at most so many numbers
LONG_PAGE = 4                   # times the mean size; longer pages are dealt out, so that no archive gets many of them
_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top-level domain down, then the rest, as in ``com,example)/path``.

    Scheme, user, port, letter case of the host and fragment don't matter. Null gives an empty key.
    """
    parts = [F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)", i) for i in (1, 2)]
    host = F.array_join(F.reverse(F.split(F.lower(parts[0]), r"\.")), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.when(parts[1] == "", "/").otherwise(parts[1])), F.lit(""))


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(_END))


def _one_line(text: Column) -> Column:
    for char, escaped in (("\r", "%0D"), ("\n", "%0A"), (" ", "%20")):
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _record(captured_at: Column) -> Column:
    """Text of the record of a page with columns ``id``, ``url``, ``payload``, ``digest`` and ``refers_to``."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"),
                    _header("Content-Length", F.octet_length("payload").cast("string")), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    utc = F.date_format(F.to_utc_timestamp(captured_at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.concat(
        F.lit(f"WARC/1.1{_END}"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:capture:"), F.col("id").cast("string"), F.lit(">"))),
        _header("WARC-Date", utc), F.coalesce(_header("WARC-Target-URI", _one_line(F.col("url"))), F.lit("")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(_header("WARC-Refers-To", F.concat(F.lit("<urn:capture:"), F.col("refers_to").cast("string"), F.lit(">"))),
                                 _header("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{_END}"),
        _header("Content-Length", F.octet_length(block).cast("string")), F.lit(_END), block)


def _dealt(pages: DataFrame, slots: DataFrame, long_bytes: float) -> DataFrame:
    """Add ``moves``: whether a page has to be dealt out by id, as its payload is long or may be a repeated one.

    ``slots`` holds the slots of the digests of repeated payloads. Some other digests share these slots, too.
    """
    shared = F.broadcast(slots.withColumn("shared", F.lit(True)))
    return pages.withColumn("slot", _slot()).join(shared, "slot", "left") \
        .withColumn("moves", F.col("shared").isNotNull() | (F.col("size") > long_bytes)).drop("slot", "shared")


def _slot() -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(SLOTS))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   captured_at: Column | None = None, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Store every page as a WARC record below ``path``, in archives of about ``archive_bytes``.

    Of pages with equal payloads of at least 100 bytes the one with the smallest id is stored in
    full, the others revisit it. ``captured_at`` is the time of writing unless given.

    Ids are whole numbers; rows without one are left out, and repeated rows are stored each. A null
    payload is stored as an empty one, a null URL as a record without address. Other columns are not read.
    """
    time = F.current_timestamp() if captured_at is None else captured_at
    named = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(payload_col), F.lit("")).alias("payload"), time.cast("timestamp").alias("captured_at")) \
        .where("id is not null").withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload").cast("long"))
    known = checkpointed(named.select("id", "digest", "size"))
    first = known.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = known.join(first, "digest").where("id <> first") \
        .groupBy("id").agg(F.min(F.struct("digest", "first")).alias("again"))
    record_bytes = F.col("size") + 500
    mean = known.agg(F.avg(record_bytes)).first()[0] or 500
    # pages whose payload surely stands once are written where they are: moving them would need their size in disk space again
    slots = checkpointed(first.select(_slot().alias("slot")).distinct())
    moved_bytes = _dealt(known, slots, LONG_PAGE * mean).where("moves").agg(F.sum(record_bytes)).first()[0] or 0
    placed = _dealt(named, slots, LONG_PAGE * mean)
    refers_to = F.when(F.col("again.digest") == F.col("digest"), F.col("again.first"))
    moved = placed.where("moves").repartition(1 + int(moved_bytes // archive_bytes), "id").join(again, "id", "left") \
        .withColumn("refers_to", refers_to).drop("again")
    # a text file whose lines end as WARC records do
    placed.where("not moves").withColumn("refers_to", F.lit(None).cast("long")).unionByName(moved) \
        .sortWithinPartitions(url_key(F.col("url")), "captured_at", "id").select(_record(F.col("captured_at"))) \
        .write.option("lineSep", 2 * _END).option("maxRecordsPerFile", max(1, int(archive_bytes // mean))).text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split(_END)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_archive(data: bytes) -> Iterator[dict]:
    """Records of one archive: headers, place and payload (None for revisits)."""
    at, blank = 0, 2 * _END.encode()
    while (end := data.find(blank, at)) >= 0:
        fields, start = _fields(data[at:end]), end + 4
        stop = start + int(fields["content-length"])
        payload = data[start:stop]
        size = len(payload)
        if fields.get("content-type", "").startswith("application/http"):
            body = payload.find(blank) + 4
            size = int(_fields(payload[:body - 4]).get("content-length", len(payload) - body))
            payload = payload[body:]
        revisit = fields["warc-type"] == "revisit"
        yield {"id": _capture(fields.get("warc-record-id")), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
               "captured_at": fields.get("warc-date"), "start": at, "length": stop - at, "payload_bytes": size,
               "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
               "refers_to": _capture(fields.get("warc-refers-to")), "payload": None if revisit else payload}
        at = stop + 4


def _capture(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn else None


_RECORD = ("archive string, start long, length long, id long, record_type string, url string, captured_at string, "
           "payload_bytes long, payload_digest string, refers_to long")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record that :func:`write_archives` stored below ``path``, with its archive and place in it.

    Digest and size of a response are taken from its payload, those of a revisit from its headers.
    ``payload`` is null for revisits, and left out without ``payloads``.
    """
    schema = _RECORD + (", payload binary" if payloads else "")
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[field.split()[1]] for field in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                found = [record | {"archive": archive.as_py()} for record in parse_archive(content.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], k) for n, k in zip(names, kinds)], names=names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, schema)


def merge_runs(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """``(run, position)`` of all items of sorted runs in order, by a tree of losers.

    Every inner node remembers the run that lost there, so the next item costs one comparison
    per level. Equal items come in the order of their runs.
    """
    count = len(runs)
    place = [0] * count
    losers = [-1] * count           # losers[0] is the overall winner

    def wins(a: int, b: int) -> bool:
        if place[a] == len(runs[a]) or place[b] == len(runs[b]):
            return place[b] == len(runs[b]) and (place[a] < len(runs[a]) or a < b)
        x, y = runs[a][place[a]], runs[b][place[b]]
        return x < y or (x == y and a < b)

    def climb(run: int) -> None:
        node = (run + count) // 2
        while node:
            if losers[node] < 0:    # first filling: wait here for the other side
                losers[node] = run
                return
            if wins(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run

    for run in range(count):
        climb(run)
    while count and place[losers[0]] < len(runs[losers[0]]):
        run = losers[0]
        yield run, place[run]
        place[run] += 1
        climb(run)


def merge_captures(records: DataFrame, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """Index of all captures, ordered by URL key, time and id across all partitions.

    ``records`` are those of :func:`read_archives`, sorted within each archive. The key space is
    cut into ranges of about ``range_captures`` captures, and one task merges what all archives
    have in its range; a URL with very many captures spreads over several ranges. Adds ``url_key``
    to the columns except ``payload``.
    """
    entries = checkpointed(records.drop("payload").withColumn("url_key", url_key(F.col("url"))))
    ranges = 1 + entries.count() // range_captures

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        runs: dict[str, list] = {}
        columns = (table[c].to_pylist() for c in ("archive", "url_key", "captured_at", "id", "start"))
        for row, (archive, key, time, number, start) in enumerate(zip(*columns)):
            runs.setdefault(archive, []).append((key, time or "", number, start, row))
        for run in runs.values():
            run.sort()              # already in order unless the shuffle fetched a part again
        ordered = list(runs.values())
        yield from table.take([ordered[run][at][-1] for run, at in merge_runs(ordered)]).combine_chunks().to_batches()

    return entries.repartitionByRange(ranges, "url_key", "captured_at", "id").mapInArrow(merge, entries.schema)
