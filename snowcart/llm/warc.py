"""WARC archives: write pages as records, read archives back into pages.

Writing gives each page a record.  Pages with the same payload are stored once:
the one with the smallest id is the response, the others are revisit records
that refer to it.  Payloads are framed in HTTP chunks, and records above a
segment size are continued in further records, as the format prescribes for
large captures.

Reading cuts each archive into records by their declared lengths, groups
continuation records by the identifier of their first segment, puts them in
order of their segment numbers, checks the total length and takes the chunk
framing off.  Archives may be compressed as a whole or record by record; records
of requests and of the crawl itself are passed over.  Revisits get the size and digest of the record they refer to.

Defined results: a null payload is an empty one.  Payloads under
``min_revisit_bytes`` are always stored as responses.  Rows that repeat the
smallest id of a payload are all responses.  Rows with a null id are stored
and read back with a null id.  Other columns are not archived.  A record that
is cut short, lacks a segment or has the wrong total length raises an error.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from snowcart.session import new_run_dir

END = "\r\n"
#: Bytes of a record's block beyond which it is continued in another record.
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
#: Compressed bytes that are unpacked at a time.
PORTION = 16 << 10
#: Records that a crawler writes beside the pages.
NO_PAGES = ("warcinfo", "request", "metadata")
_RECORD = re.compile(rb"WARC/1\.[01]\r\n(.*?)\r\n\r\n", re.DOTALL)


def _lines(*parts: str | Column) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def _joined(pieces: Column) -> Column:
    """An array of binary pieces as one; joined as strings, which keeps bytes and takes linear time."""
    return F.array_join(F.transform(pieces, lambda x: x.cast("string")), "").cast("binary")


def _chunked(body: Column) -> Column:
    """HTTP chunked framing of a binary column."""
    count = F.ceil(F.length(body) / F.lit(CHUNK_BYTES)).cast("int")
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))

    def framed(k: Column) -> Column:
        piece = F.substring(body, k * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))
        return F.concat(F.encode(_lines(F.hex(F.length(piece)), END), "UTF-8"), piece, F.encode(F.lit(END), "UTF-8"))

    return F.concat(
        _joined(F.transform(starts, framed)),
        F.encode(F.lit("0" + END + END), "UTF-8"),
    )


def write_archives(pages: DataFrame, path: str, key: str, url: str, payload: str, min_revisit_bytes: int = 100) -> None:
    """Write ``pages`` to gzip-compressed archives in the new folder ``path``."""
    source = pages.select(
        F.col(key).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url).cast("string"), F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.coalesce(F.encode(F.col(payload), "UTF-8"), F.lit(b"")).alias("body"),
    ).withColumn("digest", F.sha2("body", 256))
    shared = source.where((F.length("body") >= min_revisit_bytes) & F.col("id").isNotNull())
    shared = shared.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    marked = source.join(shared.select("digest", "first"), "digest", "left")
    revisit = F.coalesce(F.col("id") > F.col("first"), F.lit(False))

    http = _lines("HTTP/1.1 200 OK", END, "Content-Type: text/html; charset=utf-8", END, "Transfer-Encoding: chunked", END, END)
    block = F.encode(http, "UTF-8")
    records = marked.select(
        "id", "url", "digest", "first", revisit.alias("revisit"), F.expr("uuid()").alias("uuid"),
        F.when(revisit, block).otherwise(F.concat(block, _chunked(F.col("body")))).alias("block"),
    )
    total = F.length("block")
    segments = F.greatest(F.lit(1), F.ceil(total / F.lit(SEGMENT_BYTES)).cast("int"))
    cut = records.withColumn("total", total).withColumn("segments", segments)
    cut = cut.withColumn("segment", F.explode(F.sequence(F.lit(1), F.col("segments"))))
    first, split = F.col("segment") == 1, F.col("segments") > 1
    name = lambda n: _lines("<urn:uuid:", F.col("uuid"), F.when(n == 1, "").otherwise(_lines("-", n.cast("string"))), ">")
    field = lambda label, value, when=None: (
        _lines(label, ": ", value, END) if when is None else F.when(when, _lines(label, ": ", value, END)).otherwise("")
    )
    part = F.substring("block", (F.col("segment") - 1) * SEGMENT_BYTES + 1, F.lit(SEGMENT_BYTES))
    header = F.concat(
        F.lit("WARC/1.1" + END),
        field("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", name(F.col("segment"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.col("url"), F.col("url") != ""),
        field("WARC-Payload-Digest", _lines("sha256:", F.col("digest")), first),
        field("WARC-Source-Key", F.col("id").cast("string"), first & F.col("id").isNotNull()),
        field("WARC-Refers-To-Key", F.col("first").cast("string"), first & F.col("revisit")),
        field("WARC-Segment-Number", F.col("segment").cast("string"), split),
        field("WARC-Segment-Origin-ID", name(F.lit(1)), ~first),
        field("WARC-Segment-Total-Length", F.col("total").cast("string"), split & (F.col("segment") == F.col("segments"))),
        field("Content-Type", "application/http; msgtype=response", first),
        field("Content-Length", F.length(part).cast("string")),
        F.lit(END),
    )
    # The text writer puts bytes down as they are, and its line end is the one that closes a record.
    records = cut.select(F.concat(F.encode(header, "UTF-8"), part).cast("string").alias("value"))
    records.write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", 2000).text(path)


def _plain(content: bytes) -> bytes:
    """An archive without its compression, which may be one gzip member or one for each record."""
    if content[:2] != b"\x1f\x8b":
        return content
    # What follows a member is handed back as a copy, so the archive is fed in small portions.
    out, unzip = [], None
    for at in range(0, len(content), PORTION):
        rest = content[at : at + PORTION]
        while rest:
            if unzip is None:
                rest = rest.lstrip(b"\0")  # padding between members
                unzip = zlib.decompressobj(wbits=31) if rest else None
                continue
            out.append(unzip.decompress(rest))
            rest, unzip = unzip.unused_data, None if unzip.eof else unzip
    if unzip is not None:
        raise ValueError("archive ends inside a compressed member")
    return b"".join(out)


def _records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = {
        "record": "warc-record-id", "type": "warc-type", "id": "warc-source-key", "refers_to": "warc-refers-to-key",
        "url": "warc-target-uri", "origin": "warc-segment-origin-id", "segment": "warc-segment-number",
        "total": "warc-segment-total-length", "digest": "warc-payload-digest",
    }
    for frame in frames:
        for path, content in zip(frame["path"], frame["content"]):
            data, at, rows = _plain(content), 0, []
            while at < len(data):
                head = _RECORD.match(data, at)
                if not head:
                    raise ValueError(f"no record begins at byte {at} of {path}")
                fields = (x.partition(":") for x in head[1].decode("utf-8", "replace").split(END))
                fields = {name.strip().lower(): value.strip() for name, _, value in fields}
                end = head.end() + int(fields["content-length"])
                if data[end : end + 4] != b"\r\n\r\n":
                    raise ValueError(f"a record is cut short at byte {at} of {path}")
                at = end + 4
                if fields.get("warc-type") in NO_PAGES:
                    continue
                rows.append([fields.get(x) for x in names.values()] + [data[head.end() : end]])
                if len(rows) == 500:
                    yield pd.DataFrame(rows, columns=[*names, "block"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=[*names, "block"])


def unchunked(block: bytes) -> bytes:
    """Payload of an HTTP response, without its headers and chunk framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not re.search(rb"(?i)\r\ntransfer-encoding:[^\r]*\bchunked\b", head):
        return body
    out, at = [], 0
    while body[at:]:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        if len(out[-1]) < size:
            break
        at = line + 2 + size + 2
    raise ValueError("the last chunk is missing")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: id, url, record_type, refers_to, digest and the whole payload (null for revisits)."""

    @pandas_udf("binary")
    def payloads(blocks: pd.Series) -> pd.Series:
        return blocks.map(lambda block: None if block is None else unchunked(block))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    fields = "record string, type string, id string, refers_to string, url string, origin string, segment string, total string, digest string, block binary"
    segments = files.mapInPandas(_records, fields)
    # Most records are whole already; only those in several segments are shuffled together.
    single = segments.where("segment is null and origin is null")
    numbered = F.struct(F.col("segment").cast("int").alias("n"), "block")
    whole = segments.where("segment is not null or origin is not null").groupBy(F.coalesce("origin", "record").alias("record")).agg(
        *[F.max(F.when(F.col("origin").isNull(), F.col(c))).alias(c) for c in ("type", "id", "refers_to", "url", "digest")],
        F.max(F.col("total").cast("long")).alias("total"),
        F.count("segment").alias("segments"),
        F.sort_array(F.collect_list(numbered)).alias("parts"),
    )
    joined = whole.withColumn("block", _joined(F.col("parts.block")))
    complete = (
        (F.length("block") == F.col("total")) & (F.element_at("parts.n", -1) == F.col("segments")) & F.col("type").isNotNull()
    )
    checked = F.when(F.coalesce(complete, F.lit(False)), F.col("block")).otherwise(
        F.raise_error(_lines("segments are missing of record ", F.col("record"))).cast("binary")
    )
    columns = ["type", "id", "refers_to", "url", "digest", "block"]
    records = joined.withColumn("block", checked).select(columns).unionByName(single.select(columns))
    return records.select(
        F.col("id").cast("long").alias("id"), "url", F.col("type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"), F.regexp_replace("digest", "^sha256:", "").alias("digest"),
        payloads(F.when(F.col("type") == "response", F.col("block"))).alias("payload"),
    )


def page_payloads(archived: DataFrame) -> DataFrame:
    """(id, url, payload_bytes, payload_digest, record_type, refers_to), computed from the payloads read back.

    A revisit takes both figures from the response that it refers to.
    """
    measured = archived.select(
        "id", "url", "record_type", "refers_to", "digest",
        F.length("payload").cast("long").alias("n"), F.sha2("payload", 256).alias("sha"),
    )
    # Both kinds of record are read below, but the archives only once.
    path = new_run_dir(archived.sparkSession, "payload-sizes")
    measured.write.parquet(path)
    measured = archived.sparkSession.read.schema(measured.schema).parquet(path)
    # Rows that repeat an id may differ in payload, so the digest names the response as well.
    origins = measured.where("record_type = 'response'").groupBy(F.col("id").alias("refers_to"), F.col("sha").alias("digest"))
    revisits = measured.where("record_type = 'revisit'").select("id", "url", "record_type", "refers_to", "digest")
    revisits = revisits.join(origins.agg(F.max("n").alias("n")), ["refers_to", "digest"], "left")
    columns = ["id", "url", F.col("n").alias("payload_bytes"), F.col("sha").alias("payload_digest"), "record_type", "refers_to"]
    return measured.where("record_type = 'response'").select(columns).unionByName(
        revisits.withColumnRenamed("digest", "sha").select(columns)
    )
