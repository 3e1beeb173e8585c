"""Web captures in WARC archives: writing, reading and assembling them.

A capture is three records: the request, the response and metadata about it.
Request and metadata name the response they belong to in WARC-Concurrent-To,
and may lie in any file.  A page whose payload equals that of another capture
is written as a revisit, which refers to that capture instead of repeating the
payload.

Archives are written by Spark's own text writer, one record after the other,
so they can lie in any store that Spark reaches and survive lost tasks.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read
from sluice.operators.joins import join_counted
from sluice.session import scratch_path

REVISIT_BYTES = 1000
RECORDS_PER_FILE = 20_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_FIELDS = {
    "record_id": "WARC-Record-ID", "type": "WARC-Type", "concurrent_to": "WARC-Concurrent-To",
    "refers_to": "WARC-Refers-To", "target_uri": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest",
}
RECORDS_SCHEMA = ", ".join(f"{name} string" for name in RECORD_FIELDS) + ", http_head string, payload binary"


def _record(kind: str, record_id: Column, fields: dict[str, Column], block: Column) -> Column:
    """Text of one record; fields that are NULL are left out.  The line end
    that the text writer adds completes it."""
    head = [F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <"), record_id, F.lit(">\r\n"))]
    # A line break inside a value would end the field.
    head += [F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))
             for name, value in fields.items()]
    size = F.octet_length(block).cast("string")
    return F.concat(*head, F.lit("Content-Length: "), size, F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def write_warc(pages: DataFrame, path: str, date: str = "2020-01-01T00:00:00Z") -> None:
    """Write every row of ``pages`` (page_id, url, html) as a capture.

    Of captures with equal payloads of at least 1,000 bytes the one with the
    largest ``page_id`` is the response and the others revisit it.  A NULL
    html is an empty payload and a NULL url is left out.  Of rows equal in all
    three columns each is a capture with a number of its own; if they are
    large, one of them holds the payload at most.  Other columns are not read."""
    html = F.coalesce("html", F.lit(""))
    digest = F.sha1(html)
    name = F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                       F.md5(F.concat(F.coalesce(F.concat(F.lit("="), "url"), F.lit("")), F.lit(" "), digest)))
    captures = pages.select("page_id", "url", html.alias("html"), digest.alias("digest"), name.alias("name"))
    large = captures.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", "name", "digest")
    originals = (large.groupBy("digest").agg(F.max(F.struct("page_id", "name")).alias("original"),
                                             F.count(F.lit(1)).alias("n")).where("n > 1"))
    revisits = (join_counted(large, originals, ["digest"], "n").where("name != original.name")
                .select("name", F.col("original.name").alias("original")).distinct())
    # Equal rows are shuffled as one and told apart by number.
    once = captures.groupBy("name").agg(*(F.first(c).alias(c) for c in ("page_id", "url", "html", "digest")),
                                        F.count(F.lit(1)).alias("n"))
    again = F.col("copy") > 0
    rows = (once.join(revisits, "name", "left").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
            .withColumn("original", F.coalesce("original", F.when(again & (F.octet_length("html") >= REVISIT_BYTES), F.col("name"))))
            .withColumn("name", F.when(again, F.concat_ws(":", "name", "copy")).otherwise(F.col("name"))))

    date_field = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    partner = {"WARC-Concurrent-To": F.concat(F.lit("<"), "name", F.lit(">"))}
    host = F.regexp_extract(F.coalesce("url", F.lit("")), "^[a-z]+://([^/?#]*)", 1)
    http_head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                         F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    of_payload = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    request = _record("request", F.concat("name", F.lit(":request")), date_field | partner | {
        "Content-Type": F.lit("application/http; msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")))
    answer = {"Content-Type": F.lit("application/http; msgtype=response")}
    response = _record("response", F.col("name"), date_field | of_payload | answer, F.concat(http_head, "html"))
    revisit = _record("revisit", F.col("name"), date_field | of_payload | answer | {
        "WARC-Profile": F.lit(PROFILE), "WARC-Refers-To": F.concat(F.lit("<"), "original", F.lit(">"))}, http_head)
    metadata = _record("metadata", F.concat("name", F.lit(":metadata")), date_field | partner | {
        "Content-Type": F.lit("application/warc-fields")},
        F.concat(F.lit("page_id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")))
    records = F.array(request, F.when(F.col("original").isNull(), response).otherwise(revisit), metadata)
    (rows.select(F.explode(records).alias("value")).write.option("compression", "gzip").option("lineSep", "\n")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of each record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode().partition(":")
            fields[key.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder, compressed or not:
    its main fields, the head of its HTTP message and the payload (the whole
    block where there is no HTTP message)."""
    kinds = pa.schema([(name, pa.string()) for name in [*RECORD_FIELDS, "http_head"]] + [("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = pa.BufferReader(content.as_buffer())
                packed = content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b"
                stream = io.BufferedReader(gzip.GzipFile(fileobj=data) if packed else data)
                rows, size = [], 0
                for fields, block in parse_records(stream):
                    head = None
                    if fields.get("content-type", "").startswith("application/http"):
                        head, _, block = block.partition(b"\r\n\r\n")
                        head = head.decode(errors="replace")
                    rows.append({name: fields.get(key.lower(), "").strip("<>") or None
                                 for name, key in RECORD_FIELDS.items()} | {"http_head": head, "payload": block})
                    size += len(block)
                    if size >= 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.where(F.col("length") > 0).select("content").mapInArrow(records, RECORDS_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture``, the id of its response, and the
    structs ``request``, ``response`` (a response or revisit) and
    ``metadata`` with all columns of the records that belong to it, NULL
    where one is missing.  If a capture has several records of a kind, any
    one of them is shown.  Other kinds of records are left out."""
    kinds = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    own = F.when(F.col("type").isin(kinds["response"]), F.col("record_id")).otherwise(F.col("concurrent_to"))
    whole = F.struct(*(F.col(c) for c in records.columns))
    return (records.where(F.col("type").isin(sum(kinds.values(), []))).where(own.isNotNull())
            .groupBy(own.alias("capture"))
            .agg(*(F.get(F.collect_list(F.when(F.col("type").isin(types), whole)), F.lit(0)).alias(kind)
                   for kind, types in kinds.items())))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives in the session's shared folder, read them
    back and return per capture its page, the size and SHA-1 of the full
    payload, the kind of record and, for a revisit, the page it refers to."""
    path = scratch_path(pages.sparkSession, "warc")
    write_warc(pages, path)
    page_id = F.nullif(F.regexp_extract(F.col("payload").cast("string"), r"^page_id: (-?\d+)", 1), F.lit(""))
    length = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1).try_cast("bigint")
    refers_to = F.nullif(F.split("refers_to", ":")[2], F.lit(""))
    # Payloads stay where they are; only what is reported of them is joined.
    records = read_warc(pages.sparkSession, path).select(
        "record_id", "type", "concurrent_to", refers_to.cast("bigint").alias("refers_to"),
        F.when(F.col("type") == "metadata", page_id).cast("bigint").alias("page_id"),
        F.when(F.col("type") == "response", F.octet_length("payload")).otherwise(length).cast("bigint").alias("payload_bytes"),
        F.when(F.col("type") == "response", F.sha1("payload"))
        .otherwise(F.regexp_extract("payload_digest", "^sha1:(.*)", 1)).alias("payload_digest"))
    return assemble(records).select(
        "metadata.page_id", "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), "response.refers_to")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """The pages of a data folder, written to archives and read back."""
    return archived_pages(read(spark, root, "pages"))
