"""Web archives in which a payload that several pages share is stored once.

Pages become WARC records.  Of the pages with equal payloads the one with the
smallest id is written as a response, and the others as revisits that refer to it.
Reading the archives back joins every revisit to its response again.
"""

from __future__ import annotations

from collections.abc import Iterator
import gzip
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus_table, stored
from fleetlens.session import ensure_checkpoint_dir

END = "\r\n\r\n"
LEAST_BYTES = 100
RECORD_SCHEMA = ("page_id BIGINT, record_type STRING, refers_to BIGINT, payload_digest STRING, url STRING, "
                 "payload BINARY")


def archive_records(pages: DataFrame, date: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """One WARC record per page (page_id, url, html), as the column ``record``.

    A null html is an empty payload and a null url an empty address.  Payloads under
    ``least_bytes`` are always stored.  Digests travel without their payloads to find
    the first page of each, and partial minima keep a frequent payload from gathering
    in one task.  A page id that occurs twice is written twice.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                          F.length(payload).alias("size"))
    first = (hashed.where(F.col("size") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    later = hashed.select("page_id", "digest").join(first, "digest").where("page_id > first").select(
        "page_id", "digest", F.col("first").alias("refers_to")).distinct()
    joined = hashed.join(later, ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit(END))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20\\x7F]", "%20")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">\r\nWARC-Date: " + date),
        F.lit("\r\nWARC-Target-URI: "), address,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.length(http) + F.when(revisit, 0).otherwise(F.col("size")), F.lit(END), http)
    body = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    return joined.select(F.concat(header.cast("binary"), body).cast("string").alias("record"))


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write the pages as compressed WARC files into the new folder ``path``, one file per task.

    The two line ends after a record are the line separator of Spark's text files.
    """
    archive_records(pages, date).write.option("lineSep", END).text(path, compression="gzip")


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The response and revisit records of one archive, told apart by their stated lengths."""
    at = 0
    while (head := content.find(END.encode(), at)) >= 0:
        fields = dict(line.split(": ", 1) for line in content[at:head].decode().split("\r\n")[1:])
        start = head + len(END)
        stop = start + int(fields["Content-Length"])
        at = stop + len(END)
        if fields["WARC-Type"] not in ("response", "revisit"):
            continue
        payload = content[content.index(END.encode(), start, stop) + len(END):stop]
        page = lambda name: int(fields[name].rstrip(">").rpartition(":")[2]) if name in fields else None
        yield (page("WARC-Record-ID"), fields["WARC-Type"], page("WARC-Refers-To"),
               fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Target-URI"],
               None if fields["WARC-Type"] == "revisit" else payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives in ``path``; a revisit has no payload of its own."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary())
        names = ["page_id", "record_type", "refers_to", "payload_digest", "url", "payload"]
        for batch in batches:
            for content in batch.column(0):
                archive = content.as_py()
                records = list(parse_archive(gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive))
                for i in range(0, len(records), 1000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*records[i:i + 1000]), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def resolved_records(records: DataFrame) -> DataFrame:
    """Every record with the size of its full payload, which a revisit takes from the
    response that it refers to.  Only headers are joined."""
    heads = stored(records.select("page_id", "record_type", "refers_to", "payload_digest", "url",
                                  F.length("payload").cast("bigint").alias("size")), "record-headers")
    found = heads.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("size").alias("full_size"))
    revisits = heads.where("record_type = 'revisit'").drop("size").join(found, "payload_digest", "left")
    return heads.where("record_type = 'response'").unionByName(revisits.withColumnRenamed("full_size", "size"))


def run_archived_pages(spark: SparkSession, base: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages, read the archives back and list every page's record."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(read_corpus_table(spark, base, "pages"), path, date)
    return resolved_records(read_archives(spark, path)).select(
        "page_id", F.col("size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
