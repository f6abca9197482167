"""WARC archives on shared storage, written and read through an index.

Every task writes one archive, a gzip member for each record, and reports the
offset, length, URL and digest of each. The index is a Parquet table and names
only archives of tasks that were committed, so a repeated or lost task leaves
at most a file that nothing refers to. Readers sort the selected index rows by
position and fetch neighbouring records in one range read.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.corpus import read_corpus
from spendlens.session import job_dir

#: Ranges closer than this are fetched together, up to the size of one read.
GAP, READ = 64 << 10, 8 << 20
#: Compressed bytes of records that one task reads back.
TASK_BYTES = 16 << 20
#: Shorter payloads are stored again rather than referred to.
SMALLEST_REVISIT = 100
INDEX = "page_id long, url string, payload_digest string, archive string, offset long, length long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
          "payload_bytes long, payload binary")


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the path within it."""
    return fs.FileSystem.from_uri(os.path.normpath("/" + folder.lstrip("/")) if folder.startswith("/") else folder)


def encode_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member. A revisit holds the HTTP head without the body."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def decode_record(member: bytes) -> dict:
    """The fields of one record; a response whose payload doesn't match its digest is an error."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, response = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "response"
    if response and hashlib.sha256(body).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(key: str) -> int | None:
        number = fields.get(key, "").strip("<>").rpartition(":")[2]
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload": body if response else None}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of (page_id, url, html) and return the index.

    A null html is an empty payload. Of equal payloads of 100 bytes or more
    the one with the smallest page id is stored, the others revisit it; pages
    without an id are always stored, and so are repeated rows. Only
    ids and digests are shuffled to find them, then pages meet their reference
    by page id and digest, so that a payload shared by many pages loads no task.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2(F.encode("html", "utf-8"), 256))
    large = rows.where(F.octet_length("html") >= SMALLEST_REVISIT).select("page_id", "digest")
    shared = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = (large.join(shared, "digest").where(F.col("page_id") != F.col("refers_to"))
                .select("page_id", "digest", "refers_to").distinct())
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        disk, root = storage(folder)
        disk.create_dir(root, recursive=True)
        archive, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or disk.open_output_stream(f"{root}/{archive}", compression=None)
            index = []
            for page, url, html, digest, refers in batch.itertuples(index=False):
                record = encode_record(page, url, html.encode(), digest, refers, date)
                out.write(record)
                index.append((page and int(page), url, digest, archive, offset, len(record)))
                offset += len(record)
            yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")], dtype=object)
        if out:
            out.close()

    # Ids travel as text, and results as objects: next to a null, pandas would turn numbers into floats.
    text = [F.col(c).cast("string") for c in ("page_id", "url", "html", "digest", "refers_to")]
    rows.join(revisits, ["page_id", "digest"], "left").select(*text).mapInPandas(
        write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(selected: DataFrame, folder: str) -> DataFrame:
    """The records that ``selected`` rows of the index point at; a revisit has a null payload.

    The records' total length decides into how many tasks the reading is cut.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        disk, root = storage(folder)
        for batch in batches:
            end = batch["offset"] + batch["length"]
            apart = (batch["archive"] != batch["archive"].shift()) | (batch["offset"] - end.shift() > GAP)
            stretch = apart.cumsum()
            part = (batch["offset"] - batch.groupby(stretch)["offset"].transform("min")) // READ
            for _, near in batch.groupby([stretch, part]):
                start = int(near["offset"].iloc[0])
                with disk.open_input_file(f"{root}/{near['archive'].iloc[0]}") as file:
                    data = file.read_at(int(near["offset"].iloc[-1] + near["length"].iloc[-1]) - start, start)
                yield pd.DataFrame([decode_record(data[o - start:o - start + n]) for o, n in zip(near["offset"], near["length"], strict=True)],
                                   dtype=object)

    tasks = 1 + (selected.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return (selected.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInPandas(read, RECORD))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    folder = job_dir(spark, "page_archive")
    return read_archives(write_archives(read_corpus(spark, base_dir, "pages"), folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
