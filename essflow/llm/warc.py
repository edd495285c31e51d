"""Web archives: write pages as WARC, normalise whole-file gzip, index records and read them back.

Archives written as one gzip stream can't be entered in the middle. The normaliser inflates such a
file once, in small steps, writes every record as a gzip member of its own and lists where each
begins in an index file beside it. Any record can then be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.llm.common import fixed, text_of, with_workers
from essflow.session import run_folder

STEP = 1 << 20
LEVEL = 4
# Payloads held while records are read back.
READ_BYTES = 32 << 20
# Payloads of more than one in so many pages are sent to every task; there can be no more of them than this.
FREQUENT_PAYLOADS = 10_000
DATE = "2000-01-01T00:00:00Z"  # pages carry no capture time
INDEX = "archive string, offset long, length long, record_type string, page string"
NO_PAGE = "<urn:uuid:00000000-0000-0000-0000-000000000000>"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: str | None) -> str:
    return NO_PAGE if page is None else f"<urn:page:{page}>"


def page_of(name: str) -> str | None:
    """The page that a record id names."""
    return None if name == NO_PAGE else name[10:-1]


def record(page: str | None, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """A WARC response record, or a revisit of another page with the same payload, which it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {record_id(page)}", f"WARC-Date: {DATE}",
            f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url) or 'about:blank'}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(refers_to)}"]
    block = http if refers_to else http + payload
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def header_fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and whole bytes of each record in a stream of inflated archive data."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while (end := held.find(b"\r\n\r\n")) >= 0:
            fields = header_fields(bytes(held[:end]))
            size = end + 8 + int(fields["content-length"])
            if len(held) < size:
                break
            yield fields, bytes(held[:size])
            del held[:size]
    if held:
        raise ValueError("the archive ends inside a record")


def inflated(source) -> Iterator[bytes]:
    """The data of a gzip file of one or many members, in steps of bounded size."""
    inflater = zlib.decompressobj(31)
    while data := source.read(STEP):
        while data:
            yield inflater.decompress(data, STEP)
            data = inflater.unconsumed_tail
            if inflater.eof:
                data, inflater = inflater.unused_data, zlib.decompressobj(31)
    yield inflater.flush()


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(LEVEL, wbits=31)
    return packer.compress(data) + packer.flush()


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Write each partition as one WARC file that is a single gzip stream; returns the files' names.

    Of pages with equal payloads the one with the greatest id is the response, the others revisit it.
    A repeated attempt writes a file of its own, and only files in the result count.
    """
    payload = F.encode(text_of(html_col), "UTF-8")
    given = pages.select(F.col(id_col).cast("string").alias("page"), F.col(id_col).alias("id"), text_of(url_col).alias("url"),
                         payload.alias("payload"), F.sha1(payload).alias("same"))
    first = fixed(given.groupBy("same").agg(F.max("id").cast("string").alias("first_page"), F.count("*").alias("n")))
    # Pages with a frequent payload stay where they are, so that they don't meet in one task.
    is_frequent = F.col("n") > (first.agg(F.sum("n")).first()[0] or 0) // FREQUENT_PAYLOADS
    frequent = F.broadcast(first.filter((F.col("n") > 1) & is_frequent))
    named = given.join(frequent, "same").unionByName(
        given.join(frequent, "same", "left_anti").join(first.filter((F.col("n") == 1) | ~is_frequent), "same"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _opened(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        packer, written = zlib.compressobj(LEVEL, wbits=31), 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for frame in frames:
                for page, url, data, other in frame.itertuples(index=False):
                    own = page is None or other is None or page == other
                    out.write(packer.compress(record(page, url, bytes(data), None if own else other)))
                    written += 1
            out.write(packer.flush())
        if written:
            yield pd.DataFrame({"archive": [name]})

    return fixed(named.select("page", "url", "payload", "first_page").mapInPandas(run, "archive string"))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each named archive with one gzip member per record, an index file beside it, and return the index."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _opened(folder)
        for frame in frames:
            for name in frame["archive"]:
                target, index, offset = f"{uuid.uuid4().hex}.records.warc.gz", [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as source, store.open_output_stream(f"{path}/{target}", compression=None) as out:
                    for fields, data in records(inflated(source)):
                        member = _member(data)
                        out.write(member)
                        index.append((target, offset, len(member), fields["warc-type"], page_of(fields["warc-record-id"])))
                        offset += len(member)
                with store.open_output_stream(f"{path}/{target}.index.jsonl", compression=None) as out:
                    for row in index:
                        out.write(json.dumps(row[1:]).encode() + b"\n")
                yield pd.DataFrame(index, columns=["archive", "offset", "length", "record_type", "page"])

    # One task per archive: the names alone are so small that adaptive execution would join them into one task.
    return fixed(archives.repartition(max(1, archives.count())).mapInPandas(run, INDEX))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read every indexed record by itself: page, url, payload length and digest, type, page it revisits, payload (null for revisits)."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _opened(folder)
        names = ["page", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for frame in frames:
            rows, held = [], 0
            for name, part in frame.groupby("archive", sort=False):
                with store.open_input_file(f"{path}/{name}") as source:
                    for offset, length in zip(part["offset"], part["length"]):
                        source.seek(offset)
                        (fields, data), = records(iter([zlib.decompress(source.read(length), 31)]))
                        block = data[data.index(b"\r\n\r\n") + 4:-4]
                        http, _, payload = block.partition(b"\r\n\r\n")
                        again = fields["warc-type"] == "revisit"
                        # A revisit leaves its payload out, so only its headers tell of it.
                        size, sha1 = ((int(header_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")) if again
                                      else (len(payload), digest(payload)))
                        rows.append((page_of(fields["warc-record-id"]), fields["warc-target-uri"], size, sha1, fields["warc-type"],
                                     page_of(fields["warc-refers-to"]) if again else None, None if again else payload))
                        held += len(data)
                        if held >= READ_BYTES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    return index.mapInPandas(run, "page string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")


def archive_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Write pages to archives, normalise these and read every record back.

    ``folder`` is a new folder that all executors share, by default one below ``spark.checkpoint.dir``; the archives stay
    there. Null html is an empty payload, and empty payloads are equal like any others. A page with a null id is
    a response of its own, read back with a null ``page``. Pages repeated under one id are one record each. Other
    columns of ``pages`` are ignored. An empty table gives an empty result.
    """
    spark = pages.sparkSession
    with_workers(spark)
    folder = folder or run_folder(spark, "archives")
    index = normalise_archives(write_archives(pages, folder, id_col, url_col, html_col), folder)
    return read_records(index, folder)
