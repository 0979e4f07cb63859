"""Web archives: write pages as WARC files, read any WARC files back in parallel.

Each record is a gzip member of its own, as the format recommends. A file can
therefore be cut anywhere: a reading task looks for the start of a member in its
byte range, makes sure by decoding that a WARC header begins there, and owns
every record that starts inside the range.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Identical payloads of at least so many bytes are stored once.
MIN_REVISIT_BYTES = 100
# Bytes of compressed archive that one reading task owns, and how much it fetches at a time.
SPLIT_BYTES = 32 << 20
CHUNK_BYTES = 1 << 20
# A WARC header is recognised within this many decoded bytes.
PROBE_BYTES = 8

# Says of a revisit that its payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if ":" in uri.split("/")[0] else f"file://{uri}")


def _record(record_id: str, kind: str, uri: str, digest: str, length: int, refers_to: str | None, payload: bytes) -> bytes:
    """One gzip member holding one record. A revisit has no payload of its own; its header tells the full one's."""
    # A header value ends with its line, so line ends inside it are encoded as in any URI.
    clean = uri.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", f"WARC-Target-URI: {clean}",
        f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {length}", f"Content-Length: {len(payload)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n") + packer.flush()


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` as gzipped WARC files into ``folder``, a URI that all executors reach.

    ``records`` has record_id, record_type, target_uri, refers_to, payload_digest,
    payload_length and payload (string or binary; null: empty). One row per file
    comes back: path and bytes. A task writes under a name of its own and reports it
    only when the file is complete, so files of failed or repeated attempts are never
    read. An empty partition writes no file. Records are dated with the time of writing.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        path, out, size = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(path, compression=None)
                size += out.write(_record(*row[:-1], row[-1] or b"")) or 0
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    columns = records.select(
        "record_id", "record_type", F.coalesce("target_uri", F.lit("")), "payload_digest", "payload_length",
        "refers_to", F.col("payload").cast("binary"),
    )
    return columns.mapInArrow(write, "path string, bytes long")


class _Window:
    """The bytes of a file from ``start`` on, fetched as they are needed."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.at, self.held = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        chunk = self.file.read(CHUNK_BYTES)
        self.held += chunk
        return bool(chunk)

    def drop(self, n: int) -> None:
        self.held, self.at = self.held[n:], self.at + n


def _starts_record(window: _Window) -> bool:
    """Does the member at the window's start decode to a WARC header?"""
    probe, fed, seen = zlib.decompressobj(31), 0, b""
    try:
        while len(seen) < PROBE_BYTES and not probe.eof:
            if fed == len(window.held) and not window.more():
                break
            piece = window.held[fed : fed + 512]
            fed += len(piece)
            seen += probe.decompress(piece, PROBE_BYTES)
    except zlib.error:
        return False
    return seen.startswith(b"WARC/1.")


def _find_record(window: _Window, end: int) -> bool:
    """Move the window to the first record that starts before ``end``."""
    while window.at < end:
        found = window.held.find(GZIP_MAGIC)
        if found < 0:
            window.drop(max(0, len(window.held) - len(GZIP_MAGIC) + 1))
            if not window.more():
                return False
            continue
        window.drop(found)
        if window.at < end and _starts_record(window):
            return True
        window.drop(1)
    return False


def _member(window: _Window) -> bytes:
    """Decode the member at the window's start and move past it."""
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        if not window.held and not window.more():
            raise ValueError(f"the archive ends inside the record before byte {window.at}")
        held = window.held
        parts.append(unpack.decompress(held))
        window.drop(len(held) - len(unpack.unused_data))
    return b"".join(parts)


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """The records that start at a byte from ``start`` up to ``end``, in order."""
    window = _Window(file, start)
    while _find_record(window, end):
        head, _, rest = _member(window).partition(b"\r\n\r\n")
        # Names count in any case, and blanks around a value do not.
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        fields = {name.strip().lower(): value.strip(" \t") for name, colon, value in lines if colon}
        payload = rest[: int(fields.get("content-length", len(rest)))]
        yield {
            "record_id": fields.get("warc-record-id", "").strip("<>"),
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri", "").replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:"),
            "payload_length": int(fields.get("warc-payload-length", len(payload))),
            "payload": payload,
        }


def read_warc(spark: SparkSession, files: DataFrame, root: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives listed in ``files`` (path, bytes), below the URI ``root``.

    Large files are read by several tasks, each owning the records that start in its
    byte range. No file gives no rows. A cut-off last record raises an error.
    """
    ranges = files.select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _open_folder(root)
        for batch in batches:
            for path, size, start in zip(*(column.to_pylist() for column in batch.columns)):
                rows, held = [], 0
                with system.open_input_file(path) as file:
                    for record in records_in_range(file, start, min(size, start + split_bytes)):
                        rows.append(record)
                        held += len(record["payload"]) + 500
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return ranges.repartition(tasks).mapInArrow(read, RECORD_SCHEMA)


_ARROW = pa.schema(
    [(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
    + [("payload_length", pa.int64()), ("payload", pa.binary())]
)


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """WARC records for crawled pages, with repeated payloads stored once.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the smallest id is
    a response and the others are revisits that refer to it and carry no payload.
    Record ids are ``urn:page:<id>``; a null id becomes ``urn:page:`` and never counts
    as smallest, unless no page of its group has an id: then all are responses. A
    null payload is empty. Repeated rows are written as often as they occur. Only
    the three named columns are read.
    """
    page = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), F.coalesce(html_col, F.lit("")).alias("payload")
    ).withColumns({"payload_digest": F.sha2(F.col("payload").cast("binary"), 256), "payload_length": F.octet_length("payload").cast("long")})
    firsts = (
        page.where(F.col("payload_length") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 and first is not null")
        .select("payload_digest", "first")
    )
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    return page.join(firsts, "payload_digest", "left").select(
        urn("id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, urn("first")).alias("refers_to"),
        "payload_digest",
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
