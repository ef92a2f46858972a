"""Web archives (WARC 1.1): writing, normalising to one gzip member per record, and reading.

An archive compressed as a single gzip stream can only be read from its
start.  The normaliser inflates such a stream once, chunk by chunk, rewrites
every record as a gzip member of its own and writes an index of offsets
beside it, after which any record can be read alone.

Files are opened through ``pyarrow.fs`` by URI, so archives may lie in any
store that the executors reach.  Each file is written under a name of its own
attempt and renamed when complete, so a task that runs twice leaves one file.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.session import scratch_path

# Payloads under this size are stored again rather than referred to.
LEAST_REVISIT = 100
# Payload bytes per archive file, roughly.
FILE_BYTES = 1_000_000_000
CHUNK = 1 << 20
# Compressed bytes read by a task when records are read back.
READ_BYTES = 64_000_000
_GZIP = 16 + zlib.MAX_WBITS
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_INDEX_SCHEMA = "file string, offset bigint, length bigint"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else re.sub(r"^file:/*", "file:///", uri))


def record(kind: str, page_id: str, url: str, payload: bytes, digest: str, size: int, refers_to: str | None) -> bytes:
    """One WARC record: an HTTP response whose body is the payload, or a revisit with its headers alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    block = http + (payload if kind == "response" else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z",
             "WARC-Target-URI: " + _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url),
             "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Inflate gzip data of one or many members in bounded pieces; data that isn't gzip passes unchanged."""
    plain, unzip, first = False, zlib.decompressobj(_GZIP), True
    for chunk in chunks:
        if first:
            plain, first = chunk[:2] != b"\x1f\x8b", False
        if plain:
            yield chunk
            continue
        while chunk:
            piece = unzip.decompress(chunk, CHUNK)
            if piece:
                yield piece
            chunk = unzip.unconsumed_tail
            if unzip.eof:
                chunk, unzip = unzip.unused_data.lstrip(b"\0"), zlib.decompressobj(_GZIP)


def split_records(data: Iterable[bytes]) -> Iterator[bytes]:
    """Cut an uncompressed WARC stream into records, each with its closing blank lines."""
    held = bytearray()
    need = None
    for piece in data:
        held += piece
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                length = re.search(rb"(?im)^content-length:[ \t]*(\d+)", held[:end + 2])
                if not held.startswith(b"WARC/") or length is None:
                    raise ValueError("not a WARC record: " + repr(bytes(held[:60])))
                need = end + 4 + int(length[1]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held.strip(b"\r\n\0"):
        raise ValueError("the archive ends inside a record")


def read_chunks(uri: str) -> Iterator[bytes]:
    store, path = open_store(uri)
    with store.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(CHUNK):
            yield chunk


class _Whole:
    """An output file that gets its name only once it is complete."""

    def __init__(self, uri: str):
        self.store, self.path = open_store(uri)
        self.attempt = f"{self.path}.{uuid.uuid4().hex}"
        self.store.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.stream = self.store.open_output_stream(self.attempt, compression=None)

    def write(self, data: bytes) -> None:
        self.stream.write(data)

    def close(self) -> None:
        self.stream.close()
        self.store.move(self.attempt, self.path)


def write_archives(records: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Write ``(page_id, url, payload, digest, size, kind, refers_to)`` as archives of one gzip stream each.

    One file per partition and about ``FILE_BYTES`` of payload; returns ``(file)``.
    """

    def write(batches):
        part, out, held, files = TaskContext.get().partitionId(), None, 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    files.append(f"{folder}/{part:06d}-{len(files):04d}.warc.gz")
                    out, gzip = _Whole(files[-1]), zlib.compressobj(level, zlib.DEFLATED, _GZIP)
                out.write(gzip.compress(record(row["kind"], row["page_id"], row["url"], row["payload"] or b"",
                                               row["digest"], row["size"], row["refers_to"])))
                held += row["size"]
                if held >= FILE_BYTES:
                    out.write(gzip.flush())
                    out.close()
                    out, held = None, 0
        if out is not None:
            out.write(gzip.flush())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], names=["file"])

    return records.mapInArrow(write, "file string")


def normalise_archives(files: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite each archive in ``files`` (column ``file``) with one gzip member per record.

    A member-wise copy and its index ``<name>.idx`` (a line ``offset length``
    per record) are written to ``folder``.  Returns the index rows ``(file,
    offset, length)``.  Memory holds one record at a time.  Archives that are
    uncompressed or already member-wise are accepted too.
    """

    def normalise(batches):
        for batch in batches:
            for source in batch.column("file").to_pylist():
                target = f"{folder}/{source.rpartition('/')[2]}"
                out, index, offset = _Whole(target), [], 0
                for one in split_records(inflate(read_chunks(source))):
                    gzip = zlib.compressobj(level, zlib.DEFLATED, _GZIP)
                    member = gzip.compress(one) + gzip.flush()
                    out.write(member)
                    index.append((offset, len(member)))
                    offset += len(member)
                out.close()
                beside = _Whole(target + ".idx")
                beside.write("".join(f"{a} {n}\n" for a, n in index).encode())
                beside.close()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([target] * len(index), pa.string()), pa.array([a for a, _ in index], pa.int64()),
                     pa.array([n for _, n in index], pa.int64())], names=["file", "offset", "length"])

    return files.mapInArrow(normalise, _INDEX_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Read records of normalised archives by their index rows.

    Returns ``(page_id, url, record_type, payload_bytes, payload_digest,
    refers_to)``, ids as strings.  Size and digest of a response are computed
    from its payload; a revisit states those of the payload it refers to.
    """
    columns = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"]

    def read(batches):
        opened: tuple[str, object] = ("", None)
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if opened[0] != file:
                    store, path = open_store(file)
                    opened = (file, store.open_input_file(path))
                opened[1].seek(offset)
                rows.append(_parsed(zlib.decompress(opened[1].read(length), _GZIP)))
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [(c, pa.int64() if c == "payload_bytes" else pa.string()) for c in columns]))

    return index.mapInArrow(read, ", ".join(f"{c} {'bigint' if c == 'payload_bytes' else 'string'}" for c in columns))


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parsed(data: bytes) -> dict[str, object]:
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    kind, page = warc["warc-type"], re.compile(r"<urn:page:(.*)>")
    own = kind == "response"
    refers = warc.get("warc-refers-to")
    return {"page_id": page.match(warc["warc-record-id"])[1], "url": warc["warc-target-uri"], "record_type": kind,
            "payload_bytes": len(payload) if own else int(_headers(http)["content-length"]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if own
            else warc["warc-payload-digest"].partition(":")[2],
            "refers_to": page.match(refers)[1] if refers else None}


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """Rows for ``write_archives``: a response per distinct payload, revisits for its repetitions.

    Of the pages with equal payloads of ``LEAST_REVISIT`` bytes or more, the one with the
    smallest id is the response.  Rows that repeat that very id are responses
    as well, and so are rows without an id.  A null page is an empty payload.
    """
    payload = F.coalesce(F.encode(F.col(html_col).cast("string"), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"),
                        payload.alias("payload"))
    keyed = rows.select("id", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("size")).where(
        (F.col("size") >= LEAST_REVISIT) & F.col("id").isNotNull())
    firsts = keyed.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("final")).where(
        F.col("first") != F.col("final"))
    # Few rows as a rule, so that the pages themselves needn't be shuffled; Spark decides by the stored size.
    firsts = stored(firsts.drop("final"), "repeated-payloads")
    most = 64_000_000 // 80
    small = firsts.limit(most + 1).count() <= most
    joined = (rows.withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload").cast("long")})
              .join(F.broadcast(firsts) if small else firsts, "digest", "left"))
    revisit = F.col("id").isNotNull() & F.col("first").isNotNull() & (F.col("id") != F.col("first"))
    return joined.select(
        F.col("id").cast("string").alias("page_id"), "url", F.when(~revisit, F.col("payload")).alias("payload"),
        "digest", "size", F.when(revisit, "revisit").otherwise("response").alias("kind"),
        F.when(revisit, F.col("first")).cast("string").alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Archive ``pages``, normalise the archives and read every record back.

    Archives go to ``folder``, by default a new one in the cluster's shared
    folder.  Returns what ``read_records`` does, ids in their own type.
    """
    base = folder or scratch_path(pages.sparkSession, "archives")
    written = stored(write_archives(page_records(pages, id_col, url_col, html_col), f"{base}/streams"), "archive-files")
    cores = pages.sparkSession.sparkContext.defaultParallelism
    files = written.repartition(max(cores, written.count()))
    index = stored(normalise_archives(files, f"{base}/records"), "archive-index")
    id_type = pages.schema[id_col].dataType.simpleString()
    # Many short index rows stand for much data: deal them out by the bytes they point to.
    parts = max(cores, (index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES)
    records = read_records(index.repartitionByRange(parts, "file", "offset"))
    blank = F.lit("None")
    return records.withColumns({
        "page_id": F.when(F.col("page_id") != blank, F.col("page_id")).cast(id_type),
        "refers_to": F.col("refers_to").cast(id_type)}).withColumnRenamed("page_id", id_col)
