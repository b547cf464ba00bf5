"""Write and read web archives: WARC records in ZIP packages, read by range.

A package holds ``archive/data.warc.gz`` (one gzip member per record) and
``indexes/index.cdxj`` (one line per record with its offset and length), both stored without
further compression.  The reader finds the members from the ZIP's central directory, also in its
64-bit form, reads the index, and then fetches just the bytes of each record.  Packages are never
unpacked.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 1 << 30
PIECE_BYTES = 16 << 20


def _files(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return pyarrow.fs.FileSystem.from_uri(path if urlsplit(path).scheme else f"file://{path}")


def mark_revisits(pages: DataFrame, *, id_col: str, payload_col: str, least: int = 100) -> DataFrame:
    """Add ``digest`` (hex SHA-256 of the payload) and ``refers_to``.

    Of the records with equal payloads of at least ``least`` bytes, the one with the smallest id is
    stored in full; ``refers_to`` of the others is that id, and null everywhere else.  Rows without
    an id are always stored in full.  Payloads are only shuffled by id, which spreads evenly.
    """
    digests = pages.withColumn("digest", F.sha2(payload_col, 256))
    large = digests.where((F.length(payload_col) >= least) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), "digest")
    firsts = large.groupBy("digest").agg(F.min("_id").alias("refers_to"), F.count("*").alias("_n"))
    revisits = large.join(firsts.where("_n > 1"), "digest").where("_id <> refers_to").select(
        "_id", "refers_to").distinct()
    return digests.join(revisits, F.col(id_col) == F.col("_id"), "left").drop("_id")


def _record(row: dict) -> bytes:
    """One WARC record: the whole HTTP answer, or for a revisit its header only."""
    payload, first = row["payload"] or b"", row["refers_to"]
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first else http + payload
    uri = "".join(c for c in row["uri"] or "" if c not in "\r\n")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}",
            f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {row['date']}",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{row['digest']}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if first:
        head += [f"WARC-Refers-To: <{first}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(folder: str):
    def package(rows: Iterator[dict]) -> tuple[str, int]:
        """Write rows to a new package until it is full; its path and number of records."""
        files, base = _files(folder)
        name, lines, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with files.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                for row in rows:
                    record = gzip.compress(_record(row), 1, mtime=0)
                    data.write(record)
                    lines.append(json.dumps({"url": row["uri"], "offset": at, "length": len(record)}))
                    at += len(record)
                    if at >= PACKAGE_BYTES:
                        break
            with archive.open(INDEX, "w", force_zip64=True) as index:
                index.write("\n".join(lines).encode())
        return f"{folder}/{name}", len(lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for row in rows:
            path, records = package(_chain(row, rows))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return run


def _chain(first: dict, rest: Iterator[dict]) -> Iterator[dict]:
    yield first
    yield from rest


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write records to packages under ``folder``; returns ``path``, ``records`` of each package.

    ``records`` has ``record_id`` and ``refers_to`` (URIs; null unless a revisit), ``uri``, ``date``
    (ISO 8601), ``digest`` and ``payload`` (binary).  Each task writes its own packages under new
    names.  The list of packages, kept in ``folder/packages``, names only those of tasks that
    succeeded, so a repeated task leaves no record twice.
    """
    files, base = _files(folder)
    files.create_dir(base, recursive=True)
    records.select("record_id", "refers_to", "uri", "date", "digest", "payload").mapInArrow(
        _write(folder), "path string, records long").write.parquet(f"{folder}/packages")
    return records.sparkSession.read.parquet(f"{folder}/packages")


def zip_members(file: pa.NativeFile, size: int) -> dict[str, tuple[int, int]]:
    """Place and length of every stored member's content, from the central directory."""
    def read(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[end - 20:end - 16] == b"PK\6\7" and end >= 20:
        record = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8", "replace")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        at += 46 + name_size + extra_size + note_size
        while len(extra) >= 4:
            kind, field_size = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{field_size // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + field_size:]
        if method == 0:
            name_size, extra_size = struct.unpack("<HH", read(header + 26, 4))
            members[name] = (header + 30 + name_size + extra_size, packed)
    return members


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every record's place, taken from the packages' indexes."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            files, name = _files(path)
            with files.open_input_file(name) as file:
                members = zip_members(file, file.size())
                start, length = members[INDEX]
                file.seek(start)
                lines = [json.loads(x) for x in file.read(length).splitlines()]
            for i in range(0, len(lines), 10_000):
                part = lines[i:i + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(part)), pa.array([members[DATA][0] + x["offset"] for x in part]),
                     pa.array([x["length"] for x in part])], names=["path", "offset", "length"])


def parse_record(data: bytes) -> dict:
    """A record's type, ids, digest, payload and payload length.

    A revisit holds no payload; its length comes from the stored HTTP header.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    field = dict(x.split(": ", 1) for x in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = block[:int(field["Content-Length"])].partition(b"\r\n\r\n")
    answer = dict(x.split(": ", 1) for x in http.decode("latin-1").split("\r\n")[1:])
    revisit = field["WARC-Type"] == "revisit"
    return {"record_id": field["WARC-Record-ID"].strip("<>"), "record_type": field["WARC-Type"],
            "refers_to": field["WARC-Refers-To"].strip("<>") if revisit else None,
            "uri": field["WARC-Target-URI"], "digest": field["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": None if revisit else payload,
            "payload_bytes": int(answer["Content-Length"]) if revisit else len(payload)}


RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("uri", pa.string()), ("digest", pa.string()), ("payload", pa.binary()),
                    ("payload_bytes", pa.int64())])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, file = None, None
    for batch in batches:
        rows, size = [], 0
        for place in batch.to_pylist():
            if place["path"] != path:
                if file:
                    file.close()
                path = place["path"]
                files, name = _files(path)
                file = files.open_input_file(name)
            file.seek(place["offset"])
            rows.append(parse_record(gzip.decompress(file.read(place["length"]))))
            size += rows[-1]["payload_bytes"]
            if size > PIECE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD)
    if file:
        file.close()


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in ``path``.

    Returns ``record_id``, ``record_type`` (response or revisit), ``refers_to``, ``uri``, ``digest``,
    ``payload`` (null for revisits) and ``payload_bytes``.  A package is read by many tasks, each
    taking a range of it.
    """
    places = packages.select("path").mapInArrow(_locate, "path string, offset long, length long")
    piece = F.floor(F.col("offset") / PIECE_BYTES)
    return places.withColumn("piece", piece).repartition("path", "piece").sortWithinPartitions(
        "path", "offset").select("path", "offset", "length").mapInArrow(
        _fetch, "record_id string, record_type string, refers_to string, uri string, digest string, "
                "payload binary, payload_bytes long")
