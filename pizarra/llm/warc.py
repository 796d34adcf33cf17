"""WARC archives in seekable Zstandard bundles.

Each task writes its records into one file. Records are grouped into frames of
about a megabyte, each compressed alone, and a seek table in a last skippable
frame lists the frames' sizes. An index table maps each record id to its file,
frame and offset in the frame, so one record is read by decompressing one frame.

Among records with equal payloads of some size, the one with the greatest id
holds the payload, and the others are revisits that refer to it.

Defined results: a null payload is an empty one; rows with a null id are written
and never referred to while another id exists; rows that repeat id and payload
are each stored as a response.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pizarra.llm.files import reading, task_file, writing
from pizarra.sources.tables import cut_lineage

_FRAME_BYTES = 1 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "id bigint, path string, frame int, offset int, length int"
_RECORD = "id bigint, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"


def _name(id_: int | None) -> str:
    return f"<urn:record:{'' if id_ is None else id_}>"


def record(id_: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """A response record, or a revisit of the record ``refers_to``; ``digest`` is the payload's SHA-1 in hex."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"" if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(id_),
              "WARC-Date": date, "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _name(refers_to)}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The parts of a record that ``record`` wrote."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(digits) if (digits := fields.get(name, "").strip("<>").rpartition(":")[2]) else None
    response = fields["WARC-Type"] == "response"
    return {"id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            "refers_to": number("WARC-Refers-To"), "payload": payload if response else None}


def write_archive(pages: DataFrame, id_column: str, url: str, payload: str, folder: str,
                  least_revisit_bytes: int = 1000) -> DataFrame:
    """Write one record per page and return the index: id, path, frame, offset and length."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("bigint").alias("id"), F.col(url).alias("url"), body.alias("payload"),
                        F.octet_length(body).alias("size"), F.sha1(body).alias("digest"))
    first = (rows.where(F.col("size") >= least_revisit_bytes).groupBy("digest", "size")
             .agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
             .select("digest", "size", "first"))
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    linked = rows.join(first, ["digest", "size"], "left").select(
        "id", "url", F.when(~revisit, F.col("payload")).alias("payload"), "size", "digest",
        F.when(revisit, F.col("first")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, packer = task_file(folder, ".warc.zst"), zstandard.ZstdCompressor(level=3)
        frames, held, size, places = [], [], 0, []
        with writing(path) as out:
            def close_frame() -> None:
                packed = packer.compress(b"".join(held))
                out.write(packed)
                frames.append((len(packed), size))

            for batch in batches:
                for row in zip(*(column for column in batch.columns)):
                    data = record(*(value.as_py() for value in row), date)
                    places.append((row[0].as_py(), path, len(frames), size, len(data)))
                    held.append(data)
                    size += len(data)
                    if size >= _FRAME_BYTES:
                        close_frame()
                        held, size = [], 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*places) if places else [[]] * 5, (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()))],
                    ["id", "path", "frame", "offset", "length"])
                places = []
            if held:
                close_frame()
            table = b"".join(struct.pack("<II", *frame) for frame in frames)
            out.write(struct.pack("<II", _SKIPPABLE, len(table) + 9) + table
                      + struct.pack("<IBI", len(frames), 0, _SEEKABLE))

    return cut_lineage(linked.mapInArrow(write, _INDEX))


def seek_table(file) -> np.ndarray:
    """Where each frame of a bundle starts, and where the last one ends."""
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(file.size() - 9 - 8 * count)
    packed = np.frombuffer(file.read(8 * count), "<u4").reshape(-1, 2)[:, 0]
    return np.concatenate([[0], np.cumsum(packed, dtype=np.int64)])


def read_archive(index: DataFrame) -> DataFrame:
    """The records that the index lists; ``payload`` is null for revisits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = frame = file = None
        schema = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            found, held = [], 0
            for row in batch.to_pylist():
                if row["path"] != path:
                    path, frame, file = row["path"], None, reading(row["path"])
                    starts = seek_table(file)
                if row["frame"] != frame:
                    frame = row["frame"]
                    file.seek(int(starts[frame]))
                    data = zstandard.ZstdDecompressor().decompress(file.read(int(starts[frame + 1] - starts[frame])))
                found.append(parse_record(data[row["offset"]:row["offset"] + row["length"]]))
                held += row["length"]
                if held > 1 << 24:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)

    # One file to a task: the index alone is too small to tell how much is read.
    files = max(index.select("path").distinct().count(), 1)
    return index.repartition(files, "path").sortWithinPartitions("path", "frame", "offset").mapInArrow(read, _RECORD)
