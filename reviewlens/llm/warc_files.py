"""Read and write WARC 1.1 files on the executors, streaming one record at a time."""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlens.sources import files

SUFFIX = ".warc.gz"
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 31
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = (
    "file string, headers map<string, string>, http_head binary, payload binary"
)
_WARCINFO_BODY = b"software: reviewlens\r\nformat: WARC File Format 1.1\r\n"


def write_records(
    records: DataFrame, output_dir: str, date: str, compression_level: int = 1
) -> int:
    """Write rows of binary ``head`` and ``payload`` to a new directory and return the row count.

    Each task writes one file, starting with a ``warcinfo`` record for ``date``. Each record is a
    separate gzip member, allowing random access by offset. Output goes to a hidden temporary file
    and is renamed to a deterministic name, so task retries leave no partial or duplicate archives.
    """
    spark = records.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    files.create_marker(spark, f"{output_dir}/_STARTED")
    uri = files.to_arrow_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = FileSystem.from_uri(uri)
        filename = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        n_records = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            sink.write(
                zlib.compress(
                    _build_warcinfo_record(filename, date),
                    compression_level,
                    _GZIP_WBITS,
                )
            )
            for batch in chain([first_batch], batches):
                for head, payload in zip(batch["head"], batch["payload"]):
                    record = b"".join(
                        [head.as_buffer(), payload.as_buffer(), _RECORD_END]
                    )
                    sink.write(zlib.compress(record, compression_level, _GZIP_WBITS))
                n_records += len(batch)
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch({"n_records": [n_records]})

    partition_counts = records.select("head", "payload").mapInArrow(
        write_partition, "n_records long"
    )
    n_records = partition_counts.agg(F.sum("n_records")).first()[0] or 0
    files.create_marker(spark, f"{output_dir}/_SUCCESS")
    return n_records


def read_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a directory, failing on truncated records.

    ``headers`` has lowercase keys. HTTP blocks are split into ``http_head`` and ``payload``; other
    blocks go entirely into ``payload``. Files are streamed, so they can be any size.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            fs, path = FileSystem.from_uri(uri)
            with fs.open_input_stream(path, compression=None) as raw:
                stream = (
                    gzip.GzipFile(fileobj=raw, mode="rb")
                    if path.endswith(".gz")
                    else raw
                )
                rows, n_bytes = [], 0
                for headers, http_head, payload in parse_records(
                    io.BufferedReader(stream)
                ):
                    rows.append((uri, headers, http_head, payload))
                    if (n_bytes := n_bytes + len(payload) + 1024) > _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema)
                        rows, n_bytes = [], 0
                if rows:
                    yield pa.record_batch(list(zip(*rows)), schema)

    uris = files.list_file_uris(spark, source_dir, pathGlobFilter="*.{warc,warc.gz}")
    return uris.mapInArrow(read_files, _RECORD_SCHEMA)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Yield (WARC headers, HTTP headers, payload) for each record in an uncompressed stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {version[:40]!r}")
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip(" \t")
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"The WARC record {headers.get('warc-record-id')} is torn")
        if headers.get("content-type", "").startswith("application/http"):
            http_head, _, payload = block.partition(_RECORD_END)
            yield headers, http_head, payload
        else:
            yield headers, b"", block


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    head = (
        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{uuid.uuid4().urn}>\r\n"
        f"WARC-Date: {date}\r\nWARC-Filename: {filename}\r\n"
        f"Content-Type: application/warc-fields\r\nContent-Length: {len(_WARCINFO_BODY)}\r\n\r\n"
    )
    return head.encode() + _WARCINFO_BODY + _RECORD_END
