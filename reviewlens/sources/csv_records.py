"""Strict parsing of input CSV files on the executors.

Spark's parser either assumes one line ending for all files or rewrites quoted line endings, and it
reads an unclosed quote as one long final field. This can silently alter or drop rows in externally
produced files.
"""

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem

_BATCH_CHARACTERS = 4 << 20
_FIELD_SIZE_LIMIT = 2**31 - 1


def iter_records(uri: str) -> Iterator[list[str]]:
    """Stream the header and records of a CSV file, skipping blank lines."""
    csv.field_size_limit(_FIELD_SIZE_LIMIT)
    fs, path = FileSystem.from_uri(uri)
    with io.TextIOWrapper(
        fs.open_input_stream(path), "utf-8-sig", newline=""
    ) as stream:
        reader, n_fields = csv.reader(stream, strict=True), None
        try:
            for record in filter(None, reader):
                if len(record) != (n_fields := n_fields or len(record)):
                    raise csv.Error(
                        f"{len(record)} fields where the header has {n_fields}"
                    )
                yield record
        except (csv.Error, UnicodeError) as exc:
            raise ValueError(
                f"Malformed CSV in {uri}, line {reader.line_num}: {exc}"
            ) from None


def read_files(
    batches: Iterator[pa.RecordBatch], header: list[str]
) -> Iterator[pa.RecordBatch]:
    """Read each ``uri`` into size-limited Arrow batches. Every file must match ``header``."""
    schema = pa.schema([(name, pa.string()) for name in header])
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        rows, buffer, n_chars = iter_records(uri), [], 0
        if (actual_header := next(rows, header)) != header:
            raise ValueError(f"The header of {uri} is {actual_header}, not {header}")
        for row in rows:
            buffer.append(row)
            if (n_chars := n_chars + sum(map(len, row)) + len(row)) > _BATCH_CHARACTERS:
                yield pa.record_batch(list(zip(*buffer)), schema)
                buffer, n_chars = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema)
