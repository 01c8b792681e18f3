"""Tests for lossless WARC round trips and the on-disk format. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import re
from collections import Counter

import duckdb
import pytest
from pyspark import TaskContext

from reviewlens.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from reviewlens.llm.warc import (
    deduplicate_archives,
    read_captures,
    resolve_revisits,
    write_archives,
)
from reviewlens.llm.warc_files import parse_records, read_records, write_records
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, collect_by_id, generate_text
from tests.support import create_df, collect_row_counts

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n\x00" * 30
)
HTMLS = [
    None,
    "",
    "é" * 500,
    "é" * 500,
    "a" * 999,
    "a" * 999,
    generate_text(0, 900_000),
    *[WARC_LIKE_PAYLOAD] * 40,
]
ROWS = [(n, f"http://example.org/{n}", html) for n, html in enumerate(HTMLS)]


def test_payloads_round_trip_and_are_deduplicated(spark, any_scale, tmp_path):
    edge_cases = [
        (None, None, WARC_LIKE_PAYLOAD),
        (3, "http://a/\r\nX: y", "é" * 500),
        ROWS[8],
        (-1, "", "é"),
    ]
    pages_df = create_df(spark, PAGE_SCHEMA, ROWS + edge_cases).repartition(4)
    pages_df = pages_df.selectExpr(
        "*", *(f"1 AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "payload"])
    )
    archive_dir = f"{tmp_path}/with space"
    assert write_archives(pages_df, archive_dir) == len(ROWS + edge_cases)
    rows = resolve_revisits(read_captures(spark, archive_dir)).collect()
    expected = Counter(
        (page_id, (html or "").encode()) for page_id, _, html in ROWS + edge_cases
    )
    assert Counter((row.page_id, bytes(row.payload)) for row in rows) == expected
    assert Counter(row.refers_to for row in rows) == {None: 8, 3: 2, 46: 41}
    assert {"about:blank", "http://a/%0D%0AX:%20y"} < {row.url for row in rows}


def test_write_archives_writes_consistent_headers_and_rejects_overwrite(
    spark, tmp_path
):
    write_archives(
        create_df(spark, PAGE_SCHEMA, ROWS[2:4]).coalesce(1),
        f"{tmp_path}/a",
        date="2025-01-02T03:04:05Z",
    )
    [path] = tmp_path.glob("a/*.warc.gz")
    record_headers = []
    for record in gzip.decompress(path.read_bytes()).split(b"WARC/1.1\r\n")[1:]:
        raw_headers, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        record_headers.append(
            headers := dict(re.findall(r"(\S+): ([^\r]*)", raw_headers.decode()))
        )
        assert int(headers["Content-Length"]) == len(block)
        digest = f"sha1:{hashlib.sha1(block).hexdigest()}"
        assert headers.get("WARC-Block-Digest", digest) == digest
    warcinfo, revisit, response = record_headers
    assert (
        warcinfo["WARC-Filename"] == path.name and int(revisit["Content-Length"]) < 100
    )
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")
    for suffix, field in {
        "": "Record-ID",
        "-Target-URI": "Target-URI",
        "-Date": "Date",
    }.items():
        assert revisit[f"WARC-Refers-To{suffix}"] == response[f"WARC-{field}"]
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, PAGE_SCHEMA, ROWS[:1]), f"{tmp_path}/a")


def test_task_retry_writes_each_record_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    header = "'WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 6\r\n\r\n'"
    ids_df = spark.range(100_000, 160_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    records_df = ids_df.selectExpr(
        f"binary({header}) AS head", "binary(string(id)) AS payload"
    )
    assert write_records(records_df, f"{tmp_path}/a", "2025-01-01T00:00:00Z") == 60_000
    result_df = read_records(spark, f"{tmp_path}/a").where(
        "headers['warc-type'] = 'resource'"
    )
    assert result_df.selectExpr("count(*)", "count(DISTINCT payload)").first() == (
        60_000,
        60_000,
    )


def test_revisit_without_matching_response_stays_unresolved(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Target-URI: http://a/\r\n folded\r\n"
        b"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    row = collect_by_id(resolve_revisits(read_captures(spark, str(tmp_path))), "url")[
        "http://a/ folded"
    ]
    assert (row.record_type, row.payload, row.refers_to) == ("revisit", None, None)


def build_warc_record(name, day, kind, body=b"", **headers):
    http_head = (
        b"" if "Content_Type" in headers else f"HTTP/1.1 200 {name}\r\n\r\n".encode()
    )
    defaults = {
        "WARC_Type": kind,
        "WARC_Record_ID": f"<urn:{name}>",
        "WARC_Target_URI": name,
        "WARC_Date": f"2025-01-0{day}T00:00:00Z",
        "Content_Type": "application/http; msgtype=response",
        "Content_Length": len(http_head + body),
    }
    header_lines = "".join(
        f"{k.replace('_', '-')}: {v}\r\n" for k, v in (defaults | headers).items()
    )
    return f"WARC/1.0\r\n{header_lines}\r\n".encode() + http_head + body + b"\r\n\r\n"


def test_third_party_archives_are_resolved_and_deduplicated(spark, any_scale, tmp_path):
    image = bytes(range(256)) * 8
    base32_digest = f"sha1:{base64.b32encode(hashlib.sha1(image).digest()).decode()}"
    not_modified = {
        "WARC_Profile": "revisit/server-not-modified",
        "WARC_Payload_Digest": "sha1:0",
    }
    records = [
        build_warc_record("late", 5, "response", image),
        build_warc_record("first", 1, "response", image),
        build_warc_record("by-digest", 6, "revisit", WARC_Payload_Digest=base32_digest),
        build_warc_record(
            "by-id", 7, "revisit", WARC_Refers_To="<urn:late>", **not_modified
        ),
        build_warc_record("dns", 2, "response", b"small", Content_Type="text/dns"),
        build_warc_record(
            "dns-again",
            3,
            "revisit",
            WARC_Refers_To="<urn:dns>",
            Content_Type="text/dns",
        ),
        build_warc_record(
            "orphan",
            8,
            "revisit",
            WARC_Payload_Digest="md5:1",
            WARC_Refers_To="<urn:gone>",
        ),
        build_warc_record("asked", 1, "request"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    assert deduplicate_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out") == 7
    before, after = (
        collect_by_id(
            resolve_revisits(read_captures(spark, f"{tmp_path}/{subdir}")), "url"
        )
        for subdir in ("in", "out")
    )
    for column in ("date", "content_type", "http_head", "payload"):
        assert {url: row[column] for url, row in after.items()} == {
            url: row[column] for url, row in before.items()
        }
    references = {
        url: row.pointer.record_id for url, row in after.items() if row.pointer
    }
    duplicates = dict.fromkeys(["late", "by-digest", "by-id"], after["first"].record_id)
    assert references == duplicates | {"orphan": "<urn:gone>"}
    assert all(after[url].payload == image for url in duplicates)
    assert (after["dns-again"].payload, after["orphan"].stated_digest) == (
        b"small",
        "md5:1",
    )


@pytest.mark.parametrize(
    "data", [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"<html>"]
)
def test_malformed_file_raises_value_error(data):
    with pytest.raises(ValueError, match="WARC record"):
        list(parse_records(io.BytesIO(data)))


@pytest.mark.parametrize("rows", [ROWS, []], ids=["pages", "no_pages"])
def test_archived_pages_matches_reference_sql(spark, tmp_path, rows):
    pages_df = create_df(spark, PAGE_SCHEMA, rows)
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = (
        duckdb.connect().register("pages", pages_df.toArrow()).sql(ARCHIVED_PAGES_SQL)
    )
    result_df = archived_pages(spark, str(tmp_path))
    assert result_df.columns == expected.columns and collect_row_counts(
        result_df
    ) == Counter(expected.fetchall())
