"""Write WARC archives with deduplicated payloads, and restore the payloads on read.

Only headers are shuffled by payload digest. One capture of a payload becomes a ``response`` record
and its duplicates become ``revisit`` records that reference it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.frames import broadcast_if_small, text_column
from reviewlens.llm.warc_files import read_records, write_records
from reviewlens.sources.scratch import materialize_as_table

RESPONSE, REVISIT = "response", "revisit"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_UNSAFE_URI_CHARS = "\t\n\r "
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"
# Headers that link a revisit record to its original response.
_REVISIT_HEADERS = {
    "profile": "WARC-Profile",
    "record_id": "WARC-Refers-To",
    "uri": "WARC-Refers-To-Target-URI",
    "date": "WARC-Refers-To-Date",
}


def write_archives(
    pages: DataFrame, output_dir: str, min_bytes: int = 1000, date: str = UNKNOWN_DATE
) -> int:
    """Write one record per page to a new directory and return the record count.

    Among identical payloads of at least ``min_bytes``, the page with the largest id becomes the
    response and the rest become revisits; smaller payloads are not worth deduplicating. Record ids,
    digests and lengths are recomputed, and ``date`` is the crawl timestamp.

    Only ``page_id``, ``url`` and ``html`` are read, and duplicate rows produce identical records.
    Null html becomes an empty payload, a missing URL becomes ``about:blank``, and a null id ranks
    lowest. Ties on id go to the larger record id. Empty input creates a directory with no archives.
    """
    payload = text_column("html").cast("binary")
    null_pointer = F.lit(None).cast(
        f"struct<{', '.join(f'{field} string' for field in _REVISIT_HEADERS)}>"
    )
    captures = pages.select(
        "page_id",
        "url",
        F.lit(date).alias("date"),
        F.lit(None).cast("string").alias("record_id"),
        F.lit(None).cast("string").alias("stated_digest"),
        null_pointer.alias("pointer"),
        F.lit(_HTTP_RESPONSE_CONTENT_TYPE).alias("content_type"),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), F.octet_length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )
    return _write_deduplicated(captures, output_dir, min_bytes, date)


def deduplicate_archives(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    min_bytes: int = 1000,
    date: str = UNKNOWN_DATE,
) -> int:
    """Deduplicate archives from any crawler into a new directory and return the capture count.

    Each capture keeps its URL, date, HTTP headers and payload bytes; its id, digests and length are
    recomputed. Among identical payloads without page ids, the earliest becomes the response.
    Existing revisits are updated to reference the new response, or keep their current reference if
    the response is not in ``source_dir``. Request and metadata records are dropped. ``date`` is the
    timestamp of the new files.
    """
    captures = resolve_revisits(read_captures(spark, source_dir))
    return _write_deduplicated(captures, output_dir, min_bytes, date)


def read_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read response and revisit records from a directory, leaving revisit payloads null.

    A response's ``payload_digest`` is the lowercase hex SHA-1 of the bytes read.
    ``stated_digest`` is the lowercased digest header, with base32 SHA-1 converted to hex.
    ``pointer`` holds a revisit's reference to its original response.
    """

    def get_header(name: str) -> Column:
        return F.try_element_at("headers", F.lit(name.lower()))

    payload = F.when(get_header("WARC-Type") == RESPONSE, F.col("payload"))
    pointer = F.struct(
        *(get_header(name).alias(field) for field, name in _REVISIT_HEADERS.items())
    )
    return (
        read_records(spark, source_dir)
        .where(get_header("WARC-Type").isin(RESPONSE, REVISIT))
        .select(
            get_header("Page-ID").try_cast("long").alias("page_id"),
            get_header("WARC-Target-URI").alias("url"),
            get_header("WARC-Date").alias("date"),
            get_header("WARC-Type").alias("record_type"),
            get_header("WARC-Record-ID").alias("record_id"),
            _base32_to_hex(get_header("WARC-Payload-Digest")).alias("stated_digest"),
            F.when(get_header("WARC-Type") == REVISIT, pointer).alias("pointer"),
            get_header("Content-Type").alias("content_type"),
            "http_head",
            F.octet_length(payload).cast("long").alias("payload_bytes"),
            F.sha1(payload).alias("payload_digest"),
            payload.alias("payload"),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload*`` columns and ``refers_to`` page id from its response.

    A revisit's stated digest is matched against both the stated and computed digests of responses;
    if several match, the largest ``page_id`` is used. Revisits with no digest, or with the
    server-not-modified profile, join on record id instead. Unmatched revisits keep nulls.
    Drop ``payload`` first if only its metadata is needed, so that only headers are materialized.
    """
    materialized = materialize_as_table(captures.drop("refers_to"))
    responses = materialized.where(F.col("record_type") == RESPONSE)
    not_modified_id = F.when(
        F.col("pointer.profile").endswith("not-modified"), F.col("pointer.record_id")
    )
    revisits = (
        materialized.where(F.col("record_type") == REVISIT)
        .drop("payload", "payload_bytes", "payload_digest")
        .withColumn(
            "sought", F.coalesce(not_modified_id, "stated_digest", "pointer.record_id")
        )
    )
    revisit_keys = materialize_as_table(revisits.select("sought").distinct())
    response_keys = F.array(
        F.concat(F.lit("sha1:"), "payload_digest"), "stated_digest", "record_id"
    )
    metadata = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals = (
        responses.select(
            F.explode(F.array_distinct(response_keys)).alias("sought"),
            metadata.alias("facts"),
        )
        .join(
            broadcast_if_small(revisit_keys, F.octet_length("sought") + 48),
            "sought",
            "left_semi",
        )
        .groupBy("sought")
        .agg(F.max("facts").alias("facts"))
    )
    originals = materialize_as_table(originals.select("sought", "facts.*"))
    originals = broadcast_if_small(originals, F.octet_length("sought") + 112)
    resolved = revisits.join(originals, "sought", "left").drop("sought")
    if "payload" in materialized.columns:
        referenced = responses.join(originals, "payload_digest", "left_semi")
        payloads = referenced.select("payload_digest", "payload").dropDuplicates(
            ["payload_digest"]
        )
        payloads = broadcast_if_small(
            materialize_as_table(payloads), F.length("payload") + 96
        )
        resolved = resolved.join(payloads, "payload_digest", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _base32_to_hex(digest: Column) -> Column:
    """Lowercase a digest, converting base32 SHA-1 to hex (8 base32 digits per 10 hex digits)."""
    digits = F.translate(F.upper(digest), *_BASE32_DIGITS)
    hex_chunks = (
        F.lpad(F.conv(F.substring(digits, pos, 8), 32, 16), 10, "0")
        for pos in range(6, 38, 8)
    )
    is_base32 = digest.rlike(r"(?i)\Asha1:[A-Z2-7]{32}\z")
    return F.lower(
        F.when(is_base32, F.concat(F.lit("sha1:"), *hex_chunks)).otherwise(digest)
    )


def _write_deduplicated(
    captures: DataFrame, output_dir: str, min_bytes: int, date: str
) -> int:
    captures = _with_record_metadata(captures)
    candidates = captures.where(F.octet_length("payload") >= min_bytes)
    headers = materialize_as_table(
        candidates.select("digest", "page_id", "record_id", "uri", "date")
    )
    negated_timestamp = (-F.unix_micros(F.try_to_timestamp("date"))).alias("earliness")
    original = F.max(
        F.struct("page_id", negated_timestamp, "record_id", "uri", "date")
    ).alias("original")
    originals = (
        headers.groupBy("digest").agg(original, F.count("*").alias("n")).where("n > 1")
    )
    pointer_bytes = F.octet_length("original.uri") + 240
    originals = broadcast_if_small(materialize_as_table(originals), pointer_bytes)
    revisits = headers.join(originals, "digest").where(
        "record_id != original.record_id"
    )
    revisits = materialize_as_table(revisits.select("record_id", "original").distinct())
    records = captures.join(
        broadcast_if_small(revisits, pointer_bytes), "record_id", "left"
    )
    return write_records(_serialize_records(records), output_dir, date)


def _with_record_metadata(captures: DataFrame) -> DataFrame:
    """Add a sanitized ``uri`` and the payload ``digest``, and regenerate ``record_id``."""
    uri = F.coalesce(F.nullif(text_column("url"), F.lit("")), F.lit("about:blank"))
    for character in _UNSAFE_URI_CHARS:
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    digest = F.coalesce(F.concat(F.lit("sha1:"), F.sha1("payload")), "stated_digest")
    captures = captures.withColumns({"uri": uri, "digest": digest})
    # Use a name-based UUID so record ids are deterministic across runs and task retries.
    record_hash = F.md5(
        F.concat_ws(" ", "digest", "uri", "page_id", "date", "record_id")
    )
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    replacement = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return captures.withColumn(
        "record_id", F.regexp_replace(record_hash, pattern, replacement)
    )


def _serialize_records(records: DataFrame) -> DataFrame:
    """Serialize records to binary ``head`` (WARC and HTTP headers) and ``payload`` columns."""
    is_revisit = F.isnotnull("original") | F.isnull("payload")
    blank_line = F.when(F.length("http_head") > 0, F.lit(b"\r\n\r\n")).otherwise(
        F.lit(b"")
    )
    http_head = F.concat("http_head", blank_line)
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    block = F.concat(http_head, payload)
    new_pointer = F.col("original").withField("profile", F.lit(_REVISIT_PROFILE))
    existing_pointer = F.when(F.isnull("payload"), F.col("pointer"))
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.coalesce("date", F.lit(UNKNOWN_DATE)),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.col("digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), F.sha1(block)),
        **{
            name: F.coalesce(new_pointer[field], existing_pointer[field])
            for field, name in _REVISIT_HEADERS.items()
        },
        "Page-ID": F.col("page_id"),
        "Content-Type": F.col("content_type"),
        "Content-Length": F.octet_length(block),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n")).cast("binary")
    return records.select(
        F.concat(head, http_head).alias("head"), payload.alias("payload")
    )
