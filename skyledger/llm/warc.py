"""Write web pages to WARC archives with payload deduplication, and read them back.

Executors stream the files directly, using any file system accessible to both Spark and PyArrow.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.batches import slice_by_bytes
from skyledger.llm.warc_format import Record, decode_records, encode_record
from skyledger.operators.grouping import join_lookup, shuffle_partitions
from skyledger.sources import files
from skyledger.sources.scratch import SavedCopy

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30

CAPTURE_SCHEMA = """
    url string, captured_at timestamp_ntz, page_id long, record_id string, record_type string, refers_to_id string,
    payload_bytes long, payload_digest string, archive string, offset long, length long, payload binary
"""

_MANIFEST_SCHEMA = "name string, records long, bytes long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder; return :func:`list_archives`.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ``page_id`` is written as a
    response, and the others as revisits that refer to it. ``captured_at`` is a timezone-naive UTC timestamp that
    defaults to the Unix epoch. A null html becomes an empty payload, a null url becomes ``about:blank``, and
    whitespace in a url is percent-encoded. Record ids are derived from the content, so duplicate rows produce
    identical records. Payloads are never truncated, other columns are ignored, and empty input produces no archives.

    Each task attempt writes its own files, rolling over after ``archive_bytes``. Only files from successful
    attempts are committed to the folder's manifest, so executor loss neither duplicates nor drops records.
    """
    spark = pages.sparkSession
    if files.count_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    records = _build_records(pages, lit(None) if captured_at is None else captured_at)
    with SavedCopy(_find_revisits(records, min_revisit_bytes)) as revisits:
        write = partial(_write_files, files.qualify_path(spark, folder), archive_bytes)
        records.join(revisits, "record_id", "left").mapInArrow(
            write, _MANIFEST_SCHEMA
        ).write.parquet(f"{folder}/manifest")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path of each ``archive`` committed by :func:`write_archives`, with its ``records`` and ``bytes``."""
    path = concat(lit(f"{files.qualify_path(spark, folder)}/"), "name")
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .select(path.alias("archive"), "records", "bytes")
    )


def read_captures(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read the response and revisit records from the files in the ``archive`` column, using ``CAPTURE_SCHEMA``.

    A response's size and SHA-256 are computed from the bytes read, and the digest must match any declared SHA-256.
    For revisits, both are null until :func:`resolve_revisits`. ``payload`` is null unless ``with_payloads`` is set.
    """
    read = partial(
        _read_files, to_arrow_schema(StructType.fromDDL(CAPTURE_SCHEMA)), with_payloads
    )
    return (
        archives.select("archive")
        .repartition(shuffle_partitions(archives))
        .mapInArrow(read, CAPTURE_SCHEMA)
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill in each revisit's payload size and digest from its response, and add that page's id as ``refers_to``.

    These columns stay null if the response is not in ``captures``.
    """
    responses = captures.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to_id")
    )
    originals = responses.agg(
        F.min(struct("page_id", "payload_bytes", "payload_digest")).alias("refers_to")
    )
    is_revisit = isnotnull("refers_to_id")
    revisits = join_lookup(
        captures.drop("refers_to").where(is_revisit),
        originals,
        ["refers_to_id"],
        "left",
    )
    resolved = revisits.withColumns(
        {name: col("refers_to")[name] for name in ("payload_bytes", "payload_digest")}
    )
    non_revisits = captures.where(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(
        resolved.withColumn("refers_to", col("refers_to.page_id"))
    )


def _build_records(pages: DataFrame, captured_at: Column) -> DataFrame:
    timestamp = coalesce(
        captured_at.cast("timestamp_ntz").cast("string"), lit("1970-01-01 00:00:00")
    )
    records = pages.select(
        "page_id",
        coalesce(nullif(make_valid_utf8("url"), lit("")), lit("about:blank")).alias(
            "url"
        ),
        concat(replace(timestamp, lit(" "), lit("T")), lit("Z")).alias("date"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    return records.withColumn(
        "record_id", md5(to_json(struct("page_id", "url", "date", "digest")))
    )


def _find_revisits(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each revisit's ``record_id`` and its response's id as ``refers_to_id``, without shuffling payloads."""
    sort_key = struct(isnull("page_id").alias("lacks_id"), "page_id", "record_id")
    eligible = (
        records.where(length("payload") >= min_revisit_bytes)
        .select("digest", sort_key.alias("order"))
        .distinct()
    )
    digest_stats = eligible.groupBy("digest").agg(
        F.min("order").alias("first"), count("*").alias("copies")
    )
    duplicates = join_lookup(
        eligible, digest_stats.where("copies > 1"), ["digest"]
    ).where(col("order") != col("first"))
    return duplicates.select(
        "order.record_id", col("first.record_id").alias("refers_to_id")
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    if path.startswith("/") or scheme == "file":
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _format_urn(record_id: str | None) -> str | None:
    return record_id and f"<urn:uuid:{uuid.UUID(record_id, version=3)}>"


def _encode_page(page: dict) -> bytes:
    is_revisit = page["refers_to_id"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _format_urn(page["refers_to_id"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    return encode_record(
        fields,
        _HTTP_HEADER_TEMPLATE % len(page["payload"])
        + (b"" if is_revisit else page["payload"]),
    )


def _write_files(
    folder: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    records = map(_encode_page, pages)
    fs, path = _resolve_filesystem(folder)
    attempt_id = uuid.uuid4().hex
    for file_index, first_record in enumerate(records):
        name = f"{attempt_id}-{file_index:05d}.warc.gz"
        record_count = 0
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            for record in chain([first_record], records):
                archive.write(record)
                record_count += 1
                if archive.tell() >= archive_bytes:
                    break
            size = archive.tell()
        yield pa.record_batch(
            {"name": [name], "records": [record_count], "bytes": [size]}
        )


def _read_files(
    schema: pa.Schema, with_payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive_path in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        fs, path = _resolve_filesystem(archive_path)
        captures, buffered_bytes = [], 0
        with fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            for record in decode_records(archive):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    captures.append(_parse_capture(record, archive_path, with_payloads))
                    buffered_bytes += record.length + len(record.block)
                if buffered_bytes > _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(captures, schema)
                    captures, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(captures, schema)


def _parse_capture(record: Record, archive_path: str, with_payload: bool) -> dict:
    fields = record.fields
    capture = {
        "url": fields.get("warc-target-uri"),
        "captured_at": datetime.fromisoformat(fields["warc-date"])
        .astimezone(UTC)
        .replace(tzinfo=None),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to_id": fields.get("warc-refers-to"),
        "archive": archive_path,
        "offset": record.offset,
        "length": record.length,
    }
    if fields["warc-type"] == "response":
        payload = record.payload
        digest = hashlib.sha256(payload).hexdigest()
        declared_digest = re.fullmatch(
            "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "")
        )
        if declared_digest and declared_digest[1] != digest:
            raise ValueError(
                f"the payload at byte {record.offset} of {archive_path} does not match its digest"
            )
        capture.update(
            payload_bytes=len(payload),
            payload_digest=digest,
            payload=payload if with_payload else None,
        )
    return capture
