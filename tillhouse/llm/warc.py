"""Write web pages to WARC archives and read them back, with support for segmented records.

Tasks stream the files, so file size is not a constraint. On read, only segments are shuffled,
because a record's segments may span files, and only after their numbers and lengths have been
validated. Paths may use any file system supported by both Spark and Arrow.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm import warc_format
from tillhouse.llm.batches import Columns, map_batches
from tillhouse.llm.joins import materialize_lookup
from tillhouse.llm.vocabulary import materialize_with_row_id
from tillhouse.llm.warc_format import FormatError, integer_field
from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.sources.scratch import materialize

_CAPTURE_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "refers_to_record string, http_status int, payload binary, payload_digest string, fault string"
)
_SEGMENT_SCHEMA = (
    "origin_id string, number long, total_length long, fields string, block binary"
)

_BATCH_BYTES = 8 << 20
_GZIP_LEVEL = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    segment_bytes: int = 1 << 20,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Eagerly write one WARC record per (page_id, url, html) row to a new or empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response and the rest as revisits. A response longer than ``segment_bytes``
    is split using continuation records. Each partition is written to one file, with one gzip member
    per record, and moved to its final name on completion. Returns each ``file`` and its ``n_pages``.

    Null html is treated as empty. A null url is written as ``about:blank``, and spaces and control
    characters in URLs are percent-encoded. A page with a null id is always a response, and
    duplicate rows are all written. Other columns are ignored, and empty input writes no archives.
    """
    if segment_bytes < 1:
        raise ValueError("segment_bytes must be positive")
    fs = FileSystem(pages.sparkSession, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    target = fs.qualify(folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = _iter_rows(batches)
        if first := next(rows, None):
            name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
            records = (
                _build_page_records(row, date, segment_bytes)
                for row in chain([first], rows)
            )
            yield {
                "file": [f"{target}/{name}"],
                "n_pages": [_write_file(target, name, records)],
            }

    with_originals = _with_originals(pages, min_revisit_bytes)
    manifest = materialize(
        map_batches(with_originals, write_partition, "file string, n_pages long")
    )
    fs.write_text(f"{folder}/_SUCCESS", "")
    return manifest


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files at or below ``path`` into one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``,
    ``refers_to_record``, ``http_status``, ``payload``, ``payload_digest`` and ``fault``. The
    payload is the de-chunked body for HTTP responses and the content block for other records. A
    revisit has no payload and keeps its declared digest. Missing fields are null.

    Segments are grouped by origin id, deduplicated and ordered by number. Corrupt data never fails
    the job. A record with missing or conflicting segments, a total length or digest mismatch, or
    invalid framing has a null payload and an error message in ``fault``, as does each segment with
    no origin id. A truncated file yields the records read so far, plus one row with only ``fault``
    set. The result is empty if no files match.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    files = spark.read.load(escape_glob(path), format="binaryFile", **options).select(
        "path"
    )
    unsegmented = _flat_map(files, _read_unsegmented_captures, _CAPTURE_SCHEMA)
    segments = materialize_with_row_id(
        _flat_map(files, _read_segments, _SEGMENT_SCHEMA)
    )
    return unsegmented.unionByName(
        _flat_map(_group_segments(segments), _reassemble, _CAPTURE_SCHEMA)
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Return the responses and revisits from ``read_archives`` with full payload size and digest.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the page id of a revisit's original response) and ``fault``. A revisit whose
    response is missing or corrupt gets a null size and digest, and a ``fault``. Payloads are
    dropped before the join.
    """
    pages = captures.filter("record_type IN ('response', 'revisit')")
    metadata = materialize(
        pages.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop(
            "payload"
        )
    )
    responses = metadata.filter("record_type = 'response'")
    originals = responses.filter("fault IS NULL").selectExpr(
        "record_id AS refers_to_record",
        "payload_digest",
        "payload_bytes",
        "page_id AS refers_to",
    )
    revisits = metadata.filter("record_type = 'revisit'").drop("payload_bytes")
    resolved = revisits.join(
        materialize(originals.distinct()),
        ["refers_to_record", "payload_digest"],
        "left",
    )
    is_orphan = F.col("payload_bytes").isNull()
    records = responses.unionByName(resolved, allowMissingColumns=True)
    return records.select(
        "page_id",
        "payload_bytes",
        F.when(~is_orphan, F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        F.coalesce(
            "fault", F.when(is_orphan, "the revisited response is missing")
        ).alias("fault"),
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page id to each revisit.

    The join key includes the page id, so heavily duplicated payloads do not create a hot key.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select("page_id", "url", payload.alias("payload"))
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible = df.filter(F.octet_length("payload") >= min_revisit_bytes)
    content_hashes = materialize(eligible.select("page_id", "content"))
    groups = content_hashes.groupBy("content").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = materialize_lookup(
        groups.filter("copies > 1").drop("copies"), row_bytes=128
    )
    revisits = (
        content_hashes.join(duplicates, "content")
        .filter("page_id > original")
        .distinct()
    )
    return df.join(
        materialize_lookup(revisits, row_bytes=128), ["page_id", "content"], "left"
    )


def _build_page_records(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """Yield a page's WARC records. Record ids are deterministic, so task retries reproduce them."""

    def make_record_id(page_id: int | None, segment: int = 1) -> str:
        name = f"page:{page_id}:{page['content'].hex()}:{date}:{segment}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    origin_id = make_record_id(page["page_id"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["original"] is not None:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": make_record_id(page["original"]),
        }
        yield warc_format.format_record(
            fields | revisit_fields, warc_format.format_response(None)
        )
        return

    block = warc_format.format_response(page["payload"])
    starts = range(0, len(block), segment_bytes)
    fields["WARC-Segment-Number"] = 1 if len(starts) > 1 else None
    yield warc_format.format_record(fields, block[:segment_bytes])
    for segment_number, start in enumerate(starts[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(page["page_id"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(starts) else None
            ),
        }
        yield warc_format.format_record(
            continuation_fields, block[start : start + segment_bytes]
        )


def _write_file(folder: str, name: str, pages: Iterable[Iterable[bytes]]) -> int:
    """Write to a hidden, per-attempt temporary file, rename it and return the page count."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
    n_pages = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for n_pages, records in enumerate(pages, 1):
            for record in records:
                stream.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
    fs.move(temp_path, f"{path}/{name}")
    return n_pages


def _read_file(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block.

    Raises ``FormatError`` on corrupt data. Storage errors propagate so that the task is retried.
    """
    fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 20
    ) as stream:
        is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
        try:
            yield from warc_format.parse_records(
                gzip.open(stream) if is_gzip else stream
            )
        except (EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise FormatError("damaged compression") from error


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def _is_segment(fields: dict[str, str]) -> bool:
    return "warc-segment-number" in fields or fields.get("warc-type") == "continuation"


def _get_origin_id(fields: dict[str, str]) -> str | None:
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _read_unsegmented_captures(file: dict) -> Iterator[dict]:
    try:
        for fields, block in _read_file(file["path"]):
            if not _is_segment(fields):
                yield _decode_capture(fields, block)
            elif not _get_origin_id(fields):
                yield _extract_metadata(fields) | {
                    "fault": "the segment names no origin"
                }
    except FormatError as error:
        yield {"fault": f"{file['path']}: {error}"}


def _read_segments(file: dict) -> Iterator[dict]:
    # Corrupt files are reported by _read_unsegmented_captures.
    with suppress(FormatError):
        for fields, block in _read_file(file["path"]):
            if _is_segment(fields) and _get_origin_id(fields):
                segment_number = integer_field(fields, "warc-segment-number")
                yield {
                    "origin_id": _get_origin_id(fields),
                    "number": segment_number,
                    "total_length": integer_field(fields, "warc-segment-total-length"),
                    "fields": json.dumps(fields) if segment_number == 1 else None,
                    "block": block,
                }


def _group_segments(segments: DataFrame) -> DataFrame:
    """Return the first segment's fields and either the ordered blocks or a fault per origin id.

    Only the deduplicated segments of valid records are collected, so a group is never larger than
    its reassembled record, regardless of how many segments share an origin id.
    """
    content_hash = "xxhash64(string(total_length), fields, block)"
    segment_stats = materialize(
        segments.groupBy("origin_id", "number").agg(
            F.expr(f"min({content_hash}) = max({content_hash}) AS copies_agree"),
            F.expr("min(octet_length(block)) AS length"),
            *[F.min(name).alias(name) for name in ("row_id", "total_length", "fields")],
        )
    )
    invalid_records = materialize(_find_invalid_records(segment_stats))
    valid_segments = segment_stats.join(invalid_records, "origin_id", "anti")
    excluded = materialize_lookup(
        segments.select("row_id").join(valid_segments, "row_id", "anti")
    )
    grouped = segments.join(excluded, "row_id", "anti").groupBy("origin_id")
    blocks = F.sort_array(F.collect_list(F.struct("number", "block")))["block"]
    valid_records = grouped.agg(F.min("fields").alias("fields"), blocks.alias("block"))
    return valid_records.unionByName(invalid_records, allowMissingColumns=True)


def _find_invalid_records(segment_stats: DataFrame) -> DataFrame:
    """Find records that cannot be reassembled, given one row per origin id and segment number."""
    records = segment_stats.groupBy("origin_id").agg(
        F.min("fields").alias("fields"),
        F.expr("every(copies_agree AND coalesce(number, 0) > 0) AS is_consistent"),
        F.expr("max(number) = count(*) AS is_gapless"),
        F.max_by("total_length", "number").alias("total_length"),
        F.sum("length").alias("length"),
    )
    is_complete = F.expr("is_consistent AND is_gapless AND total_length IS NOT NULL")
    fault = F.when(~is_complete, "missing or conflicting segments").when(
        F.expr("length != total_length"),
        "the segments do not add up to the total length",
    )
    return records.select("origin_id", "fields", fault.alias("fault")).dropna(
        subset="fault"
    )


def _reassemble(record: dict) -> Iterator[dict]:
    fields = json.loads(record["fields"] or "{}") | {
        "warc-record-id": record["origin_id"]
    }
    if record["fault"]:
        yield _extract_metadata(fields) | {"fault": record["fault"]}
    else:
        yield _decode_capture(fields, b"".join(record["block"]))


def _extract_metadata(fields: dict[str, str]) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": integer_field(fields, "page-id"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
    }


def _decode_capture(fields: dict[str, str], block: bytes) -> dict:
    """Decode one logical record and validate its payload against the declared digest."""
    row = _extract_metadata(fields)
    is_revisit = row["record_type"] == "revisit"
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = None if is_revisit else block
    if is_http and block and (is_revisit or row["record_type"] == "response"):
        try:
            row["http_status"], payload = warc_format.parse_response(
                block, not is_revisit
            )
        except FormatError as error:
            return row | {"fault": str(error)}

    declared = re.fullmatch(
        r"SHA1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "").upper()
    )
    if is_revisit:
        return row | {"payload_digest": declared and declared[1]}
    digest = warc_format.payload_digest(payload)
    if declared and declared[1] != digest:
        return row | {"fault": "the payload does not match its digest"}
    return row | {"payload": payload, "payload_digest": digest}


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows, emitting the output in size-bounded batches."""
    column_names = StructType.fromDDL(schema).names

    def to_columns(results: list[dict]) -> Columns:
        return {name: [result.get(name) for result in results] for name in column_names}

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results, buffered_bytes = [], 0
        for result in chain.from_iterable(map(func, _iter_rows(batches))):
            results.append(result)
            buffered_bytes += 1024 + len(
                result.get("payload") or result.get("block") or b""
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield to_columns(results)
                results, buffered_bytes = [], 0
        yield to_columns(results)

    return map_batches(df, process_partition, schema)
