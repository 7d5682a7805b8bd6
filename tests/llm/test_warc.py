"""Tests for lossless WARC round trips and the handling of synthetic corrupt records."""

import gzip
from datetime import UTC, datetime

import duckdb
import pytest

from tests.llm.support import table
from tests.support import to_multiset, collect_tuples
from tillhouse.llm import warc
from tillhouse.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tillhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tillhouse.llm.warc_format import FormatError, parse_response, payload_digest

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=1\r\nHello\r\nA\r\n, \r\n world\r\n0\r\nExpires: never\r\n\r\n"
)


def make_warc_record(block: bytes, **fields) -> bytes:
    field_lines = "".join(
        f"warc-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}Content-Type: application/http\r\nContent-Length: {len(block)}"
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def make_segmented_records(
    record_id: str, total: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    """Split the response into 11 segments so that numeric and lexicographic order differ."""
    first, *middle, last = (
        CHUNKED_RESPONSE[i : i + 9] for i in range(0, len(CHUNKED_RESPONSE), 9)
    )
    continuation_fields = {"type": "continuation", "segment_origin_id": record_id}
    return [
        make_warc_record(first, type="response", record_id=record_id, segment_number=1),
        *(
            make_warc_record(block, **continuation_fields, segment_number=n)
            for n, block in enumerate(middle, 2)
        ),
        make_warc_record(
            last,
            **continuation_fields,
            segment_number=len(middle) + 2,
            segment_total_length=total,
        ),
    ]


def test_sample_pages_round_trip(spark, sample):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{sample}/pages.parquet'")
    expected = connection.sql(ARCHIVED_PAGES_SQL).to_arrow_table()
    assert to_multiset(archived_pages(spark, sample)) == to_multiset(
        collect_tuples(expected)
    )


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, rng, shuffled_joins
):
    output_dir = str(tmp_path / "crawl [1] 100%")
    warc_like_html = make_warc_record(CHUNKED_RESPONSE, type="response").decode()
    originals = {
        -1: None,
        2: "é😀\0",
        3: warc_like_html,
        4: rng.randbytes(3 << 20).hex(),
        None: warc_like_html,
    }
    duplicates = {5: ("", -1), 6: (warc_like_html, 3), 7: (warc_like_html, 3)}
    rows = [(n, "http://a.example/\r\nX: 1", html) for n, html in originals.items()]
    rows += [(n, None, html) for n, (html, _) in duplicates.items()] + [
        (7, None, warc_like_html)
    ]
    manifest_df = write_archives(
        table(spark, rows, PAGES_SCHEMA), output_dir, segment_bytes=1000
    )
    assert sum(n_pages for _, n_pages in collect_tuples(manifest_df)) == len(rows)

    captures_df = read_archives(spark, output_dir)
    payloads = {n: (html or "").encode() for n, html in originals.items()}
    assert to_multiset(captures_df, "page_id", "url", "payload") == to_multiset(
        [
            (n, "http://a.example/%0D%0AX:%201", payload)
            for n, payload in payloads.items()
        ]
        + [(n, "about:blank", None) for n in (5, 6, 7, 7)]
    )
    payload_metadata = {
        n: (len(payload), payload_digest(payload)) for n, payload in payloads.items()
    }
    assert to_multiset(resolve_revisits(captures_df)) == to_multiset(
        [(n, *payload_metadata[n], "response", None, None) for n in originals]
        + [
            (n, *payload_metadata[duplicates[n][1]], "revisit", duplicates[n][1], None)
            for n in (5, 6, 7, 7)
        ]
    )


def test_small_duplicates_stay_responses_and_non_empty_directory_is_rejected(
    spark, tmp_path
):
    pages_df = table(
        spark, [(n, "http://a.example/", "ab") for n in (1, 2)], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(
        pages_df, str(tmp_path), datetime(2026, 2, 1, tzinfo=UTC), min_revisit_bytes=3
    )
    content = gzip.decompress((tmp_path / "part-00000.warc.gz").read_bytes())

    assert content.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 2
    assert content.endswith(b"chunked\r\n\r\n2\r\nab\r\n0\r\n\r\n\r\n\r\n")
    assert b"WARC-Date: 2026-02-01T00:00:00Z\r\n" in content
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path, rng):
    gap_segments = make_segmented_records("gap")
    records = [
        *make_segmented_records("whole") * 2,
        *gap_segments[:3] + gap_segments[4:],
        *make_segmented_records("headless")[1:],
        *make_segmented_records("endless")[:-1],
        *make_segmented_records("short", total=1000),
        make_warc_record(
            CHUNKED_RESPONSE,
            type="response",
            record_id="forged",
            payload_digest="sha1:" + "A" * 32,
        ),
        make_warc_record(
            b"", type="revisit", record_id="orphan", refers_to="elsewhere"
        ),
    ]
    rng.shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + make_warc_record(CHUNKED_RESPONSE)[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(make_warc_record(CHUNKED_RESPONSE))[:-30]
    )

    captures_df = read_archives(spark, str(tmp_path))
    segment_error = "missing or conflicting segments"
    assert to_multiset(captures_df, "record_id", "payload", "fault") == to_multiset(
        [
            ("whole", b"Hello, \r\n world", None),
            *[
                (record_id, None, segment_error)
                for record_id in ("gap", "headless", "endless")
            ],
            ("short", None, "the segments do not add up to the total length"),
            ("forged", None, "the payload does not match its digest"),
            ("orphan", None, None),
            (None, None, f"file:{tmp_path}/a.warc: the file ends inside a record"),
            (None, None, f"file:{tmp_path}/c.warc.gz: damaged compression"),
        ]
    )
    orphan_df = resolve_revisits(captures_df).filter("record_type = 'revisit'")
    assert collect_tuples(orphan_df, "payload_bytes", "fault") == [
        (None, "the revisited response is missing")
    ]


def test_reports_segments_with_conflicts_or_missing_number_or_origin(
    spark, tmp_path, shuffled_joins
):
    def make_continuation(origin_id: str, **fields) -> bytes:
        return make_warc_record(
            b"123456789", type="continuation", segment_origin_id=origin_id, **fields
        )

    shifted_segments = make_segmented_records("shifted")
    records = [
        *make_segmented_records("copied") * 50,
        *[
            *make_segmented_records("conflict"),
            make_continuation("conflict", segment_number=3),
        ],
        *[*make_segmented_records("unnumbered"), make_continuation("unnumbered")],
        *[
            *shifted_segments[:1],
            *shifted_segments[2:],
            make_continuation("shifted", segment_number=0),
        ],
        make_continuation("alone"),
        *[make_warc_record(b"lost", type="continuation", segment_number=2)] * 3,
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))

    corrupt_ids = ("conflict", "unnumbered", "shifted", "alone")
    assert to_multiset(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "fault"
    ) == to_multiset(
        [
            ("copied", b"Hello, \r\n world", None),
            *[
                (record_id, None, "missing or conflicting segments")
                for record_id in corrupt_ids
            ],
            *[(None, None, "the segment names no origin")] * 3,
        ]
    )


def test_blocks_are_not_collected_for_heavily_reused_origin_id(spark):
    segments_df = spark.range(30_000).selectExpr(
        "id AS row_id",
        "IF(id < 10000, 'reused', string(id div 2)) AS origin_id",
        "id % 2 + 1 AS number",
        "IF(id % 2 = 1, 16L, NULL) AS total_length",
        "IF(id % 2 = 0, '{}', NULL) AS fields",
        "binary(lpad(id, 8, '0')) AS block",
    )
    grouped_df = warc._group_segments(segments_df).selectExpr(
        "array_size(block) AS n_blocks", "fault"
    )
    assert to_multiset(grouped_df.groupBy("n_blocks", "fault").count()) == to_multiset(
        [(2, None, 10_000), (None, "missing or conflicting segments", 1)]
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n", b"x\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(FormatError, match="chunked"):
        parse_response(CHUNKED_HEADERS + body)
    assert parse_response(b"HTTP/1.0 404 Not Found\n\n" + body) == (404, body)


def test_empty_input_writes_no_records(spark, tmp_path):
    output_dir = str(tmp_path / "new")
    assert write_archives(table(spark, [], PAGES_SCHEMA), output_dir).isEmpty()
    assert resolve_revisits(read_archives(spark, output_dir)).isEmpty()
