"""Tests for writing and reading WARC files and assembling captures. All records and corruption are synthetic."""

import gzip
import random
import zlib
from itertools import groupby
from pathlib import Path

from tastemap.llm import jobs, jobs_sql
from tastemap.llm.captures import archive_pages, assemble_captures
from tastemap.llm.warc_records import read_records
from tastemap.runtime import create_small_df
from tests.llm.support import collect_by_id
from tests.support import assert_matches_sql

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_warc_record(record_type, record_id, *concurrent_ids, block=b"body"):
    lines = [
        f"WARC-Type: {record_type}",
        *(f"warc-concurrent-to:\r\n <{other_id}>" for other_id in concurrent_ids),
    ]
    lines += [f"WARC-Record-ID: <{record_id}>"] * bool(record_id) + [
        f"Content-Length: {len(block)}"
    ]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_joins_records_across_files_in_either_link_direction(spark, tmp_path):
    first = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("response", "r2", "q2", "missing"),
    ]
    first += [
        make_warc_record("metadata", "m1b", "r1"),
        make_warc_record("request", "alone", "lost"),
        make_warc_record("resource", None),
    ]
    second = [
        make_warc_record("response", "r1"),
        make_warc_record("request", "q2"),
        make_warc_record("metadata", "m2", "q2"),
    ]
    second += [
        make_warc_record("metadata", "m1a", "r2", "r1", "q1"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("response", "r3"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(first))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, second)))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    assert collect_by_id(
        captures, "response.payload", "requests.record_id", "metadata.record_id"
    ) == {
        "<r1>": (b"body", ["<q1>"], ["<m1b>", "<m1a>"]),
        "<r2>": (b"body", ["<q2>"], ["<m2>"]),
        "<r3>": (b"body", [], []),
        "<alone>": (None, ["<alone>"], []),
        f"file:{tmp_path}/a.warc#5": (b"body", [], []),
    }


def test_follows_links_transitively_in_both_directions(spark, tmp_path):
    records = [
        make_warc_record("response", "r"),
        make_warc_record("metadata", "m0", "r", "q"),
        make_warc_record("request", "q"),
    ]
    records += [make_warc_record("metadata", f"m{i}", f"m{i - 1}") for i in range(1, 6)]
    records += [
        make_warc_record("request", "a", "b"),
        make_warc_record("metadata", "b", "a", "b"),
    ]
    records += [
        make_warc_record("request", "x", "lost"),
        make_warc_record("metadata", "y", "lost"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    assert collect_by_id(
        captures, "response.record_id", "requests.record_id", "metadata.record_id"
    ) == {
        "<r>": ("<r>", ["<q>"], [f"<m{i}>" for i in range(6)]),
        "<a>": (None, ["<a>"], ["<b>"]),
        "<x>": (None, ["<x>"], ["<y>"]),
    }


def test_splits_oversized_capture_without_losing_records(spark, tmp_path):
    metadata_records = [make_warc_record("metadata", f"m{i}", "r") for i in range(1500)]
    (tmp_path / "a.warc").write_bytes(
        b"".join([make_warc_record("response", "r"), *metadata_records])
    )
    captures = assemble_captures(read_records(spark, str(tmp_path)), max_companions=100)
    parts = collect_by_id(
        captures.selectExpr("part", "response.record_id", "size(metadata) AS n"),
        "record_id",
        "n",
    )
    assert [part for part, (response, _) in parts.items() if response] == [0]
    assert (
        sum(n for _, n in parts.values()) == 1500
        and max(n for _, n in parts.values()) < 150
    )


def test_reports_corruption_and_reads_valid_records(spark, tmp_path):
    invalid_length = b"WARC/1.0\r\nContent-Length: many\r\n\r\nrubbish\r\n"
    (tmp_path / "a.warc").write_bytes(
        b"junk\n"
        + make_warc_record("response", "a")
        + invalid_length
        + make_warc_record("response", "b")[:-6]
    )
    member = gzip.compress(make_warc_record("response", "c"))
    (tmp_path / "b.warc.gz").write_bytes(member + member[:20])
    rows = read_records(spark, str(tmp_path)).orderBy("file", "position").collect()
    assert [row.record_id or row.error.split()[0] for row in rows] == [
        "bytes",
        "<a>",
        "no",
        "no",
        "<c>",
        "cannot",
    ]


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path):
    payload = random.Random(0).randbytes(600_000)
    a, b, c, d, e, f, g = (
        gzip.compress(make_warc_record("response", record_id, block=payload))
        for record_id in "abcdefg"
    )
    bit_flipped = b[:-99] + bytes([b[-99] ^ 1]) + b[-98:]
    truncated = d[:300]
    headerless = f[5:]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([a, bit_flipped, c, truncated, e, headerless, g, bytes(512)])
    )
    rows = read_records(spark, str(tmp_path)).orderBy("position").collect()
    record_ids = [record_id for record_id, _ in groupby(row.record_id for row in rows)]
    assert record_ids == ["<a>", None, "<c>", None, "<e>", None, "<g>"]
    assert all(row.error or row.payload == payload for row in rows)


def test_pages_round_trip_losslessly_through_standard_gzip_members(spark, tmp_path):
    edge_case_html = "\r\n\r\nWARC/1.1\r\n\0é😀" * 10
    rows = [
        (7, "https://a.example/x?y#z", edge_case_html),
        (3, None, edge_case_html),
        (-1, "a\r\nb: c", None),
        (4, "", ""),
    ]
    rows += [
        (5, "u", "é" * 49 + "x"),
        (6, "u", "é" * 49 + "x"),
        (8, "u", "é" * 50),
        (9, "u", "é" * 50),
    ]
    rows += [(10, "u", "long " * 3_500_000)]
    pages = create_small_df(
        spark, [*rows, rows[0], (None, "u", "no id")], PAGES_SCHEMA
    ).selectExpr("*", "1 AS digest")
    archive_pages(pages, str(tmp_path / "out"))

    captures = assemble_captures(read_records(spark, str(tmp_path / "out"))).selectExpr(
        "bigint(metadata[0].fields['page-id']) AS page_id",
        "string(coalesce(original.payload, response.payload)) AS html",
        "bigint(original.warc_fields['page-id']) AS refers_to",
        "requests[0].start_line AS start_line",
    )
    actual = collect_by_id(captures, "html", "refers_to", "start_line")
    expected = {
        page_id: (html or "", {7: 3, 9: 8}.get(page_id)) for page_id, _, html in rows
    }
    assert {page_id: row[:2] for page_id, row in actual.items()} == expected
    assert actual[7][2] == "GET /x?y HTTP/1.1"
    files = [file.read_bytes() for file in Path(tmp_path, "out").glob("*.warc.gz")]
    assert b"".join(map(gzip.decompress, files)).count(b"WARC-Record-ID") == 3 * len(
        rows
    )
    assert zlib.decompressobj(31).decompress(max(files)).count(b"WARC-Record-ID") == 1


def test_empty_input_returns_no_captures(spark, tmp_path):
    create_small_df(spark, [], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert jobs.archive_round_trip(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.archive_round_trip(spark, small_dir),
        jobs_sql.ARCHIVE_ROUND_TRIP,
        small_dir,
    )
