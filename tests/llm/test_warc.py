"""Tests for the WARC byte format and lossless round trips. All pages are synthetic."""

import datetime as dt
import gzip
import re
import zlib

import pytest
from pyspark.errors import PySparkException

from orderloom.llm.queries import archive_revisits
from orderloom.llm.warc import read_records, resolve_revisits, write_archives
from orderloom.registry import expected_sql
from tests.llm.corpus import PAGES, run_sql, with_conflicting_columns
from tests.support import assert_rows, data_folder, make_df, collect_rows

URL = "https://example.org/a"
SHARED_PAYLOAD = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0" + "x" * 100


def iter_gzip_members(compressed):
    while compressed:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(compressed)
        assert decompressor.eof
        compressed = decompressor.unused_data


@pytest.mark.usefixtures("either_join")
def test_round_trip_preserves_pages_and_deduplicates_large_payloads(spark, tmp_path):
    expected = [
        (3, SHARED_PAYLOAD, "response", None),
        (3, SHARED_PAYLOAD, "revisit", 3),
        *((n, SHARED_PAYLOAD, "revisit", 3) for n in (None, 9, 9, *range(100, 400))),
        (10, "é" * 50, "response", None),
        (11, "é" * 50, "revisit", 10),
        *((n, "y" * 99, "response", None) for n in (12, 13, 13)),
        (14, None, "response", None),
        (15, "", "response", None),
        (None, "z" * 200, "response", None),
    ]
    pages = make_df(spark, [(n, URL, html) for n, html, *_ in expected[::-1]], PAGES)
    write_archives(
        with_conflicting_columns(pages), f"{tmp_path}/out", records_per_file=50
    )

    records = read_records(spark, f"{tmp_path}/out")
    assert_rows(
        resolve_revisits(records).select(
            "page_id", "payload", "record_type", "refers_to"
        ),
        [(n, (html or "").encode(), *rest) for n, html, *rest in expected],
    )
    stored = collect_rows(
        records.select("record_id", "record_type", "refers_to_record", "payload")
    )
    type_by_id = {record_id: record_type for record_id, record_type, *_ in stored}
    assert len(type_by_id) == len(expected)
    assert all(
        type_by_id[target_id] == "response" and not payload
        for *_, target_id, payload in stored
        if target_id
    )


def test_each_record_is_a_gzip_member_with_valid_header(spark, tmp_path):
    rows = [
        (1, f"{URL} b\r\nWARC-Type: forged", SHARED_PAYLOAD),
        (2, None, SHARED_PAYLOAD),
        (3, URL, "w" * 2**24),
    ]
    captured_at = dt.datetime(2025, 3, 4, 5, 6, 7, tzinfo=dt.UTC)
    write_archives(
        make_df(spark, rows, PAGES), f"{tmp_path}/out", captured_at=captured_at
    )

    headers = {}
    for file in (tmp_path / "out").glob("*.warc.gz"):
        for record in filter(None, iter_gzip_members(file.read_bytes())):
            header, _, block = record.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ") for line in lines)
            assert (version, fields["WARC-Date"]) == (
                "WARC/1.1",
                "2025-03-04T05:06:07Z",
            )
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            assert re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
            headers[int(fields["Page-ID"])] = fields
    assert [headers[n]["WARC-Type"] for n in (1, 2, 3)] == [
        "response",
        "revisit",
        "response",
    ]
    assert (
        headers[2]["WARC-Refers-To-Target-URI"] == f"{URL}%20b%0D%0AWARC-Type:%20forged"
    )
    assert headers[2]["WARC-Target-URI"] == "about:blank"


def test_reads_uncompressed_archives_from_other_writers(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type:\r\n revisit\r\nWARC-Payload-Digest: sha1:AB\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )
    resolved = resolve_revisits(read_records(spark, str(tmp_path)))
    assert_rows(
        resolved.select("record_type", "payload"),
        [("warcinfo", b"hi"), ("revisit", None)],
    )


# Synthetic examples of each type of corruption a reader can encounter.
CORRUPT_ARCHIVES = {
    "short record": gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab"),
    "no header": gzip.compress(b"<html>\r\n"),
    "cut-off member": gzip.compress(b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab")[:-12],
    "garbled member": gzip.compress(b"")[:10] + b"\xff" * 40,
}


@pytest.mark.parametrize("damage", CORRUPT_ARCHIVES)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, damage):
    (tmp_path / "cut.warc.gz").write_bytes(CORRUPT_ARCHIVES[damage])
    with pytest.raises(PySparkException, match="cut.warc.gz is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_all_output_files_have_warc_extension(spark, tmp_path):
    pages = [(n, URL, f"<p>{n}") for n in range(100)]
    folder = tmp_path / "archives"
    write_archives(make_df(spark, pages, PAGES), str(folder), records_per_file=1)
    assert len([*folder.glob("part-*.warc.gz")]) >= 100 and not [*folder.glob("*.txt")]
    assert_rows(
        read_records(spark, str(folder)).select("page_id"), [(n,) for n in range(100)]
    )


def test_archive_revisits_query_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    expected = run_sql(expected_sql(archive_revisits), "pages", folder)
    result = archive_revisits(spark, folder)
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))
