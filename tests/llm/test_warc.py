"""Test WARC round trips and that each record is read exactly once across file splits. All pages are synthetic."""

import gzip
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest

from moodwire.llm.warc import (
    extract_page_captures,
    read_pages,
    read_records,
    write_pages,
)
from moodwire.llm.warc_format import WarcReader, encode_record
from tests.helpers import assert_same_rows, create_df, records
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

PAGES_SCHEMA = "page_id long, url string, html string, payload string, content int"
LARGE, SMALL = "é" * 500, "x" * 999
HTML = [
    LARGE,
    SMALL,
    LARGE,
    SMALL,
    LARGE,
    "\r\n\r\nWARC/1.1\r\n\r\n",
    generate_text(0, 250_000),
    *EDGE_CASE_TEXTS,
]
ROWS = [
    *(
        {"page_id": n, "url": f"http://example.com/é/{n}", "html": html}
        for n, html in enumerate(HTML)
    ),
    {"html": LARGE},
    {"page_id": 4, "url": "http://example.com/é/4", "html": LARGE},
]


def make_warc_member(record_id, block, level=6):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{record_id}>"},
        block,
        level,
    )


def read_in_ranges(data, split_bytes):
    offsets = range(0, len(data), split_bytes)
    return [
        record
        for start in offsets
        for record in WarcReader(pa.BufferReader(data)).records(
            start, start + split_bytes
        )
    ]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "with space")
    write_pages(create_df(spark, ROWS, PAGES_SCHEMA).coalesce(2), archive_dir)
    return archive_dir


@pytest.mark.parametrize("size", [7, 100, 1000, 10**6])
def test_splits_read_each_record_once_despite_embedded_magic_bytes_and_nested_archives(
    size,
):
    nested = make_warc_member("inner", b"a") + make_warc_member("inner", b"b")
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        nested,
        gzip.compress(b"no record"),
        random.Random(0).randbytes(900),
        nested,
    ]
    data = b"".join(
        make_warc_member(i, block, level=0) for i, block in enumerate(blocks)
    )
    actual = read_in_ranges(data, size)
    assert [record.payload for record in actual] == blocks
    assert [record.offset for record in actual] == [
        0,
        *(record.end for record in actual[:-1]),
    ]


def test_split_reads_only_records_starting_in_its_byte_range():
    blocks = [random.Random(seed).randbytes(30_000) for seed in range(12)]
    reader = WarcReader(
        pa.BufferReader(
            b"".join(make_warc_member(i, block) for i, block in enumerate(blocks))
        )
    )
    offsets = [record.offset for record in reader.records(0, 10**9)]
    assert [
        record.offset for record in reader.records(offsets[2], offsets[4] + 1)
    ] == offsets[2:5]
    assert list(reader.records(offsets[2] + 1, offsets[3])) == []


@pytest.mark.parametrize("size", [11, 150, 10**6])
def test_reader_reports_corrupt_records_and_resumes(size):
    # The third and last gzip members are deliberately truncated.
    members = [make_warc_member(i, b"block %d" % i) for i in range(6)]
    data = b"".join([*members[:2], members[2][:-9], *members[3:5], members[5][:-9]])
    expected = [b"block 0", b"block 1", None, b"block 3", b"block 4", None]
    assert [record.payload for record in read_in_ranges(data, size)] == expected


def test_pages_round_trip(spark, archives):
    expected = [
        {
            "page_id": row.get("page_id"),
            "url": row.get("url", "about:blank"),
            "html": row["html"] or "",
        }
        for row in ROWS
    ]
    assert_same_rows(
        records(read_pages(spark, archives, split_bytes=100_000)), expected
    )


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, archives):
    expected = []
    for row in ROWS:
        payload = (row["html"] or "").encode()
        is_revisit = row["html"] == LARGE and row.get("page_id") != 4
        metadata = row.get("page_id"), len(payload), hashlib.sha1(payload).hexdigest()
        expected.append(
            (*metadata, *(("revisit", 4) if is_revisit else ("response", None)))
        )
    actual = (
        extract_page_captures(read_records(spark, archives))
        .drop("url", "payload")
        .collect()
    )
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_files_are_standard_gzip_and_revisit_records_omit_payloads(archives):
    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(archives).iterdir()
    )
    assert (
        data.count(b"WARC/1.1\r\nWARC-Type: ") == len(ROWS)
        and data.count(LARGE.encode()) == 2
    )


def test_url_cannot_inject_headers():
    (record,) = read_in_ranges(
        encode_record({"WARC-Target-URI": "a\r\nWARC-Type: revisit"}, b"", 1), 1000
    )
    assert record.headers == {
        "warc-target-uri": "a%0D%0AWARC-Type: revisit",
        "content-length": "0",
    }


def test_empty_input_writes_no_records_and_existing_archives_are_not_overwritten(
    spark, folder, archives
):
    write_pages(create_df(spark, [], PAGES_SCHEMA), folder)
    assert records(read_records(spark, folder)) == []
    with pytest.raises(FileExistsError):
        write_pages(create_df(spark, [], PAGES_SCHEMA), archives)
