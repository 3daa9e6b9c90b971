"""All pages, records and corrupt files in these tests are synthetic."""

import gzip
import json
import zipfile

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from matchledger.llm.kernels.warc import format_record
from matchledger.llm.kernels.zip_directory import read_directory
from matchledger.llm.plain_sql import ARCHIVED_PAGES
from matchledger.llm.queries import archive_round_trip
from matchledger.llm.web_archives import extract_page_id, read_records, write_packages
from tests.llm.support import (
    broadcast_limit,
    documents,
    in_order,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def record(name: str) -> bytes:
    return format_record(
        f"urn:x:{name}", f"http://x.test/{name}", "2026-01-01T00:00:00Z", name.encode()
    )


@pytest.mark.parametrize("wide", [False, True])
def test_locates_members_in_zip_and_zip64_directories(tmp_path, monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    contents = {
        "a.txt": b"x" * 90,
        "empty": b"",
        "dossier/é.warc": b"PK\x05\x06" * 40,
        "z": b"1",
    }
    path = tmp_path / "package.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = (
            b"PK\x05\x06 is only a comment, though long enough for a record"
        )
        for name, content in contents.items():
            archive.writestr(name, content)
    assert (b"PK\x06\x06" in path.read_bytes()) == wide
    file = pa.BufferReader(path.read_bytes())
    assert {
        m.name: file.read_at(m.size, m.start) for m in read_directory(file)
    } == contents
    for corrupt_bytes in b"", path.read_bytes()[:-1], path.read_bytes()[7:]:
        with pytest.raises(ValueError, match="ZIP"):
            list(read_directory(pa.BufferReader(corrupt_bytes)))


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    long_text = "long 😀 " * 700_000
    rows = [
        (-1, None, None),
        (2, "http://a.test/x y\r\nWARC-Type: fake", ""),
        (3, "http://a.test/é", warc_like_text),
        (4, "", warc_like_text),
        (None, "http://b.test", warc_like_text),
        *[(5, "http://b.test", long_text)] * 2,
    ]
    folder = str(tmp_path / "a folder")
    written_df = write_packages(
        documents(spark, rows, PAGE_SCHEMA), folder, records_per_member=2
    )
    assert sum(row.n_records for row in written_df.collect()) == len(rows)
    assert all(
        zipfile.ZipFile(path).testzip() is None for path in tmp_path.glob("*/*.zip")
    )
    records_df = read_records(spark, folder, stretch_bytes=512).select(
        extract_page_id("record_id").alias("page"),
        extract_page_id("refers_to").alias("original"),
        *("url", "payload", "payload_bytes", "digest_matches"),
    )
    size = len(warc_like_text.encode())
    assert collect_sorted_tuples(records_df) == [
        (None, 3, "http://b.test", None, size, None),
        (-1, None, "about:blank", b"", 0, True),
        (2, -1, "http://a.test/x%20y%0D%0AWARC-Type:%20fake", None, 0, None),
        (3, None, "http://a.test/%C3%A9", warc_like_text.encode(), size, True),
        (4, 3, "about:blank", None, size, None),
        *[(5, None, "http://b.test", long_text.encode(), len(long_text.encode()), True)]
        * 2,
    ]


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_packages(
        documents(spark, rows, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    revisits_df = read_records(spark, str(tmp_path)).where("record_type = 'revisit'")
    assert collect_sorted_tuples(
        revisits_df.select(extract_page_id("record_id").alias("page"))
    ) == [(4,)]


def test_detects_revisits_when_digests_exceed_broadcast_limit(spark, tmp_path):
    bodies = [f"page {n % 50}" for n in range(80)] + ["not found"] * 60
    pages_df = documents(
        spark, [(n, "u", body) for n, body in enumerate(bodies)], PAGE_SCHEMA
    )
    with broadcast_limit(spark, 1000):
        write_packages(pages_df, str(tmp_path))
    records_df = read_records(spark, str(tmp_path)).select(
        extract_page_id("record_id").alias("page"),
        extract_page_id("refers_to").alias("original"),
    )
    first_occurrences = enumerate(map(bodies.index, bodies))
    assert collect_sorted_tuples(records_df) == [
        (n, None if n == first_id else first_id) for n, first_id in first_occurrences
    ]


def test_reads_only_selected_byte_ranges_of_indexed_member(spark, tmp_path):
    corrupt_bytes = b"not gzip at all"
    valid_bytes = gzip.compress(record("wanted"))
    index = "!meta 0 {}\n"
    for name, offset, length in ("spoilt", 0, len(corrupt_bytes)), (
        "wanted",
        len(corrupt_bytes),
        len(valid_bytes),
    ):
        location = {"filename": "a.warc.gz", "offset": str(offset), "length": length}
        entry = json.dumps({"url": f"http://x.test/{name}"} | location)
        index += f"test,x)/{name} 20260101000000 {entry}\n"
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as archive:
        archive.writestr("archive/a.warc.gz", corrupt_bytes + valid_bytes)
        archive.writestr("indexes/index.cdx.gz", gzip.compress(index.encode()))
        archive.writestr("archive/plain.warc", record("plain") + record("spoilt"))
        archive.writestr("archive/packed.warc", record("packed"), zipfile.ZIP_DEFLATED)
    filtered_df = read_records(
        spark, str(tmp_path), where=~F.col("url").endswith("spoilt")
    )
    assert collect_sorted_tuples(filtered_df, "payload") == [
        (b"packed",),
        (b"plain",),
        (b"wanted",),
    ]
    with pytest.raises(PythonException, match="can't read .*other.wacz"):
        read_records(spark, str(tmp_path)).collect()


def test_zero_byte_package_raises_error(spark, tmp_path):
    (tmp_path / "emptied.zip").touch()
    with pytest.raises(PythonException, match="no ZIP directory"):
        read_records(spark, str(tmp_path))


def test_empty_input_writes_no_packages(spark, tmp_path):
    assert (
        write_packages(documents(spark, [], PAGE_SCHEMA), str(tmp_path)).collect() == []
    )
    assert read_records(spark, str(tmp_path)).collect() == []


def test_sample_pages_match_reference_sql(spark, sample_folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_folder}/pages.parquet").create_view("pages")
    expected = in_order(connection.sql(ARCHIVED_PAGES).fetchall())
    assert collect_sorted_tuples(archive_round_trip(spark, sample_folder)) == expected
