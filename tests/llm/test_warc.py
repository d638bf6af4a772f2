import gzip
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import create_df
from tests.llm.corpus import assert_rows, with_conflicting_columns
from tonewire.llm import warc

PAGES_SCHEMA = "page_id long, url string, html string"


def read_captures(spark, folder):
    return warc.assemble_captures(
        with_conflicting_columns(warc.read_records(spark, str(folder)))
    )


def gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    # Synthetic test data: a page that mimics a WARC record and a URL that attempts header injection.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é\r\n"
    large = "é" * 500
    small = "x" * 999
    huge = "<p>long</p>" * 300_000
    pages = [
        (1, "http://a.test/", large),
        (5, "http://b.test/ü?q#f", large),
        (None, None, large),
    ]
    pages += [pages[1], (2, "http://c.example\r\nWARC-Type: x", small), (3, "", small)]
    pages += [(6, "u", None), (7, "u", ""), (8, "u", fake_record), (9, "u", huge)]
    warc.write_archives(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, *pages).repartition(3)),
        f"{tmp_path}/out",
    )

    def get_page_id(capture):
        (metadata,) = capture.metadata
        return int(metadata.fields["page-id"]) if metadata.fields else None

    captures = warc.resolve_revisits(read_captures(spark, tmp_path)).collect()
    payloads = Counter(
        (get_page_id(row), (row.original or row).response.payload) for row in captures
    )
    assert payloads == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in pages
    )
    revisits = Counter(
        (get_page_id(row), get_page_id(row.original), row.response.payload)
        for row in captures
        if row.response.record_type == "revisit"
    )
    assert revisits == {(page_id, 5, b""): 1 for page_id in (1, 5, None)}
    assert all(
        len(row.requests) == 1 and not row.response.truncated for row in captures
    )
    assert "GET /%C3%BC?q HTTP/1.1" in {row.requests[0].start_line for row in captures}
    archives = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    records = list(gzip_members(archives))
    assert len(records) == 3 * len(pages)
    assert all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
    )


def record(record_type, record_id, *concurrent_ids, block="body"):
    headers = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
        f"Content-Length:{len(block)}",
    ]
    headers += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", block, "", ""]).encode()


def test_links_resolve_bidirectionally_over_two_hops_and_across_archives(
    spark, tmp_path
):
    # Synthetic test data: third-party archives with malformed content and a truncated record.
    records_a = [
        record("warcinfo", "i"),
        record("request", "q1"),
        record("metadata", "m2", "r2", "r1"),
    ]
    records_a += [
        b"garbage\r\nWARC/1.0\r\nno length\r\n\r\n",
        record("request", "lost", "gone"),
    ]
    records_b = [record("response", "r1", "q1"), record("metadata", "m1", "q1")]
    records_b += [
        records_a[1],
        record("resource", "r2", "r1"),
        record("response", "cut")[:-6],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records_a)))
    (tmp_path / "b.warc").write_bytes(b"".join(records_b))
    captures_df = read_captures(spark, tmp_path).withColumn(
        "cut", F.col("response.truncated")
    )
    assert_rows(
        captures_df,
        "capture_id cut requests.record_id metadata.record_id",
        [
            ("<r1>", False, ["<q1>"], ["<m1>", "<m2>"]),
            ("<r2>", False, [], []),
            ("<cut>", True, [], []),
            ("<lost>", None, ["<lost>"], []),
        ],
    )


def test_empty_table(spark, tmp_path):
    warc.write_archives(create_df(spark, PAGES_SCHEMA), f"{tmp_path}/out")
    assert warc.resolve_revisits(read_captures(spark, tmp_path)).collect() == []
