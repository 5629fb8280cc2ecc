"""Tests for WARC archives and the capture index. The pages and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from skyledger.llm import queries, warc
from skyledger.llm.capture_index import build_index, merge_runs, url_key
from skyledger.llm.warc_format import decode_records, encode_record
from tests.llm.corpus import (
    assert_matches_sql,
    make_random_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string, seen timestamp_ntz"


def test_capture_history_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.capture_history(spark, data_dir), "page_records", data_dir
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    captured_at = datetime(2026, 3, 8, 2, 30, 0, 250000)
    rows = [
        (1, "https://example.org/é", "<p>😀</p>\r\n\r\nWARC/1.1\r\n\r\n", captured_at),
        (
            2,
            "https://example.org/a b\r\nWARC-Type: revisit",
            make_random_text(1, 150_000),
            None,
        ),
        (None, None, None, None),
    ]
    archives = warc.write_archives(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)),
        f"{tmp_path}/a %41 b",
        col("seen"),
    )
    captures = warc.read_captures(archives, with_payloads=True).collect()
    epoch = datetime(1970, 1, 1)
    assert {
        row.page_id: (row.url, row.payload.decode(), row.captured_at)
        for row in captures
    } == {
        1: rows[0][1:],
        2: ("https://example.org/a%20b%0D%0AWARC-Type:%20revisit", rows[1][2], epoch),
        None: ("about:blank", "", epoch),
    }
    for row in captures:
        gzip_member = Path(row.archive.removeprefix("file:")).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(gzip_member).startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        assert gzip.decompress(gzip_member).endswith(row.payload + b"\r\n\r\n")


def test_deduplicates_payloads_of_at_least_100_bytes(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        (9, "a", large_html),
        (4, "b", large_html),
        (None, "c", large_html),
        (9, "a", large_html),
        (4, "b", large_html),
    ]
    table(
        spark, PAGES_SCHEMA, [*rows, (5, "d", small_html), (6, "d", small_html)]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    capture_counts = Counter(
        row[:5] for row in queries.capture_history(spark, str(tmp_path)).collect()
    )
    digests = {
        len(html.encode()): hashlib.sha256(html.encode()).hexdigest()
        for html in (large_html, small_html)
    }
    assert capture_counts == {
        (4, 100, digests[100], "response", None): 2,
        (9, 100, digests[100], "revisit", 4): 2,
        (None, 100, digests[100], "revisit", 4): 1,
        (5, 99, digests[99], "response", None): 1,
        (6, 99, digests[99], "response", None): 1,
    }


def test_archives_roll_over_and_orphan_files_from_failed_tasks_are_ignored(
    spark, tmp_path
):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [
            (n, f"https://example.org/{n}", make_random_text(n % 20, 200))
            for n in range(40)
        ],
    ).coalesce(1)
    archives = warc.write_archives(pages, str(tmp_path), archive_bytes=5000).collect()
    assert len(archives) > 3 and sum(archive.records for archive in archives) == 40
    archive_contents = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert archive_contents.count(make_random_text(3, 200).encode()) == 1
    (tmp_path / "lost-00000.warc.gz").write_bytes(b"half a file")
    assert warc.read_captures(warc.list_archives(spark, str(tmp_path))).count() == 40
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path))


def test_corrupt_archives_raise_errors(spark, tmp_path):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<a>",
        "WARC-Date": "2026-01-01T00:00:00Z",
    }
    record = encode_record(
        {**headers, "WARC-Payload-Digest": "sha256:" + "0" * 64},
        b"HTTP/1.1 200 OK\r\n\r\nbody",
    )
    for corrupt_record in (record[:-5], gzip.compress(b"not a record")):
        with pytest.raises(ValueError, match="at byte 0"):
            list(decode_records(io.BytesIO(corrupt_record)))
    (tmp_path / "wrong.warc.gz").write_bytes(record)
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_captures(
            table(spark, "archive string", [(f"{tmp_path}/wrong.warc.gz",)])
        ).collect()


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(value for run in runs for value in run)


def test_loser_tree_merge_is_stable():
    assert list(map(repr, merge_runs([[1.0], [0, 1], [True]]))) == [
        "0",
        "1.0",
        "1",
        "True",
    ]


def test_url_key_canonicalises_urls(spark):
    expected_keys = {
        "https://www.Example.org:443/a/?z=1&b=2#top": "org,example)/a?b=2&z=1",
        "http://user@blog.example.org.:8080": "org,example,blog:8080)/",
        "example.org/a b?": "org,example)/a%20b",
        None: ")/",
    }
    assert (
        dict(
            table(spark, "url string", zip(expected_keys))
            .select("url", url_key("url"))
            .collect()
        )
        == expected_keys
    )


def test_captures_are_ordered_across_range_partitions_despite_url_skew(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = random.Random(9)
    hosts = ["hot"] * 600 + [
        f"{rng.choice('az')}{rng.randrange(90)}" for _ in range(600)
    ]
    timestamps = [
        datetime(2026, 1, 1) + timedelta(seconds=tick / 4)
        for tick in rng.sample(range(10**6), 1200)
    ]
    rows = [
        (n, f"http://{host}.example/", str(n), captured_at)
        for n, (host, captured_at) in enumerate(zip(hosts, timestamps))
    ]
    archives = warc.write_archives(
        table(spark, PAGES_SCHEMA, rows), f"{tmp_path}/archives", col("seen")
    )
    index = build_index(
        with_conflicting_columns(warc.read_captures(archives)),
        f"{tmp_path}/index",
        range_captures=100,
    )

    expected_ids = sorted(range(1200), key=lambda n: (f"{hosts[n]})", timestamps[n]))
    capture_counts = Counter()
    for position, row in enumerate(
        sorted(index.collect(), key=lambda row: row.position)
    ):
        assert (row.position, row.page_id, row.capture_no) == (
            position,
            expected_ids[position],
            capture_counts[row.url],
        )
        capture_counts[row.url] += 1
    part_files = sorted(
        (tmp_path / "index").glob("*/*.parquet"),
        key=lambda path: int(path.parent.name.partition("=")[2]),
    )
    ids_per_file = [
        [row["page_id"] for row in pq.read_table(path)["row"].to_pylist()]
        for path in part_files
    ]
    assert [n for page_ids in ids_per_file for n in page_ids] == expected_ids and max(
        map(len, ids_per_file)
    ) < 200


def test_empty_input_returns_no_captures(spark, tmp_path):
    table(spark, PAGES_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.capture_history(spark, str(tmp_path)).collect() == []
