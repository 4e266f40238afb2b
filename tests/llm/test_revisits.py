import gzip
import random
import tracemalloc
from datetime import UTC, datetime, timedelta

import pyarrow as pa

from aislewise.llm.queries import archived_revisits
from aislewise.llm.revisits import resolve_revisits, with_payloads
from aislewise.llm.urls import canonical_url
from aislewise.llm.warc import iter_archive_records, parse_warc, read_warc
from aislewise.operators.joins import BROADCAST_BYTES_KEY
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import create_local_df
from tests.llm.support import add_conflicting_columns
from tests.support import get_query_plan, settings, collect_sorted_tuples, values

# All archives in this module are synthetic, and some are intentionally corrupt.
URL = "http://example.org/a"


def record(record_id, status, offset_seconds, *headers, url=URL, body="", fields=()):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", body]).encode()
    date = offset_seconds is not None and datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
        seconds=offset_seconds
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}" if date else "WARC-Date: never",
        f"Content-Length: {len(block)}",
        *fields,
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


def records(spark, *archives):
    parsed_df = parse_warc(
        create_local_df(spark, [[archive] for archive in archives], "content binary")
    )
    return add_conflicting_columns(parsed_df)


def test_reads_plain_gzipped_and_corrupt_archives(spark, tmp_path):
    body = "é\r\n\r\nWARC/1.1\r\n" + "x" * 1_000_000
    first_record = record("1", 200, 0, "A: b,", " c", "A:d", body=body)
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(first_record) + gzip.compress(record("2", 304, 1))
    )
    (tmp_path / "b c.warc").write_bytes(record("3", 404, None) + first_record[:-900])
    records_df = read_warc(spark, str(tmp_path))
    error_message = (
        f"file:{tmp_path}/b c.warc, after 1 rows: a block that does not have its length"
    )
    assert collect_sorted_tuples(
        records_df, "record_id", "warc_type", "status", "headers", "payload"
    ) == [
        ("1", "response", 200, [("A", "b, c"), ("A", "d")], body.encode()),
        ("2", "revisit", 304, [], b""),
        ("3", "response", 404, [], b""),
        (error_message, "damaged", None, None, None),
    ]
    assert (
        values(records(spark, None, b"", b"junk", b"\x1f\x8bjunk"), "warc_type")
        == ["damaged"] * 2
    )


def test_reports_corruption_and_resolves_subsequent_records(spark):
    lost_record = record("lost", 200, 1, body="x" * 300)
    compress = gzip.compress
    corruption_cases = [
        (bytes, b"a junk line\r\n"),
        (bytes, lost_record[:60]),
        (bytes, lost_record[:-200]),
        (bytes, lost_record.replace(b"Content-Length: ", b"Content-Length: 99999999")),
        (bytes, lost_record.replace(b"Content-Length: 3", b"Content-Length: ")),
        (compress, b"junk between members"),
        (compress, compress(lost_record)[:90]),
        (compress, compress(lost_record)[:-8] + b"checksum"),
    ]
    archives = [
        encode(record("full", 200, 0, url=n))
        + corrupt_bytes
        + encode(record(n, 304, 2, url=n))
        for n, (encode, corrupt_bytes) in enumerate(corruption_cases)
    ]
    revisits_df = archived_revisits(
        create_local_df(spark, zip(archives), "content binary")
    )
    resolved_rows = collect_sorted_tuples(
        revisits_df.where("outcome != 'damaged'"), "record_id", "outcome", "original_id"
    )
    assert resolved_rows == [
        (str(n), "resolved", "full") for n in range(len(corruption_cases))
    ]
    assert revisits_df.where("outcome = 'damaged'").count() == len(corruption_cases)


def test_streams_large_gzipped_archive_with_bounded_memory(tmp_path):
    member = gzip.compress(record("1", 200, 0, body="page " * 200_000) * 50)
    (tmp_path / "large.warc.gz").write_bytes(member * 8)
    tracemalloc.start()
    with pa.OSFile(f"{tmp_path}/large.warc.gz") as source:
        n_bytes = sum(
            len(row["payload"])
            for row in iter_archive_records(source, "large", 1 << 27)
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 400_000_000 and peak_bytes < 16_000_000


def test_304_response_record_resolves_despite_empty_body_digest(spark):
    full_response, not_modified = (
        record(
            status,
            status,
            status,
            'ETag: "1"',
            fields=[f"WARC-Payload-Digest: sha1:{status}"],
        )
        for status in (200, 304)
    )
    records_df = records(
        spark, full_response + not_modified.replace(b"Type: revisit", b"Type: response")
    )
    resolved_df = resolve_revisits(records_df)
    assert collect_sorted_tuples(resolved_df, "outcome", "payload_digest") == [
        ("resolved", "sha1:200")
    ]


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://me@WWW.Example.ORG:443/A/?utm_source=x&b=2&a=1#top": "example.org/A?a=1&b=2",
        " http://example.org.?gclid=1& ": "example.org",
        "example.org:8080/a#b?c": "example.org:8080/a",
        "http://example.org/a/./b/../%7ec%2fd%c3%A9?%62=%3d": "example.org/a/~c%2Fd%C3%A9?b=%3D",
        "http://example.org/../a/%2E%2e/.b//c": "example.org/.b//c",
        "http://example.org/100%/%zz%2541%4": "example.org/100%/%zz%2541%4",
        "http://example.org?%61": "example.org?a",
        "http://example.org:80/a": "example.org/a",
        "http://example.org:443/a": "example.org:443/a",
        "https://example.org:80/a": "example.org:80/a",
        " ": None,
        None: None,
    }
    urls_df = create_local_df(spark, [[url] for url in cases], "url string")
    assert (
        dict(collect_sorted_tuples(urls_df.select("url", canonical_url("url"))))
        == cases
    )


def test_cache_validators_determine_outcome(spark):
    last_modified = "Last-Modified: Mon"
    digest_fields = ["WARC-Payload-Digest: sha1:A"]
    cases = [
        (
            ['ETag: "1"', last_modified],
            ['etag: "1"', "Last-Modified: Tue"],
            (),
            "resolved",
        ),
        (['ETag: "1"'], ['ETag: W/"1"'], (), "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], (), "mismatch"),
        (['ETag: "1"', last_modified], ['ETag: "2"', last_modified], (), "mismatch"),
        (['ETag: "1"', last_modified], [last_modified], (), "resolved"),
        ([last_modified], ["Last-Modified: Tue"], (), "mismatch"),
        ([last_modified], [last_modified], ["WARC-Payload-Digest: sha1:B"], "mismatch"),
        ([last_modified], [], digest_fields, "resolved"),
        ([last_modified], ['ETag: "1"'], (), "unverified"),
        ([], [], (), "resolved"),
    ]
    archives = [
        record("full", 200, 0, *original_headers, url=f"{URL}{n}", fields=digest_fields)
        + record(n, 304, 1, *revisit_headers, url=f"{URL}{n}", fields=fields)
        for n, (original_headers, revisit_headers, fields, _) in enumerate(cases)
    ]
    outcomes = collect_sorted_tuples(
        resolve_revisits(records(spark, *archives)), "record_id", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == [case[-1] for case in cases]


def test_merges_only_permitted_headers_and_joins_payload(spark):
    original_headers = "Content-Length: 4", "Vary: a", "Age: 1", "VARY: b", "X-Hop: old"
    revisit_headers = (
        "Content-Length: 0",
        "vary: c",
        "vary: d",
        "Connection: close, X-Hop",
        "X-Hop: new",
    )
    records_df = records(
        spark,
        record("1", 200, 0, *original_headers, body="page"),
        record("2", 304, 1, *revisit_headers),
    )
    expected_headers = [
        ("Content-Length", "4"),
        ("Age", "1"),
        ("X-Hop", "old"),
        ("vary", "c"),
        ("vary", "d"),
    ]
    resolved_df = with_payloads(resolve_revisits(records_df), records_df)
    assert collect_sorted_tuples(resolved_df, "headers", "payload") == [
        (expected_headers, b"page")
    ]


def test_payloads_above_threshold_are_not_broadcast(spark):
    body = "x" * 100_000
    records_df = records(spark, record("1", 200, 0, body=body), record("2", 304, 1))
    resolved_df = materialize(resolve_revisits(records_df)).df
    with settings(
        spark, {BROADCAST_BYTES_KEY: 50_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = with_payloads(resolved_df, records_df)
        assert "Broadcast" not in get_query_plan(joined_df)
        assert values(joined_df, "payload") == [body.encode()]


def test_as_of_join_matches_brute_force_when_url_spans_partitions(spark):
    rng = random.Random(0)
    urls = ["", *["hot"] * 12, *"abcdefgz"]
    offsets = [None, *range(60)]
    statuses = [200, 200, 206, 500, *[304] * 12]
    rows = [
        (f"{n:03}", rng.choice(statuses), rng.choice(offsets), rng.choice(urls))
        for n in range(500)
    ]
    rows = [row for row in rows if row[1::2] != (200, "hot") or (row[2] or 0) < 15]
    archives = [
        record(*row[:3], url=row[3] and f"http://{row[3]}#{row[0]}") for row in rows
    ]
    archives += [
        *archives[:50],
        record("cut", 200, 30, url="hot", fields=["WARC-Truncated: time"]),
    ]

    def find_original_id(offset_seconds, url):
        full_responses = [
            (t, record_id)
            for record_id, status, t, u in rows
            if (status, u) == (200, url) and t is not None
        ]
        earlier_responses = [
            pair
            for pair in full_responses
            if url and offset_seconds is not None and pair[0] < offset_seconds
        ]
        return max(earlier_responses, default=(0, None))[1]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        resolved_rows = collect_sorted_tuples(
            resolve_revisits(records(spark, *archives)), "record_id", "original_id"
        )
    assert resolved_rows == [
        (record_id, find_original_id(*rest))
        for record_id, status, *rest in rows
        if status == 304
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(resolve_revisits(records(spark))) == []
