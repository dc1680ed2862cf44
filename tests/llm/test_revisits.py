"""Test WARC record parsing and revisit resolution. All URLs and records are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import functions as F

from dialmart.llm.revisits import resolve_revisits
from dialmart.llm.warc import canonical_url, parse_records
from tests.llm.corpus import collect_records
from tests.support import assert_same_rows


def record(
    record_id, url, offset_seconds, status, headers=(), body=b"", fields=()
) -> bytes:
    http_message = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body
    )
    timestamp = (
        "never"
        if offset_seconds is None
        else datetime(2024, 3, 10) + timedelta(seconds=offset_seconds)
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"warc-target-uri: {url}",
        f"WARC-Date: {str(timestamp).replace(' ', 'T')}Z",
        *fields,
        f"Content-Length: {len(http_message)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + http_message + b"\r\n\r\n"


def parse_raw_records(spark, raw_records: list[bytes | None]):
    return parse_records(
        spark.createDataFrame(pa.table({"record": pa.array(raw_records, pa.binary())}))
    )


def test_canonical_urls(spark):
    expected_by_url = {
        "HTTP://User@Example.COM:80": "http://example.com/",
        "https://example.com.:443/a/./b/../c#top": "https://example.com/a/c",
        "https://example.com?b=2&utm_x=1&a=%3f": "https://example.com/?a=%3F&b=2",
        "http://example.com:443/%c3%a9/..?": "http://example.com:443/",
        " http://example.com/../A//b/ ": "http://example.com/A//b/",
        "http://[::1]:8080/%e2%82%ac": "http://[::1]:8080/%E2%82%AC",
        "/relative": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame(pa.table({"url": list(expected_by_url)}))
    assert_same_rows(
        urls_df.select("url", canonical_url(F.col("url"))),
        list(expected_by_url.items()),
    )


def test_parsing_preserves_payloads_and_returns_nulls_for_malformed_records(spark):
    body = bytes(range(256)) * 4000 + b"\r\n\r\nmore"
    valid_record = record(
        "a", "<http://é.example/>", 0, 200, ["X-Long: one", "\ttwo", "Empty:"], body
    )
    complete, truncated, *malformed = collect_records(
        parse_raw_records(
            spark, [valid_record, valid_record[:-500], b"", b"\xff junk", None]
        )
    )
    assert complete["url"] == "http://é.example/"
    assert complete["payload"] == body and not complete["truncated"]
    assert {h["name"]: h["value"] for h in complete["headers"]} == {
        "X-Long": "one two",
        "Empty": "",
    }
    assert truncated["truncated"]
    assert all(
        row["warc_type"] is row["status"] is row["payload"] is None for row in malformed
    )


def test_outcomes_and_merged_headers(spark):
    a, b, c, d = (f"http://example.com/{path}" for path in "abcd")
    stored_headers = ['ETag: "1"', "Content-Length: 3", "Content-Type: text/html"]
    stored_headers += ["Set-Cookie: old", "Via: x"]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "Set-Cookie: p",
        "set-cookie: q",
    ]
    raw_records = [
        record("first", a, 10, 200, stored_headers, b"one"),
        record("first", a, 10, 200, stored_headers, b"one"),
        record("error", a, 12, 500, body=b"oops"),
        record("cut", a, 13, 200, ['ETag: "9"'], b"o", ["WARC-Truncated: length"]),
        record("second", a, 30, 200, ['ETag: "2"'], b"two"),
        record("too early", a, 10, 304, ['ETag: "1"']),
        record(
            "same",
            "HTTP://EXAMPLE.com/a#x",
            20,
            304,
            [*revisit_headers, "Connection: Via", "Via: hop"],
        ),
        *[record("twice", a, 30, 304)] * 2,
        record("stale", a, 40, 304, ['ETag: "1"']),
        record(
            "moved",
            d,
            41,
            304,
            ['ETag: "2"'],
            fields=[f"WARC-Refers-To-Target-URI: {a}"],
        ),
        record("dated", b, 0, 200, ["Last-Modified: then"], b""),
        record("by date", b, 1, 304, ['ETag: "new"', "Last-Modified: then"]),
        record("tie 1", c, 0, 200, body=b"x"),
        record(
            "tie 2", c, 0, 200, ['ETag: "1"'], b"y", ["WARC-Payload-Digest: sha1:A"]
        ),
        record(
            "by digest",
            c,
            1,
            304,
            ['ETag: "1"'],
            fields=["WARC-Payload-Digest: sha1:B"],
        ),
        record("no time", a, None, 304),
        record("no url", "", 50, 304),
        None,
    ]
    conflicting_columns = dict.fromkeys(
        ["outcome", "stored", "message", "content", "is_full"], F.lit("mine")
    )
    actual = collect_records(
        resolve_revisits(
            parse_raw_records(spark, raw_records).withColumns(conflicting_columns)
        )
    )
    columns = ("record_id", "outcome", "validator", "response_id", "payload")
    assert sorted(tuple(row[name] for name in columns) for row in actual) == [
        ("by date", "resolved", "last-modified", "dated", b""),
        ("by digest", "changed", "digest", "tie 2", None),
        ("moved", "resolved", "etag", "second", b"two"),
        ("no time", "no_response", None, None, None),
        ("no url", "no_response", None, None, None),
        ("same", "resolved", "etag", "first", b"one"),
        ("stale", "changed", "etag", "second", None),
        ("too early", "no_response", None, None, None),
        *[("twice", "resolved", None, "first", b"one")] * 2,
    ]
    merged_headers = next(
        row["headers"] for row in actual if row["record_id"] == "same"
    )
    assert [f"{h['name']}: {h['value']}" for h in merged_headers] == [
        *("Content-Length: 3", "Content-Type: text/html", "Via: x"),
        *('etag: W/"1"', "Set-Cookie: p", "set-cookie: q"),
    ]


def test_skewed_urls_match_brute_force_lookup(spark):
    rng = random.Random(1)
    visits = [
        (
            f"{n:04}",
            f"http://example.com/{max(rng.randint(-9, 9), 0)}",
            rng.randrange(400),
        )
        for n in range(600)
    ]
    responses, revisits = visits[:40], visits[40:]
    raw_records = [record(*visit, 200) for visit in responses] + [
        record(*visit, 304) for visit in revisits
    ]

    def build_expected_row(record_id: str, url: str, revisit_ts: int) -> tuple:
        earlier = [
            (ts, response_id)
            for response_id, response_url, ts in responses
            if response_url == url and ts < revisit_ts
        ]
        return (
            (record_id, "unvalidated", max(earlier)[1])
            if earlier
            else (record_id, "no_response", None)
        )

    actual_df = resolve_revisits(
        parse_raw_records(spark, raw_records), require_validator=True
    )
    expected = [build_expected_row(*visit) for visit in revisits]
    assert_same_rows(actual_df.select("record_id", "outcome", "response_id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_records(resolve_revisits(parse_raw_records(spark, []))) == []
