"""WARC read and write tests. All pages, URLs and corrupt archives are synthetic."""

import gzip
import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from lossframe.llm import warc
from tests.llm.support import row_multiset, make_random_text, with_conflicting_columns
from tests.support import table

CAPTURES_SCHEMA = "page_id bigint, url string, payload string"
EMBEDDED_HEADER_PAYLOAD = (
    "é" * 20
    + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
    + "\x00" * 9
)


def read_raw_records(folder):
    """Yield the header fields and content block of each gzip member in the folder's WARC files."""
    for path in folder.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
            yield dict(line.split(": ", 1) for line in lines), block[:-4]
            remaining = decompressor.unused_data


def read_archive(spark, folder, **options):
    return warc.resolve_revisits(
        warc.read_records(warc.list_archive_files(spark, str(folder))), **options
    )


def test_round_trip_resolves_revisits_to_originals(spark, tmp_path, any_limits):
    payloads = [EMBEDDED_HEADER_PAYLOAD, "é" * 50, "x" * 99, "", None]
    rows = [(40 - i, f"http://example.org/{i}", payloads[i % 5]) for i in range(30)]
    rows += [
        (None, None, EMBEDDED_HEADER_PAYLOAD),
        (50, "http://example.org/\r\nWARC-Type: x", make_random_text(1, 200_000)),
        rows[0],
        rows[26],
    ]
    warc.write_archive(
        with_conflicting_columns(table(spark, CAPTURES_SCHEMA, rows)),
        str(tmp_path),
        file_bytes=3_000,
    )

    expected = Counter()
    original_ids = {EMBEDDED_HEADER_PAYLOAD: 15, "é" * 50: 14}
    for page_id, _, text in rows:
        payload = (text or "").encode()
        refers_to = (
            None if original_ids.get(text) == page_id else original_ids.get(text)
        )
        record_type = "revisit" if refers_to else "response"
        expected[
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            payload,
        ] += 1
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert (
        row_multiset(read_archive(spark, tmp_path, with_payload=True), *columns)
        == expected
    )

    records = {
        fields["WARC-Record-ID"]: (fields, block)
        for fields, block in read_raw_records(tmp_path)
    }
    assert (
        sum(EMBEDDED_HEADER_PAYLOAD.encode() in block for _, block in records.values())
        == 1
    )
    for fields, block in records.values():
        assert int(fields["Content-Length"]) == len(block)
        if fields["WARC-Type"] == "revisit":
            original, _ = records[fields["WARC-Refers-To"]]
            assert original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == fields["WARC-Refers-To-Target-URI"]
            assert (
                fields["WARC-Block-Digest"]
                == f"sha256:{hashlib.sha256(block).hexdigest()}"
            )


def test_deduplicates_without_shuffling_payloads(
    spark, tmp_path, tight_limits, executed_plans
):
    rows = [
        (
            i,
            f"http://example.org/{i}",
            make_random_text(i if i % 3 == 0 else i % 7, 100),
        )
        for i in range(300)
    ]
    table(spark, CAPTURES_SCHEMA, rows).write.parquet(f"{tmp_path}/captures")
    warc.write_archive(spark.read.parquet(f"{tmp_path}/captures"), str(tmp_path))
    [payload_plan] = [plan for plan in executed_plans[1:] if "payload#" in plan]
    assert "Exchange" not in payload_plan and not list(tmp_path.glob("_staged*"))
    type_counts = Counter(
        fields["WARC-Type"] for fields, _ in read_raw_records(tmp_path)
    )
    assert (type_counts["response"], type_counts["revisit"]) == (104, 196)


def make_external_record(record_type, url, digest, body):
    block = f"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n{body}"
    return (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: {url}\r\nWARC-Date: 2020-02-03T04:05:06Z\r\n"
        f"WARC-Payload-Digest: {digest}\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    ).encode()


def test_deduplicates_third_party_archives(spark, tmp_path):
    body = make_random_text(2, 50)
    (tmp_path / "a.warc").write_bytes(
        make_external_record("response", "http://a.example/", "sha1:X", body)
    )
    records = [
        make_external_record("response", "http://b.example/", "sha1:X", body),
        make_external_record("revisit", "http://c.example/", "sha1:X", ""),
        make_external_record("revisit", "http://d.example/", "sha1:Y", ""),
    ]
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    uris = table(spark, "uri string", [path.as_uri() for path in tmp_path.iterdir()])
    captures = warc.resolve_revisits(warc.read_records(uris), with_payload=True)
    assert row_multiset(captures.filter("payload IS NULL"), "url", "payload_bytes") == {
        ("http://d.example/", None): 1
    }

    warc.write_archive(captures.filter("payload IS NOT NULL"), str(tmp_path / "new"))
    written_records = [
        record
        for record in read_raw_records(tmp_path / "new")
        if record[0]["WARC-Type"] != "warcinfo"
    ]
    assert sorted(fields["WARC-Type"] for fields, _ in written_records) == [
        "response",
        "revisit",
        "revisit",
    ]
    assert all(
        fields["WARC-Date"] == "2020-02-03T04:05:06Z" and b"Server: test" in block
        for fields, block in written_records
    )


def test_raises_on_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_external_record("response", "http://a.example/", "sha1:X", "a body")[:-8]
    )
    with pytest.raises(PythonException, match="cut-off record"):
        warc.read_records(
            table(spark, "uri string", [(tmp_path / "cut.warc").as_uri()])
        ).collect()
